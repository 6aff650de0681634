"""Hashed-token text embedding.

The default offline embedder: lower-case the text, take maximal runs of
``[a-z0-9]`` as tokens, send each token to bucket = (first 8 hex digits of
the MD5 of its UTF-8 bytes, as an unsigned number) mod 256, and count tokens
per bucket.  It is lexical, not semantic; a caller's model can replace it
(see ``stylestream.operators.model_embedding``).

Counting runs in an Arrow-batched pandas UDF: one pass over each text, with
token buckets memoized per batch.  It is a row-local map, so embedding a
column needs no shuffle.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

HASH_DIM = 256
HASH_EMBEDDER_ID = "hashed-tokens-md5-256-v1"
TOKEN_REGEX = "[a-z0-9]+"
_TOKEN = re.compile(TOKEN_REGEX)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def token_bucket(token: str, dim: int = HASH_DIM) -> int:
    """Bucket of one token: first 8 hex digits of its MD5, mod ``dim``."""
    return int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16) % dim


def count_vector(text: str | None, dim: int = HASH_DIM, memo: dict | None = None) -> np.ndarray:
    """Token counts per bucket of one text (all zeros for no tokens)."""
    out = np.zeros(dim, dtype=np.int64)
    if not text:
        return out
    memo = {} if memo is None else memo
    for tok in _TOKEN.findall(text.lower()):
        b = memo.get(tok)
        if b is None:
            b = memo[tok] = token_bucket(tok, dim)
        out[b] += 1
    return out


def _counts_udf(dim: int, dtype: str):
    spark_type = T.ArrayType(T.IntegerType() if dtype == "int" else T.FloatType())
    np_type = np.int32 if dtype == "int" else np.float32

    @F.pandas_udf(spark_type)
    def counts(texts: pd.Series) -> pd.Series:
        memo: dict = {}
        return pd.Series([count_vector(t, dim, memo).astype(np_type) for t in texts])

    return counts


def hashed_counts(text: Column | str, dim: int = HASH_DIM) -> Column:
    """Dense token-count vector of ``text`` as array<int> of length ``dim``."""
    return _counts_udf(dim, "int")(_c(text))


def hashed_embedding(text: Column | str, dim: int = HASH_DIM) -> Column:
    """Token-count vector as array<float> (counts are exact in float)."""
    return _counts_udf(dim, "float")(_c(text))


def squared_norm(vector: Column | str) -> Column:
    """Sum of squared elements (as double)."""
    return F.aggregate(_c(vector), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def vector_norm(vector: Column | str) -> Column:
    """Euclidean length."""
    return F.sqrt(squared_norm(vector))
