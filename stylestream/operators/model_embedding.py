"""Embedding text with a caller-supplied model instead of token hashing.

The model is built once per task by ``model_factory`` and applied to Arrow
batches of texts through an iterator pandas UDF, so model loading is paid per
task, not per row.  The model takes a list of texts and returns one vector
per text.  An index built this way records the model's identity, and search
refuses queries embedded by another model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EmbeddingModel = Callable[[list[str]], "np.ndarray | list[list[float]]"]


def model_embedder(model_factory: Callable[[], EmbeddingModel]) -> Callable[[Column], Column]:
    """A column function that embeds texts with the caller's model."""

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = model_factory()
        for texts in batches:
            values = [t if t is not None else "" for t in texts]
            vectors = np.asarray(model(values), dtype=np.float32) if values else np.zeros((0, 0), np.float32)
            yield pd.Series(list(vectors))

    return lambda col: embed(col)


def embed_texts(df: DataFrame, text_col: str, model_factory: Callable[[], EmbeddingModel], out_col: str = "embedding") -> DataFrame:
    """Add ``out_col`` with the model's vector of ``text_col``."""
    return df.withColumn(out_col, model_embedder(model_factory)(F.col(text_col)))
