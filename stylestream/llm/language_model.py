"""Score texts by a word bigram model with deleted interpolation.

A word's probability mixes its frequency after the previous word with its
overall frequency. How much the former counts depends on how often the previous
word was seen, and is learned by expectation-maximisation: every training word is
predicted from the counts without itself.

Counts are exact and never gathered in one place. Documents are dealt into
chunks; a chunk asks for its distinct n-grams, packed as sorted hashes and dealt
by hash to the tasks that add them up, and gets the totals back in the same
order. A message holds many n-grams, so few rows move. What a word's score still
needs, once the weights are known, is kept as five bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stylestream.llm.byte_bpe import packed
from stylestream.llm.words import hashed_words, mix
from stylestream.session import work_dir
from stylestream.sources.tables import write_new_table

#: Text of a chunk, and n-grams that one task adds up, roughly.
CHUNK_BYTES, COUNT_BYTES = 8 << 20, 8 << 20
#: The token that ends a text; it also stands before the first word.
END = np.uint64(0x5851F42D4C957F2D)
#: For learning, a word counts by 4 bits for the class of its context's count (a power of 4) and 12 for the logarithm of a ratio, in steps.
RATIOS, STEP = 1 << 12, 0.0135
#: For scoring, the logarithm has 36 bits; with the class that makes CODE_BYTES.
FINE_RATIOS, CODE_BYTES = RATIOS << 24, 5
#: The most that a pair's frequency weighs, so that a new pair never becomes impossible.
MOST = 0.99
_LOOKED_UP = "summary boolean, key long, training boolean, n_tokens long, n_known long, known_log double, codes binary"


def _planes(values: np.ndarray) -> bytes:
    """64-bit counts byte by byte, all lowest bytes first: mostly zeros, which compress away."""
    return np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _counts(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _steps(hashes: np.ndarray) -> bytes:
    """Sorted hashes as the distances between them, whose highest bytes are mostly zero."""
    return _planes(np.diff(hashes, prepend=np.uint64(0)).view(np.int64))


def _from_steps(planes: bytes) -> np.ndarray:
    return np.cumsum(_counts(planes).view(np.uint64), dtype=np.uint64)


class Chunk:
    """Tokens of a chunk's texts, and its distinct n-grams by order."""

    def __init__(self, table: pa.Table):
        words = hashed_words(table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string()))
        lengths = np.diff(words.first) + 1
        self.text = np.repeat(np.arange(len(lengths)), lengths)
        self.tokens = np.full(len(self.text), END)
        last = np.cumsum(lengths) - 1
        inside = np.ones(len(self.text), bool)
        inside[last] = False
        self.tokens[inside] = words.hashes
        before = np.append(END, self.tokens[:-1])[: len(self.tokens)]
        self.training = table["training"].to_numpy()[self.text]
        pairs = mix(before * np.uint64(3) + self.tokens)
        self.distinct, self.of = zip(*(np.unique(x, return_inverse=True) for x in (self.tokens, pairs)))
        self.previous = np.append(0, self.of[0][:-1])[: len(self.tokens)]
        self.previous[np.append(0, last[:-1] + 1)[: len(last)]] = np.searchsorted(self.distinct[0], END)


def _ask(shares: int):
    """A chunk's distinct n-grams with their counts in training texts, by order and share of the hash range."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        chunk, rows = Chunk(table), []
        edges = (np.arange(1, shares) * (2.0**64 / shares)).astype(np.uint64)
        for order, (hashes, of) in enumerate(zip(chunk.distinct, chunk.of), 1):
            counts = np.bincount(of[chunk.training], minlength=len(hashes))
            cuts = [0, *np.searchsorted(hashes, edges), len(hashes)]
            rows += [(order, s, key[0].as_py(), _steps(hashes[a:b]), _planes(counts[a:b])) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        return pa.table(dict(zip(["order", "share", "chunk", "hashes", "counts"], map(list, zip(*rows)))))

    return run


def _answer(key: tuple, table: pa.Table) -> pa.Table:
    """The total counts of what each chunk asked for; also, with the first chunk, the number of tokens and of distinct ones."""
    asked = [_from_steps(x.as_py()) for x in table["hashes"]]
    distinct, of = np.unique(np.concatenate(asked), return_inverse=True)
    own = np.concatenate([_counts(x.as_py()) for x in table["counts"]])
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, of, own)
    answers = [_planes(x) for x in np.split(totals[of], np.cumsum([len(x) for x in asked])[:-1])]
    none = [0] * (len(asked) - 1)
    order = [key[0].as_py()] * len(asked)
    return pa.table(
        {"order": order, "share": [key[1].as_py()] * len(asked), "chunk": table["chunk"], "totals": answers, "tokens": [int(totals.sum()), *none], "known": [int((totals > 0).sum()), *none]}
    )


def _codes(pair: np.ndarray, context: np.ndarray, word: np.ndarray, ratios: int = RATIOS) -> np.ndarray:
    """(count of the pair / count of its context) / word as one of so many ratios, and the context's class; ratio 0: no such pair."""
    frequency = np.log(np.maximum(pair, 1)) - np.log(np.maximum(context, 1)) - np.log(word)
    ratio = np.where(pair > 0, np.clip(np.rint(-frequency / (STEP * RATIOS / ratios)) + 1, 1, ratios - 1), 0)
    level = np.where(context > 0, np.minimum(1 + np.log2(np.maximum(context, 1)) // 2, 15), 0)
    return (level * ratios + ratio).astype("<i8")


def _ratio_values(ratio: np.ndarray, size: float, ratios: int = RATIOS) -> np.ndarray:
    """The frequencies, against single words, that ratios stand for."""
    return np.where(ratio > 0, size * np.exp(-(STEP * RATIOS / ratios) * (ratio - 1.0)), 0.0)


def _look_up(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Per document its counts and codes. The summary row holds how often training words have each code when left out of the counts."""
    chunk = Chunk(docs)
    answers = answers.sort_by([("order", "ascending"), ("share", "ascending")])
    totals = [np.concatenate([_counts(a.as_py()) for a, o in zip(answers["totals"], answers["order"].to_pylist()) if o == order]) for order in (1, 2)]
    word, pair, context = totals[0][chunk.of[0]], totals[1][chunk.of[1]], totals[0][chunk.previous]
    n = docs.num_rows
    first = np.searchsorted(chunk.text, np.arange(n + 1))
    left = chunk.training
    deleted = np.bincount(_codes(pair[left] - 1, context[left] - 1, word[left]), minlength=1 << 16)
    fine = np.ascontiguousarray(_codes(pair, context, word + 1, FINE_RATIOS).view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES]).ravel()
    columns = {
        "summary": [*[False] * n, True],
        "key": [*docs["key"].to_pylist(), None],
        "training": [*docs["training"].to_pylist(), True],
        "n_tokens": [*np.diff(first).tolist(), sum(answers["tokens"].to_pylist()[i] for i, o in enumerate(answers["order"].to_pylist()) if o == 1)],
        "n_known": [*np.bincount(chunk.text, word > 0, n).astype(int).tolist(), sum(answers["known"].to_pylist()[i] for i, o in enumerate(answers["order"].to_pylist()) if o == 1)],
        "known_log": [*np.bincount(chunk.text, np.log10(word + 1.0), n).tolist(), 0.0],
        "codes": pa.chunked_array([packed(fine, first * CODE_BYTES), pa.array([_planes(deleted)], pa.binary())]),
    }
    return pa.table(columns)


def learn_weights(deleted: np.ndarray, size: float, rounds: int = 100) -> np.ndarray:
    """The weight of the pair frequency for each class of contexts, by expectation-maximisation.

    deleted: how often each code occurs; size: what a ratio's word count is divided by.
    Unseen contexts have weight 0; a class without any training word has that of the class below.
    """
    ratios = _ratio_values(np.arange(RATIOS), size)
    counts = deleted.reshape(-1, RATIOS)
    weights = np.full((len(counts), 1), 0.5)
    for _ in range(rounds):
        share = weights * ratios / (weights * ratios + 1 - weights)
        weights = ((counts * share).sum(1) / np.maximum(counts.sum(1), 1))[:, None]
    seen = np.maximum.accumulate(np.where(counts.any(1), np.arange(len(counts)), 0))
    return np.minimum(weights[seen, 0], MOST) * (seen > 0)


def score(docs: DataFrame, training: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, training, n_tokens, n_known, train_tokens, base_score, score) for every row.

    n_tokens counts the words and the end of the text, n_known those that
    training texts hold. base_score: log10 probability by single words, each
    count one higher; score: by the mixture, to within 1e-9 per token. A null
    text is an empty one; keys may be null or repeat.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, shares = int(size // CHUNK_BYTES) + 1, int(size // COUNT_BYTES) + 1
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("key", "text"), F.lit(chunks)))
    asked = dealt.groupBy("chunk").applyInArrow(_ask(shares), "order long, share long, chunk long, hashes binary, counts binary")
    answers = asked.groupBy("order", "share").applyInArrow(_answer, "order long, share long, chunk long, totals binary, tokens long, known long")
    found = dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_look_up, _LOOKED_UP)
    found = write_new_table(found, work_dir(docs.sparkSession, "word-codes"))
    return _scored(found, key)


def _scored(found: DataFrame, key: str) -> DataFrame:
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for row in batch["codes"]:
                total += _counts(row.as_py())
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["code", "n"])

    whole = found.where("summary")
    tokens, known = (x or 0 for x in whole.agg(F.sum("n_tokens"), F.sum("n_known")).first())
    deleted = np.zeros(1 << 16, np.int64)
    for row in whole.select("codes").mapInArrow(add_up, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect():
        deleted[row.code] = row.n
    size = tokens + known + 1.0
    weights = learn_weights(deleted, size)

    def gain(codes: bytes) -> float:
        whole = np.zeros((len(codes) // CODE_BYTES, 8), np.uint8)
        whole[:, :CODE_BYTES] = np.frombuffer(codes, np.uint8).reshape(-1, CODE_BYTES)
        level, ratio = np.divmod(whole.view("<i8").ravel(), FINE_RATIOS)
        weight = weights[level]
        return float(np.log10(weight * _ratio_values(ratio, size, FINE_RATIOS) + 1 - weight).sum())

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [gain(x.as_py()) for x in batch["codes"]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.float64())], [*batch.schema.names[:-1], "gain"])

    scored = found.where("not summary").mapInArrow(gains, _LOOKED_UP.replace("codes binary", "gain double"))
    base = F.col("known_log") - F.col("n_tokens") * float(np.log10(size))
    return scored.select(F.col("key").alias(key), "training", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain")).alias("score"))


def score_held_out(docs: DataFrame) -> DataFrame:
    """Scores of all documents by a model that learned from all but a fixed seventh of them, by the CRC-32 of doc_id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score(docs, ~held_out).withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out")
