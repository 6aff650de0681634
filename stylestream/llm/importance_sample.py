"""Choose documents that read like a target by importance resampling.

Two generative models of hashed word n-grams, one of the target's texts and one
of all texts, tell how much likelier a stretch of the document is in a target text: the
stretch has the same length for all, or long documents would win by length alone. A document is drawn without replacement in proportion to that ratio:
with Gumbel noise added, the highest values are the sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stylestream.llm.words import hashed_words, ngrams, pieces
from stylestream.session import checkpoint_root

BUCKETS = 1 << 16
#: Number of n-grams in the stretch by which documents are compared.
STRETCH = 200


def _buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of each word and each pair of words."""
    words = hashed_words(column)
    both = [words, ngrams(words, 2)]
    text = np.concatenate([np.repeat(np.arange(len(column)), np.diff(x.first)) for x in both])
    return text, np.concatenate([x.hashes for x in both]) % np.uint64(BUCKETS)


def log_ratios(docs: DataFrame, target: DataFrame, text: str = "text", key: str = "doc_id", most_target_rows: int = 50_000) -> DataFrame:
    """(key, log_ratio) for every row: log probability of an average stretch under the target's model less that under the model of all docs.

    target: keys of target texts; the model takes at most most_target_rows of
    them, chosen by hash, which bounds what is sent to each executor. The model of
    all texts counts every row. A text without words has ratio 0.
    """
    chosen = target.select(F.col(key).alias("key")).distinct().orderBy(F.xxhash64("key")).limit(most_target_rows)
    marked = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen.withColumn("good", F.lit(True))), "key", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for piece in pieces(batch, "text"):
                of, bucket = _buckets(piece["text"])
                good = piece["good"].fill_null(False).to_numpy(zero_copy_only=False)[of]
                total += [np.bincount(bucket.astype(np.int64), minlength=BUCKETS), np.bincount(bucket[good].astype(np.int64), minlength=BUCKETS)]
        model, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(model), pa.array(bucket), pa.array(total[model, bucket])], ["model", "bucket", "n"])

    counts = np.ones((2, BUCKETS))
    summed = marked.mapInArrow(count, "model long, bucket long, n long").groupBy("model", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts[summed["model"].to_numpy(), summed["bucket"].to_numpy()] += summed["n"].to_numpy()
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                of, bucket = _buckets(piece["text"])
                mean = np.bincount(of, ratio[bucket], len(piece)) / np.maximum(np.bincount(of, minlength=len(piece)), 1)
                yield pa.RecordBatch.from_arrays([piece["key"], pa.array(mean * STRETCH, pa.float64())], ["key", "log_ratio"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(rate, f"key {kind}, log_ratio double").withColumnRenamed("key", key)


def resample(rated: DataFrame, share: float, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add selected: whether a row is in the sample of exactly share of all rows, rounded.

    The noise comes from the key, so reruns agree; equal keys have equal noise
    and are told apart arbitrarily at the edge of the sample.
    """
    checkpoint_root(rated.sparkSession)
    uniform = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rated = rated.withColumn("_noisy", F.col("log_ratio") - F.log(-F.log(uniform))).withColumn("_step", F.floor(F.col("_noisy") * 64)).checkpoint()
    steps = rated.groupBy("_step").agg(F.count("*").alias("_n"))
    above = F.sum("_n").over(Window.orderBy(F.desc("_step"))) - F.col("_n")
    room = F.round(F.sum("_n").over(Window.partitionBy(F.lit(0))) * share) - above
    steps = steps.withColumn("_room", room)
    edge = rated.join(steps.where("_room > 0 and _room < _n"), "_step")
    at_edge = edge.withColumn("selected", F.row_number().over(Window.orderBy(F.desc("_noisy"), key)) <= F.col("_room"))
    clear = rated.join(steps.where("_room <= 0 or _room >= _n"), "_step").withColumn("selected", F.col("_room") > 0)
    return clear.unionByName(at_edge).drop("_noisy", "_step", "_n", "_room")


def select_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, log_ratio, selected) for every document; as many are selected as the labelled documents let expect good ones."""
    share = labels.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    return resample(log_ratios(docs, labels.where("quality = 1")), 1.0 if share is None else share)
