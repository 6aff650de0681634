"""Mix sources to target weights by systematic sampling of whole documents.

Sources share a number of words by weight, none beyond a multiple of its own
size. Each document of a source then expects the same number of copies; running
sums of that number, from one random offset, give a copy per whole number that
they pass. Within a source documents are passed by size, so long and short ones
are taken in proportion and the words taken stay close to the target.

Running sums over a source are two-level: small groups of a source are counted,
the groups' counts are summed in order, and documents are numbered inside their
group. No task sees a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Groups of a source: sizes within 2 ** (1 / STEPS) of each other, dealt to LANES.
STEPS, LANES = 16, 16


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, limit: float = 2.0) -> DataFrame:
    """Add each source's target to (source, source_size).

    Sources in code point order, null last, take the weights in turn. Together
    they get share times all sizes; one that would exceed limit times its size
    stops there, and the others share the excess by weight. Filled by rising
    level: with sources in the order in which they stop, the level at which the
    rest share what is left is highest where the last one stops.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    filled = Window.orderBy(F.col("most") / F.col("weight"), "place")
    everyone = Window.partitionBy(F.lit(0))
    return (
        totals.withColumn("place", place)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") - 1) % len(weights) + 1))
        .withColumn("most", limit * F.col("source_size"))
        .withColumn("left", share * F.sum("source_size").over(everyone) - F.sum("most").over(filled.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("left", F.coalesce("left", share * F.sum("source_size").over(everyone)))
        .withColumn("level", F.col("left") / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everyone)))
        .select("source", "source_size", "target")
    )


def plan_copies(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", seed: int = 0, carry: list[str] | None = None, **mix) -> DataFrame:
    """Per row: row (its carry columns, by default all), size, source_size, target and copies (0 or more).

    A null text has size 0; null sources are one source. Rows are told apart by
    key, so reruns agree; equal rows are interchangeable. A source of size 0 has
    target 0 and no copies.
    """
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    sized = (
        docs.select(F.struct(*(carry or ["*"])).alias("row"), F.col(source).alias("source"), F.col(key).alias("key"), word_count(F.col(text)).alias("size"))
        .withColumn("step", F.floor(F.log2(F.col("size") + F.lit(1.0)) * STEPS))
        .withColumn("lane", F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(LANES)))
    )
    group = ["source", "step", "lane"]
    groups = sized.groupBy(*group).agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("step", "lane").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    targets = source_targets(groups.groupBy("source").agg(F.sum("words").alias("source_size")), **mix)
    groups = groups.alias("g").join(targets.alias("t"), F.col("g.source").eqNullSafe(F.col("t.source"))).select("g.*", "source_size", "target")
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"g.{c}")) for c in group]
    numbered = sized.alias("d").join(groups.alias("g"), same).select("d.*", "before", "source_size", "target")
    place = F.col("before") + F.row_number().over(Window.partitionBy(*group).orderBy("size", "key"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    passed = lambda at: F.floor(offset + rate * at)
    return numbered.withColumn("place", place).select(
        "row", "size", "source_size", "target", F.least(passed(F.col("place")) - passed(F.col("place") - 1), F.ceil(rate)).alias("copies")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every input row as many times as its copies, with its own columns."""
    return plan_copies(docs, **options).select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def taken_words(docs: DataFrame) -> DataFrame:
    """What the standard mix takes of every document."""
    return plan_copies(docs, carry=["doc_id"]).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
