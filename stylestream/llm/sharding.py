"""Deal documents into shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source; a rank
divided by the source's size is the row's place between 0 and 1. Sorted by that
place, every stretch of rows has the sources in their overall proportions, so
cutting the order into equal stretches makes shards that match the mixture.

Ranks and the order are counted in two steps: rows fall into GROUPS small
groups, the groups' sizes are summed in order, and rows are numbered inside
their group. So no task sees a whole source or the whole order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups into which the rows of a source, and the whole order, are cut.
GROUPS = 1 << 16


def stored_size(text: Column) -> Column:
    """Bytes of a stored text with its length field; a null text has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def _summed_before(sizes: DataFrame, order: str, *within: str) -> DataFrame:
    """Add to groups of n rows how many rows the groups before them hold, and how many there are in all."""
    everyone = Window.partitionBy(*(within or [F.lit(0)]))
    before = F.sum("n").over(everyone.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    return sizes.withColumn("before", F.coalesce(before, F.lit(0))).withColumn("all", F.sum("n").over(everyone))


def interleave(docs: DataFrame, shards: int = 24, text: str = "text", source: str = "source", key: str = "doc_id", seed: int = 42, carry: list[str] | None = None) -> DataFrame:
    """Per row: row (its carry columns, by default all), shard from 0 and slot, its place in the shard, from 0.

    Shards differ by one row at most. Null sources are one source. Reruns agree
    for rows that differ in key or text; rows equal in both are interchangeable.
    With fewer rows than shards some shards stay empty.
    """
    rows = docs.select(
        F.struct(*(carry or ["*"])).alias("row"),
        F.col(source).alias("source"),
        F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("chance"),
    ).withColumn("lane", F.pmod("chance", F.lit(GROUPS)))
    lanes = _summed_before(rows.groupBy("source", "lane").agg(F.count("*").alias("n")), "lane", "source")
    same = F.col("r.source").eqNullSafe(F.col("l.source")) & (F.col("r.lane") == F.col("l.lane"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("source", "lane").orderBy("chance"))
    # A start of its own for each source keeps many small ones from all falling on the same place.
    start = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1 << 20)) / float(1 << 20)
    ranked = (
        rows.alias("r")
        .join(lanes.alias("l"), same)
        .select("r.row", "r.source", "r.lane", "chance", "before", "all")
        .select("row", "source", ((place - 1 + start) / F.col("all")).alias("part"))
        .withColumn("slice", F.floor(F.col("part") * GROUPS))
    )
    slices = _summed_before(ranked.groupBy("slice").agg(F.count("*").alias("n")), "slice")
    number = F.col("before") + F.row_number().over(Window.partitionBy("slice").orderBy("part", "source")) - 1
    numbered = ranked.join(slices, "slice").select("row", "all", number.alias("number"), F.lit(shards).cast("long").alias("shards"))
    shard = F.expr("number * shards div all")
    first = F.expr("(shard * all + shards - 1) div shards")
    return numbered.withColumn("shard", shard).select("row", F.col("shard").cast("int"), (F.col("number") - first).alias("slot"))


def write_shards(docs: DataFrame, folder: str, shards: int = 24, **options) -> None:
    """Write the documents as Parquet to a new folder, each shard to its own subfolder shard=N.

    A shard may have several files; each holds a stretch of it in slot order.
    Columns of docs that are named shard or slot are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    dealt = interleave(docs, shards, carry=kept, **options).select("row.*", "shard", "slot")
    dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def shard_places(docs: DataFrame) -> DataFrame:
    """Where every document goes among 24 shards that differ by one row at most."""
    about = docs.select("doc_id", "source", "text", stored_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return interleave(about, carry=["doc_id", "size", "text_crc32"]).select(
        "row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
