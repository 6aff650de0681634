"""Catalog transforms: descriptions, key checks, names and change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stylestream.functions.text import product_description
from stylestream.schemas import PRODUCT_COLUMNS
from stylestream.session import work_dir
from stylestream.sources.tables import write_new_table

IMAGE_TYPES = ("insert", "update_postimage")


def describe_catalog(products: DataFrame) -> DataFrame:
    """Catalog rows with the sentence that is embedded for search."""
    return products.select(*PRODUCT_COLUMNS).withColumn("description", product_description())


def key_conflicts(products: DataFrame) -> DataFrame:
    """product_id listed more than once: rows, distinct variants, price range.

    Whole rows are grouped first (grouping treats NULLs as equal), which also
    collapses repeated rows map-side, then reduced per key.
    """
    per_variant = products.groupBy(*PRODUCT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_variant.groupBy("product_id")
        .agg(
            F.sum("_n").cast("long").alias("rows"),
            F.count(F.lit(1)).cast("long").alias("variants"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .where(F.col("rows") > 1)
    )


def disambiguate_names(products: DataFrame, partitions: int | None = None) -> DataFrame:
    """Unique names: the first product of a name keeps it, later ones get ``#n``.

    Distinct (product_id, product_name) pairs are numbered per name in
    product_id order.  A name shared by a large part of the catalog must not
    become one task, so the pairs are range-partitioned on (name, id): a hot
    name spreads over consecutive partitions.  Each partition numbers its own
    rows per name, a per-(partition, name) count table -- at most one row per
    partition and name -- gives every partition the number of rows of the
    same name in earlier partitions, and the two are added.  The partitioned
    pairs are stored first: both sides must see the same partitions.
    """
    spark = products.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = (
        products.select("product_id", "product_name")
        .distinct()
        .repartitionByRange(n, F.col("product_name").asc_nulls_first(), F.col("product_id").asc_nulls_first())
        .withColumn("_part", F.spark_partition_id())
    )
    pairs = write_new_table(pairs, work_dir(spark, "product_names"))
    local_w = Window.partitionBy("_part", "product_name").orderBy(F.col("product_id").asc_nulls_first())
    numbered = pairs.withColumn("_local", F.row_number().over(local_w) - 1)
    counts = pairs.groupBy("_part", "product_name").agg(F.count(F.lit(1)).alias("_n"))
    before_w = Window.partitionBy("product_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before_w), F.lit(0)))
    joined = numbered.join(offsets.select("_part", "product_name", "_before"), ["_part", "product_name"], "left")
    k = (F.col("_before") + F.col("_local")).cast("long")
    return joined.select(
        "product_id",
        "product_name",
        F.when(k == 0, F.col("product_name"))
        .otherwise(F.concat(F.col("product_name"), F.lit(" #"), k.cast("string")))
        .alias("unique_name"),
    )


def table_changes(old: DataFrame, new: DataFrame, key: str = "product_id") -> DataFrame:
    """What turns ``old`` into ``new``: their columns and ``change_type``.

    Rows equal in all columns cancel one for one.  If a key has exactly one
    row left on either side, these are the update_preimage and the
    update_postimage; otherwise old rows are deletes and new rows inserts.
    """
    columns = old.columns
    both = old.withColumn("_n", F.lit(-1)).unionByName(new.withColumn("_n", F.lit(1)))
    left = both.groupBy(*columns).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
    per_key = left.groupBy(F.col(key).alias("_key")).agg(
        F.sum(F.greatest("_n", F.lit(0))).alias("_added"), F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("_removed")
    )
    update = (F.col("_added") == 1) & (F.col("_removed") == 1)
    kind = (
        F.when(update & (F.col("_n") < 0), "update_preimage")
        .when(update, "update_postimage")
        .when(F.col("_n") < 0, "delete")
        .otherwise("insert")
    )
    rows = left.join(per_key, F.col(key).eqNullSafe(F.col("_key"))).withColumn("change_type", kind)
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs("_n")))).select(*columns, "change_type")


def deciding_changes(changes: DataFrame) -> DataFrame:
    """One change per product out of ``table_changes``: its new row if it has one, else its delete."""
    image = F.struct(F.col("change_type").isin(*IMAGE_TYPES).alias("_new"), *PRODUCT_COLUMNS[1:], "change_type")
    best = changes.where(F.col("change_type") != "update_preimage").groupBy("product_id").agg(F.max(image).alias("_b"))
    return best.select("product_id", "_b.*").drop("_new")


def latest_changes(changes: DataFrame, version: int | None = None, from_version: int | None = None) -> DataFrame:
    """Per product, the deciding change at or before ``version``.

    Pre-images never decide.  ``from_version`` (exclusive) keeps only changes
    after an already applied version.  Result: product_id, change_type and
    the six image columns of the latest deciding change.
    """
    c = changes.where(F.col("change_type") != "update_preimage")
    if version is not None:
        c = c.where(F.col("commit_version") <= version)
    if from_version is not None:
        c = c.where(F.col("commit_version") > from_version)
    image = F.struct(*[F.col(x) for x in PRODUCT_COLUMNS if x != "product_id"], F.col("change_type"))
    latest = c.groupBy("product_id").agg(F.max_by(image, F.col("commit_version")).alias("_img"))
    return latest.select(
        "product_id",
        *[F.col("_img").getField(x).alias(x) for x in PRODUCT_COLUMNS if x != "product_id"],
        F.col("_img.change_type").alias("change_type"),
    )


def apply_changes(products: DataFrame, decided: DataFrame) -> DataFrame:
    """Catalog after replacing/removing every product decided by a change."""
    untouched = products.select(*PRODUCT_COLUMNS).join(decided.select("product_id"), "product_id", "left_anti")
    images = decided.where(F.col("change_type").isin(*IMAGE_TYPES)).select(*PRODUCT_COLUMNS)
    return untouched.unionByName(images)


def catalog_as_of(products: DataFrame, changes: DataFrame, version: int) -> DataFrame:
    """The catalog as it stood after change-feed ``version`` (0: the snapshot)."""
    return apply_changes(products, latest_changes(changes, version))


def index_change_plan(changes: DataFrame) -> DataFrame:
    """Index work per (commit_version, product_id) change.

    insert / delete as they are; an update re-embeds when its description
    differs, updates the payload when another column differs, else nothing.
    """
    keyed = changes.groupBy("commit_version", "product_id").agg(
        F.max(F.when(F.col("change_type") == "insert", 1)).alias("_ins"),
        F.max(F.when(F.col("change_type") == "delete", 1)).alias("_del"),
        F.max(F.when(F.col("change_type") == "update_preimage", F.struct(*PRODUCT_COLUMNS))).alias("_pre"),
        F.max(F.when(F.col("change_type") == "update_postimage", F.struct(*PRODUCT_COLUMNS))).alias("_post"),
    )

    def desc(s: str):
        return product_description(
            F.col(f"{s}.brand"), F.col(f"{s}.subcategory"), F.col(f"{s}.category"), F.col(f"{s}.price")
        )

    same_payload = F.lit(True)
    for c in PRODUCT_COLUMNS:
        same_payload = same_payload & F.col(f"_pre.{c}").eqNullSafe(F.col(f"_post.{c}"))
    action = (
        F.when(F.col("_ins") == 1, F.lit("insert"))
        .when(F.col("_del") == 1, F.lit("delete"))
        .when(~desc("_pre").eqNullSafe(desc("_post")), F.lit("reembed"))
        .when(~same_payload, F.lit("payload_update"))
        .otherwise(F.lit("no_op"))
    )
    return keyed.select(F.col("commit_version").cast("long"), "product_id", action.alias("action"))
