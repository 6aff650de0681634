"""The keyed product vector index and its upkeep from the change feed.

The index has one row per product_id: the six catalog columns, the embedded
description, its embedding (array<float>), a SHA-256 of the description and
the vector norm.  Identical repeated catalog rows collapse to one; a key whose
rows differ is left out and reported as a conflict, because the index needs
a unique key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stylestream.functions.embedding import HASH_EMBEDDER_ID, hashed_embedding, vector_norm
from stylestream.operators.catalog import describe_catalog, latest_changes
from stylestream.schemas import INDEX_COLUMNS, PRODUCT_COLUMNS
from stylestream.sources.keyed_table import KeyedTable


def unique_products(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split catalog rows into (one row per clean key, rows of conflicting keys).

    Identical rows collapse in a partial aggregate; a key with more than one
    distinct row goes to the conflicts side whole.
    """
    variants = products.select(*PRODUCT_COLUMNS).groupBy(*PRODUCT_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    per_key = variants.groupBy("product_id").agg(F.count(F.lit(1)).alias("_variants"))
    tagged = variants.join(per_key, "product_id")
    clean = tagged.where(F.col("_variants") == 1).select(*PRODUCT_COLUMNS)
    conflicts = tagged.where(F.col("_variants") > 1).select(*PRODUCT_COLUMNS, F.col("_rows").cast("long").alias("rows"))
    return clean, conflicts


def embed_rows(described: DataFrame, embed=None) -> DataFrame:
    """Add embedding, SHA-256 and norm to described rows.

    ``embed`` maps a description column to an array<float> column; the
    default is the hashed-token embedder.
    """
    emb = (embed or hashed_embedding)(F.col("description"))
    return (
        described.withColumn("embedding", emb)
        .withColumn("description_sha256", F.sha2(F.col("description"), 256))
        .withColumn("norm", vector_norm("embedding"))
        .select(*INDEX_COLUMNS)
    )


def build_index(products: DataFrame, embed=None) -> tuple[DataFrame, DataFrame]:
    """(index rows, conflicting catalog rows) for a catalog snapshot."""
    clean, conflicts = unique_products(products)
    return embed_rows(describe_catalog(clean), embed), conflicts


def changed_rows(index: DataFrame, decided: DataFrame, embed=None) -> DataFrame:
    """The index rows that a set of deciding changes adds or replaces.

    ``decided`` holds the latest change per product (see ``latest_changes``).
    A product's new state is the single image of its change, and its embedding
    is reused from the old index row when the description hash is unchanged, so
    a rename only updates the payload.
    """
    touched = decided.select("product_id")
    images = decided.where(F.col("change_type").isin("insert", "update_postimage")).select(*PRODUCT_COLUMNS)
    # A touched key now has exactly one row, so it is clean.
    described = describe_catalog(images).withColumn("description_sha256", F.sha2(F.col("description"), 256))
    old = index.join(touched, "product_id", "left_semi").select(
        "product_id",
        F.col("description_sha256").alias("_old_sha"),
        F.col("embedding").alias("_old_emb"),
        F.col("norm").alias("_old_norm"),
    )
    joined = described.join(old, "product_id", "left")
    reuse = F.coalesce(F.col("_old_sha") == F.col("description_sha256"), F.lit(False))
    same_text = joined.where(reuse).withColumns({"embedding": F.col("_old_emb"), "norm": F.col("_old_norm")})
    # Filtered before embedding: a model called inside a condition would see every row.
    new_text = embed_rows(joined.where(~reuse), embed)
    return same_text.select(*INDEX_COLUMNS).unionByName(new_text)


def sync_stored_index(table: KeyedTable, decided: DataFrame, number: int, embed=None) -> None:
    """Bring a stored index up to date as its change set ``number``; only rows of changed products are written.

    Keys left out as conflicts stay out until a change gives them a single row,
    so the result equals a rebuild over the changed catalog.
    """
    deletes = decided.where(F.col("change_type") == "delete").select("product_id")
    table.apply(changed_rows(table.read(), decided, embed), number, deletes)


def decided_for_version(changes: DataFrame, version: int) -> DataFrame:
    """Deciding changes of exactly one commit version."""
    return latest_changes(changes.where(F.col("commit_version") == version))


INDEX_PROPERTIES = {"embedder": HASH_EMBEDDER_ID, "key": "product_id"}


def stored_index(spark: SparkSession, root: str) -> KeyedTable:
    """The index stored under ``root``; its change sets are numbered by catalog version."""
    return KeyedTable(spark, root, ["product_id"])
