"""Load checks, file exports and table loads.

Exports write their files into a fresh folder below the shared checkpoint
folder and return what they wrote, read back with the declared schema, so a
caller can verify the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stylestream.operators.catalog import describe_catalog
from stylestream.schemas import CLICKSTREAM_EVENT_SCHEMA, EVENT_COLUMNS, PRODUCT_SCHEMA
from stylestream.session import work_dir
from stylestream.sources.files import (
    export_landing_files,
    read_csv,
    read_jsonl,
    read_landing_files,
    read_products_csv,
    read_profiles_csv,
    write_csv,
    write_jsonl,
)
from stylestream.sources.tables import INPUT_TABLES, VersionedTable, read_input

PRODUCT_EXPORT_COLUMNS = ["product_id", "product_name", "brand", "price"]
PREVIEW_ROWS = 5


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every loaded input table (repeats and NULLs included)."""
    counts = [
        read_input(spark, data_dir, name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in INPUT_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def table_preview(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """A few whole rows of the described catalog, as a load check."""
    return describe_catalog(read_input(spark, data_dir, "product_catalog")).limit(n)


def products_csv_export(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Export catalog columns as headered CSV and read the export back."""
    cols = columns or PRODUCT_EXPORT_COLUMNS
    path = work_dir(spark, "products_export")
    write_csv(read_input(spark, data_dir, "product_catalog"), path, cols)
    return read_csv(spark, path, T.StructType([PRODUCT_SCHEMA[c] for c in cols]))


def clickstream_jsonl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the eight event columns as JSON Lines and read them back."""
    path = work_dir(spark, "clickstream_jsonl")
    write_jsonl(read_input(spark, data_dir, "clickstream").select(*EVENT_COLUMNS), path)
    return read_jsonl(spark, path, CLICKSTREAM_EVENT_SCHEMA)


def clickstream_landing_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the clickstream into its landing CSV files and read them back."""
    landing = work_dir(spark, "landing")
    export_landing_files(spark, read_input(spark, data_dir, "clickstream"), landing)
    back = read_landing_files(spark, landing, glob=None)
    return back.select("file_name", *EVENT_COLUMNS)


def load_products(spark: SparkSession, csv_path: str, table_root: str) -> DataFrame:
    """Read the product catalog CSV and replace the bronze products table.

    The table under ``table_root`` is versioned: each load commits a new
    version, which becomes the table's current content.
    """
    return VersionedTable(spark, table_root).commit(read_products_csv(spark, csv_path))


def load_profiles(spark: SparkSession, csv_path: str, schema_name: str, location: str) -> tuple[DataFrame, int]:
    """Load the profile CSV into ``<schema_name>.bronze_customer_profiles``.

    The schema is created at ``location`` if missing.  Each load saves a new
    table ``bronze_customer_profiles_<n>`` and points the view
    ``bronze_customer_profiles`` at it, which replaces what readers of that
    name see without removing earlier loads.  Returns the table and its row
    count.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema_name}` LOCATION '{location}'")
    existing = {t.name for t in spark.catalog.listTables(schema_name)}
    n = 0
    while f"bronze_customer_profiles_{n:06d}" in existing:
        n += 1
    versioned = f"`{schema_name}`.bronze_customer_profiles_{n:06d}"
    read_profiles_csv(spark, csv_path).write.mode("errorifexists").saveAsTable(versioned)
    spark.sql(f"CREATE OR REPLACE VIEW `{schema_name}`.bronze_customer_profiles AS SELECT * FROM {versioned}")
    loaded = spark.table(f"`{schema_name}`.bronze_customer_profiles")
    return loaded, loaded.count()
