"""Bronze selection and silver enrichment of clickstream events.

The same functions serve batch and streaming plans: ``enrich_events`` accepts
a streaming bronze DataFrame and a static catalog (a stream-static join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stylestream.functions.events import is_landing_file, parse_event_time, timestamp_literal
from stylestream.schemas import EVENT_COLUMNS, PRODUCT_COLUMNS, SILVER_COLUMNS


def landed_events(clickstream: DataFrame, keep_file: bool = False) -> DataFrame:
    """Rows of real landing files (``clickstream_events*.csv``), repeats kept.

    This is the batch view of the bronze table: the rows a file-stream ingest
    of the landing folder would append.
    """
    cols = EVENT_COLUMNS + (["file_name", "arrived_at"] if keep_file else [])
    return clickstream.where(is_landing_file("file_name")).select(*cols)


def enrich_events(bronze: DataFrame, products: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Left-join events to the catalog and parse their time (silver rows).

    ``keep`` names further columns of ``bronze`` that the result carries.

    Every catalog row with exactly the same ``product_id`` matches, so a
    product listed twice doubles its events; an unknown product keeps the
    event with NULL product fields.  ``category`` stays the event's own.  The
    join strategy is left to the optimizer: the catalog is broadcast only
    while its measured size is under the broadcast threshold, else the plan
    falls back to a sort-merge join (with adaptive skew splitting).
    """
    p = products.select(*PRODUCT_COLUMNS).withColumnRenamed("category", "product_category")
    joined = bronze.join(p, on="product_id", how="left")
    return joined.select(
        "event_id",
        "customer_id",
        "event_type",
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "brand",
        "price",
        parse_event_time("timestamp").alias("event_timestamp"),
        "duration_seconds",
        "session_id",
        *keep,
    ).select(*SILVER_COLUMNS, *keep)


SILVER_PARTITION = "event_date"


def with_event_date(silver: DataFrame) -> DataFrame:
    """Add the ``event_date`` partition column of the stored silver table."""
    return silver.withColumn(SILVER_PARTITION, F.to_date(F.col("event_timestamp")))


def lookback(silver: DataFrame, as_of, hours: int = 48, ts_col: str = "event_timestamp") -> DataFrame:
    """Rows at or after ``as_of`` minus ``hours``, with no upper bound.

    Rows with a NULL time fail the comparison and are dropped.  ``as_of`` is a
    ``datetime`` or timestamp text; the bound is a constant.  When the input
    is the stored silver table, partitioned by ``event_date``, a matching
    date bound is added so the scan reads only the last few date partitions.
    """
    bound = timestamp_literal(as_of) - F.make_dt_interval(F.lit(0), F.lit(hours))
    out = silver.where(F.col(ts_col) >= bound)
    if SILVER_PARTITION in silver.columns:
        out = out.where(F.col(SILVER_PARTITION) >= F.to_date(bound))
    return out
