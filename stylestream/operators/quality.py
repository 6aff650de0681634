"""Data-quality reports, de-duplication and sessionization of clickstream rows.

Every report is a grouped aggregate with a partial (map-side) phase, so a hot
key such as a shared kiosk account or an unknown product placeholder is
reduced before it is shuffled.  Distinct counts are planned by Spark as a
two-level aggregate keyed by (group, value), which spreads a hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stylestream.functions.events import epoch_micros, is_landing_file, parse_event_time
from stylestream.schemas import EVENT_COLUMNS, PROFILE_COLUMNS

KNOWN_EVENT_TYPES = ("view", "click", "add_to_cart", "wishlist", "search")
SESSION_GAP_SECONDS = 30 * 60
# Width of the time slices used to split a customer's events for
# sessionization; each slice is an independent window partition.
SESSION_SLICE_SECONDS = 60


def _catalog_ids(products: DataFrame) -> DataFrame:
    return products.select("product_id").distinct().withColumn("_known", F.lit(True))


def landing_validation(clickstream: DataFrame, products: DataFrame) -> DataFrame:
    """Per landing file: accepted by the glob, arrival, rows and defect counts."""
    flagged = clickstream.join(_catalog_ids(products), "product_id", "left")
    one = F.lit(1).cast("long")
    zero = F.lit(0).cast("long")

    def flag(cond):
        return F.sum(F.when(cond, one).otherwise(zero))

    return flagged.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("rows"),
        flag(parse_event_time("timestamp").isNull()).alias("bad_time"),
        flag(F.col("customer_id").isNull() | (F.col("customer_id") == "")).alias("no_customer"),
        flag(~F.coalesce(F.col("event_type").isin(*KNOWN_EVENT_TYPES), F.lit(False))).alias("odd_type"),
        flag(F.col("_known").isNull()).alias("unknown_product"),
        F.count_distinct("event_id").alias("_ids"),
    ).select(
        "file_name",
        is_landing_file("file_name").alias("accepted"),
        "arrived_at",
        "rows",
        "bad_time",
        "no_customer",
        "odd_type",
        "unknown_product",
        (F.col("rows") - F.col("_ids")).alias("repeated_ids"),
    )


def enrichment_misses(bronze: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids events reference but the catalog lacks, with their traffic.

    A NULL product_id is its own row.  The anti-join keeps NULL keys, since
    they match nothing.
    """
    missing = bronze.join(products.select("product_id").distinct(), "product_id", "left_anti")
    ts = parse_event_time("timestamp")
    real_customer = F.when(F.col("customer_id") != "", F.col("customer_id"))
    return missing.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(real_customer).alias("customers"),
        F.min(ts).alias("first_seen"),
        F.max(ts).alias("last_seen"),
    )


def first_copies(landed: DataFrame) -> DataFrame:
    """One row per event_id: the earliest-arrived copy, ties by content.

    ``landed`` has the eight event columns, ``file_name`` and ``arrived_at``.
    The choice is a ``min`` over a struct ordered (arrival, event columns,
    file name), NULL first, so it is a partial aggregate and deterministic.
    """
    others = [c for c in EVENT_COLUMNS if c != "event_id"]
    packed = F.struct(F.col("arrived_at"), *[F.col(c) for c in others], F.col("file_name"))
    best = landed.groupBy("event_id").agg(F.min(packed).alias("_b"))
    return best.select(
        "event_id",
        *[F.col("_b").getField(c).alias(c) for c in others],
        F.col("_b.file_name").alias("file_name"),
        F.col("_b.arrived_at").alias("arrived_at"),
    )


def number_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, slice_seconds: int = SESSION_SLICE_SECONDS) -> DataFrame:
    """Session id ``s_<customer>_<nnnn>`` for every event of a customer.

    Events are ordered by (time, event_id) per customer; an event more than
    ``gap_seconds`` after the previous one starts a new session, numbered from
    0.  To keep a very active customer from becoming one giant window
    partition, events are first cut into (customer, time slice) groups:
    session starts are found inside each slice, a small per-slice summary
    (first and last time, starts inside) is scanned per customer to get each
    slice's starting session number, and the two are joined back.  Every
    window partition is bounded by one slice of one customer or by the number
    of slices of one customer.

    ``events`` needs customer_id, event_id and event_timestamp (non-NULL).
    """
    gap_us = F.lit(gap_seconds * 1_000_000).cast("long")
    us = epoch_micros("event_timestamp")
    rows = events.withColumn("_us", us).withColumn("_slice", F.floor(F.col("_us") / F.lit(slice_seconds * 1_000_000)))
    if slice_seconds > gap_seconds:
        w_in = Window.partitionBy("customer_id", "_slice").orderBy("_us", "event_id")
        prev = F.lag("_us").over(w_in)
        rows = rows.withColumn("_start", F.when(prev.isNotNull() & (F.col("_us") - prev > gap_us), 1).otherwise(0))
        rows = rows.withColumn(
            "_local", F.sum("_start").over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
    else:  # no gap fits into a slice
        rows = rows.withColumns({"_start": F.lit(0), "_local": F.lit(0)})
    summary = rows.groupBy("customer_id", "_slice").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.sum("_start").alias("_inside")
    )
    w_slices = Window.partitionBy("customer_id").orderBy("_slice")
    prev_last = F.lag("_last").over(w_slices)
    summary = summary.withColumn(
        "_opens", F.when(prev_last.isNotNull() & (F.col("_first") - prev_last > gap_us), 1).otherwise(0)
    )
    summary = summary.withColumn(
        "_before",
        F.coalesce(
            F.sum(F.col("_opens") + F.col("_inside")).over(w_slices.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    joined = rows.join(summary.select("customer_id", "_slice", "_before", "_opens"), ["customer_id", "_slice"])
    number = (F.col("_before") + F.col("_opens") + F.col("_local")).cast("long")
    return joined.withColumn(
        "session",
        F.concat(F.lit("s_"), F.col("customer_id"), F.lit("_"), F.format_string("%04d", number)),
    ).drop("_us", "_slice", "_start", "_local", "_before", "_opens")


def profile_conflicts(profiles: DataFrame) -> DataFrame:
    """Member ids with more than one profile row: rows, variants, tiers."""
    variants = profiles.groupBy(*PROFILE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        variants.groupBy("customer_id")
        .agg(
            F.sum("_n").cast("long").alias("rows"),
            F.count(F.lit(1)).cast("long").alias("variants"),
            F.array_sort(F.collect_set("loyalty_tier")).alias("tiers"),
        )
        .where(F.col("rows") > 1)
    )
