"""Data-quality and de-duplication jobs over the landed clickstream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stylestream.functions.events import parse_event_time
from stylestream.operators.enrich import landed_events
from stylestream.operators.interest import category_interest
from stylestream.operators.quality import (
    enrichment_misses,
    first_copies,
    landing_validation,
    number_sessions as sessionize,
    profile_conflicts,
)
from stylestream.sources.tables import read_input


def clickstream_landing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: ingested or not, and its rows' defect counts."""
    return landing_validation(read_input(spark, data_dir, "clickstream"), read_input(spark, data_dir, "product_catalog"))


def enrichment_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids that landed events reference but the catalog lacks."""
    bronze = landed_events(read_input(spark, data_dir, "clickstream"))
    return enrichment_misses(bronze, read_input(spark, data_dir, "product_catalog"))


def clickstream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of every landed event id: the earliest-arrived one."""
    landed = landed_events(read_input(spark, data_dir, "clickstream"), keep_file=True)
    return first_copies(landed)


def category_interest_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category interest where every event id counts once (no catalog join)."""
    events = clickstream_dedup(spark, data_dir)
    scored = events.select(
        "customer_id",
        "category",
        "event_type",
        "duration_seconds",
        parse_event_time("timestamp").alias("event_timestamp"),
    )
    return category_interest(scored)


def number_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A session id per landed event, starting a new one after a 30-minute gap."""
    landed = landed_events(read_input(spark, data_dir, "clickstream"))
    events = landed.select(
        "event_id", "customer_id", parse_event_time("timestamp").alias("event_timestamp")
    ).where(
        F.col("customer_id").isNotNull() & (F.col("customer_id") != "") & F.col("event_timestamp").isNotNull()
    )
    return sessionize(events).select("event_id", "customer_id", "event_timestamp", "session")


def profile_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member ids with more than one profile row."""
    return profile_conflicts(read_input(spark, data_dir, "customer_profiles"))
