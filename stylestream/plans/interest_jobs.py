"""Batch jobs of the interest pipeline: bronze, silver, gold and their views.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the input
Parquet tables, and returns a DataFrame.  Jobs that the pipeline stores (gold)
replace their table in a fresh folder below the shared checkpoint folder and
return it read back, which also cuts the lineage for later stages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stylestream.operators.enrich import enrich_events, landed_events, lookback
from stylestream.operators.interest import category_interest, score_events
from stylestream.functions.events import intent_sixtieths, parse_event_time, sixtieths_to_score
from stylestream.operators.quality import first_copies
from stylestream.session import work_dir
from stylestream.sources.tables import VersionedTable, read_input

# End of the recent-browsing window used by the request jobs (the stored
# clickstream covers January 2024).
DEFAULT_AS_OF = dt.datetime(2024, 1, 29, 0, 0, 0)
DEFAULT_LOOKBACK_HOURS = 48


def silver_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows computed in batch from the landed clickstream and catalog."""
    clicks = read_input(spark, data_dir, "clickstream")
    products = read_input(spark, data_dir, "product_catalog")
    return enrich_events(landed_events(clicks), products)


def gold_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold category interest computed in batch (not stored)."""
    return category_interest(silver_batch(spark, data_dir))


def refresh_gold(spark: SparkSession, data_dir: str, gold_root: str) -> DataFrame:
    """Recompute gold from silver in batch and commit it as the gold table's
    new version (the table under ``gold_root`` is replaced, not rewritten)."""
    return VersionedTable(spark, gold_root).commit(gold_batch(spark, data_dir))


def category_interest_gold(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Score every enriched event by intent, rank each customer's categories,
    and replace the gold table under ``root`` (a new folder by default)."""
    return refresh_gold(spark, data_dir, root or work_dir(spark, "gold_category_interest"))


def intent_score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intent score of every landed event (the input of category interest)."""
    clicks = landed_events(read_input(spark, data_dir, "clickstream"))
    return score_events(clicks).select("event_id", "event_type", "duration_seconds", "intent_score")


def event_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clickstream row's time text parsed, unreadable text as NULL."""
    clicks = read_input(spark, data_dir, "clickstream")
    return clicks.select("event_id", "timestamp", parse_event_time("timestamp").alias("event_timestamp"))


def lookback_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows from 48 hours before the as-of time onward, later ones kept."""
    return lookback(silver_batch(spark, data_dir), DEFAULT_AS_OF, DEFAULT_LOOKBACK_HOURS)


def silver_enrich_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows in batch form, for inspection and tests."""
    return silver_batch(spark, data_dir)


def tier_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week: customers, interest and cart customers by loyalty tier and category, with all subtotals.

    ``level`` 0 is per tier and category, 1 per tier, 2 per category, 3 the
    whole week.  Every event id counts once; customers without one clear tier
    are ``none``.
    """
    clicks, profiles = (read_input(spark, data_dir, t) for t in ("clickstream", "customer_profiles"))
    tiers = profiles.groupBy("customer_id").agg(F.collect_set(F.lower("loyalty_tier")).alias("tiers"))
    tiers = tiers.where(F.size("tiers") == 1).select("customer_id", F.col("tiers")[0].alias("tier"))
    events = first_copies(landed_events(clicks, keep_file=True)).where("customer_id != ''")
    events = events.withColumn("time", parse_event_time("timestamp")).where("time is not null")
    per_customer = events.groupBy(
        F.trunc(F.to_date("time"), "week").alias("week"), "customer_id", F.lower("category").alias("category")
    ).agg(F.sum(intent_sixtieths()).alias("sixtieths"), F.max(F.col("event_type") == "add_to_cart").alias("cart"))
    rows = per_customer.join(tiers, "customer_id", "left").withColumn("tier", F.coalesce("tier", F.lit("none")))
    week, tier, category = F.col("week"), F.col("tier"), F.col("category")
    report = rows.groupingSets([[week, tier, category], [week, tier], [week, category], [week]], week, tier, category).agg(
        F.grouping_id().cast("int").alias("level"),
        F.count_distinct("customer_id").alias("customers"),
        sixtieths_to_score(F.sum("sixtieths")).alias("interest_score"),
        F.count_distinct(F.when(F.col("cart"), F.col("customer_id"))).alias("cart_customers"),
    )
    return report.select("week", "level", "tier", "category", "customers", "interest_score", "cart_customers")
