"""Answer chat requests as of the moment each came in, from tables that are refreshed every midnight.

A request sees what the last midnight's refresh had stored, and looks back from
its own time.  Nothing is copied per night: silver rows carry the refresh that
stored them, and interests are kept as a history of changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stylestream.operators.context import attach_context, customer_context, newest_events, request_customers, vibe_query
from stylestream.operators.enrich import enrich_events, landed_events
from stylestream.operators.interest import interest_history, top_categories
from stylestream.operators.vector_index import build_index
from stylestream.plans.assistant_jobs import with_hits, with_replies
from stylestream.plans.context_jobs import RECENT_EVENTS, TOP_CATEGORIES
from stylestream.plans.interest_jobs import DEFAULT_LOOKBACK_HOURS
from stylestream.schemas import RECOMMENDATION_COLUMNS
from stylestream.session import work_dir
from stylestream.sources.tables import VersionedTable, read_input, write_new_table


@dataclass(frozen=True)
class DailyTables:
    """What the nightly refreshes stored: silver with ``loaded_at``, the history of interests, profiles and the index."""

    silver: DataFrame
    interests: DataFrame
    profiles: DataFrame
    index: DataFrame


def store_daily_tables(spark: SparkSession, root: str, clicks: DataFrame, products: DataFrame, profiles: DataFrame) -> DailyTables:
    """Store, or replace, the serving tables under ``root``; a file is loaded at the midnight after it arrived."""
    loaded = F.date_trunc("day", "arrived_at") + F.expr("interval 1 day")
    landed = landed_events(clicks, keep_file=True).withColumn("loaded_at", loaded)
    silver = VersionedTable(spark, f"{root}/silver").commit(enrich_events(landed, products, keep=("loaded_at",)))
    interests = VersionedTable(spark, f"{root}/interests").commit(interest_history(silver))
    return DailyTables(
        silver,
        interests,
        VersionedTable(spark, f"{root}/profiles").commit(profiles),
        VersionedTable(spark, f"{root}/index").commit(build_index(products)[0]),
    )


def _interests_at(keys: DataFrame, interests: DataFrame) -> DataFrame:
    """Top categories of each (customer, refresh), which is called ``customer_id`` in the result."""
    at = F.col("k.refreshed_at")
    valid = (F.col("i.loaded_at") <= at) & (F.col("i.valid_until").isNull() | (F.col("i.valid_until") > at))
    rows = keys.alias("k").join(interests.alias("i"), (F.col("k.customer_id") == F.col("i.customer_id")) & valid)
    return top_categories(rows.select(F.struct("k.customer_id", "refreshed_at").alias("customer_id"), "category", "interest_score", "event_count", "last_interaction"), TOP_CATEGORIES)


def _activity_at(keys: DataFrame, silver: DataFrame, last: Column, hours: int) -> DataFrame:
    """Newest events of each (customer, refresh), which is called ``customer_id`` in the result.

    An event is dealt to the refreshes from the one that stored it to the last
    at which it can still be recent, two or three in all, so that customer and
    refresh are an equality to join by.  Only an event dated ahead of its arrival
    goes to more, ``last`` at most.
    """
    until = F.least(F.date_trunc("day", F.col("event_timestamp") + F.make_dt_interval(F.lit(0), F.lit(hours))), last)
    seen = silver.where(F.col("loaded_at") <= until).withColumn("refreshed_at", F.explode(F.sequence("loaded_at", until, F.expr("interval 1 day"))))
    seen = seen.join(keys, ["customer_id", "refreshed_at"], "left_semi")
    return newest_events(seen.withColumn("customer_id", F.struct("customer_id", "refreshed_at")), RECENT_EVENTS)


def requests_in_context(requests: DataFrame, tables: DailyTables, hours: int = DEFAULT_LOOKBACK_HOURS) -> DataFrame:
    """Requests with ``received_at``, ``refreshed_at``, ``customer_id``, message, context and query text.

    A request without a time is answered as of now.  Context depends on the
    customer and the refresh alone, so it is computed once for all requests that
    share both; each request then leaves out events from before its own window.
    """
    spark = requests.sparkSession
    received = F.coalesce(F.col("received_at").cast("timestamp"), F.current_timestamp())
    times = requests.select("request_id", received.alias("received_at"), F.date_trunc("day", received).alias("refreshed_at"))
    # Stored, since the current time must be the same wherever these rows are used.
    asked = write_new_table(request_customers(requests).join(times, "request_id"), work_dir(spark, "asked"))
    keys = asked.where("customer_id is not null").select("customer_id", "refreshed_at").distinct()
    last = F.lit(asked.agg(F.max("refreshed_at")).first()[0]).cast("timestamp")
    profiles = customer_context(profiles=tables.profiles, customers=keys)
    context = customer_context(None, _interests_at(keys, tables.interests), _activity_at(keys, tables.silver, last, hours))
    named = F.when(F.col("customer_id").isNotNull(), F.struct("customer_id", "refreshed_at"))
    found = attach_context(asked.withColumns({"name": F.col("customer_id"), "customer_id": named}), context)
    oldest = F.col("received_at") - F.make_dt_interval(F.lit(0), F.lit(hours))
    found = found.withColumn("activity", F.filter("activity", lambda event: event["event_timestamp"] >= oldest))
    found = found.drop("customer_id").withColumnRenamed("name", "customer_id").join(profiles, "customer_id", "left")
    return found.withColumn("query_text", vibe_query("message", "categories", "activity"))


def answer_requests(requests: DataFrame, tables: DailyTables, hours: int = DEFAULT_LOOKBACK_HOURS, model_factory=None, options: dict | None = None) -> DataFrame:
    """A recommendation per request, with the refresh it was answered from."""
    frame = with_hits(requests_in_context(requests, tables, hours), tables.index)
    replies = with_replies(frame, model_factory, options)
    return frame.select("request_id", "refreshed_at").join(replies, "request_id").select("request_id", "refreshed_at", *RECOMMENDATION_COLUMNS[1:])


def recommend_daily_serving(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Answer every stored chat request from the tables that the nightly refreshes left under ``root`` (a new folder by default)."""
    clicks, products, profiles = (read_input(spark, data_dir, t) for t in ("clickstream", "product_catalog", "customer_profiles"))
    tables = store_daily_tables(spark, root or work_dir(spark, "daily_serving"), clicks, products, profiles)
    return answer_requests(read_input(spark, data_dir, "chat_requests"), tables)
