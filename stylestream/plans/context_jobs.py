"""Jobs that identify the member behind each chat request and gather context.

Context is computed for all requests in one plan.  The clickstream side is
first semi-joined to the members that requests name, so the per-customer
reductions touch only those customers' events.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stylestream.functions.text import last_message_text
from stylestream.operators.context import (
    attach_context,
    classify_requests,
    customer_context,
    last_turns,
    profile_lookup as lookup_profiles,
    recent_activity as recent_activity_rows,
    recent_facet,
    request_customers,
    top_interest_list as interest_phrase,
    vibe_query as expand_query,
)
from stylestream.operators.interest import interest_totals, top_categories as top_category_rows
from stylestream.plans.interest_jobs import DEFAULT_AS_OF, DEFAULT_LOOKBACK_HOURS, gold_batch, silver_batch
from stylestream.session import work_dir
from stylestream.sources.tables import VersionedTable, read_input, write_new_table
from stylestream.streaming.interest_refresh import InterestPipeline

TOP_CATEGORIES = 5
RECENT_EVENTS = 20
CONTEXT_PARTS = ("profile", "categories", "activity")


def last_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final message text of every chat request, whatever its role."""
    req = read_input(spark, data_dir, "chat_requests")
    return req.select("request_id", last_message_text("messages").alias("message"))


def conversation_last_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role and text of the final turn of every stored conversation."""
    return last_turns(read_input(spark, data_dir, "conversations"))


def extract_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member id named in each request's last message (NULL if none)."""
    req = read_input(spark, data_dir, "chat_requests")
    return request_customers(req).select("request_id", "customer_id")


def request_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each request names a known member, an unknown id or no id."""
    req = request_customers(read_input(spark, data_dir, "chat_requests"))
    return classify_requests(req, read_input(spark, data_dir, "customer_profiles"))


def profile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The named member's profile, one row per request with a known id."""
    req = request_customers(read_input(spark, data_dir, "chat_requests"))
    return lookup_profiles(req, read_input(spark, data_dir, "customer_profiles"))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's five strongest categories from the gold table."""
    return top_category_rows(gold_batch(spark, data_dir), TOP_CATEGORIES)


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's twenty newest events of the last 48 hours."""
    return recent_activity_rows(silver_batch(spark, data_dir), DEFAULT_AS_OF, DEFAULT_LOOKBACK_HOURS, RECENT_EVENTS)


@dataclass(frozen=True)
class ContextSource:
    """The tables that customers' context comes from, and the moment to look back from.

    ``gold`` may be None: interests are then summed from ``silver``.
    """

    profiles: DataFrame
    silver: DataFrame
    gold: DataFrame | None = None
    as_of: dt.datetime = DEFAULT_AS_OF
    hours: int = DEFAULT_LOOKBACK_HOURS


def raw_source(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> ContextSource:
    """Context from the input tables in ``data_dir``, whose events end at the default ``as_of``."""
    return ContextSource(read_input(spark, data_dir, "customer_profiles"), silver_batch(spark, data_dir), as_of=as_of)


def stored_source(pipeline: InterestPipeline, profiles: DataFrame, as_of: dt.datetime | None = None) -> ContextSource:
    """Context from the silver and gold tables of the last refresh, by default looking back from now."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return ContextSource(profiles, pipeline.silver(), pipeline.current_gold(), as_of or now)


def context_for_customers(source: ContextSource, customers: DataFrame | None, parts: tuple[str, ...] = CONTEXT_PARTS) -> DataFrame:
    """Per-customer context, restricted to ``customers`` when given; only ``parts`` are computed."""
    silver, gold = source.silver, source.gold
    if customers is not None:
        keys = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
        silver = silver.join(keys, "customer_id", "left_semi")
        gold = None if gold is None else gold.join(keys, "customer_id", "left_semi")
    cats = acts = None
    if "categories" in parts:
        cats = top_category_rows(interest_totals(silver) if gold is None else gold, TOP_CATEGORIES)
    if "activity" in parts:
        acts = recent_activity_rows(silver, source.as_of, source.hours, RECENT_EVENTS)
    return customer_context(source.profiles if "profile" in parts else None, cats, acts, customers)


def serving_context(source: ContextSource) -> DataFrame:
    """Context of every customer with a profile or events, stored once.

    A request stream looks its requests up in this table instead of reducing
    the clickstream again for every micro-batch.
    """
    spark = source.profiles.sparkSession
    return write_new_table(context_for_customers(source, None), work_dir(spark, "serving_context"))


def request_context_frame(
    spark: SparkSession,
    data_dir: str,
    requests: DataFrame | None = None,
    context: DataFrame | None = None,
    source: ContextSource | None = None,
    parts: tuple[str, ...] = CONTEXT_PARTS,
) -> DataFrame:
    """Requests with message, member id and the context ``parts``.

    ``context`` is a precomputed per-customer context table (see
    ``serving_context``); without it, context is computed for the requested
    customers only, from ``source`` or else from the input tables.
    """
    req = requests if requests is not None else read_input(spark, data_dir, "chat_requests")
    ids = request_customers(req)
    if context is None:
        context = context_for_customers(source or raw_source(spark, data_dir), ids, parts)
    return attach_context(ids, context)


def request_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, top categories and recent activity attached to every request."""
    return request_context_frame(spark, data_dir).select(
        "request_id", "customer_id", "profile", "categories", "activity"
    )


def top_interest_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's top three interest categories as one phrase."""
    ctx = request_context_frame(spark, data_dir, parts=("categories",))
    return ctx.select("request_id", interest_phrase("categories").alias("interests"))


def recent_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five recent brands and styles per request, newest first."""
    ctx = request_context_frame(spark, data_dir, parts=("activity",))
    return ctx.select(
        "request_id",
        recent_facet("activity", "brand").alias("brands"),
        recent_facet("activity", "subcategory").alias("styles"),
    )


def vibe_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's message expanded with interests, brands and styles."""
    ctx = request_context_frame(spark, data_dir, parts=("categories", "activity"))
    return ctx.select("request_id", expand_query("message", "categories", "activity").alias("query_text"))


def customer_context_snapshot(spark: SparkSession, data_dir: str, snapshot_root: str | None = None) -> DataFrame:
    """Serving context of every member, stored as a table replaced per refresh.

    Each refresh commits a new version of the table under ``snapshot_root``
    (a fresh folder by default), which live lookups then read.
    """
    profiles = read_input(spark, data_dir, "customer_profiles")
    members = profiles.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    ctx = context_for_customers(raw_source(spark, data_dir), members)
    snap = members.join(ctx, "customer_id", "left").select(
        "customer_id",
        "profile",
        F.coalesce("categories", F.array().cast(ctx.schema["categories"].dataType)).alias("categories"),
        F.coalesce("activity", F.array().cast(ctx.schema["activity"].dataType)).alias("activity"),
    )
    root = snapshot_root or work_dir(spark, "customer_context_snapshot")
    return VersionedTable(spark, root).commit(snap)
