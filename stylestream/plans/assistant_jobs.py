"""Jobs of the style assistant: prompt blocks, prompts, replies, recommendations.

One plan serves every request: context and search are joins and shuffles on
customer and request keys, and every array carried per request is bounded
(at most 5 categories, 20 events and 10 hits).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stylestream.operators.assistant import (
    HIT_FIELDS,
    activity_block as render_activity,
    chat_prompt as render_prompt,
    generate_replies,
    interest_block as render_interests,
    product_block as render_products,
    profile_block as render_profile,
    template_reply,
)
from stylestream.operators.context import vibe_query as expand_query
from stylestream.plans.context_jobs import ContextSource, request_context_frame
from stylestream.plans.search_jobs import SEARCH_K, catalog_index, search_index
from stylestream.schemas import RECOMMENDATION_COLUMNS
from stylestream.session import work_dir
from stylestream.sources.keyed_table import KeyedTable
from stylestream.sources.tables import read_input, write_new_table


def hits_per_request(hits: DataFrame) -> DataFrame:
    """Search rows folded into one rank-ordered array per request (<= k)."""
    item = F.struct(F.col("rank").alias("_rank"), *[F.col(f) for f in HIT_FIELDS])
    ordered = F.array_sort(F.collect_list(item))
    return hits.groupBy("request_id").agg(
        F.transform(ordered, lambda x: F.struct(*[x.getField(f).alias(f) for f in HIT_FIELDS])).alias("hits")
    )


def assistant_frame(
    spark: SparkSession,
    data_dir: str,
    requests: DataFrame | None = None,
    index: DataFrame | None = None,
    k: int = SEARCH_K,
    context: DataFrame | None = None,
    source: ContextSource | None = None,
) -> DataFrame:
    """Per request: message, member id, context, expanded query and hits.

    The context is stored once (it feeds both the search and the prompt), so
    the plan does not recompute the clickstream reductions twice.  A
    precomputed per-customer ``context`` table, or the ``source`` to compute
    it from, may be passed in.
    """
    ctx = request_context_frame(spark, data_dir, requests, context, source).withColumn(
        "query_text", expand_query("message", "categories", "activity")
    )
    rows = None
    if index is None:
        index, rows = catalog_index(spark, data_dir)
    return with_hits(ctx, index, k, rows)


def with_hits(ctx: DataFrame, index: DataFrame, k: int = SEARCH_K, rows: int | None = None) -> DataFrame:
    """Store requests with their context and add the products that match each ``query_text``."""
    ctx = write_new_table(ctx, work_dir(ctx.sparkSession, "request_context"))
    hits = hits_per_request(search_index(ctx.select("request_id", "query_text"), index, "query_text", k, rows))
    joined = ctx.join(hits, "request_id", "left")
    return joined.withColumn("hits", F.coalesce("hits", F.array().cast(hits.schema["hits"].dataType)))


def profile_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's profile as the five-line prompt block."""
    ctx = request_context_frame(spark, data_dir, parts=("profile",))
    return ctx.select("request_id", render_profile("profile").alias("block"))


def interest_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's top categories, one prompt line each."""
    ctx = request_context_frame(spark, data_dir, parts=("categories",))
    return ctx.select("request_id", render_interests("categories").alias("block"))


def activity_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's recent browsing, one prompt line per event (at most 10)."""
    ctx = request_context_frame(spark, data_dir, parts=("activity",))
    return ctx.select("request_id", render_activity("activity").alias("block"))


def product_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's retrieved products with match scores, one line each."""
    frame = assistant_frame(spark, data_dir)
    return frame.select("request_id", render_products("hits").alias("block"))


def chat_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's two-message model prompt."""
    frame = assistant_frame(spark, data_dir)
    return frame.select("request_id", render_prompt().alias("messages"))


def reply_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """A deterministic template reply per request."""
    frame = assistant_frame(spark, data_dir)
    return frame.select("request_id", template_reply("profile", "hits").alias("reply"))


def recommend_frame(
    spark: SparkSession,
    data_dir: str,
    requests: DataFrame | None = None,
    model_factory=None,
    options: dict | None = None,
    index: DataFrame | None = None,
    context: DataFrame | None = None,
    source: ContextSource | None = None,
) -> DataFrame:
    """Recommendation rows (not stored) for a table of requests."""
    return with_replies(assistant_frame(spark, data_dir, requests, index, context=context, source=source), model_factory, options)


def with_replies(frame: DataFrame, model_factory=None, options: dict | None = None) -> DataFrame:
    """Recommendation rows for requests with context and hits: a template's replies, or those of a caller's model."""
    base = frame.select(
        "request_id",
        "customer_id",
        "query_text",
        F.transform("hits", lambda h: h.getField("product_id")).alias("product_ids"),
        "profile",
        "hits",
        "message",
        "categories",
        "activity",
    )
    if model_factory is None:
        return base.select(
            "request_id",
            "customer_id",
            "query_text",
            "product_ids",
            template_reply("profile", "hits").alias("reply"),
            F.lit(None).cast("string").alias("error"),
        )
    prompts = base.select("request_id", render_prompt().alias("messages"))
    replies = generate_replies(prompts, model_factory, options)
    return base.join(replies, "request_id", "left").select(*RECOMMENDATION_COLUMNS)


def recommend_batch(spark: SparkSession, data_dir: str, root: str | None = None, requests: DataFrame | None = None, **options) -> DataFrame:
    """One recommendation reply per chat request, stored once under ``root`` (a new folder by default).

    A request that already has a reply there keeps it, so a paid model is paid
    once; one that failed is tried again.  ``options`` are those of
    ``recommend_frame``, such as a model.
    """
    requests = read_input(spark, data_dir, "chat_requests") if requests is None else requests
    stored = KeyedTable(spark, root or work_dir(spark, "recommendations"), ["request_id"])
    answer = lambda rows: recommend_frame(spark, data_dir, rows, **options).select(*RECOMMENDATION_COLUMNS)
    if not stored.exists():
        return stored.replace(answer(requests))
    done = stored.read().where("error is null").select("request_id")
    stored.apply(answer(requests.join(done, "request_id", "left_anti")), stored.last_number() + 1)
    return stored.read()
