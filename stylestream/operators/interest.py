"""Category interest: score, aggregate and rank each customer's categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stylestream.functions.events import intent_score, intent_sixtieths, sixtieths_to_score
from stylestream.schemas import GOLD_COLUMNS


def score_events(events: DataFrame, weights: dict | None = None) -> DataFrame:
    """Add ``intent_score`` (double) to every event."""
    return events.withColumn("intent_score", intent_score("event_type", "duration_seconds", weights))


def interest_totals(silver: DataFrame, weights: dict | None = None) -> DataFrame:
    """Per (customer_id, category): exact score sum, row count, latest time.

    Scores are summed as integer sixtieths and divided once, so the result is
    the exact rational sum rounded to a double, independent of row order and
    partitioning.  The group-by runs a partial aggregate before the shuffle,
    which also absorbs a hot customer (a shared kiosk account) map-side.
    """
    totals = partial_totals(silver, weights)
    return totals.select(
        "customer_id",
        "category",
        sixtieths_to_score(F.col("score_sixtieths")).alias("interest_score"),
        "event_count",
        "last_interaction",
    )


def partial_totals(silver: DataFrame, weights: dict | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Mergeable per-(customer, category) totals of some silver rows, split further ``by`` other columns.

    ``score_sixtieths`` is the exact integer sum (NULL when every score is
    NULL), so totals of disjoint row sets add up exactly.
    """
    scored = silver.select(
        "customer_id",
        "category",
        "event_timestamp",
        *by,
        intent_sixtieths("event_type", "duration_seconds", weights).alias("_s60"),
    )
    return scored.groupBy("customer_id", "category", *by).agg(
        F.sum("_s60").alias("score_sixtieths"),
        F.count(F.lit(1)).alias("event_count"),
        F.max("event_timestamp").alias("last_interaction"),
    )


def interest_history(silver: DataFrame, loaded: str = "loaded_at") -> DataFrame:
    """Interest of each (customer, category) after every load that changed it.

    ``loaded`` tells when a silver row was stored.  A row of the result holds
    from its load until ``valid_until`` (NULL: still), so interest as of any
    time is a filter, without a copy of the gold table for each load.
    """
    key = Window.partitionBy("customer_id", "category").orderBy(loaded)
    so_far = key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return partial_totals(silver, by=(loaded,)).select(
        "customer_id",
        "category",
        sixtieths_to_score(F.sum("score_sixtieths").over(so_far)).alias("interest_score"),
        F.sum("event_count").over(so_far).alias("event_count"),
        F.max("last_interaction").over(so_far).alias("last_interaction"),
        loaded,
        F.lead(loaded).over(key).alias("valid_until"),
    )


def changed_scores(scores: DataFrame, fresh: DataFrame) -> DataFrame:
    """The score rows that ``fresh`` totals add or change, ranks of other categories included.

    ``scores`` holds a row per (customer_id, category): exact totals and the
    rank.  Only customers with fresh totals can change, so only their rows are
    read further.
    """
    customers = fresh.select("customer_id").distinct().alias("f")
    touched = scores.alias("s").join(customers, F.col("s.customer_id").eqNullSafe(F.col("f.customer_id")), "left_semi")
    totals = ["customer_id", "category", "score_sixtieths", "event_count", "last_interaction"]
    both = touched.select(*totals, F.col("rank").alias("old_rank")).unionByName(fresh.select(*totals, F.lit(None).cast("int").alias("old_rank")))
    merged = both.groupBy("customer_id", "category").agg(
        F.sum("score_sixtieths").alias("score_sixtieths"),
        F.sum("event_count").cast("long").alias("event_count"),
        F.max("last_interaction").alias("last_interaction"),
        F.max("old_rank").alias("old_rank"),
        F.max(F.col("old_rank").isNull()).alias("has_fresh"),
    )
    best = Window.partitionBy("customer_id").orderBy(sixtieths_to_score(F.col("score_sixtieths")).desc_nulls_last())
    ranked = merged.withColumn("rank", F.rank().over(best))
    return ranked.where("has_fresh or rank != old_rank").select(*totals, "rank")


def gold_from_scores(scores: DataFrame) -> DataFrame:
    """Gold rows from exact totals and ranks."""
    return scores.withColumn("interest_score", sixtieths_to_score(F.col("score_sixtieths"))).select(*GOLD_COLUMNS)


def rank_interest(totals: DataFrame) -> DataFrame:
    """Rank a customer's categories by score, descending, NULL last (1, 1, 3)."""
    w = Window.partitionBy("customer_id").orderBy(F.col("interest_score").desc_nulls_last())
    return totals.withColumn("rank", F.rank().over(w)).select(*GOLD_COLUMNS)


def category_interest(silver: DataFrame, weights: dict | None = None) -> DataFrame:
    """The gold interest table from silver rows."""
    return rank_interest(interest_totals(silver, weights))


def top_categories(gold: DataFrame, top_n: int = 5) -> DataFrame:
    """Each customer's ``top_n`` categories with position 1..n.

    Ordered by score descending (NULL last), then category ascending (NULL
    last); the stored rank is not used.  The filter on ``row_number`` lets
    Spark insert a per-group limit before the shuffle.
    """
    w = Window.partitionBy("customer_id").orderBy(
        F.col("interest_score").desc_nulls_last(), F.col("category").asc_nulls_last()
    )
    return (
        gold.where(F.col("customer_id").isNotNull())
        .withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= top_n)
        .select(
            "customer_id",
            "position",
            "category",
            "interest_score",
            "event_count",
            "last_interaction",
        )
    )
