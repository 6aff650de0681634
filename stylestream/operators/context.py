"""Customer context for chat requests, computed for all requests at once.

A request names (at most) one member id.  Its context is the member's
profile, top category interests and recent browsing; each part may be missing
on its own.  The per-customer parts are reduced to one row per customer with
bounded arrays (at most ``top_n`` categories and ``limit`` events), so every
group that is collected is small whatever the customer's traffic, and the
request side then joins them on the customer key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stylestream.functions.text import extract_customer_id, last_message_text
from stylestream.operators.enrich import lookback
from stylestream.schemas import (
    ACTIVITY_FIELDS,
    CATEGORY_FIELDS,
    PROFILE_COLUMNS,
    PROFILE_SERVING_FIELDS,
)


def request_messages(requests: DataFrame) -> DataFrame:
    """``request_id`` and the text the assistant answers (the last message)."""
    return requests.select("request_id", last_message_text("messages").alias("message"))


def last_turns(conversations: DataFrame) -> DataFrame:
    """Role and text of the final turn of every conversation (one row per turn in).

    ``max_by`` is a partial aggregate, so a very long conversation is reduced
    map-side; turns without a number never win, and a conversation with no
    numbered turn gets a NULL role and empty text.
    """
    last = conversations.groupBy("conv_id").agg(F.max_by(F.struct("role", "text"), F.col("turn")).alias("_last"))
    return last.select(
        "conv_id",
        F.col("_last.role").alias("role"),
        F.coalesce(F.col("_last.text"), F.lit("")).alias("text"),
    )


def request_customers(requests: DataFrame) -> DataFrame:
    """``request_id``, ``message`` and the member id found in the message."""
    return request_messages(requests).withColumn("customer_id", extract_customer_id("message"))


def one_profile_per_customer(profiles: DataFrame) -> DataFrame:
    """One whole profile row per customer_id (the smallest by all columns).

    Picking by a total order keeps the choice deterministic when a member is
    listed more than once.  ``min`` over a struct is a partial aggregate, so
    repeated ids are reduced map-side before the shuffle.
    """
    others = [c for c in PROFILE_COLUMNS if c != "customer_id"]
    packed = F.struct(*[F.col(c) for c in others])
    return (
        profiles.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(packed).alias("_p"))
        .select("customer_id", *[F.col("_p").getField(c).alias(c) for c in others])
    )


def profile_lookup(request_ids: DataFrame, profiles: DataFrame) -> DataFrame:
    """Profile of each request's member: one row per request with a known id."""
    prof = one_profile_per_customer(profiles)
    return request_ids.select("request_id", "customer_id").join(prof, "customer_id", "inner").select(
        "request_id", *PROFILE_COLUMNS
    )


def classify_requests(request_ids: DataFrame, profiles: DataFrame) -> DataFrame:
    """``no_id``, ``known_id`` or ``unknown_id`` for every request."""
    known = profiles.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    known = known.withColumn("_known", F.lit(True))
    joined = request_ids.select("request_id", "customer_id").join(known, "customer_id", "left")
    scenario = (
        F.when(F.col("customer_id").isNull(), F.lit("no_id"))
        .when(F.col("_known"), F.lit("known_id"))
        .otherwise(F.lit("unknown_id"))
    )
    return joined.select("request_id", "customer_id", scenario.alias("scenario"))


def recent_activity(silver: DataFrame, as_of, hours: int = 48, limit: int = 20) -> DataFrame:
    """Each customer's ``limit`` newest events inside the look-back window.

    Order: time descending, event_id descending, then the other output
    columns ascending with NULL first, so the choice among equal times is
    deterministic.  The look-back filter runs before the window, and the
    ``row_number`` bound lets Spark keep at most ``limit`` rows per customer
    in each task before the shuffle, so a very active account moves no more
    than that per partition.
    """
    return newest_events(lookback(silver, as_of, hours), limit)


def newest_events(events: DataFrame, limit: int = 20, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each customer's ``limit`` newest of the given events, ordered as in ``recent_activity``.

    ``keep`` names further columns that the result carries.
    """
    tie_cols = [c for c in ACTIVITY_FIELDS if c != "event_timestamp"]
    w = Window.partitionBy("customer_id").orderBy(
        F.col("event_timestamp").desc(),
        F.col("event_id").desc(),
        *[F.col(c).asc_nulls_first() for c in tie_cols],
    )
    return (
        events.where(F.col("customer_id").isNotNull())
        .withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= limit)
        .select("customer_id", "position", *keep, *ACTIVITY_FIELDS)
    )


def profile_for(profiles: DataFrame, customer_id: str) -> DataFrame:
    """One member's profile (at most one row): a filter, pushed to the scan."""
    return one_profile_per_customer(profiles.where(F.col("customer_id") == customer_id))


def top_categories_for(gold: DataFrame, customer_id: str, top_n: int = 5) -> DataFrame:
    """One customer's best ``top_n`` categories, in position order."""
    from stylestream.operators.interest import top_categories

    return top_categories(gold.where(F.col("customer_id") == customer_id), top_n).orderBy("position")


def recent_activity_for(silver: DataFrame, customer_id: str, as_of, hours: int = 48, limit: int = 20) -> DataFrame:
    """One customer's ``limit`` newest events in the look-back window."""
    rows = recent_activity(silver.where(F.col("customer_id") == customer_id), as_of, hours, limit)
    return rows.orderBy("position")


def _packed(rows: DataFrame, fields: list[str], name: str) -> DataFrame:
    """Collect bounded per-customer rows into one array ordered by position."""
    item = F.struct(F.col("position").alias("_pos"), *[F.col(f) for f in fields])
    ordered = F.array_sort(F.collect_list(item))
    strip = F.transform(ordered, lambda x: F.struct(*[x.getField(f).alias(f) for f in fields]))
    return rows.groupBy("customer_id").agg(strip.alias(name))


def customer_context(
    profiles: DataFrame | None = None,
    top_categories: DataFrame | None = None,
    activity: DataFrame | None = None,
    customers: DataFrame | None = None,
) -> DataFrame:
    """One row per customer: profile struct, categories and activity arrays.

    A part that is not given has no column.  ``customers`` restricts the
    result to these ids (a semi-join applied before the reductions); by
    default every customer with any part.
    """
    given = [
        None if profiles is None else one_profile_per_customer(profiles),
        top_categories,
        activity,
    ]
    if customers is not None:
        keys = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
        given = [None if part is None else part.join(keys, "customer_id", "left_semi") for part in given]
    prof, cats, acts = given
    parts = []
    if prof is not None:
        parts.append(prof.select("customer_id", F.struct(*PROFILE_SERVING_FIELDS).alias("profile")))
    if cats is not None:
        parts.append(_packed(cats, CATEGORY_FIELDS, "categories"))
    if acts is not None:
        parts.append(_packed(acts, ACTIVITY_FIELDS, "activity"))
    return reduce(lambda a, b: a.join(b, "customer_id", "full_outer"), parts)


def _empty_array_of(col: str, sample: DataFrame) -> F.Column:
    return F.coalesce(F.col(col), F.array().cast(sample.schema[col].dataType))


def attach_context(request_ids: DataFrame, context: DataFrame) -> DataFrame:
    """Left-join per-customer context onto requests; absent parts empty.

    The request side may be skewed towards one account (a shared kiosk);
    with adaptive execution the skewed partition of a sort-merge join is
    split, and the context side has exactly one row per customer.
    """
    joined = request_ids.join(context, "customer_id", "left")
    return joined.select(
        "request_id",
        "customer_id",
        *(["profile"] if "profile" in context.columns else []),
        *[_empty_array_of(c, context).alias(c) for c in ("categories", "activity") if c in context.columns],
        *[c for c in request_ids.columns if c not in ("request_id", "customer_id")],
    )


def top_interest_list(categories: F.Column | str = "categories", n: int = 3) -> F.Column:
    """First ``n`` category names joined with ``, `` (NULL names dropped)."""
    cats = F.col(categories) if isinstance(categories, str) else categories
    names = F.filter(F.transform(F.slice(cats, 1, n), lambda x: x.getField("category")), lambda x: x.isNotNull())
    return F.when(F.size(names) > 0, F.array_join(names, ", "))


def recent_facet(activity: F.Column | str, field: str, events: int = 10, keep: int = 5) -> F.Column:
    """Distinct non-empty ``field`` values of the newest ``events``, first ``keep``."""
    acts = F.col(activity) if isinstance(activity, str) else activity
    values = F.transform(F.slice(acts, 1, events), lambda x: x.getField(field))
    present = F.filter(values, lambda x: x.isNotNull() & (x != ""))
    return F.slice(F.array_distinct(present), 1, keep)


def vibe_query(message: F.Column | str, categories: F.Column | str, activity: F.Column | str) -> F.Column:
    """The message expanded with interests, recent brands and styles.

    Parts are joined with ``. ``; a part without data is dropped.
    """
    msg = F.col(message) if isinstance(message, str) else message
    interests = top_interest_list(categories)
    brands = recent_facet(activity, "brand")
    styles = recent_facet(activity, "subcategory")
    return F.concat_ws(
        ". ",
        msg,
        F.concat(F.lit("Interests: "), interests),
        F.when(F.size(brands) > 0, F.concat(F.lit("Brands: "), F.array_join(brands, ", "))),
        F.when(F.size(styles) > 0, F.concat(F.lit("Styles: "), F.array_join(styles, ", "))),
    )
