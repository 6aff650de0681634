"""Prompt rendering, reply generation and the end-to-end recommendation plan.

Each request row carries its context (profile struct, categories and
activity arrays) and its search hits (an array ordered by rank, at most k
elements).  Blocks of prompt text are rendered with JVM string expressions.
The default reply generator is a deterministic template; a caller's language
model can be plugged in through ``generate_replies``, which calls it from the
executors in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stylestream.functions.text import fixed_decimals, or_none, py_float
from stylestream.schemas import CHAT_MESSAGE_TYPE

# Instructions of the system message.  The four context blocks follow them.
SYSTEM_INSTRUCTIONS = (
    "Someone is asking our shop for style advice. The sections at the end hold all that is known about them and "
    "every product you may suggest; anything not listed there is out of stock.\n"
    "\n"
    "Answer with three, four or five of the listed products. Each gets its price and one reason that fits what "
    "this person likes or has just looked at.\n"
    "\n"
    "Use their first name and say which loyalty tier they are in. Gold and platinum come with perks: bring one up "
    "when the tier is either of these, and leave perks out otherwise."
)

PROFILE_HEADER = "CUSTOMER PROFILE:"
INTEREST_HEADER = "TOP CATEGORY INTERESTS:"
ACTIVITY_HEADER = "RECENT BROWSING (last 48h):"
PRODUCT_HEADER = "MATCHING PRODUCTS:"

NO_PROFILE = "No profile found."
NO_CATEGORIES = "No category data."
NO_ACTIVITY = "No recent activity."
NO_PRODUCTS = "No matching products found."

PERK_TIERS = ("gold", "platinum")
REPLY_MIN, REPLY_MAX = 3, 5

HIT_FIELDS = ["product_id", "product_name", "category", "subcategory", "brand", "price", "score"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def profile_block(profile: Column | str = "profile") -> Column:
    """Five profile lines, or ``No profile found.``."""
    p = _c(profile)
    lines = F.concat_ws(
        "\n",
        F.concat(F.lit("Name: "), or_none(p.getField("first_name")), F.lit(" "), or_none(p.getField("last_name"))),
        F.concat(F.lit("Loyalty tier: "), or_none(p.getField("loyalty_tier"))),
        F.concat(F.lit("Total purchases: "), or_none(p.getField("total_purchases"))),
        F.concat(F.lit("Lifetime value: $"), py_float(p.getField("ltv"))),
        F.concat(F.lit("Last purchase: "), or_none(p.getField("last_purchase_date"))),
    )
    return F.when(p.isNull(), F.lit(NO_PROFILE)).otherwise(lines)


def interest_block(categories: Column | str = "categories") -> Column:
    """One line per category: ``- <category>: score <x.x> (<n> events)``."""
    cats = _c(categories)
    lines = F.transform(
        cats,
        lambda c: F.concat(
            F.lit("- "),
            or_none(c.getField("category")),
            F.lit(": score "),
            fixed_decimals(c.getField("interest_score"), 1),
            F.lit(" ("),
            or_none(c.getField("event_count")),
            F.lit(" events)"),
        ),
    )
    return F.when(F.coalesce(F.size(cats), F.lit(0)) <= 0, F.lit(NO_CATEGORIES)).otherwise(F.array_join(lines, "\n"))


def activity_block(activity: Column | str = "activity", limit: int = 10) -> Column:
    """One line per recent event (first ``limit``): ``- <type> <name> (<brand>, $<price>)``."""
    acts = F.slice(_c(activity), 1, limit)
    lines = F.transform(
        acts,
        lambda a: F.concat(
            F.lit("- "),
            or_none(a.getField("event_type")),
            F.lit(" "),
            or_none(a.getField("product_name")),
            F.lit(" ("),
            or_none(a.getField("brand")),
            F.lit(", $"),
            py_float(a.getField("price")),
            F.lit(")"),
        ),
    )
    return F.when(F.coalesce(F.size(_c(activity)), F.lit(0)) <= 0, F.lit(NO_ACTIVITY)).otherwise(F.array_join(lines, "\n"))


def product_block(hits: Column | str = "hits") -> Column:
    """One line per search hit, in rank order, with its match score."""
    h = _c(hits)
    lines = F.transform(
        h,
        lambda p: F.concat(
            F.lit("- "),
            or_none(p.getField("product_name")),
            F.lit(" by "),
            or_none(p.getField("brand")),
            F.lit(" — $"),
            py_float(p.getField("price")),
            F.lit(" ("),
            or_none(p.getField("category")),
            F.lit("/"),
            or_none(p.getField("subcategory")),
            F.lit(", match: "),
            fixed_decimals(p.getField("score"), 4),
            F.lit(")"),
        ),
    )
    return F.when(F.coalesce(F.size(h), F.lit(0)) <= 0, F.lit(NO_PRODUCTS)).otherwise(F.array_join(lines, "\n"))


def system_message(profile: Column, categories: Column, activity: Column, hits: Column) -> Column:
    """Instructions followed by the four context sections."""
    return F.concat_ws(
        "\n\n",
        F.lit(SYSTEM_INSTRUCTIONS),
        F.concat(F.lit(PROFILE_HEADER + "\n"), profile_block(profile)),
        F.concat(F.lit(INTEREST_HEADER + "\n"), interest_block(categories)),
        F.concat(F.lit(ACTIVITY_HEADER + "\n"), activity_block(activity)),
        F.concat(F.lit(PRODUCT_HEADER + "\n"), product_block(hits)),
    )


def chat_prompt(
    message: Column | str = "message",
    profile: Column | str = "profile",
    categories: Column | str = "categories",
    activity: Column | str = "activity",
    hits: Column | str = "hits",
) -> Column:
    """Two messages: the system message, then the user's original message."""
    sys_msg = system_message(_c(profile), _c(categories), _c(activity), _c(hits))
    return F.array(
        F.struct(F.lit("system").alias("role"), sys_msg.alias("content")),
        F.struct(F.lit("user").alias("role"), _c(message).alias("content")),
    ).cast(T.ArrayType(CHAT_MESSAGE_TYPE))


def template_reply(profile: Column | str = "profile", hits: Column | str = "hits") -> Column:
    """Deterministic reply standing in for a language model.

    Names the first 3 to 5 hits in rank order (all of them if fewer), each
    with name and price; greets a known member by first name and tier, and
    mentions perks exactly for gold and platinum tiers.
    """
    p, h = _c(profile), _c(hits)
    picks = F.slice(h, 1, REPLY_MAX)
    lines = F.transform(
        picks,
        lambda x, i: F.concat(
            (i + 1).cast("string"),
            F.lit(". "),
            or_none(x.getField("product_name")),
            F.lit(" for $"),
            py_float(x.getField("price")),
        ),
    )
    tier = p.getField("loyalty_tier")
    first = F.coalesce(p.getField("first_name"), F.lit("there"))
    greeting = F.when(
        p.isNull(),
        F.lit("Hello! Based on what you are looking for, here are my picks:"),
    ).otherwise(
        F.concat(
            F.lit("Hi "),
            first,
            F.lit("! As a valued "),
            F.coalesce(tier, F.lit("loyalty")),
            F.lit(" member, here are my picks for you:"),
        )
    )
    perks = F.when(
        p.isNotNull() & F.lower(tier).isin(*PERK_TIERS),
        F.concat(F.lit("Your "), tier, F.lit(" membership also brings exclusive perks and early access.")),
    )
    body = F.when(F.coalesce(F.size(h), F.lit(0)) > 0, F.array_join(lines, "\n")).otherwise(
        F.lit("I could not find matching products this time.")
    )
    return F.concat_ws("\n", greeting, body, perks)


ModelFactory = Callable[[], Callable[[list[dict], dict], str]]


def generate_replies(
    prompts: DataFrame,
    model_factory: ModelFactory,
    options: dict | None = None,
    key: str = "request_id",
    messages_col: str = "messages",
) -> DataFrame:
    """Send every prompt to a caller's chat model: (key, reply, error).

    ``model_factory`` builds one client per task; the client is called with
    (messages, options) and returns the first reply's text.  Generation
    options (for example ``max_tokens`` and ``temperature``) pass through.
    Failures are returned in ``error`` with a NULL reply, so one bad request
    does not fail the job; concurrency is bounded by the partition count.
    """
    opts = {"max_tokens": 1024, "temperature": 0.7, **(options or {})}
    key_type = prompts.schema[key].dataType

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = model_factory()
        for pdf in batches:
            replies, errors = [], []
            for msgs in pdf[messages_col]:
                try:
                    plain = [{"role": m["role"], "content": m["content"]} for m in (msgs if msgs is not None else [])]
                    replies.append(client(plain, dict(opts)))
                    errors.append(None)
                except Exception as exc:  # the error is reported per request
                    replies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({key: pdf[key], "reply": replies, "error": errors})

    schema = T.StructType(
        [
            T.StructField(key, key_type),
            T.StructField("reply", T.StringType()),
            T.StructField("error", T.StringType()),
        ]
    )
    return prompts.select(key, messages_col).mapInPandas(run, schema)
