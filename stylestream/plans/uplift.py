"""Do customers take up what the assistant recommends, more than the day's most popular products?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stylestream.functions.events import parse_event_time
from stylestream.operators.enrich import landed_events
from stylestream.operators.intervals import count_covering
from stylestream.operators.vector_index import unique_products
from stylestream.plans.daily_serving import recommend_daily_serving
from stylestream.session import work_dir
from stylestream.sources.tables import VersionedTable, read_input, write_new_table

DAYS_AFTER = 7
LIST_LENGTH = 10


def popular_products(clicks: DataFrame, products: DataFrame, refreshes: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """The ``n`` products with the most events in files that arrived before each ``refreshed_at`` (a midnight).

    ``clicks`` are landed events with ``arrived_at``, repeats counted;
    ``products`` holds each ``product_id`` once, and products without events
    count 0.  Equal counts go by product_id.  Result: ``refreshed_at``,
    ``popular`` (array, best first).
    """
    first, last = refreshes.agg(F.min("refreshed_at"), F.max("refreshed_at")).first()
    first, last = F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp")
    day = F.expr("interval 1 day")
    loaded = F.greatest(F.date_trunc("day", "arrived_at") + day, first)
    counts = clicks.groupBy("product_id", loaded.alias("since")).agg(F.count(F.lit(1)).alias("n")).where(F.col("since") <= last)
    known = counts.join(products, "product_id", "left_semi").unionByName(products.select("product_id", first.alias("since"), F.lit(0).cast("long").alias("n")))
    key = Window.partitionBy("product_id").orderBy("since")
    history = known.groupBy("product_id", "since").agg(F.sum("n").alias("n")).select(
        "product_id", F.sum("n").over(key).alias("n"), "since", F.coalesce(F.lead("since").over(key) - day, last).alias("until")
    )
    daily = history.select("product_id", "n", F.explode(F.sequence("since", "until", day)).alias("refreshed_at"))
    best = Window.partitionBy("refreshed_at").orderBy(F.desc("n"), "product_id")
    top = daily.join(refreshes.distinct(), "refreshed_at", "left_semi").withColumn("place", F.row_number().over(best)).where(F.col("place") <= n)
    ordered = F.array_sort(F.collect_list(F.struct("place", "product_id")))
    return top.groupBy("refreshed_at").agg(ordered["product_id"].alias("popular"))


def first_uses(events: DataFrame, days: int = DAYS_AFTER) -> DataFrame:
    """When a look ahead over ``days`` finds a product used, as intervals from ``start`` until before ``end``.

    ``events`` has ``customer_id``, ``product_id`` and ``time``.  Each event is
    the first one after any moment from the event before it on, so the intervals
    of a customer and product never overlap, and repeats add nothing.
    """
    before = F.lag("time").over(Window.partitionBy("customer_id", "product_id").orderBy("time"))
    start = F.greatest(F.col("time") - F.make_dt_interval(F.lit(days)), before)
    return events.distinct().select("customer_id", "product_id", start.alias("start"), F.col("time").alias("end"))


def engagement(answers: DataFrame, events: DataFrame, lists: dict[str, str], days: int = DAYS_AFTER) -> DataFrame:
    """``answers`` with the number of products that the customer used in the ``days`` after ``time``, in all and by list.

    ``answers`` has ``request_id`` (unique), ``customer_id``, ``time`` and
    arrays of products.  ``lists`` maps the name of a new column to the array
    whose products it counts; ``engaged`` counts all.  An event exactly at
    ``time`` is too early, one exactly ``days`` later counts.
    """
    asked = answers.select("request_id", "customer_id", "time")
    uses = first_uses(events.join(asked.select("customer_id").distinct(), "customer_id", "left_semi"), days)
    found = count_covering(asked, uses, ["customer_id"], "engaged").select("request_id", "engaged")
    shown = [answers.select("request_id", "customer_id", "time", F.lit(name).alias("list"), F.explode(F.array_distinct(array)).alias("product_id")) for name, array in lists.items()]
    listed = shown[0]
    for more in shown[1:]:
        listed = listed.unionByName(more)
    used = count_covering(listed, uses, ["customer_id", "product_id"], "used")
    hits = used.groupBy("request_id").agg(*[F.sum(F.when(F.col("list") == name, F.col("used"))).alias(name) for name in lists])
    return answers.join(found, "request_id", "left").join(hits, "request_id", "left").fillna(0, ["engaged", *lists])


def hit_shares(rows: DataFrame, lists: tuple[str, ...] = ("hits", "popular_hits")) -> DataFrame:
    """Number of requests, and each list's share of requests with at least one hit."""
    return rows.agg(F.count(F.lit(1)).alias("requests"), *[F.avg((F.col(name) > 0).cast("int")).alias(f"{name}_share") for name in lists])


def recommendation_uplift(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per request of a known customer: products used in the week after it, and how many of them each list had shown.

    The rows replace the table ``requests`` under ``root`` (a new folder by
    default), each list's share of requests with a hit the table ``shares``.
    """
    root = root or work_dir(spark, "uplift")
    requests, clicks, catalog = (read_input(spark, data_dir, t) for t in ("chat_requests", "clickstream", "product_catalog"))
    served = recommend_daily_serving(spark, data_dir).where("customer_id is not null").select("request_id", "customer_id", "refreshed_at", "product_ids")
    answers = write_new_table(
        served.join(requests.select("request_id", F.col("received_at").cast("timestamp_ntz").alias("time")), "request_id"), work_dir(spark, "answers")
    )
    products = write_new_table(unique_products(catalog)[0].select("product_id"), work_dir(spark, "listed"))
    landed = landed_events(clicks, keep_file=True)
    popular = popular_products(landed, products, answers.select("refreshed_at"))
    events = landed.select("customer_id", "product_id", parse_event_time("timestamp").alias("time")).where("time is not null")
    events = events.join(products, "product_id", "left_semi")
    rows = engagement(answers.join(popular, "refreshed_at", "left"), events, {"hits": "product_ids", "popular_hits": "popular"})
    stored = VersionedTable(spark, f"{root}/requests").commit(rows.select("request_id", "customer_id", "engaged", "hits", "popular_hits"))
    VersionedTable(spark, f"{root}/shares").commit(hit_shares(stored))
    return stored
