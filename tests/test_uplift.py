import datetime as dt
from collections import Counter

from stylestream.functions.events import parse_event_time
from stylestream.operators.enrich import landed_events
from stylestream.operators.intervals import at_days_of_points, count_covering
from stylestream.plans import uplift
from stylestream.session import work_dir
from stylestream.sources.tables import VersionedTable

NOON = dt.datetime(2024, 1, 10, 12)


def later(**parts) -> dt.datetime:
    return NOON + dt.timedelta(**parts)


def test_intervals_hold_their_start_but_not_their_end(spark):
    midnight = dt.datetime(2024, 1, 11)
    spans = [("a", NOON, later(hours=1)), ("a", NOON, later(days=3)), ("a", later(hours=2), midnight), ("a", NOON, NOON), ("b", NOON, later(hours=1)), (None, NOON, later(days=1))]
    intervals = spark.createDataFrame(spans, "key string, start timestamp_ntz, end timestamp_ntz")
    times = [later(seconds=-1), NOON, later(hours=1), later(hours=3), midnight, later(days=2), later(days=3), None]
    points = spark.createDataFrame([("a", t) for t in times] + [("c", NOON), ("a", NOON), (None, NOON)], "key string, time timestamp_ntz")
    found = Counter((r.key, r.time, r.covering) for r in count_covering(points, intervals, ["key"]).collect())
    assert found == Counter([*zip("aaaaaaaa", times, [0, 2, 1, 2, 1, 1, 0, 0]), ("c", NOON, 0), ("a", NOON, 2), (None, NOON, 0)])
    assert {r.covering for r in count_covering(points, intervals.limit(0), ["key"]).collect()} == {0}


def test_long_intervals_are_only_cut_on_days_that_have_points(spark):
    always = (dt.datetime(1, 1, 2), dt.datetime(9999, 1, 1))
    intervals = spark.range(20_000).selectExpr("if(id = 0, 'a', 'b') AS key", f"timestamp_ntz'{always[0]}' AS start", f"timestamp_ntz'{always[1]}' AS end")
    points = spark.createDataFrame([("a", NOON), ("b", NOON), ("b", later(hours=1)), ("b", later(days=9)), ("b", None), ("c", NOON)], "key string, time timestamp_ntz")
    assert at_days_of_points(points, intervals, ["key"]).selectExpr("sum(size(days))").first()[0] == 1 + 2 * 19_999
    found = Counter((r.key, r.covering) for r in count_covering(points, intervals, ["key"]).collect())
    assert found == {("a", 1): 1, ("b", 19_999): 3, ("b", 0): 1, ("c", 0): 1}


def test_only_events_of_the_week_after_count_and_repeats_add_nothing(spark):
    events = [("c", "p1", NOON), ("c", "p2", later(seconds=1)), ("c", "p2", later(seconds=1)), ("c", "p2", later(days=2)), ("c", "p3", later(days=7)), ("c", "p4", later(days=7, seconds=1)), ("d", "p1", later(days=1))]
    events = spark.createDataFrame(events, "customer_id string, product_id string, time timestamp_ntz")
    asked = [(1, "c", NOON, ["p1", "p2", "p3", "p4"], ["p2", "p2"]), (2, "c", later(seconds=1), ["p2"], ["p4"]), (3, "x", NOON, ["p1"], None), (4, "d", later(days=9), [], ["p1"])]
    answers = spark.createDataFrame(asked, "request_id long, customer_id string, time timestamp_ntz, own array<string>, popular array<string>")
    rows = uplift.engagement(answers, events, {"hits": "own", "popular_hits": "popular"})
    assert {r.request_id: (r.engaged, r.hits, r.popular_hits) for r in rows.collect()} == {1: (2, 2, 1), 2: (3, 1, 1), 3: (0, 0, 0), 4: (0, 0, 0)}
    assert uplift.hit_shares(rows).first() == (4, 0.5, 0.5)


def test_equals_looking_through_all_events_of_each_request(spark, sf0001, monkeypatch):
    stored = {}
    keep = lambda *args: stored.setdefault("answers", VersionedTable(spark, work_dir(spark, "kept")).commit(serve(*args)))
    serve = uplift.recommend_daily_serving
    monkeypatch.setattr(uplift, "recommend_daily_serving", keep)
    root = work_dir(spark, "uplift")
    rows = {r.request_id: r for r in uplift.recommendation_uplift(spark, sf0001, root).collect()}
    answers = stored["answers"].where("customer_id is not null").collect()
    assert rows.keys() == {a.request_id for a in answers}

    catalog = spark.read.parquet(f"{sf0001}/product_catalog.parquet").distinct().groupBy("product_id").count().where("count = 1")
    listed = {r.product_id for r in catalog.collect()}
    clicks = landed_events(spark.read.parquet(f"{sf0001}/clickstream.parquet"), keep_file=True)
    clicks = [r for r in clicks.select("customer_id", "product_id", "arrived_at", parse_event_time("timestamp").alias("time")).collect() if r.product_id in listed]
    received = {r.request_id: r.received_at for r in spark.read.parquet(f"{sf0001}/chat_requests.parquet").collect()}
    popular = {}
    for day in {a.refreshed_at for a in answers}:
        counts = Counter(r.product_id for r in clicks if r.arrived_at < day)
        popular[day] = set(sorted(listed, key=lambda p: (-counts[p], p))[:10])
    for a in answers:
        since = received[a.request_id]
        used = {r.product_id for r in clicks if r.customer_id == a.customer_id and r.time and since < r.time <= since + dt.timedelta(days=7)}
        row = rows[a.request_id]
        assert (row.customer_id, row.engaged, row.hits, row.popular_hits) == (a.customer_id, len(used), len(used & set(a.product_ids)), len(used & popular[a.refreshed_at]))
    assert any(r.hits for r in rows.values()) and any(r.popular_hits for r in rows.values())
    shares = VersionedTable(spark, f"{root}/shares").read().first()
    assert shares.requests == len(rows) and shares.hits_share == sum(r.hits > 0 for r in rows.values()) / len(rows)
