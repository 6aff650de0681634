"""Requests answered from nightly refreshed tables, against answering each one alone from what had landed by then."""

import datetime as dt

from pyspark.sql import functions as F

from stylestream.operators.enrich import enrich_events, landed_events
from stylestream.plans import daily_serving
from stylestream.plans.assistant_jobs import recommend_frame
from stylestream.plans.context_jobs import ContextSource
from stylestream.schemas import CHAT_REQUEST_SCHEMA, CLICKSTREAM_EVENT_SCHEMA, PRODUCT_SCHEMA, PROFILE_SCHEMA
from stylestream.session import work_dir
from stylestream.sources.tables import read_input


def test_stored_requests_equal_answering_each_alone(spark, sf0001):
    clicks, products, profiles, requests = (read_input(spark, sf0001, t) for t in ("clickstream", "product_catalog", "customer_profiles", "chat_requests"))
    rows = {r.request_id: r for r in daily_serving.recommend_daily_serving(spark, sf0001).collect()}
    assert sorted(rows) == sorted(r.request_id for r in requests.select("request_id").collect())
    assert len(rows[min(rows)]) == 7 and all(r.error is None and len(r.product_ids) == 10 for r in rows.values())
    told = sorted((r for r in rows.values() if r.customer_id and ". Brands: " in r.query_text), key=lambda r: r.refreshed_at)
    for row in [told[0], told[len(told) // 2], told[-1]]:
        alone = requests.where(F.col("request_id") == row.request_id)
        received = alone.first().received_at
        assert row.refreshed_at == dt.datetime.combine(received.date(), dt.time())
        silver = enrich_events(landed_events(clicks.where(F.col("arrived_at") < F.lit(row.refreshed_at))), products)
        source = ContextSource(profiles, silver, as_of=received)
        expected = recommend_frame(spark, sf0001, requests=alone, source=source).first()
        assert (expected.customer_id, expected.query_text, expected.product_ids, expected.reply) == (row.customer_id, row.query_text, row.product_ids, row.reply)


def test_later_files_change_nothing_and_looking_back_starts_at_the_request(spark):
    event = lambda i, brand, at, arrived, customer="c_00001": (f"e{i}", customer, "s", "view", f"p_{brand}", brand, at, 0, "clickstream_events_1.csv", arrived)
    day = dt.datetime(2024, 1, 10)
    hours = lambda n: dt.timedelta(hours=n)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CLICKSTREAM_EVENT_SCHEMA)
    rows = [
        event(1, "early", "2024-01-08 09:00:00", day - hours(30)),
        event(2, "late", "2024-01-09 12:00:00", day - hours(1)),
        event(3, "midnight", "2024-01-09 13:00:00", day),
        event(4, "ahead", "2031-01-01 00:00:00", day - hours(1), "c_00002"),
        event(5, "badtime", "junk", day - hours(1), "c_00002"),
    ]
    clicks = spark.createDataFrame(rows, f"{schema}, file_name string, arrived_at timestamp")
    products = spark.createDataFrame([(f"p_{b}", b, b, f"{b}style", f"{b}brand", 5.0) for b in ("early", "late", "midnight", "ahead")], PRODUCT_SCHEMA)
    ask = lambda i, at, who: (i, at, [("user", f"for {who}")])
    requests = [
        ask(1, day + hours(8), "c_00001"),
        ask(2, day + hours(10), "c_00001"),
        ask(3, day + hours(23), "c_00002"),
        ask(4, day - hours(47), "c_00001"),
        ask(5, day + hours(24), "c_00001"),
        (6, day, None),
    ]
    profiles = spark.createDataFrame([], PROFILE_SCHEMA)

    def texts(events, folder):
        tables = daily_serving.store_daily_tables(spark, folder, events, products, profiles)
        found = daily_serving.answer_requests(spark.createDataFrame(requests, CHAT_REQUEST_SCHEMA), tables).collect()
        return {r.request_id: r.query_text for r in found}

    folder = work_dir(spark, "daily")
    found = texts(clicks, folder)
    interests = "Interests: early, late"
    assert found == {
        1: f"for c_00001. {interests}. Brands: latebrand, earlybrand. Styles: latestyle, earlystyle",
        2: f"for c_00001. {interests}. Brands: latebrand. Styles: latestyle",
        3: "for c_00002. Interests: ahead, badtime. Brands: aheadbrand. Styles: aheadstyle",
        4: "for c_00001",
        5: f"for c_00001. {interests}, midnight. Brands: midnightbrand, latebrand. Styles: midnightstyle, latestyle",
        6: "",
    }
    without = texts(clicks.where("event_id != 'e3'"), folder)  # replaces the stored tables
    assert {i: t for i, t in without.items() if i != 5} == {i: t for i, t in found.items() if i != 5}


def test_a_request_without_a_time_is_answered_as_of_now(spark):
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CLICKSTREAM_EVENT_SCHEMA)
    row = ("e1", "c_00001", "s", "view", "p_1", "shoes", str(now - dt.timedelta(hours=30))[:19], 0, "clickstream_events_1.csv", now - dt.timedelta(hours=29))
    clicks = spark.createDataFrame([row], f"{schema}, file_name string, arrived_at timestamp")
    products = spark.createDataFrame([("p_1", "Boot", "shoes", "boots", "Acme", 5.0)], PRODUCT_SCHEMA)
    tables = daily_serving.store_daily_tables(spark, work_dir(spark, "daily"), clicks, products, spark.createDataFrame([], PROFILE_SCHEMA))
    asked = spark.createDataFrame([(1, None, [("user", "c_00001")])], CHAT_REQUEST_SCHEMA)
    assert daily_serving.answer_requests(asked, tables).first().query_text == "c_00001. Interests: shoes. Brands: Acme. Styles: boots"
