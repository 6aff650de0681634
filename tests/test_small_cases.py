"""Data-quality and lookup jobs on a few rows (invented for the tests) with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from stylestream.plans import context_jobs, quality_jobs, search_jobs
from stylestream.schemas import CATALOG_CHANGE_SCHEMA, CHAT_REQUEST_SCHEMA, CLICKSTREAM_EVENT_SCHEMA, PRODUCT_SCHEMA, PROFILE_SCHEMA

DAY = dt.datetime(2024, 1, 5)
A, B, OLD = "clickstream_events_a.csv", "clickstream_events_b.csv", "legacy_clickstream_events.csv"
CLICKS = [
    ("e1", "c_00001", "s", "view", "p_1", "shoes", "2024-01-05 08:00:00", 30, B, DAY + dt.timedelta(hours=2)),
    ("e1", "c_00001", "s", "view", "p_1", "shoes", "2024-01-05 08:00:00", 90, A, DAY + dt.timedelta(hours=1)),
    ("e1", "c_00001", "s", "view", "p_1", "shoes", "2024-01-05 08:00:00", 60, A, DAY + dt.timedelta(hours=1)),
    ("e2", "", "s", "VIEW", "P_1", None, "2024-01-05 09:00:00.5", 0, A, DAY + dt.timedelta(hours=1)),
    ("e3", None, "s", "click", None, None, "junk", 0, A, DAY + dt.timedelta(hours=1)),
    ("e4", "c_00001", "s", "add_to_cart", "p_1", "shoes", None, 0, B, DAY + dt.timedelta(hours=2)),
    ("e5", "c_00002", "s", "view", "p_9", "bags", "2024-01-04 09:00:00", None, B, DAY + dt.timedelta(hours=2)),
    ("e6", "c_00002", "s", "view", "p_9", "bags", "2024-01-03 09:00:00", 1, OLD, DAY),
]
PRODUCTS = [
    ("p_1", "Boot", "shoes", "boots", "Acme", 10.0),
    ("p_1", "Boot", "shoes", "boots", "Acme", 10.0),
    ("p_2", "Bag", "bags", None, None, None),
    ("p_2", "Bag", "bags", None, None, None),
    ("p_3", "Hat", "hats", "caps", "Acme", 5.0),
    ("p_3", "Hat", "hats", "caps", "Acme", 4.0),
    ("P_3", "Hat", "hats", "caps", "Acme", 4.0),
]
PROFILES = [
    ("c_00001", " A@example.com", "Ada", "Lee", dt.date(2023, 1, 1), "Gold", 3, 9.5, None),
    ("c_00001", " A@example.com", "Ada", "Lee", dt.date(2023, 1, 1), "gold", 4, 9.5, None),
    ("c_00001", " A@example.com", "Ada", "Lee", dt.date(2023, 1, 1), None, 4, 9.5, None),
    ("c_00003", "b@example.com", None, "Kim", dt.date(2023, 1, 1), None, 0, None, None),
    ("c_00003", "b@example.com", None, "Kim", dt.date(2023, 1, 1), None, 0, None, None),
    ("c_00004", "c@example.com", "Bo", "Ito", dt.date(2023, 1, 1), "silver", 0, None, None),
]
BOOT = ("p_1", "Boot", "shoes", "boots", "Acme", 10.0)
CHANGES = [
    (*BOOT, "delete", 1, DAY),
    (*BOOT, "insert", 2, DAY),
    (*BOOT, "update_preimage", 3, DAY),
    ("p_1", "Renamed", *BOOT[2:], "update_postimage", 3, DAY),
    (*BOOT, "update_preimage", 4, DAY),
    (*BOOT[:5], 11.0, "update_postimage", 4, DAY),
    ("p_2", "Bag", "bags", None, None, None, "update_preimage", 4, DAY),
    ("p_2", "Bag", "bags", None, None, None, "update_postimage", 4, DAY),
]
SAYS = {1: "I am c_00004", 2: "I am c_00009", 3: "hello", 4: None, 5: "c_00003 here"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("small"))
    clicks = T.StructType([*CLICKSTREAM_EVENT_SCHEMA, T.StructField("file_name", T.StringType()), T.StructField("arrived_at", T.TimestampNTZType())])
    requests = [(i, DAY, None if text is None else [{"role": "user", "content": text}]) for i, text in SAYS.items()]
    tables = {
        "clickstream": (CLICKS, clicks),
        "product_catalog": (PRODUCTS, PRODUCT_SCHEMA),
        "customer_profiles": (PROFILES, PROFILE_SCHEMA),
        "catalog_changes": (CHANGES, CATALOG_CHANGE_SCHEMA),
        "chat_requests": (requests, CHAT_REQUEST_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def found(df) -> set:
    rows = [tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_landing_files(spark, folder):
    hour = dt.timedelta(hours=1)
    assert found(quality_jobs.clickstream_landing_validation(spark, folder)) == {
        (A, True, DAY + hour, 4, 1, 2, 1, 2, 1),
        (B, True, DAY + 2 * hour, 3, 1, 0, 0, 1, 0),
        (OLD, False, DAY, 1, 0, 0, 0, 1, 0),
    }


def test_products_that_the_catalog_lacks(spark, folder):
    late, early = dt.datetime(2024, 1, 5, 9, 0, 0, 500_000), dt.datetime(2024, 1, 4, 9)
    assert found(quality_jobs.enrichment_miss_report(spark, folder)) == {("P_1", 1, 0, late, late), (None, 1, 0, None, None), ("p_9", 1, 1, early, early)}


def test_one_copy_of_each_event(spark, folder):
    kept = {r.event_id: (r.duration_seconds, r.file_name) for r in quality_jobs.clickstream_dedup(spark, folder).collect()}
    assert kept == {"e1": (60, A), "e2": (0, A), "e3": (0, A), "e4": (0, B), "e5": (None, B)}


def test_interest_counts_each_event_once(spark, folder):
    rows = {(r.customer_id, r.category): (r.interest_score, r.event_count, r["rank"]) for r in quality_jobs.category_interest_dedup(spark, folder).collect()}
    assert rows == {("c_00001", "shoes"): (7.0, 2, 1), ("", None): (1.0, 1, 1), (None, None): (2.0, 1, 1), ("c_00002", "bags"): (None, 1, 1)}


def test_keys_with_several_rows(spark, folder):
    assert found(search_jobs.catalog_key_conflicts(spark, folder)) == {("p_1", 2, 1, 10.0, 10.0), ("p_2", 2, 1, None, None), ("p_3", 2, 2, 4.0, 5.0)}
    assert found(quality_jobs.profile_key_conflicts(spark, folder)) == {("c_00001", 3, 3, ("Gold", "gold")), ("c_00003", 2, 1, ())}


def test_index_work_of_changes(spark, folder):
    expected = {(1, "p_1", "delete"), (2, "p_1", "insert"), (3, "p_1", "payload_update"), (4, "p_1", "reembed"), (4, "p_2", "no_op")}
    assert found(search_jobs.index_change_plan(spark, folder)) == expected


def test_members_that_requests_name(spark, folder):
    expected = {(1, "c_00004", "known_id"), (2, "c_00009", "unknown_id"), (3, None, "no_id"), (4, None, "no_id"), (5, "c_00003", "known_id")}
    assert found(context_jobs.request_scenarios(spark, folder)) == expected
    assert found(context_jobs.profile_lookup(spark, folder)) == {(1, *PROFILES[5]), (5, *PROFILES[3])}
