"""File round trips and sessionization against a brute-force version."""

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from stylestream.operators.quality import number_sessions
from stylestream.plans import io_jobs
from stylestream.schemas import EVENT_COLUMNS
from stylestream.sources.tables import read_input
from tests.rows import normalized


def same_rows(a, b):
    return normalized([tuple(r) for r in a.collect()]) == normalized([tuple(r) for r in b.collect()])


def test_products_csv_round_trip(spark, odd_dir):
    back = io_jobs.products_csv_export(spark, odd_dir)
    src = read_input(spark, odd_dir, "product_catalog").select(*io_jobs.PRODUCT_EXPORT_COLUMNS)
    assert same_rows(back, src)


def test_jsonl_round_trip_keeps_nulls(spark, odd_dir):
    back = io_jobs.clickstream_jsonl_export(spark, odd_dir)
    assert same_rows(back, read_input(spark, odd_dir, "clickstream").select(*EVENT_COLUMNS))


def test_landing_export_round_trip(spark, sf0001):
    back = io_jobs.clickstream_landing_export(spark, sf0001)
    src = read_input(spark, sf0001, "clickstream").select("file_name", *EVENT_COLUMNS)
    assert same_rows(back, src)


def brute_sessions(pdf: pd.DataFrame, gap_s=1800) -> dict:
    out = {}
    for cust, g in pdf.sort_values(["event_timestamp", "event_id"]).groupby("customer_id", sort=False):
        n, prev = 0, None
        for row in g.itertuples():
            if prev is not None and (row.event_timestamp - prev).total_seconds() > gap_s:
                n += 1
            out.setdefault((row.event_id, row.event_timestamp), []).append(f"s_{cust}_{n:04d}")
            prev = row.event_timestamp
    return out


def test_sessions_match_brute_force_across_slices(spark):
    base = dt.datetime(2024, 1, 1)
    offsets = [0, 10, 59, 61, 1800, 1861, 3700, 3700, 3701, 9000, 9000.5, 20000, 86400]
    rows = [("e_%03d" % i, "c_hot", base + dt.timedelta(seconds=s)) for i, s in enumerate(offsets)]
    rows.append(("e_007", "c_hot", base + dt.timedelta(seconds=3700)))  # a repeated row
    rows += [("e_900", "c_one", base), ("e_901", "c_one", base + dt.timedelta(seconds=1801))]
    df = spark.createDataFrame(rows, "event_id string, customer_id string, event_timestamp timestamp_ntz")
    got = number_sessions(df).toPandas()
    want = brute_sessions(df.toPandas())
    for r in got.itertuples():
        assert r.session in want[(r.event_id, r.event_timestamp)]
    assert sorted(got.session.unique()) == sorted({s for v in want.values() for s in v})
    assert len(got) == len(rows)


def test_unique_names_with_a_hot_name(spark):
    from stylestream.operators.catalog import disambiguate_names

    # Made-up catalog: one name shared by most products, spread over partitions.
    rows = [(f"p_{i:05d}", "Hot Name") for i in range(0, 400, 2)] + [(f"p_{i:05d}", f"Name {i % 7}") for i in range(1, 60, 2)]
    rows += [("p_00000", "Hot Name"), ("p_99999", None)]
    df = spark.createDataFrame(rows, "product_id string, product_name string")
    got = {(r.product_id, r.product_name): r.unique_name for r in disambiguate_names(df, partitions=5).collect()}
    want = {}
    for name in {n for _, n in rows}:
        ids = sorted({i for i, n in rows if n == name})
        for k, i in enumerate(ids):
            want[(i, name)] = name if k == 0 else (None if name is None else f"{name} #{k}")
    assert got == want
