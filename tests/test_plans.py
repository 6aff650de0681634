"""Physical plans: per-group limits before shuffles, pruned scans, no row UDFs."""

from stylestream.plans import context_jobs, interest_jobs, search_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_windows_limit_before_the_shuffle(spark, sf001):
    for df in (context_jobs.recent_activity(spark, sf001), context_jobs.top_categories(spark, sf001)):
        text = df._jdf.queryExecution().sparkPlan().toString()
        assert "WindowGroupLimit" in text and "Partial" in text


def test_gold_scan_is_pruned_and_aggregates_partially(spark, sf001):
    text = plan_text(interest_jobs.gold_batch(spark, sf001))
    assert text.count("HashAggregate") >= 2
    catalog_scan = [line for line in text.splitlines() if "product_catalog.parquet" in line]
    assert catalog_scan and all("product_name" not in line for line in catalog_scan)


def test_no_row_at_a_time_python_udf(spark, sf001):
    for df in (
        interest_jobs.gold_batch(spark, sf001),
        context_jobs.request_context(spark, sf001),
        search_jobs.product_search_topk(spark, sf001),
    ):
        text = plan_text(df)
        assert "BatchEvalPython" not in text


def test_lookback_prunes_date_partitions_of_stored_silver(spark, tmp_path):
    import datetime as dt

    from stylestream.operators.enrich import SILVER_PARTITION, enrich_events, lookback, with_event_date
    from tests import fixtures

    path = str(tmp_path / "silver")
    with_event_date(enrich_events(fixtures.events(spark), fixtures.products(spark))).write.partitionBy(
        SILVER_PARTITION
    ).parquet(path)
    recent = lookback(spark.read.parquet(path), dt.datetime(2024, 1, 10), 48)
    text = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in text and "2024-01-08" in text
    assert sorted(r.event_id for r in recent.collect()) == ["e_000001", "e_000002", "e_000004", "e_000005"]


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    from tests.rows import normalized

    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            gold = interest_jobs.gold_batch(spark, odd_dir).repartition(int(n))
            hits = search_jobs.product_search_topk(spark, odd_dir)
            results.append((normalized([tuple(r) for r in gold.collect()]), normalized([tuple(r) for r in hits.collect()])))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
