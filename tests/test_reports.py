"""The weekly tier report and the catalog's change feed, against plain computation."""

import datetime as dt
from collections import Counter, defaultdict

from stylestream.operators.catalog import catalog_as_of, table_changes
from stylestream.operators.vector_index import build_index
from stylestream.plans import interest_jobs, search_jobs
from stylestream.schemas import PRODUCT_COLUMNS, PRODUCT_SCHEMA
from stylestream.session import work_dir
from stylestream.sources.tables import read_input


def test_tier_report_equals_plain_counting(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        tiers = defaultdict(set)
        for r in read_input(spark, folder, "customer_profiles").where("loyalty_tier is not null").collect():
            tiers[r.customer_id].add(r.loyalty_tier.lower())
        first = interest_jobs.first_copies(interest_jobs.landed_events(read_input(spark, folder, "clickstream"), keep_file=True))
        timed = first.withColumn("time", interest_jobs.parse_event_time("timestamp")).where("time is not null and customer_id != ''")
        customers, carts, score = defaultdict(set), defaultdict(set), defaultdict(lambda: None)
        for r in timed.withColumn("score", interest_jobs.intent_sixtieths()).collect():
            week = r.time.date() - dt.timedelta(days=r.time.weekday())
            own = tiers[r.customer_id]
            tier, category = next(iter(own)) if len(own) == 1 else "none", r.category and r.category.lower()
            for group in ((week, 0, tier, category), (week, 1, tier, None), (week, 2, None, category), (week, 3, None, None)):
                customers[group].add(r.customer_id)
                if r.event_type == "add_to_cart":
                    carts[group].add(r.customer_id)
                if r.score is not None:
                    score[group] = (score[group] or 0) + r.score
        expected = {g: (len(c), None if score[g] is None else score[g] / 60, len(carts[g])) for g, c in customers.items()}
        rows = interest_jobs.tier_category_report(spark, folder).collect()
        assert len(rows) == len(expected)
        assert {tuple(r)[:4]: tuple(r)[4:] for r in rows} == expected


def test_changes_turn_one_version_into_the_next(spark):
    row = lambda key, price, n=1: [(key, "name", "shoes", "boots", "Acme", price)] * n
    old = row("a", 1.0, 2) + row("b", 1.0) + row("c", 1.0) + row("d", 1.0, 2) + row(None, 1.0)
    new = row("a", 1.0) + row("b", 2.0) + row("d", 2.0) + row("e", None) + row(None, 2.0)
    found = table_changes(*(spark.createDataFrame(x, PRODUCT_SCHEMA) for x in (old, new))).collect()
    kinds = Counter((r.product_id, r.change_type) for r in found)
    updated = {(key, f"update_{side}image"): 1 for key in (None, "b") for side in ("pre", "post")}
    assert kinds == {**updated, ("a", "delete"): 1, ("c", "delete"): 1, ("d", "delete"): 2, ("d", "insert"): 1, ("e", "insert"): 1}
    after = Counter(old)
    for r in found:
        after[tuple(r)[:6]] += 1 if r.change_type in ("insert", "update_postimage") else -1
    assert +after == Counter(new)


def test_the_index_follows_the_stored_catalogs_changes(spark, sf0001):
    products, changes = (read_input(spark, sf0001, t) for t in ("product_catalog", "catalog_changes"))
    root = work_dir(spark, "described")
    for version in (0, 3, 12):
        search_jobs.store_described_catalog(spark, root, catalog_as_of(products, changes, version))
    search_jobs.create_or_get_index(spark, f"{root}-index", products)
    index = search_jobs.sync_index_to_catalog(spark, f"{root}-index", root)
    rebuilt, _ = build_index(catalog_as_of(products, changes, 12))
    columns = [*PRODUCT_COLUMNS, "description_sha256", "norm"]
    assert sorted(map(str, index.select(*columns).collect())) == sorted(map(str, rebuilt.select(*columns).collect()))
