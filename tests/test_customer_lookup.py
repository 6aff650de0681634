import datetime as dt

from stylestream.operators.interest import category_interest
from stylestream.plans.context_jobs import context_for_customers, raw_source
from stylestream.plans.customer_lookup import EXAMPLE_IDS, CustomerTables, customer_lookup
from stylestream.plans.interest_jobs import DEFAULT_AS_OF
from stylestream.session import work_dir


def test_lookups_equal_the_context_of_all_customers(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        source = raw_source(spark, folder)
        everyone = {r.customer_id: r for r in context_for_customers(source, None).collect()}
        rows = customer_lookup(spark, folder).collect()
        assert sorted(r.customer_id for r in rows) == sorted(EXAMPLE_IDS)
        for row in rows:
            known = everyone.get(row.customer_id)
            assert row.profile == (known and known.profile)
            assert row.categories == ((known and known.categories) or [])
            assert row.activity == ((known and known.activity) or [])
        assert any(r.categories for r in rows) and any(r.profile for r in rows)


def files_read(rows) -> int:
    rows.collect()
    scan = rows._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


def test_a_lookup_reads_few_files_and_a_new_version_takes_over(spark, sf0001):
    source = raw_source(spark, sf0001)
    tables = CustomerTables(spark, work_dir(spark, "customers"))
    tables.store(source.profiles, source.silver, category_interest(source.silver))
    for name in ("profiles", "silver", "gold"):
        assert 0 < files_read(tables.rows_of(name, "c_00001")) * 10 < files_read(tables.rows[name])
    before = tables.look_up("c_00001", DEFAULT_AS_OF).first()
    assert before.profile and before.categories
    # Ten years on, nothing is recent; by default the look-back starts now.
    assert tables.look_up("c_00001", DEFAULT_AS_OF + dt.timedelta(days=3650)).first().activity == tables.look_up("c_00001").first().activity == []
    others = source.silver.where("customer_id != 'c_00001'")
    tables.store(source.profiles, others, category_interest(others), buckets=3)
    after = tables.look_up("c_00001", DEFAULT_AS_OF).first()
    assert after.profile == before.profile and after.categories == after.activity == []
