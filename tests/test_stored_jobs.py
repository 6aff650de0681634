"""Jobs that keep their table under a folder of the caller's replace or extend it on the next run."""

from pyspark.sql import functions as F

from stylestream.plans import assistant_jobs, interest_jobs, search_jobs
from stylestream.session import work_dir
from stylestream.sources.tables import VersionedTable, read_input


def test_a_second_run_replaces_the_table(spark, sf0001, odd_dir):
    for job in (search_jobs.product_catalog_describe, interest_jobs.category_interest_gold):
        root = work_dir(spark, "stored")
        first = job(spark, sf0001, root).count()
        second = job(spark, odd_dir, root).count()
        table = VersionedTable(spark, root)
        assert table.read().count() == second != first and table.read_version(0).count() == first


def test_requests_with_a_reply_are_not_asked_again(spark, sf0001):
    requests = read_input(spark, sf0001, "chat_requests").orderBy("request_id").limit(6)
    first_ids = {r.request_id for r in requests.orderBy("request_id").limit(3).collect()}

    def model(prefix):
        # Made up for the test: tells which run answered, and fails for one request.
        def client():
            def reply(messages, options):
                if prefix == "first" and "c_" in messages[-1]["content"]:
                    raise ValueError("no ids please")
                return f"{prefix} reply"

            return reply

        return client

    root = work_dir(spark, "replies")
    some = requests.where(F.col("request_id").isin(first_ids))
    first = {r.request_id: r for r in assistant_jobs.recommend_batch(spark, sf0001, root, some, model_factory=model("first")).collect()}
    second = {r.request_id: r for r in assistant_jobs.recommend_batch(spark, sf0001, root, requests, model_factory=model("second")).collect()}
    assert set(first) == first_ids and len(second) == 6
    for key, row in second.items():
        answered = key in first and first[key].error is None
        assert row.reply == ("first reply" if answered else "second reply") and row.error is None
