"""Streaming jobs equal their batch definitions, across batches and restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from stylestream.operators.catalog import catalog_as_of
from stylestream.operators.enrich import landed_events
from stylestream.operators.quality import first_copies
from stylestream.operators.vector_index import build_index
from stylestream.plans import assistant_jobs, search_jobs
from stylestream.session import work_dir
from stylestream.sources.tables import read_input, write_new_table
from stylestream.streaming.serving_streams import answer_requests_stream, sync_index_stream
from tests.rows import normalized


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return {
        "clicks": read_input(spark, sf0001, "clickstream"),
        "products": read_input(spark, sf0001, "product_catalog"),
        "changes": read_input(spark, sf0001, "catalog_changes"),
        "requests": read_input(spark, sf0001, "chat_requests"),
    }


def test_index_stream_equals_batch_sync(spark, tables, sf0001):
    changes, products = tables["changes"], tables["products"]
    feed, root = work_dir(spark, "feed"), work_dir(spark, "index")
    for v in sorted(r[0] for r in changes.select("commit_version").distinct().collect()):
        changes.where(F.col("commit_version") == v).write.parquet(f"{feed}/v{v:04d}")
    search_jobs.create_or_get_index(spark, root, products)
    stream = spark.readStream.schema(changes.schema).option("maxFilesPerTrigger", 3).parquet(f"{feed}/*")
    got = sync_index_stream(spark, stream, root, f"{root}/_ckpt")
    again = sync_index_stream(spark, stream, root, f"{root}/_ckpt")
    want, _ = build_index(catalog_as_of(products, changes, 12))
    key = ["product_id", "description_sha256", "norm", "price", "product_name"]
    assert rows(got.select(*key)) == rows(want.select(*key)) == rows(again.select(*key))


def test_request_stream_equals_batch(spark, tables, sf0001):
    requests = tables["requests"]
    feed, out = work_dir(spark, "requests"), work_dir(spark, "answers")
    requests.repartition(5, "request_id").write.parquet(feed)
    index = write_new_table(build_index(tables["products"])[0], work_dir(spark, "index"))
    stream = spark.readStream.schema(requests.schema).option("maxFilesPerTrigger", 2).parquet(feed)

    from stylestream.plans.context_jobs import raw_source, serving_context

    context = serving_context(raw_source(spark, sf0001))

    def answer(batch):
        return assistant_jobs.recommend_frame(spark, sf0001, requests=batch, index=index, context=context)

    got = answer_requests_stream(spark, stream, answer, out, f"{out}/_ckpt")
    got = answer_requests_stream(spark, stream, answer, out, f"{out}/_ckpt")
    want = assistant_jobs.recommend_frame(spark, sf0001, index=index)
    cols = ["request_id", "customer_id", "query_text", "product_ids"]
    assert got.count() == requests.count()
    assert rows(got.select(*cols)) == rows(want.select(*cols))
