"""Streams that keep serving tables current.

* ``sync_index_stream`` applies the catalog change feed, read as a stream,
  to the stored product index.  Each micro-batch may hold one or several
  whole commit versions; the deciding change per product over those versions
  is applied at once (equal to applying them one by one), which writes the
  changed products' rows alone, recorded under the last applied commit version,
  so a re-run batch after a restart applies nothing twice.
* ``answer_requests_stream`` answers chat requests as they arrive: each
  micro-batch runs the batch recommendation plan on its requests and records
  its rows in a ``BatchLog``; a batch re-run after a restart finds its
  record and writes nothing, so every request is written exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stylestream.operators.catalog import latest_changes
from stylestream.operators.vector_index import stored_index, sync_stored_index
from stylestream.sources.tables import BatchLog
from stylestream.streaming.interest_refresh import _raise_if_failed


def sync_index_stream(
    spark: SparkSession,
    changes: DataFrame,
    index_root: str,
    checkpoint: str,
    embed=None,
) -> DataFrame:
    """Drain the change-feed stream into the index at ``index_root``."""
    table = stored_index(spark, index_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where(F.col("commit_version") > table.last_number())
        # The versions of one micro-batch: a short list of commit numbers.
        top = fresh.agg(F.max("commit_version")).first()[0]
        if top is None:
            return
        sync_stored_index(table, latest_changes(fresh), int(top), embed)

    query = (
        changes.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    _raise_if_failed(query)
    return table.read()


def answer_requests_stream(
    spark: SparkSession,
    requests: DataFrame,
    answer: Callable[[DataFrame], DataFrame],
    output_path: str,
    checkpoint: str,
) -> DataFrame:
    """Drain a request stream through ``answer`` into ``output_path``.

    ``answer`` maps a batch DataFrame of requests to recommendation rows.
    """

    log = BatchLog(spark, output_path)

    def run(batch: DataFrame, batch_id: int) -> None:
        if log.recorded(batch_id):
            return
        log.write(answer(batch).withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)

    query = (
        requests.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(run)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    _raise_if_failed(query)
    return log.read().drop("batch_id")
