"""Alerts for customers whose products get cheaper, from the catalog's change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stylestream.functions.events import intent_sixtieths, parse_event_time, sixtieths_to_score
from stylestream.session import work_dir
from stylestream.sources.tables import BatchLog, write_new_table
from stylestream.streaming.interest_refresh import _raise_if_failed

ALERT_SCHEMA = (
    "commit_version long, product_id string, customer_id string, old_price double, new_price double, interest_score double, last_event timestamp_ntz"
)


def price_drops(changes: DataFrame) -> DataFrame:
    """Updates that lower a price, from a change stream: key, ``old_price``, ``new_price`` and ``changed_at``.

    An update's two images may come in any order and in different micro-batches:
    the state keeps what is known of each product and version.  A drop comes out
    in the batch that completes it and never again, also if images are repeated.
    A price that is NULL or not a number is neither lower nor higher.
    """
    batch, old, new = F.col("_batch"), F.col("change_type") == "update_preimage", F.col("change_type") == "update_postimage"

    def first(image: Column, value: Column) -> Column:
        return F.min(F.when(image, value))

    updates = changes.where(old | new).withColumn("_batch", F.current_timestamp()).groupBy("product_id", "commit_version").agg(
        first(old, F.col("price")).alias("old_price"),
        first(new, F.col("price")).alias("new_price"),
        first(new, F.col("commit_timestamp")).alias("changed_at"),
        first(old, batch).alias("_old"),
        first(new, batch).alias("_new"),
        F.max(batch).alias("_latest"),
    )
    complete = F.col("_old").isNotNull() & F.col("_new").isNotNull() & (F.greatest("_old", "_new") == F.col("_latest"))
    return updates.where(complete & ~F.isnan("old_price") & (F.col("new_price") < F.col("old_price"))).drop("_old", "_new", "_latest")


def interested_customers(drops: DataFrame, events: DataFrame) -> DataFrame:
    """An alert for each drop and customer with an event for the product that had landed before the price changed.

    ``events`` holds each event once, with ``arrived_at``.  Drops are few, so
    they are usually broadcast once their size is measured; the events are added
    up before they are shuffled.
    """
    known = events.where("customer_id != ''").select(
        "product_id", "customer_id", "arrived_at", intent_sixtieths().alias("sixtieths"), parse_event_time("timestamp").alias("time")
    )
    rows = drops.join(known, "product_id").where("arrived_at < changed_at")
    return rows.groupBy("commit_version", "product_id", "customer_id", "old_price", "new_price").agg(
        sixtieths_to_score(F.sum("sixtieths")).alias("interest_score"), F.max("time").alias("last_event")
    )


def alert_stream(spark: SparkSession, changes: DataFrame, events: DataFrame, output_path: str, checkpoint: str) -> DataFrame:
    """Write the alerts for all changes that ``changes`` (a stream) holds by now, then stop; returns all alerts so far.

    Each alert is written once, also when the stream is stopped at any point and
    started again with the same ``output_path`` and ``checkpoint``.
    """
    log = BatchLog(spark, output_path)

    def write(drops: DataFrame, number: int) -> None:
        # Stored first, since a join may skip part of the drops, and the stream's state with it, where nothing can match.
        stored = write_new_table(drops, work_dir(spark, "price_drops"))
        log.write(interested_customers(stored, events), number)

    query = (
        price_drops(changes)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    _raise_if_failed(query)
    return log.read(ALERT_SCHEMA)
