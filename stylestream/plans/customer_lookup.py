"""Context of one customer at a time, from stored tables laid out so that a lookup reads a small part of them."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stylestream.operators.context import attach_context, customer_context, recent_activity
from stylestream.operators.interest import category_interest, top_categories
from stylestream.plans.context_jobs import RECENT_EVENTS, TOP_CATEGORIES
from stylestream.plans.interest_jobs import DEFAULT_AS_OF, DEFAULT_LOOKBACK_HOURS, silver_batch
from stylestream.session import work_dir
from stylestream.sources.tables import VersionedTable, read_input, write_new_table

# Folders of each table; a lookup lists and reads one of them.
BUCKETS = 64
# Lets a scan skip files and row groups of the folder that lack the customer.
BLOOM_FILTER = {"parquet.bloom.filter.enabled#customer_id": "true", "parquet.bloom.filter.adaptive.enabled": "true"}
# The last two are odd on purpose: another case, and text that would change a query pasted together from strings.
EXAMPLE_IDS = ("c_00013", "c_00001", "c_00020", "C_00001", "c_00001' OR 'a'='a")


def _bucket(customer_id: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(customer_id), F.lit(buckets)).cast("int")


class CustomerTables:
    """Profiles, silver and gold under ``root``, by customer.

    Each table has a folder per hash bucket of ``customer_id``. Inside, rows are
    dealt to files by ranges of customer and, for silver, time: a file holds few
    customers, and one with very many events spreads over several files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = {name: VersionedTable(spark, f"{root}/{name}") for name in ("profiles", "silver", "gold")}
        if all(table.exists() for table in self.tables.values()):
            self.open()

    def open(self) -> None:
        """Use the current versions; their files are listed once, not for each lookup."""
        self.rows = {name: table.read() for name, table in self.tables.items()}
        self.buckets = {name: table.properties()["buckets"] for name, table in self.tables.items()}

    def store(self, profiles: DataFrame, silver: DataFrame, gold: DataFrame, buckets: int = BUCKETS) -> None:
        """Replace all three tables; rows without a customer can't be looked up and are left out."""
        for name, rows, order in (("profiles", profiles, []), ("silver", silver, ["event_timestamp"]), ("gold", gold, [])):
            by = ["bucket", "customer_id", *order]
            dealt = rows.where("customer_id is not null").withColumn("bucket", _bucket(F.col("customer_id"), buckets))
            dealt = dealt.repartitionByRange(*by).sortWithinPartitions(*by)
            self.tables[name].commit(dealt, {"buckets": buckets}, folders=("bucket",), options=BLOOM_FILTER)
        self.open()

    def rows_of(self, name: str, customer_id: str) -> DataFrame:
        """One customer's rows of a table; the id is compared as it is, whatever characters it holds."""
        wanted = F.lit(customer_id)
        return self.rows[name].where((F.col("bucket") == _bucket(wanted, self.buckets[name])) & (F.col("customer_id") == wanted)).drop("bucket")

    def look_up(self, customer_id: str, as_of: dt.datetime | None = None, hours: int = DEFAULT_LOOKBACK_HOURS, categories: int = TOP_CATEGORIES) -> DataFrame:
        """One row: ``customer_id``, ``profile``, ``categories`` and ``activity``, looking back from ``as_of`` (by default now).

        A customer found nowhere has a NULL profile and empty arrays.
        """
        as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        profiles, silver, gold = (self.rows_of(name, customer_id) for name in ("profiles", "silver", "gold"))
        context = customer_context(profiles, top_categories(gold, categories), recent_activity(silver, as_of, hours, RECENT_EVENTS))
        asked = self.spark.range(1).select(F.col("id").alias("request_id"), F.lit(customer_id).alias("customer_id"))
        return attach_context(asked, context).select("customer_id", "profile", "categories", "activity")


def customer_lookup(spark: SparkSession, data_dir: str, root: str | None = None, customer_ids: tuple[str, ...] = EXAMPLE_IDS) -> DataFrame:
    """Store the tables under ``root`` (a new folder by default), then look up each of ``customer_ids`` by itself."""
    tables = CustomerTables(spark, root or work_dir(spark, "customers"))
    silver = write_new_table(silver_batch(spark, data_dir), work_dir(spark, "silver"))
    tables.store(read_input(spark, data_dir, "customer_profiles"), silver, category_interest(silver))
    return reduce(DataFrame.unionByName, [tables.look_up(c, DEFAULT_AS_OF) for c in customer_ids])
