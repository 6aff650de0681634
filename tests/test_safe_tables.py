"""Nothing is lost, switched early or embedded twice when inputs are odd or runs stop."""

import datetime as dt
import os
import re

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from stylestream.functions.embedding import hashed_embedding
from stylestream.functions.events import parse_event_time, timestamp_literal
from stylestream.operators.catalog import disambiguate_names
from stylestream.operators.vector_index import build_index, changed_rows
from stylestream.schemas import PRODUCT_SCHEMA
from stylestream.sources.tables import read_input


@pytest.fixture(scope="module")
def clicks(spark, sf0001):
    return read_input(spark, sf0001, "clickstream").where("file_name not like '%resend%' and file_name not like 'legacy%'")


def of_day(clicks, day: int):
    start = dt.datetime(2024, 1, day)
    return clicks.where((F.col("arrived_at") >= timestamp_literal(start)) & (F.col("arrived_at") < timestamp_literal(start + dt.timedelta(days=1))))


def test_only_changed_descriptions_are_embedded(spark):
    products = spark.createDataFrame([(f"p_{i}", f"name {i}", "shoes", "boots", "Acme", 10.0) for i in range(9)], PRODUCT_SCHEMA)
    index, _ = build_index(products)

    def refusing(text):
        @F.udf("string")
        def refuse(value):
            raise ValueError(f"embedded {value}")

        return hashed_embedding(refuse(text))

    changed = products.where("product_id < 'p_4'").withColumns({"product_name": F.lit("renamed"), "change_type": F.lit("update_postimage")})
    assert len(changed_rows(index, changed, refusing).collect()) == 4
    changed = changed.withColumn("brand", F.when(F.col("product_id") == "p_1", "new").otherwise(F.col("brand")))
    with pytest.raises(PythonException, match="embedded .*new"):
        changed_rows(index, changed, refusing).collect()


def test_names_do_not_depend_on_reused_shuffles(spark):
    products = spark.range(4000).select(F.format_string("p_%05d", "id").alias("product_id"), F.when(F.col("id") % 3 > 0, "same").otherwise("other").alias("product_name"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        names = disambiguate_names(products.repartition(7), 5).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert len({r.unique_name for r in names}) == 4000 and None not in {r.unique_name for r in names}


def test_a_line_break_after_a_time_makes_it_unreadable(spark):
    times = spark.createDataFrame([("2024-01-05 10:11:12",), ("2024-01-05 10:11:12\n",)], "t string").select(parse_event_time("t").alias("t"))
    assert sorted(r.t is None for r in times.collect()) == [False, True]
