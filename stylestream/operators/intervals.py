"""Counting the time intervals that hold a point, without joining points to intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def at_days_of_points(points: DataFrame, intervals: DataFrame, key: list[str]) -> DataFrame:
    """``intervals`` with ``days``: the midnights of the days they touch on which the same ``key`` has a point.

    Intervals that touch no such day are left out.  A key has one array of days
    however many points it has, so the join makes no rows.
    """
    asked = points.select(*key, F.date_trunc("day", "time").cast("timestamp_ntz").alias("day"))
    asked = asked.groupBy(*key).agg(F.collect_set("day").alias("days"))
    first, last = (F.date_trunc("day", c).cast("timestamp_ntz") for c in ("start", "end"))
    touched = F.filter("days", lambda day: (day >= first) & (day <= last))
    return intervals.join(asked, key).withColumn("days", touched).where(F.size("days") > 0)


def count_covering(points: DataFrame, intervals: DataFrame, key: list[str], name: str = "covering") -> DataFrame:
    """``points`` with the number of intervals of the same ``key`` that hold their ``time``.

    An interval holds its ``start`` but not its ``end``; one that ends where it
    starts holds nothing.  Points without a time or with a NULL in the key
    count 0.

    Intervals are cut at midnights, so a day of a key is counted by itself: it
    opens with the intervals that reach into it, and a running sum adds one at
    each start and takes one away at each end.  Only days with points are
    counted, so long intervals cost little.  Equal moments are added up
    before the shuffle, so even a key with a large share of all rows has at most
    one row per moment of a day, and no point ever meets an interval.
    """
    day = lambda column: F.date_trunc("day", column).cast("timestamp_ntz")
    real = at_days_of_points(points, intervals.where("start < end"), key)
    # At the midnight where it ends, an interval both opens and closes.
    opens = F.struct(F.greatest("start", "day").alias("time"), F.lit(1).alias("change"))
    closes = F.when(F.col("day") == day("end"), F.struct(F.col("end").alias("time"), F.lit(-1).alias("change")))
    cut = real.select(*key, "start", "end", F.explode("days").alias("day")).select(*key, "day", F.inline(F.array_compact(F.array(opens, closes))))
    changes = cut.groupBy(*key, "day", "time").agg(F.sum("change").alias("change"))
    own = points.select(*key, day("time").alias("day"), "time", F.lit(0).cast("long").alias("change"), F.struct(*points.columns).alias("point"))
    so_far = Window.partitionBy(*key, "day").orderBy("time")
    counted = own.unionByName(changes, allowMissingColumns=True).withColumn(name, F.sum("change").over(so_far))
    return counted.where("point is not null").select("point.*", name)
