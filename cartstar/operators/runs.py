"""Runs of equal values in time order, balanced under a hot key.

Like sessions, runs are found inside (key, time bucket) partitions. From earlier buckets each one needs two
values only: the last value seen, and when the run that was then open began.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_runs(rows: DataFrame, keys: list[str], ts: str, value: str, bucket_s: int = 86400) -> DataFrame:
    """Maximal runs of successive rows of one key with the same value.

    Takes one row per key and ``ts``, without NULLs. Returns the keys, ``value``, ``run_start`` and ``run_end``.
    """
    rows = rows.select(*keys, ts, value, F.floor(F.col(ts) / bucket_s).alias("_bucket"))
    place, by_bucket = [*keys, "_bucket"], Window.partitionBy(*keys).orderBy("_bucket")
    inside = Window.partitionBy(*place).orderBy(ts)
    last = rows.groupBy(*place).agg(F.max_by(value, ts).alias("_last")).select(
        *place, F.lag("_last").over(by_bucket).alias("_carried"))
    previous = F.coalesce(F.lag(value).over(inside), F.col("_carried"))
    marked = rows.join(last, place).withColumn("_previous", previous).withColumn(
        "_start", F.when(F.col("_previous").isNull() | (F.col("_previous") != F.col(value)), F.col(ts)))
    open_runs = marked.groupBy(*place).agg(F.max("_start").alias("_latest")).select(
        *place, F.max("_latest").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)).alias("_open"))
    started = F.coalesce(F.max("_start").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
                         F.col("_open"))
    return marked.join(open_runs, place).withColumn("run_start", started).groupBy(*keys, "run_start").agg(
        F.min(value).alias(value), F.max(ts).alias("run_end"))
