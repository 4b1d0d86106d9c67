"""The busiest stretch of a given length per key, balanced under a hot key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def busiest_stretch(rows: DataFrame, key: str, ts: str, length: int) -> DataFrame:
    """Per key: ``rows``, and the most rows from a row's ``ts`` t up to t + length - 1, with the earliest such t.

    Returns the key, ``rows``, ``peak_rows`` and ``peak_ts``. Times are whole numbers. Rows are first counted per
    time. Stretches that begin in one bucket of ``length`` end in it or the next, so every count goes to its own
    bucket and to the one before: a key with many rows is spread over its buckets, at twice the counts.
    """
    counts = rows.groupBy(key, ts).agg(F.count(F.lit(1)).alias("n"))
    own = F.floor(F.col(ts) / length)
    placed = counts.select(key, ts, "n", own.alias("own"), F.explode(F.array(own, own - 1)).alias("bucket"))
    ahead = Window.partitionBy(key, "bucket").orderBy(ts).rangeBetween(0, length - 1)
    begun = placed.withColumn("ahead", F.sum("n").over(ahead)).where("own = bucket")
    best = F.max(F.struct("ahead", (-F.col(ts)).alias("earliest")))
    return begun.groupBy(key).agg(F.sum("n").alias("rows"), best.alias("best")).select(
        key, "rows", F.col("best.ahead").alias("peak_rows"), (-F.col("best.earliest")).alias("peak_ts"))
