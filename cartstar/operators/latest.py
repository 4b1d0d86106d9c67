"""As-of joins: the latest earlier event for every row.

A join on the key alone would pair every row with all events of its key, and a window over a key
would bring all rows of a hot one (a proxy address) into one task. Rows and events therefore meet in
short time buckets. What a bucket needs to know of earlier ones is a single event, taken from a summary with one
row per key and bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, events: DataFrame, key: str, ts: str, carry: list[str], within_s: int,
                  bucket_s: int = 3600) -> DataFrame:
    """Add ``latest`` to every row: the last event of the same key, at most ``within_s`` seconds older.

    ``latest`` is a struct of ``ts`` and the event's ``carry`` columns, or NULL without such an event. Events
    of the row's own second count. Among events of one second the greatest ``carry`` values win.
    Keys must not be NULL.
    """
    bucket = F.floor(F.col(ts) / bucket_s).alias("_bucket")
    found = events.select(key, ts, bucket, F.struct(ts, *carry).alias("_event"))
    asked = rows.select(key, ts, bucket, F.struct("*").alias("_row"))
    both = asked.unionByName(found, allowMissingColumns=True)
    upto = Window.partitionBy(key, "_bucket").orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = both.withColumn("_inside", F.max("_event").over(upto)).where(F.col("_row").isNotNull())
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = both.groupBy(key, "_bucket").agg(F.max("_event").alias("_last")).select(
        key, "_bucket", F.max("_last").over(earlier).alias("_before"))
    latest = F.coalesce("_inside", "_before")
    return inside.join(summary, [key, "_bucket"]).select(
        "_row.*", F.when(F.col(ts) - latest[ts] <= within_s, latest).alias("latest"))
