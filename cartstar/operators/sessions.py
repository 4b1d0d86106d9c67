"""Ordered-neighbour operators that stay balanced under a hot key.

Sessions, consecutive-event pairs and "next event" lookups need each row's
neighbour in time order per visitor. A window partitioned by visitor alone
would put every row of a hot visitor (the shared proxy address sends a large
share of all events) into one task. Here rows are partitioned by visitor
*and* time bucket; the only information crossing a bucket boundary is a
one-row-per-(visitor, bucket) summary (its last row, its last session start),
joined back on (visitor, bucket). A bucket is at least as long as the gap
that matters, so neighbours further than one bucket apart never interact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def _bucketed(rows: DataFrame, ts: str, bucket_s: int) -> DataFrame:
    return rows.withColumn("_bucket", F.floor(F.col(ts) / bucket_s))


def with_previous(rows: DataFrame, key: str, ts: str, order: list[str], carry: list[str],
                  bucket_s: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``prev_<ts>`` and ``prev_<c>`` for each ``c`` in ``carry``: the
    values of the row just before, ordered by ``ts`` then ``order``, among
    rows of the same ``key`` within the previous bucket or the same one.

    A row whose previous row lies two or more buckets back gets NULLs; with
    ``bucket_s`` at least the largest gap a caller cares about, that row has
    no neighbour within the gap anyway.
    """
    rows = _bucketed(rows, ts, bucket_s)
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(F.col(ts), *[F.col(c) for c in order])
    # One sorted pass gives each row its predecessor and marks the bucket's
    # last row (no successor); those last rows are the one-row summaries
    # handed to the next bucket.
    with_lag = rows.select("*", *[F.lag(c).over(in_bucket).alias(f"_lag_{c}") for c in [ts] + carry],
                           F.lead(ts).over(in_bucket).isNull().alias("_is_last"))
    last = with_lag.where("_is_last").select(
        key, (F.col("_bucket") + 1).alias("_bucket"), *[F.col(c).alias(f"_last_{c}") for c in [ts] + carry])
    joined = with_lag.join(last, [key, "_bucket"], "left")
    first_in_bucket = F.col(f"_lag_{ts}").isNull()
    out = joined.select(
        *rows.columns,
        *[F.when(first_in_bucket, F.col(f"_last_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
          for c in [ts] + carry])
    return out.drop("_bucket")


def gap_sessions(rows: DataFrame, key: str, ts: str, order: list[str], gap_s: int,
                 bucket_s: int = BUCKET_SECONDS, distinct: bool = False) -> DataFrame:
    """Add ``session_start``: rows of one ``key`` form a session while each
    follows the previous one by at most ``gap_s`` seconds.

    Starts after a gap inside a (key, bucket) are found there. Whether a bucket's first row goes on with an
    earlier session is told by one summary row per (key, bucket), so the rows are shuffled once.
    With ``distinct``, equal rows count once; they meet in the same shuffle.
    """
    if bucket_s < gap_s:
        raise ValueError("bucket_s must be at least gap_s")
    bucketed = _bucketed(rows, ts, bucket_s)
    if distinct:
        bucketed = bucketed.repartition(key, "_bucket").distinct()
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(F.col(ts), *[F.col(c) for c in order])
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after_gap = bucketed.select(
        "*", F.when(F.col(ts) - F.lag(ts).over(in_bucket) > gap_s, F.col(ts)).alias("_start"),
        F.first(ts).over(upto).alias("_first"), F.lead(ts).over(in_bucket).isNull().alias("_is_last"))
    running = after_gap.withColumn("_running", F.max("_start").over(upto))
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    since_last = F.col("_first") - F.lag(ts).over(by_bucket)
    opened = running.where("_is_last").select(
        key, "_bucket", "_running", F.when(since_last.isNull() | (since_last > gap_s), F.col("_first")).alias("_opened"))
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    carried = opened.select(key, "_bucket", F.coalesce(
        "_opened", F.max(F.greatest("_running", "_opened")).over(earlier)).alias("_carry"))
    joined = running.join(carried, [key, "_bucket"], "left")
    return joined.select(*rows.columns, F.coalesce("_running", "_carry", "_first").alias("session_start"))
