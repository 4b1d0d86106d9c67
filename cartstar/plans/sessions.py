"""Browsing sessions and what happens in them.

A session is a maximal run of one visitor address's events in which each
event follows the previous one by at most thirty minutes. Sessions are cut
with ``cartstar.operators.sessions.gap_sessions``, which partitions by
(address, hour) so the shared proxy address does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartstar.operators.sessions import gap_sessions
from cartstar.plans.transform import CHECKOUT

SESSION_GAP_S = 1800
VIEW = "view_product"


def sessionize(events: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Events (one per id, with an address; copies are identical) tagged with their ``session_start``."""
    rows = events.where(F.col("ip").isNotNull()).select("event_id", "ip", "time_stamp", "collection", "product_id")
    return gap_sessions(rows, "ip", "time_stamp", ["event_id"], gap_s, distinct=True)


def sessions(events: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """One row per session: bounds, size, distinct products viewed, and
    whether it contains a completed checkout."""
    tagged = sessionize(events, gap_s)
    return tagged.groupBy("ip", "session_start").agg(
        F.max("time_stamp").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(F.col("collection") == VIEW, F.col("product_id"))).alias("products_viewed"),
        F.max(F.col("collection") == CHECKOUT).alias("purchased"),
    ).select("ip", F.timestamp_seconds("session_start").alias("session_start"),
             F.timestamp_seconds("session_end").alias("session_end"),
             "events", "products_viewed", "purchased")


def first_events(tagged: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` events of every session, with their 1-based ``step``.

    They are among the first ``n`` of each day, which are taken first, so a long session of a hot
    address is never one partition.
    """
    order = ["time_stamp", "event_id"]
    in_day = Window.partitionBy("ip", "session_start", "_day").orderBy(*order)
    daily = (tagged.withColumn("_day", F.floor(F.col("time_stamp") / 86400))
             .withColumn("_rank_in_day", F.row_number().over(in_day)).where(F.col("_rank_in_day") <= n))
    in_session = Window.partitionBy("ip", "session_start").orderBy(*order)
    return daily.select(*tagged.columns, F.row_number().over(in_session).alias("step")).where(F.col("step") <= n)


def _opened_by(tagged: DataFrame, column: str) -> DataFrame:
    """Every session with a column of its first event (by time, then event id), and whether it ended in a purchase."""
    return tagged.groupBy("ip", "session_start").agg(
        F.min(F.struct("time_stamp", "event_id", column))[column].alias(column),
        F.max(F.col("collection") == CHECKOUT).alias("purchased"))


def _conversion(opened: DataFrame, entry: str, purchases: str) -> DataFrame:
    return opened.groupBy(entry).agg(F.count(F.lit(1)).alias("sessions"), F.count_if("purchased").alias(purchases)) \
        .withColumn("conversion", F.col(purchases) / F.col("sessions"))


def session_entry_conversion(events: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Sessions, purchasing sessions and their share, by the event type that
    opened the session (first event by time, then event id)."""
    opened = _opened_by(sessionize(events, gap_s), "collection").withColumnRenamed("collection", "entry_collection")
    return _conversion(opened, "entry_collection", "purchasing_sessions")


def session_entry_category_conversion(events: DataFrame, categories: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """The same by the category of the product that the first event shows; 'Undefined' without one.

    ``categories`` has at most one row per product."""
    opened = _opened_by(sessionize(events, gap_s), "product_id").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("purchased").alias("purchases"))
    named = opened.join(categories.select("product_id", "category"), "product_id", "left")
    return named.groupBy(F.coalesce("category", F.lit("Undefined")).alias("category")).agg(
        F.sum("sessions").alias("sessions"), F.sum("purchases").alias("purchases")) \
        .withColumn("conversion", F.col("purchases") / F.col("sessions"))
