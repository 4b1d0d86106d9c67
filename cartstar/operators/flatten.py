"""Unnesting the event log.

Events carry an ``option`` array and a ``cart_products`` array whose items
carry their own ``option`` array. These operators turn them into flat rows
with ``posexplode`` (a Generate node; NULL or empty arrays give no rows),
which runs inside the scan's stage without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cart_items(events: DataFrame, keep: list[str]) -> DataFrame:
    """One row per cart item: the ``keep`` event columns, ``item_position``
    (1-based) and the item struct as ``item``."""
    return (events.select(*keep, F.posexplode("cart_products").alias("item_index", "item"))
            .withColumn("item_position", (F.col("item_index") + 1).cast("int"))
            .drop("item_index"))


def cart_lines(events: DataFrame) -> DataFrame:
    """One row per cart item of every event, replays included."""
    items = cart_items(events, ["event_id", "time_stamp", "ip", "collection"])
    return items.select(
        "event_id", "time_stamp", "ip", "collection", "item_position",
        F.col("item.product_id").alias("product_id"),
        F.col("item.price").alias("price"),
        F.col("item.amount").alias("amount"),
        F.col("item.currency").alias("currency"),
        F.size("item.option").alias("option_count"),
    ).withColumn("option_count", F.when(F.col("option_count") >= 0, F.col("option_count")).cast("int"))


def option_rows(events: DataFrame) -> DataFrame:
    """One row per event-level option element, either encoding."""
    exploded = events.select("event_id", "time_stamp", "ip", "collection", "product_id",
                             F.posexplode("option").alias("option_index", "opt"))
    return exploded.select(
        "event_id", "time_stamp", "ip", "collection", "product_id",
        (F.col("option_index") + 1).cast("int").alias("option_position"),
        *[F.col(f"opt.{f}").alias(f) for f in
          ("option_label", "value_label", "alloy", "diamond", "pearlcolor", "stone")],
    )


def cart_option_rows(events: DataFrame) -> DataFrame:
    """Two-level flatten: one row per option of each cart item."""
    items = cart_items(events, ["event_id", "time_stamp", "ip", "collection"])
    exploded = items.select("event_id", "time_stamp", "ip", "collection", "item_position",
                            F.col("item.product_id").alias("product_id"),
                            F.col("item.price").alias("price"),
                            F.col("item.amount").alias("amount"),
                            F.col("item.currency").alias("currency"),
                            F.posexplode("item.option").alias("option_index", "opt"))
    return exploded.select(
        "event_id", "time_stamp", "ip", "collection", "item_position",
        "product_id", "price", "amount", "currency",
        (F.col("option_index") + 1).cast("int").alias("option_position"),
        F.col("opt.option_label").alias("option_label"),
        F.col("opt.value_label").alias("value_label"),
    )
