"""Every name a product has had, kept up delivery by delivery of the catalogue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartstar.functions.alloys import UNDEFINED
from cartstar.sources.store import TableStore

LAYER, TABLE = "history", "product_names"


def delivered_names(catalog: DataFrame) -> DataFrame:
    """One name per product of a catalogue: the greatest, or 'Undefined' without any."""
    return catalog.groupBy("product_id").agg(
        F.coalesce(F.max("product_name"), F.lit(UNDEFINED)).alias("product_name"))


def with_delivery(history: DataFrame, names: DataFrame, delivered: dt.date) -> DataFrame:
    """The history after a delivery.

    A version is open (``valid_to`` is NULL) while deliveries list the product under its name. A new name, or
    a delivery without the product, closes it. Closed versions never change.
    """
    day = F.lit(delivered)
    same = F.col("product_name") == F.col("new_name")
    open_now = history.where("valid_to IS NULL").select("product_id", "product_name", "valid_from")
    met = open_now.join(names.withColumnRenamed("product_name", "new_name"), "product_id", "full")
    before = F.when(F.col("product_name").isNotNull(), F.struct(
        "product_name", "valid_from", F.when(~F.coalesce(same, F.lit(False)), day).alias("valid_to")))
    after = F.when(F.col("new_name").isNotNull() & ~F.coalesce(same, F.lit(False)), F.struct(
        F.col("new_name").alias("product_name"), day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to")))
    versions = met.select("product_id", F.inline(F.array_compact(F.array(before, after))))
    return history.where("valid_to IS NOT NULL").unionByName(versions)


def take_in_catalog(store: TableStore, catalog: DataFrame, delivered: dt.date) -> DataFrame:
    """Bring the stored name history up to date with a whole catalogue and return it.

    Columns: product_id, product_name, valid_from, valid_to. Deliveries come in order of their dates; one
    that is older than the newest date in the history is refused. Repeating the last one changes nothing.
    """
    names = delivered_names(catalog)
    if not store.exists(LAYER, TABLE):
        first = names.select("product_id", "product_name", F.lit(delivered).alias("valid_from"),
                             F.lit(None).cast("date").alias("valid_to"))
        return store.replace(first, LAYER, TABLE)
    history = store.read(LAYER, TABLE)
    newest = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    if newest is not None and delivered < newest:
        raise ValueError(f"the delivery of {delivered} comes after one of {newest}")
    return store.replace(with_delivery(history, names, delivered), LAYER, TABLE)
