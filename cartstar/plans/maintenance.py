"""Keeping stored tables current without rebuilding everything.

Merges replace a stored table by a new whole version: the rows whose keys
are untouched are carried over, the rest come from the new input. The result
is deterministic (ties are broken by value, never by arrival), so running a
merge twice on the same input leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartstar.functions.alloys import UNDEFINED
from cartstar.plans.transform import PLACE_FIELDS, seen_product_ids

# 86400 seconds per day; date bounds are whole UTC days.
SECONDS_PER_DAY = 86400


def product_names(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per product id seen: its catalogue name when there is exactly
    one, the least name when there are several, 'Undefined' when none."""
    ids = seen_product_ids(events)
    names = catalog.where(F.col("product_name").isNotNull()).groupBy("product_id") \
        .agg(F.min("product_name").alias("product_name"))
    return ids.join(names, "product_id", "left").select(
        F.col("product_id").alias("product_key"),
        F.coalesce(F.col("product_name"), F.lit(UNDEFINED)).alias("product_name"))


def upsert(current: DataFrame | None, updates: DataFrame, key: str) -> DataFrame:
    """Insert new keys and overwrite changed rows; keys absent from the
    updates keep their stored row."""
    if current is None:
        return updates
    kept = current.join(updates.select(key), key, "left_anti")
    return kept.unionByName(updates)


def one_place_per_ip(geo: DataFrame) -> DataFrame:
    """One row per address: its listing, or the least of its differing
    listings taken as a whole row."""
    place = F.struct(*[F.col(c) for c in PLACE_FIELDS])
    chosen = geo.groupBy("ip").agg(F.min(place).alias("place"))
    return chosen.select("ip", *[F.col(f"place.{c}").alias(c) for c in PLACE_FIELDS])


def date_range_seconds(start: str, end: str) -> tuple[int, int]:
    """Epoch-second bounds [low, high) of the inclusive UTC date range."""
    import datetime as dt
    first = dt.date.fromisoformat(start)
    last = dt.date.fromisoformat(end)
    epoch = dt.date(1970, 1, 1)
    return (first - epoch).days * SECONDS_PER_DAY, ((last - epoch).days + 1) * SECONDS_PER_DAY


def date_keys_between(start: str, end: str) -> tuple[str, str]:
    return start.replace("-", ""), end.replace("-", "")
