"""Sharding by fixed virtual slots.

Records are hashed into a fixed number of slots. Bytes are summed per slot,
and a stored, versioned map says which shard each slot belongs to.
Rebalancing edits the map: slots move, records are never rehashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def virtual_slot(key: str, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame) -> DataFrame:
    """Bytes and rows per virtual slot of records(virtual_slot, size)."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def edited_map(loads: DataFrame, shards: int, previous: DataFrame | None = None, slots: int = SLOTS,
               slack: float = 0.01) -> DataFrame:
    """Assign every slot to a shard: (virtual_slot, shard, bytes, rows).

    Slots are taken from the heaviest down. A slot stays with its shard of the
    ``previous`` map while that shard is within ``slack`` of an equal share;
    otherwise, and without a previous map, it goes to the lightest shard.
    The fold runs over one row per slot, whatever the number of records.
    """
    spark = loads.sparkSession
    table = (spark.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
             .join(loads, "virtual_slot", "left").fillna(0, ["bytes", "rows"]))
    if previous is None:
        table = table.withColumn("old", F.lit(None).cast("int"))
    else:
        old = previous.select("virtual_slot", F.when(F.col("shard") < shards, F.col("shard").cast("int")).alias("old"))
        table = table.join(old, "virtual_slot", "left")
    ordered = table.agg(
        F.sort_array(F.collect_list(F.struct((-F.col("bytes")).alias("order"), "virtual_slot", "bytes", "rows", "old")))
        .alias("slots"), F.sum("bytes").alias("total"))
    share = F.col("total") * (1 + slack) / shards

    def place(state: Column, slot: Column) -> Column:
        lightest = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        stays = F.get(state["loads"], slot["old"]) + slot["bytes"] <= share
        shard = F.when(F.coalesce(stays, F.lit(False)), slot["old"]).otherwise(lightest)
        return F.struct(
            F.transform(state["loads"], lambda load, i: F.when(i == shard, load + slot["bytes"]).otherwise(load))
            .alias("loads"),
            F.concat(state["shards"], F.array(shard)).alias("shards"))

    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
                     F.array().cast("array<int>").alias("shards"))
    placed = ordered.select(F.explode(F.arrays_zip(
        F.col("slots"), F.aggregate("slots", start, place, lambda state: state["shards"]).alias("shard"))).alias("x"))
    return placed.select("x.slots.virtual_slot", "x.shard", "x.slots.bytes", "x.slots.rows")


def publish_map(slot_map: DataFrame, folder: str, version: int) -> None:
    """Store a map under its version; an existing version is never replaced."""
    slot_map.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """A stored map, as it was published."""
    return spark.read.parquet(f"{folder}/version={version}")


def shard_records(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add shard and slot (the record's place in its shard, from 0 without gaps).

    Takes the records that the map's row counts were taken from, with doc_id and
    virtual_slot. A shard holds its virtual slots one after the other, each
    ordered by doc_id, so places are numbered inside the small virtual slots
    and shifted by the rows before them.
    """
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slot_map.select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first"))
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id")
    return (records.withColumn("place", F.row_number().over(inside))
            .join(F.broadcast(offsets), "virtual_slot")  # one row per slot, a fixed number
            .withColumn("slot", F.col("first") + F.col("place") - 1).drop("first", "place"))
