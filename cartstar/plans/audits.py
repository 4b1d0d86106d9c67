"""Data-quality audits of the star schema and its inputs.

Each audit exposes one known way the source data or the models lose,
multiply or misstate revenue: repeated dimension keys, fact keys without a
dimension row, unknown currencies, misread prices, dropped items, colliding
legacy date keys, repeated IP listings, replayed events and uncatalogued
products. Audits aggregate before they join, so the joins see one row per
key value rather than one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartstar.functions.calendar import date_key, unpadded_date_key
from cartstar.functions.money import exact_sum, local_amount
from cartstar.functions.prices import parse_price
from cartstar.operators.lookups import maybe_broadcast
from cartstar.operators.options import has_elements
from cartstar.plans.transform import CHECKOUT

DIMENSION_KEYS = [("dim_date", "date_key"), ("dim_location", "location_key"),
                  ("dim_product", "product_key"), ("dim_alloy", "alloy_key"),
                  ("dim_diamond", "diamond_key")]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def audit_duplicate_keys(dims: dict[str, DataFrame]) -> DataFrame:
    """Dimension keys held by two or more rows of their dimension."""
    frames = []
    for dimension, key in DIMENSION_KEYS:
        counted = (dims[dimension].groupBy(F.col(key).cast("string").alias("key_value"))
                   .agg(F.count(F.lit(1)).alias("occurrences"))
                   .where(F.col("occurrences") >= 2))
        frames.append(counted.select(F.lit(dimension).alias("dimension"), "key_value", "occurrences"))
    return _union_all(frames)


def audit_orphan_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact key values with no row in their dimension, with their lines and revenue.

    One pass over the fact: its five key columns are stacked into
    (key_column, key_value) rows and reduced to one row per value (map-side
    partial aggregation), which then meets the stacked distinct keys of all
    five dimensions in a single anti-join.
    """
    stacked = ", ".join(f"'{key}', cast({key} as string)" for _, key in DIMENSION_KEYS)
    values = fact.select(F.expr(f"stack({len(DIMENSION_KEYS)}, {stacked}) as (key_column, key_value)"),
                         "total_price")
    per_value = values.groupBy("key_column", "key_value").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum(F.col("total_price")).alias("revenue"))
    known = _union_all([dims[dimension].select(F.lit(key).alias("key_column"),
                                               F.col(key).cast("string").alias("key_value"))
                        for dimension, key in DIMENSION_KEYS]).distinct()
    return per_value.join(known, ["key_column", "key_value"], "left_anti")


def audit_unknown_currencies(fact: DataFrame, rates: DataFrame, rates_rows: int | None = None) -> DataFrame:
    """Currency texts on sale lines that match no rate code exactly."""
    candidates = fact.where(F.col("currency").isNotNull() & (F.col("currency") != ""))
    codes = rates.select(F.col("currency_code").alias("currency"))
    unknown = candidates.join(maybe_broadcast(codes, rates_rows), "currency", "left_anti")
    amount = local_amount(F.col("price"), F.col("amount"))
    exact = F.sum(amount).cast(T.DoubleType())
    large = F.sum(F.when(amount.isNull(), F.col("price") * F.col("amount")))  # more digits than the exact type holds
    return unknown.groupBy("currency").agg(
        F.count(F.lit(1)).alias("lines"),
        F.when(large.isNull(), exact).otherwise(large + F.coalesce(exact, F.lit(0.0))).alias("local_amount"))


_DECIMAL_TAIL = "[.,٫]([0-9]{1,2})\\z"


def plain_price(text) -> F.Column:
    """Read a price the plain way: a final separator followed by one or two
    digits is the decimal point, every other non-digit is dropped."""
    has_tail = text.rlike(_DECIMAL_TAIL)
    head_digits = F.regexp_replace(F.regexp_replace(text, _DECIMAL_TAIL, ""), "[^0-9]", "")
    fraction = F.regexp_extract(text, _DECIMAL_TAIL, 1)
    with_tail = F.concat(F.when(head_digits == "", F.lit("0")).otherwise(head_digits), F.lit("."), fraction)
    digits = F.regexp_replace(text, "[^0-9]", "")
    return (F.when(has_tail, with_tail.try_cast(T.DoubleType()))
            .when(digits != "", digits.try_cast(T.DoubleType())))


def audit_ambiguous_prices(events: DataFrame) -> DataFrame:
    """Checkout price texts whose rule-based reading is NULL or differs from
    the plain decimal-point reading, with how many items carry each."""
    texts = (events.where(F.col("collection") == CHECKOUT)
             .select(F.explode(F.col("cart_products.price")).alias("price_text"))
             .where(F.col("price_text").isNotNull())
             .groupBy("price_text").agg(F.count(F.lit(1)).alias("items")))
    read = texts.select("price_text", parse_price(F.col("price_text")).alias("rule_price"),
                        plain_price(F.col("price_text")).alias("plain_price"), "items")
    return read.where(F.col("rule_price").isNull() | ~F.col("rule_price").eqNullSafe(F.col("plain_price")))


DROP_REASONS = ["empty_cart", "no_options", "price_unparsed", "unknown_currency", "null_amount"]


def audit_dropped_items(events: DataFrame, rates: DataFrame, rates_rows: int | None = None) -> DataFrame:
    """Checkout items lost by the fact or left without a dollar total, per
    reason; all five reasons are always present."""
    checkouts = events.where(F.col("collection") == CHECKOUT)
    # posexplode_outer keeps NULL or empty carts as one row with a NULL position.
    items = checkouts.select(F.posexplode_outer("cart_products").alias("pos", "item")).select(
        "pos", F.col("item.option").alias("option"), F.col("item.price").alias("price"),
        F.col("item.amount").alias("amount"), F.col("item.currency").alias("currency"))
    codes = rates.select(F.col("currency_code"), F.lit(True).alias("known"))
    matched = items.join(maybe_broadcast(codes, rates_rows), items["currency"] == codes["currency_code"], "left")
    is_item = F.col("pos").isNotNull()
    totals = matched.agg(
        F.count_if(~is_item).alias("empty_cart"),
        F.count_if(is_item & ~has_elements(F.col("option"))).alias("no_options"),
        F.count_if(is_item & parse_price(F.col("price")).isNull()).alias("price_unparsed"),
        F.count_if(is_item & F.col("currency").isNotNull() & (F.col("currency") != "")
                   & F.col("known").isNull()).alias("unknown_currency"),
        F.count_if(is_item & F.col("amount").isNull()).alias("null_amount"))
    stacked = ", ".join(f"'{r}', {r}" for r in DROP_REASONS)
    return totals.select(F.expr(f"stack({len(DROP_REASONS)}, {stacked}) as (reason, count)")) \
        .select("reason", F.col("count").cast("bigint").alias("count"))


def audit_date_key_collisions(events: DataFrame) -> DataFrame:
    """Observed dates whose unpadded key is shared with another observed date."""
    days = events.select(F.floor(F.col("time_stamp") / 86400).cast("int").alias("day")).distinct()
    day = F.date_from_unix_date(F.col("day"))
    keyed = days.select(unpadded_date_key(day).alias("unpadded_key"), date_key(day).alias("date_key"))
    shared = keyed.groupBy("unpadded_key").agg(F.count(F.lit(1)).alias("dates")).where(F.col("dates") > 1)
    return keyed.join(shared.select("unpadded_key"), "unpadded_key", "left_semi")


def audit_geo_duplicates(geo: DataFrame) -> DataFrame:
    """IP addresses listed more than once, with how many different places."""
    place = F.struct("country_code", "country_name", "region_name", "city_name", "postal_code")
    return (geo.groupBy("ip")
            .agg(F.count(F.lit(1)).alias("listings"), F.count_distinct(place).alias("places"))
            .where(F.col("listings") >= 2)
            .select("ip", "listings", "places", (F.col("places") > 1).alias("conflicting")))


def audit_replayed_events(events: DataFrame) -> DataFrame:
    """Events received more than once, with the number of copies and whether
    all copies are equal in every column.

    Copies are counted on the ids alone. Only rows of repeated ids are then
    taken whole: they agree if the smallest and the greatest of them are the
    same, which tells an empty list from a missing one.
    """
    repeated = events.groupBy("event_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    whole = F.struct(*events.columns)
    return events.join(repeated, "event_id").groupBy("event_id", "copies").agg(
        F.min("collection").alias("collection"), F.min("time_stamp").alias("time_stamp"),
        F.min(whole).eqNullSafe(F.max(whole)).alias("all_identical")).select(
        "event_id", "collection", "time_stamp", "copies", "all_identical")


def audit_uncatalogued_products(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product ids seen in events or carts with no catalogue row.

    event_rows counts log rows mentioning the id (once per row);
    checkout_items counts cart items with it on completed checkouts.
    """
    ids_of_row = F.array_distinct(F.filter(
        F.concat(F.array(F.col("product_id")),
                 F.coalesce(F.col("cart_products.product_id"), F.array().cast("array<bigint>"))),
        lambda x: x.isNotNull()))
    per_row = events.select(F.col("collection"), F.col("cart_products"),
                            F.explode(ids_of_row).alias("pid"))
    matches_in_cart = F.aggregate(
        F.col("cart_products"), F.lit(0),
        lambda acc, item: acc + F.when(item["product_id"] == F.col("pid"), 1).otherwise(0))
    checkout_items = F.when(F.col("collection") == CHECKOUT, F.coalesce(matches_in_cart, F.lit(0)))
    counted = per_row.select("pid", checkout_items.alias("items")).groupBy("pid").agg(
        F.count(F.lit(1)).alias("event_rows"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("checkout_items"))
    known = maybe_broadcast(catalog.select(F.col("product_id").alias("pid")).distinct())
    return (counted.join(known, "pid", "left_anti")
            .select(F.col("pid").alias("product_id"), "event_rows", "checkout_items"))


def currency_rate_coverage(fact: DataFrame, rates: DataFrame, rates_rows: int | None = None) -> DataFrame:
    """Per month of sale, how many sale lines carry a currency the rate
    lookup lacks (so no dollar total), and their share of the month's lines.
    A rising share means the lookup needs new codes."""
    codes = rates.select(F.col("currency_code").alias("currency"), F.lit(True).alias("known"))
    lines = fact.select(F.concat(F.substring("date_key", 1, 4), F.lit("-"), F.substring("date_key", 5, 2))
                        .alias("year_month"), "currency")
    joined = lines.join(maybe_broadcast(codes, rates_rows), "currency", "left")
    unrated = F.col("currency").isNotNull() & (F.col("currency") != "") & F.col("known").isNull()
    monthly = joined.groupBy("year_month").agg(F.count(F.lit(1)).alias("lines"),
                                               F.count_if(unrated).alias("unrated_lines"))
    return monthly.withColumn("unrated_share", F.col("unrated_lines") / F.col("lines"))
