"""The transform layer: the sales fact, the behaviour fact and five dimensions.

Every function takes source DataFrames (read with the declared schemas of
``cartstar.sources.schemas``) and returns a DataFrame; nothing is collected.
Column names of the sources and event types are fixed by the log format.

Plan shape of the sales fact, the largest job:

1. Scan only ``time_stamp, ip, collection, cart_products`` with the event-type
   filter pushed into the Parquet reader.
2. ``posexplode`` the cart and reduce each item's options to its greatest
   alloy and diamond value with array functions, inside the scan stage.
3. One shuffle: group items into sale lines (partial aggregation map-side).
4. Broadcast-join the exchange rates (a checked, small lookup) and join the
   IP lookup (broadcast only under a checked size; otherwise a shuffle join,
   with AQE splitting the hot proxy address's partition).
5. Project keys and exact line totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartstar.functions.alloys import UNDEFINED, alloy_or_default, normalize_alloy
from cartstar.functions.calendar import calendar_columns, date_key, unpadded_date_key, utc_date
from cartstar.functions.keys import surrogate_key
from cartstar.functions.money import line_total, local_line_total
from cartstar.functions.prices import parse_price
from cartstar.operators.flatten import cart_items
from cartstar.operators.lookups import left_lookup
from cartstar.operators.options import (cart_values, event_values, greatest_labelled,
                                        greatest_with_fallback, has_elements)

CHECKOUT = "checkout_success"
PLACE_FIELDS = ["country_code", "country_name", "region_name", "city_name", "postal_code"]
LINE_KEYS = ["time_stamp", "ip", "product_id", "price", "amount", "currency"]
FACT_SALE_COLUMNS = ["date_key", "location_key", "product_key", "alloy_key", "diamond_key",
                     "price", "amount", "currency", "total_price"]
# Columns of behavior_log that the sales fact reads.
SALE_SOURCE_COLUMNS = ["time_stamp", "ip", "collection",
                       "cart_products.product_id", "cart_products.price", "cart_products.amount",
                       "cart_products.currency", "cart_products.option"]
UNKNOWN = "unknown"


# --------------------------------------------------------------------------
# Sale lines


def checkout_items(events: DataFrame, keep_optionless: bool = False) -> DataFrame:
    """Cart items of completed checkouts with their greatest raw alloy and
    diamond option values. Items without options are dropped unless
    ``keep_optionless``."""
    items = cart_items(events.where(F.col("collection") == CHECKOUT), ["time_stamp", "ip"])
    if not keep_optionless:
        items = items.where(has_elements(F.col("item.option")))
    return items.select(
        "time_stamp", "ip",
        F.col("item.product_id").alias("product_id"),
        F.col("item.price").alias("price"),
        F.col("item.amount").alias("amount"),
        F.col("item.currency").alias("currency"),
        greatest_labelled(F.col("item.option"), "alloy").alias("alloy_value"),
        greatest_labelled(F.col("item.option"), "diamond").alias("diamond_value"),
    )


def sale_lines_pivot(events: DataFrame, keep_optionless: bool = False, count_items: bool = False) -> DataFrame:
    """One row per sale line: checkout items equal in (time_stamp, ip,
    product_id, price text, amount, currency), NULLs equal, with the greatest
    raw alloy and diamond values of all their options.

    Replayed events fall into their original's line; two items that differ
    only in options merge too, and the two maxima may come from different
    items. The per-item maxima are taken before the shuffle, so only one
    row per item crosses it.
    """
    aggregates = [F.max("alloy_value").alias("alloy_value"), F.max("diamond_value").alias("diamond_value")]
    if count_items:
        aggregates.append(F.count(F.lit(1)).alias("items"))
    return checkout_items(events, keep_optionless).groupBy(*LINE_KEYS).agg(*aggregates)


def clean_place(field: Column) -> Column:
    """Placeholder dash and NULL become 'Undefined' (fact side)."""
    return F.when(field.isNull() | (field == "-"), F.lit(UNDEFINED)).otherwise(field)


def sale_lines(events: DataFrame, rates: DataFrame, geo: DataFrame,
               keep_optionless: bool = False, padded: bool = True,
               rates_rows: int | None = None) -> DataFrame:
    """Cleaned, enriched sale lines: the fact's columns plus the grouping
    values (``time_stamp``, ``ip``, ``price_text``) that the fact drops."""
    return enrich_lines(sale_lines_pivot(events, keep_optionless, count_items=True), rates, geo, padded,
                        rates_rows)


def enrich_lines(lines: DataFrame, rates: DataFrame, geo: DataFrame, padded: bool = True,
                 rates_rows: int | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Clean pivoted sale lines, look up rates and places, and key them.
    Columns named in ``carry`` pass through unchanged."""
    day = utc_date(F.col("time_stamp"))
    cleaned = lines.select(
        "time_stamp",
        F.coalesce(F.col("ip"), F.lit(UNDEFINED)).alias("ip"),
        (date_key(day) if padded else unpadded_date_key(day)).alias("date_key"),
        F.coalesce(F.col("product_id"), F.lit(0).cast("bigint")).alias("product_key"),
        F.col("price").alias("price_text"),
        parse_price(F.col("price")).alias("price_value"),
        "amount", "currency",
        alloy_or_default(F.col("alloy_value")).alias("alloy"),
        F.coalesce(F.col("diamond_value"), F.lit(UNDEFINED)).alias("diamond"),
        *([F.col("items")] if "items" in lines.columns else []),
        *carry,
    )
    rate_table = rates.select(F.col("currency_code"), F.col("exchange_rate_to_usd"))
    with_rate = left_lookup(cleaned, rate_table, cleaned["currency"] == rate_table["currency_code"],
                            known_rows=rates_rows)
    places = geo.select("ip", *PLACE_FIELDS).withColumnRenamed("ip", "geo_ip")
    with_place = left_lookup(with_rate, places, with_rate["ip"] == places["geo_ip"])
    rate = F.when(F.col("currency").isNull() | (F.col("currency") == ""),
                  F.lit(1).cast("decimal(14,11)")).otherwise(F.col("exchange_rate_to_usd"))
    return with_place.select(
        "time_stamp", "ip", "price_text",
        "date_key",
        surrogate_key(*[clean_place(F.col(f)) for f in PLACE_FIELDS]).alias("location_key"),
        "product_key",
        F.md5(F.col("alloy")).alias("alloy_key"),
        F.md5(F.col("diamond")).alias("diamond_key"),
        F.col("price_value").alias("price"),
        "amount", "currency",
        line_total(F.col("price_value"), F.col("amount"), rate).alias("total_price"),
        "alloy", "diamond",
        *([F.col("items")] if "items" in cleaned.columns else []),
        *carry,
    )


def fact_sale(events: DataFrame, rates: DataFrame, geo: DataFrame,
              keep_optionless: bool = False, padded: bool = True,
              rates_rows: int | None = None) -> DataFrame:
    """The sales fact: one row per sale line and matching IP-lookup row.

    Identical rows are distinct sales and are kept.
    """
    return sale_lines(events, rates, geo, keep_optionless, padded, rates_rows).select(*FACT_SALE_COLUMNS)


def price_rejects(lines: DataFrame) -> DataFrame:
    """Checkout items set aside because their price text does not parse,
    counted per text (NULL text included), with the sale lines they form.
    A line joined to two lookup rows is counted once."""
    per_line = lines.where(F.col("price").isNull()).dropDuplicates(["time_stamp", "ip", "product_key", "price_text",
                                                                     "amount", "currency"])
    return per_line.groupBy("price_text").agg(F.sum("items").cast("bigint").alias("items"),
                                              F.count(F.lit(1)).alias("lines"))


# --------------------------------------------------------------------------
# Dimensions


def dim_date(events: DataFrame) -> DataFrame:
    """Calendar attributes of every UTC date on which any event occurred.

    Dates are deduplicated as day numbers before any formatting, so the
    shuffle carries one small row per date and partition.
    """
    days = events.select(F.floor(F.col("time_stamp") / 86400).cast("int").alias("day")).distinct()
    date = F.date_from_unix_date(F.col("day"))
    cols = calendar_columns(date)
    return days.select(*[c.alias(n) for n, c in cols.items()])


def clean_place_dimension(field: Column) -> Column:
    """Placeholder dash becomes 'Undefined'; NULL stays NULL (dimension side)."""
    return F.when(field == "-", F.lit(UNDEFINED)).otherwise(field)


def dim_location(geo: DataFrame) -> DataFrame:
    """Distinct places of the whole IP lookup, keyed by a hash of five fields."""
    places = geo.select(*[clean_place_dimension(F.col(f)).alias(f) for f in PLACE_FIELDS]).distinct()
    return places.select(surrogate_key(*PLACE_FIELDS).alias("location_key"), *PLACE_FIELDS)


def seen_product_ids(events: DataFrame) -> DataFrame:
    """Distinct non-NULL product ids of events and cart items, any event type."""
    ids = events.select(F.array_union(
        F.when(F.col("product_id").isNotNull(), F.array(F.col("product_id")))
        .otherwise(F.array().cast("array<bigint>")),
        F.coalesce(F.filter(F.col("cart_products.product_id"), lambda x: x.isNotNull()),
                   F.array().cast("array<bigint>"))).alias("ids"))
    return ids.select(F.explode("ids").alias("product_id")).distinct()


def named_products(ids: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every product id, named from each matching catalogue row, else
    'Undefined'. An id listed twice in the catalogue gives two rows."""
    named = left_lookup(ids, catalog.select("product_id", "product_name"), "product_id")
    return named.select(F.col("product_id").alias("product_key"),
                        F.coalesce(F.col("product_name"), F.lit(UNDEFINED)).alias("product_name"))


def dim_product(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every product id seen, with its names."""
    return named_products(seen_product_ids(events), catalog)


def option_value_counts(events: DataFrame) -> DataFrame:
    """One scan of both option lists: how many option elements yield each
    raw value, per attribute (alloy, diamond) and list (event, cart).

    The dimensions of alloys and diamonds and the value catalogue are all
    derived from this small table, so the heavy nested columns are read once
    for all three.
    """
    both = events.select(
        event_values(F.col("option"), "alloy", "alloy").alias("event_alloy"),
        cart_values(F.col("cart_products"), "alloy").alias("cart_alloy"),
        event_values(F.col("option"), "diamond", "diamond").alias("event_diamond"),
        cart_values(F.col("cart_products"), "diamond").alias("cart_diamond"))
    def tag(attribute: str, source: str):
        return lambda v: F.struct(F.lit(attribute).alias("attribute"), F.lit(source).alias("source"),
                                  v.alias("raw_value"))

    tagged = F.flatten(F.array(*[
        F.transform(F.col(f"{source}_{attribute}"), tag(attribute, source))
        for attribute in ("alloy", "diamond") for source in ("event", "cart")]))
    rows = both.select(F.explode(tagged).alias("v")).select("v.*")
    return rows.groupBy("attribute", "source", "raw_value").agg(F.count(F.lit(1)).alias("occurrences"))


def dim_alloy_from_values(values: DataFrame) -> DataFrame:
    """The alloy dimension from ``option_value_counts``."""
    raw = values.where(F.col("attribute") == "alloy").select("raw_value").distinct()
    names = raw.select(alloy_or_default(F.col("raw_value")).alias("alloy_name")).distinct()
    return names.select(F.md5(F.col("alloy_name")).alias("alloy_key"), "alloy_name")


def dim_diamond_from_values(values: DataFrame) -> DataFrame:
    """The diamond dimension from ``option_value_counts``: cart values that
    are NULL read as 'unknown' before the distinct union."""
    diamonds = values.where(F.col("attribute") == "diamond")
    raw = diamonds.select(F.when((F.col("source") == "cart") & F.col("raw_value").isNull(), F.lit(UNKNOWN))
                          .otherwise(F.col("raw_value")).alias("raw_value")).distinct()
    label = F.coalesce(F.col("raw_value"), F.lit(UNDEFINED))
    return raw.select(F.md5(label).alias("diamond_key"), label.alias("diamond_value_label"))


def dim_alloy(events: DataFrame) -> DataFrame:
    """Distinct normalized alloy names from both option lists, with a hash key."""
    values = (events.select(F.array_union(event_values(F.col("option"), "alloy", "alloy"),
                                          cart_values(F.col("cart_products"), "alloy")).alias("v"))
              .select(F.explode("v").alias("raw_value")).distinct())
    names = values.select(alloy_or_default(F.col("raw_value")).alias("alloy_name")).distinct()
    return names.select(F.md5(F.col("alloy_name")).alias("alloy_key"), "alloy_name")


def dim_diamond(events: DataFrame) -> DataFrame:
    """Raw diamond labels from both option lists, keyed by hash.

    The distinct union is taken first and NULL is replaced by 'Undefined'
    afterwards without deduplicating again, so 'Undefined' can appear twice
    (once for NULL, once as a literal value).
    """
    values = (events.select(F.array_union(event_values(F.col("option"), "diamond", "diamond"),
                                          cart_values(F.col("cart_products"), "diamond", UNKNOWN)).alias("v"))
              .select(F.explode("v").alias("raw_value")).distinct())
    label = F.coalesce(F.col("raw_value"), F.lit(UNDEFINED))
    return values.select(F.md5(label).alias("diamond_key"), label.alias("diamond_value_label"))


# --------------------------------------------------------------------------
# Behaviour fact


BEHAVIOR_KEYS = ["time_stamp", "ip", "product_id", "price_value", "amount", "currency", "collection"]


def fact_behavior(events: DataFrame) -> DataFrame:
    """Cart lines and option choices of every event type.

    Rows come from cart item options (price and amount of the item) and
    event options (amount 0, price '0.00'). Each line takes the greatest
    value per attribute over its rows: ``value_label`` where the label
    matches, else the wide field. Because only maxima are kept, repeated
    rows cannot change a line, so the union needs no deduplicating shuffle;
    the per-item and per-event maxima are computed before the one shuffle.
    """
    def is_label(name):
        return lambda label: label == F.lit(name)

    def stone_label(label):
        return label.startswith("stone")

    rules = [("alloy", is_label("alloy"), "alloy"), ("diamond", is_label("diamond"), "diamond"),
             ("pearl", is_label("pear"), "pearlcolor"), ("stone", stone_label, "stone")]

    items = cart_items(events, ["time_stamp", "ip", "collection"]).where(has_elements(F.col("item.option")))
    item_rows = items.select(
        "time_stamp", "ip",
        F.col("item.product_id").alias("product_id"),
        parse_price(F.col("item.price")).alias("price_value"),
        F.col("item.amount").alias("amount"),
        F.col("item.currency").alias("currency"),
        "collection",
        *[greatest_with_fallback(F.col("item.option"), match, None).alias(name)
          for name, match, _ in rules])
    event_rows = events.where(has_elements(F.col("option"))).select(
        "time_stamp", "ip", "product_id",
        parse_price(F.lit("0.00")).alias("price_value"),
        F.lit(0).cast("bigint").alias("amount"),
        "currency", "collection",
        *[greatest_with_fallback(F.col("option"), match, wide).alias(name)
          for name, match, wide in rules])
    lines = (item_rows.unionByName(event_rows)
             .groupBy(*BEHAVIOR_KEYS)
             .agg(*[F.max(name).alias(name) for name, _, _ in rules]))
    return lines.select(
        "time_stamp", "ip", "product_id",
        F.col("price_value").alias("price"),
        "amount", "currency", "collection",
        F.coalesce(normalize_alloy(F.col("alloy")), F.lit(UNKNOWN)).alias("alloy"),
        "diamond", "pearl", "stone",
        local_line_total(F.col("price_value"), F.col("amount")).alias("total_price"),
    )
