"""Value catalogues harvested from the event log.

These jobs list the distinct raw texts the cleaning rules act on (price
texts, alloy codes, option values) next to what the rules make of them, so a
data team can review the rules against the data. Each is one scan plus one
aggregation with map-side partial aggregation; the results are as small as
the number of distinct texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartstar.functions.alloys import normalize_alloy
from cartstar.functions.prices import parse_price
from cartstar.plans.transform import option_value_counts


def parsed_prices(events: DataFrame) -> DataFrame:
    """Every distinct non-NULL cart price text with its parsed value."""
    texts = (events.select(F.explode(F.col("cart_products.price")).alias("price_text"))
             .where(F.col("price_text").isNotNull()).distinct())
    price = parse_price(F.col("price_text"))
    return texts.select("price_text", price.alias("price"), price.isNotNull().alias("parse_ok"))


def normalized_alloys(events: DataFrame) -> DataFrame:
    """Every distinct raw alloy text (labelled values of event and cart
    options, and the wide alloy field of event options) with its display name."""
    labelled_event = F.transform(F.filter(F.col("option"), lambda o: o["option_label"] == F.lit("alloy")),
                                 lambda o: o["value_label"])
    wide_event = F.transform(F.col("option"), lambda o: o["alloy"])
    cart = F.flatten(F.transform(
        F.col("cart_products"),
        lambda item: F.coalesce(
            F.transform(F.filter(item["option"], lambda o: o["option_label"] == F.lit("alloy")),
                        lambda o: o["value_label"]),
            F.array().cast("array<string>"))))
    empty = F.array().cast("array<string>")
    raw = events.select(F.explode(F.array_union(
        F.array_union(F.coalesce(labelled_event, empty), F.coalesce(wide_event, empty)),
        F.coalesce(cart, empty))).alias("raw_value"))
    distinct = raw.where(F.col("raw_value").isNotNull()).distinct()
    return distinct.select("raw_value", normalize_alloy(F.col("raw_value")).alias("alloy_name"))


def option_values(events: DataFrame) -> DataFrame:
    """Raw alloy and diamond values from both option lists and encodings,
    with how many option elements yield each (NULL is a value too)."""
    return option_values_from_counts(option_value_counts(events))


def option_values_from_counts(counts: DataFrame) -> DataFrame:
    """The value catalogue from ``option_value_counts`` (both lists summed)."""
    return counts.groupBy("attribute", "raw_value").agg(F.sum("occurrences").cast("bigint").alias("occurrences"))
