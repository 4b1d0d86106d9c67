"""What products have cost over time, and what revenue would be at other exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartstar.functions.money import exact_sum, line_total
from cartstar.functions.prices import parse_price
from cartstar.operators.lookups import left_lookup
from cartstar.operators.runs import value_runs
from cartstar.plans.audits import plain_price
from cartstar.plans.transform import FACT_SALE_COLUMNS


def product_price_periods(events: DataFrame) -> DataFrame:
    """Periods of constant price per product and currency, as seen in carts.

    Every cart item with a readable price is a sighting. Where one second shows several prices, the
    lowest counts. A price that comes back after another one opens a new period.
    """
    items = events.select("time_stamp", F.explode("cart_products").alias("item")).select(
        "time_stamp", "item.product_id", F.coalesce("item.currency", F.lit("")).alias("code"),
        F.col("item.currency").isNull().alias("no_code"), parse_price(F.col("item.price")).alias("price"))
    keys = ["product_id", "code", "no_code"]
    sightings = items.where("product_id IS NOT NULL AND price IS NOT NULL").groupBy(*keys, "time_stamp").agg(
        F.min("price").alias("price"))
    return value_runs(sightings, keys, "time_stamp", "price").select(
        "product_id", F.when(~F.col("no_code"), F.col("code")).alias("currency"), "price",
        F.timestamp_seconds("run_start").alias("valid_from"), F.timestamp_seconds("run_end").alias("valid_to"))


def with_rate(lines: DataFrame, rates: DataFrame, rates_rows: int) -> DataFrame:
    """Add ``rate``, the dollars per unit of a line's ``currency``: 1 without a currency, NULL for an unknown one."""
    codes = rates.select("currency_code", "exchange_rate_to_usd")
    rate = F.when(F.coalesce("currency", F.lit("")) == "", F.lit(1).cast("decimal(14,11)")).otherwise(
        F.col("exchange_rate_to_usd"))
    return left_lookup(lines, codes, F.col("currency") == F.col("currency_code"), known_rows=rates_rows) \
        .withColumn("rate", rate).drop("currency_code", "exchange_rate_to_usd")


def restated_revenue(fact: DataFrame, rates: DataFrame, rates_rows: int) -> DataFrame:
    """Revenue per currency as the sales fact has it, and as it would be at other rates.

    One pass over the stored fact, which stays as it is. NULL and empty currencies are dollars and don't change.
    """
    lines = with_rate(fact.select("price", "amount", "currency", "total_price"), rates, rates_rows)
    restated = lines.withColumn("restated", line_total(F.col("price"), F.col("amount"), F.col("rate")))
    return restated.groupBy("currency").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum(F.col("total_price")).alias("revenue_now"),
        exact_sum(F.col("restated")).alias("revenue_restated"))


def corrected_sales(lines: DataFrame, rates: DataFrame, rates_rows: int) -> DataFrame:
    """The sales fact with price texts read the plain way, line by line.

    Takes enriched sale lines. ``price`` and ``total_price`` are the corrected ones; ``reported_price`` and
    ``reported_total`` are what the standard fact has.
    """
    priced = with_rate(lines, rates, rates_rows).withColumns({
        "reported_price": F.col("price"), "reported_total": F.col("total_price"), "price": plain_price(F.col("price_text"))})
    total = line_total(F.col("price"), F.col("amount"), F.col("rate"))
    return priced.withColumn("total_price", total).select(*FACT_SALE_COLUMNS, "reported_price", "reported_total")


def misread_revenue(corrected: DataFrame) -> DataFrame:
    """Per currency: sale lines, those whose price was misread, and revenue as reported and as corrected."""
    return corrected.groupBy("currency").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("price").eqNullSafe(F.col("reported_price"))).alias("misread"),
        exact_sum(F.col("reported_total")).alias("revenue_now"),
        exact_sum(F.col("total_price")).alias("revenue_corrected"))
