"""The report layer: revenue by country, month, quarter and product.

Each report left-joins the stored sales fact to one stored dimension and
aggregates. Dimension tables are small next to the fact (one row per date,
place, product); they are broadcast only under a checked row count, and
otherwise joined by shuffle. Every report sums exact cents (see
``cartstar.functions.money``) and casts to double once at the end.

A fact key without a dimension row (for instance a location whose NULL postal
code became 'Undefined' only in the fact) keeps NULL attributes and lands in
the report's NULL group; a dimension key listed twice counts its lines twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartstar.functions.calendar import unpadded_date_key
from cartstar.functions.money import exact_sum
from cartstar.operators.lookups import left_lookup


def revenue_by_country(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Sale lines (counted where the country is known) and revenue rounded to
    cents per country name, NULL country included."""
    joined = left_lookup(fact.select("location_key", "total_price"),
                         dim_location.select("location_key", "country_name"), "location_key")
    return joined.groupBy("country_name").agg(
        F.count("country_name").alias("num_product"),
        F.round(exact_sum(F.col("total_price")), 2).alias("total_revenue"))


def _by_calendar(fact: DataFrame, dim_date: DataFrame, keys: list[str]) -> DataFrame:
    joined = left_lookup(fact.select("date_key", "total_price"),
                         dim_date.select("date_key", *keys), "date_key")
    return joined.groupBy(*keys).agg(exact_sum(F.col("total_price")).alias("total_revenue"))


def revenue_by_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue per calendar year and month."""
    return _by_calendar(fact, dim_date, ["year", "month"])


def revenue_by_quarter(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue per calendar year and quarter."""
    return _by_calendar(fact, dim_date, ["year", "quarter"])


def revenue_by_product(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue per product name; ids sharing one name are merged."""
    joined = left_lookup(fact.select("product_key", "total_price"),
                         dim_product.select("product_key", "product_name"), "product_key")
    return joined.groupBy("product_name").agg(exact_sum(F.col("total_price")).alias("total_revenue"))


def revenue_by_month_legacy_keys(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly revenue joined on unpadded (legacy) date keys: 11 January and
    1 November share '2020111', so when both dates occur a line counts in
    both months. Kept to reconcile with figures produced on legacy keys."""
    def legacy(df: DataFrame) -> DataFrame:
        day = F.to_date(F.col("date_key"), "yyyyMMdd")
        return df.withColumn("legacy_key", unpadded_date_key(day))
    facts = legacy(fact.select("date_key", "total_price")).select("legacy_key", "total_price")
    dates = legacy(dim_date.select("date_key", "year", "month")).select("legacy_key", "year", "month")
    joined = left_lookup(facts, dates, "legacy_key")
    return joined.groupBy("year", "month").agg(exact_sum(F.col("total_price")).alias("total_revenue"))
