"""Approximate answers that stay cheap on the whole log.

Distinct counts use sketches: each task builds one of bounded size per group,
and only sketches cross the shuffle. Theta sketches keep up to 8,192 whole
64-bit hashes, so counts below that are exact; the smaller HyperLogLog sketches
serve where every product needs one. Quantiles use Spark's
``percentile_approx`` (a Greenwald-Khanna summary per task, merged).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartstar.functions.calendar import utc_date
from cartstar.plans.analytics import VIEW, place_events

# log2 of the sketch's register count: 2^14 registers give ~0.8% standard error.
HLL_LG_K = 14


def hll_distinct(column: str, lg_k: int = HLL_LG_K) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k))


# log2 of the hashes a theta sketch keeps: 2^13 give about 1.1% standard error.
THETA_LG_K = 13


def theta_distinct(column: str) -> F.Column:
    """Estimated distinct values, exact for small counts. NULL isn't a value, an empty text is."""
    marked = F.concat(F.lit("="), F.col(column).cast("string"))  # sketches skip empty texts
    return F.theta_sketch_estimate(F.theta_sketch_agg(marked, THETA_LG_K))


def approx_daily_visitors(events: DataFrame) -> DataFrame:
    """Estimated distinct visitor addresses and exact event rows per UTC date."""
    dated = events.select(utc_date(F.col("time_stamp")).alias("event_date"), "ip")
    return dated.groupBy("event_date").agg(
        theta_distinct("ip").cast("double").alias("visitors_estimate"),
        F.count(F.lit(1)).alias("events"),
        F.count("ip").alias("_with_ip"),
    ).where(F.col("_with_ip") > 0).drop("_with_ip")


def approx_distinct_products_by_country(events: DataFrame, geo: DataFrame) -> DataFrame:
    """Estimated distinct products viewed per visitor country."""
    views = events.where((F.col("collection") == VIEW) & F.col("product_id").isNotNull()) \
        .select("ip", "product_id")
    placed = place_events(views, geo)
    return placed.groupBy("country_name").agg(theta_distinct("product_id").cast("double").alias("products_estimate"))


def approx_heavy_products(events: DataFrame, share: float = 0.01, lg_k: int = 12) -> DataFrame:
    """Products drawing at least ``share`` of all product views, with
    estimated view counts (distinct view event ids).

    One sketch per product and one for all views; a product is reported
    when its estimate reaches three quarters of ``share`` of the total
    estimate, midway between the must-report and must-not-report bounds.
    """
    views = events.where((F.col("collection") == VIEW) & F.col("product_id").isNotNull()) \
        .select("product_id", "event_id")
    per_product = views.groupBy("product_id").agg(F.hll_sketch_agg("event_id", lg_k).alias("sketch"))
    # The total is one number: merged sketches, estimated, returned to the driver.
    total = views.agg(hll_distinct("event_id", lg_k)).first()[0] or 0
    threshold = float(total) * 0.75 * share
    estimated = per_product.select("product_id", F.hll_sketch_estimate("sketch").cast("double").alias("views_estimate"))
    return estimated.where(F.col("views_estimate") >= F.lit(threshold))


def approx_price_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of parsed local prices per currency."""
    priced = fact.where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return priced.groupBy("currency").agg(F.count(F.lit(1)).alias("lines"), q.alias("q")).select(
        "currency", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
