"""Business analytics over the star schema and the event log.

Reports on revenue (by visitor, currency, country, alloy, diamond, band,
day), traffic (by hour, country, funnel step), products (conversion, pairs,
top sellers, price outliers) and buyers (repeat buyers, cohorts, basket
size, cart abandonment).

Scale notes, applying throughout:

* Replayed events are removed by counting distinct event ids, or by
  deduplicating on ``event_id`` only the subset a report needs.
* Aggregations run with map-side partial aggregation, so a hot key (the
  shared proxy address, a best-selling product) is combined inside each task
  before the shuffle and never gathers its raw rows in one place.
* Windows run over already-aggregated rows (one per product, country or
  day) or over the raw events of one (address, day), never over all raw
  events of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartstar.functions.calendar import SECONDS_PER_DAY, day_of_week, hour_of_day, utc_date, year_month
from cartstar.functions.money import exact_sum, joined_parts, sum_parts
from cartstar.operators.dedup import one_row_per_event
from cartstar.operators.latest import latest_before
from cartstar.operators.lookups import left_lookup
from cartstar.operators.options import has_elements
from cartstar.plans.transform import CHECKOUT, UNDEFINED

VIEW = "view_product"
ADD_TO_CART = "add_to_cart"
BEGIN_CHECKOUT = "begin_checkout"


# ------------------------------------------------------------------ revenue


def visitor_value(lines: DataFrame) -> DataFrame:
    """Revenue and sale lines per visitor address (NULL shown as 'Undefined')."""
    return lines.groupBy("ip").agg(F.count(F.lit(1)).alias("lines"),
                                   exact_sum(F.col("total_price")).alias("revenue"))


def currency_mix_by_country(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Lines and revenue per country and shop currency."""
    joined = left_lookup(fact.select("location_key", "currency", "total_price"),
                         dim_location.select("location_key", "country_name"), "location_key")
    return joined.groupBy("country_name", "currency").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum(F.col("total_price")).alias("revenue"))


PRICE_BANDS = [("under_100", None, 100), ("100_500", 100, 500), ("500_1000", 500, 1000),
               ("1000_5000", 1000, 5000), ("5000_plus", 5000, None)]


def price_band(total: F.Column) -> F.Column:
    """The US-dollar band of a line total; 'unknown' for NULL."""
    expr = F.when(total.isNull(), F.lit("unknown"))
    for name, low, high in PRICE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (total >= low)
        if high is not None:
            cond = cond & (total < high)
        expr = expr.when(cond, F.lit(name))
    return expr


def price_band_mix(fact: DataFrame) -> DataFrame:
    """Lines and revenue per line-total band."""
    return (fact.select(price_band(F.col("total_price")).alias("band"), "total_price")
            .groupBy("band").agg(F.count(F.lit(1)).alias("lines"),
                                 exact_sum(F.col("total_price")).alias("revenue")))


def revenue_by_country_month(fact: DataFrame, dim_location: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Lines and revenue per country, year and month."""
    joined = left_lookup(fact.select("location_key", "date_key", "total_price"),
                         dim_location.select("location_key", "country_name"), "location_key")
    joined = left_lookup(joined, dim_date.select("date_key", "year", "month"), "date_key")
    return joined.groupBy("country_name", "year", "month").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum(F.col("total_price")).alias("revenue"))


def revenue_by_alloy(fact: DataFrame, dim_alloy: DataFrame) -> DataFrame:
    """Lines, units and revenue per normalized alloy name."""
    joined = left_lookup(fact.select("alloy_key", "amount", "total_price"),
                         dim_alloy.select("alloy_key", "alloy_name"), "alloy_key")
    return joined.groupBy("alloy_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("bigint").alias("units"),
        exact_sum(F.col("total_price")).alias("revenue"))


def revenue_by_diamond(fact: DataFrame, dim_diamond: DataFrame) -> DataFrame:
    """Lines and revenue per raw diamond label, through the dimension as built."""
    joined = left_lookup(fact.select("diamond_key", "total_price"),
                         dim_diamond.select("diamond_key", "diamond_value_label"), "diamond_key")
    return joined.groupBy("diamond_value_label").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum(F.col("total_price")).alias("revenue"))


def revenue_by_stone_and_pearl(events: DataFrame, rates: DataFrame, geo: DataFrame,
                               rates_rows: int | None = None) -> DataFrame:
    """Revenue and sale lines per stone and pearl colour chosen on purchased
    items, on the sales fact's lines and dollar totals.

    A line's stone is the greatest value of its options labelled ``stone...``
    and its pearl colour the greatest of those labelled ``pear``, taken like
    the fact's alloy and diamond (per item first, then per line); lines
    without one show 'Undefined'.
    """
    from cartstar.operators.flatten import cart_items
    from cartstar.operators.options import greatest_with_fallback
    from cartstar.plans.transform import LINE_KEYS, enrich_lines
    items = cart_items(events.where(F.col("collection") == CHECKOUT), ["time_stamp", "ip"]) \
        .where(has_elements(F.col("item.option")))
    options = F.col("item.option")
    picked = items.select(
        "time_stamp", "ip",
        *[F.col(f"item.{c}").alias(c) for c in ("product_id", "price", "amount", "currency")],
        greatest_with_fallback(options, lambda label: label == F.lit("alloy"), None).alias("alloy_value"),
        greatest_with_fallback(options, lambda label: label == F.lit("diamond"), None).alias("diamond_value"),
        greatest_with_fallback(options, lambda label: label.startswith("stone"), None).alias("stone"),
        greatest_with_fallback(options, lambda label: label == F.lit("pear"), None).alias("pearl"))
    lines = picked.groupBy(*LINE_KEYS).agg(*[F.max(c).alias(c) for c in
                                            ("alloy_value", "diamond_value", "stone", "pearl")])
    enriched = enrich_lines(lines, rates, geo, rates_rows=rates_rows, carry=("stone", "pearl"))
    return enriched.groupBy(F.coalesce(F.col("stone"), F.lit(UNDEFINED)).alias("stone"),
                            F.coalesce(F.col("pearl"), F.lit(UNDEFINED)).alias("pearl")).agg(
        F.count(F.lit(1)).alias("lines"), exact_sum(F.col("total_price")).alias("revenue"))


def top_products(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the highest revenue (ties by lower key).

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of ``k`` rows per partition, so no task sees more than its share.
    """
    per_product = (fact.groupBy("product_key")
                   .agg(exact_sum(F.col("total_price")).alias("revenue"), F.count(F.lit(1)).alias("lines"))
                   .where(F.col("revenue").isNotNull()))
    top = per_product.orderBy(F.col("revenue").desc(), F.col("product_key").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_key").asc())))
    return ranked.select(F.col("rank").cast("int"), "product_key", "revenue", "lines")


def country_product_share(fact: DataFrame, dim_location: DataFrame, k: int = 5) -> DataFrame:
    """Per country, the ``k`` best-selling products and their revenue share.

    The window runs over one row per (country, product), after aggregation.
    """
    joined = left_lookup(fact.select("location_key", "product_key", "total_price"),
                         dim_location.select("location_key", "country_name"), "location_key")
    exact, large = sum_parts(F.col("total_price"))
    pairs = (joined.groupBy("country_name", "product_key").agg(exact.alias("exact"), large.alias("large"))
             .withColumn("revenue", joined_parts(F.col("exact"), F.col("large"))).where(F.col("revenue").isNotNull()))
    by_country = Window.partitionBy("country_name")
    total = joined_parts(F.sum("exact").over(by_country), F.sum("large").over(by_country))
    best_first = by_country.orderBy(F.col("revenue").desc(), F.col("product_key").asc())
    ranked = pairs.select("country_name", "product_key", "revenue", total.alias("total"),
                          F.row_number().over(best_first).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "country_name", F.col("rank").cast("int"), "product_key", "revenue",
        F.when(F.col("total") != 0, F.col("revenue") / F.col("total")).alias("share"))


def revenue_rollup(fact: DataFrame, dim_location: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue by country, year and quarter with subtotals and a grand total.

    ``level`` is 3 for full detail down to 0 for the grand total, so a
    subtotal's NULLs are told apart from a genuinely NULL country.
    """
    joined = left_lookup(fact.select("location_key", "date_key", "total_price"),
                         dim_location.select("location_key", "country_name"), "location_key")
    joined = left_lookup(joined, dim_date.select("date_key", "year", "quarter"), "date_key")
    rolled = joined.rollup("country_name", "year", "quarter").agg(
        F.grouping_id("country_name", "year", "quarter").alias("gid"),
        F.count(F.lit(1)).alias("lines"), exact_sum(F.col("total_price")).alias("revenue"))
    level = (F.lit(3) - F.col("gid").bitwiseAND(1) - F.shiftright(F.col("gid"), 1).bitwiseAND(1)
             - F.shiftright(F.col("gid"), 2).bitwiseAND(1)).cast("int")
    return rolled.select(level.alias("level"), "country_name", "year", "quarter", "lines", "revenue")


def daily_revenue_rolling(fact: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue with a trailing ``days``-day total.

    Each day's revenue is fanned out to the ``days`` dates it contributes to
    and summed there, a distributed join-free form of the trailing window.
    """
    exact, large = sum_parts(F.col("total_price"))
    daily = fact.groupBy("date_key").agg(F.count(F.lit(1)).alias("lines"), exact.alias("exact"), large.alias("large"))
    day = F.datediff(F.to_date(F.col("date_key"), "yyyyMMdd"), F.lit("1970-01-01").cast("date"))
    spread = daily.select(F.explode(F.sequence(day, day + (days - 1))).alias("day"), "exact", "large")
    trailing = spread.groupBy("day").agg(joined_parts(F.sum("exact"), F.sum("large")).alias("trailing"))
    with_day = daily.withColumn("day", day)
    revenue = joined_parts(F.col("exact"), F.col("large"))
    return with_day.join(trailing, "day", "left").select(
        "date_key", "lines", F.coalesce(revenue, F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("trailing"), F.lit(0.0)).alias("revenue_7d"))


def price_anomalies(fact: DataFrame, factor: float = 5.0) -> DataFrame:
    """Sale lines whose dollar unit price is more than ``factor`` times off
    the exact median unit price of their product.

    The exact median comes from counts per distinct unit price, not from
    raw rows: a product's lines are first reduced to (unit price, count)
    pairs, and a running count over those pairs locates the middle rank(s).
    No task ever holds a hot product's raw lines.
    """
    priced = (fact.where(F.col("total_price").isNotNull() & (F.col("amount") > 0))
              .withColumn("unit_usd", F.col("total_price") / F.col("amount")))
    counts = priced.groupBy("product_key", "unit_usd").agg(F.count(F.lit(1)).alias("n"))
    by_product = Window.partitionBy("product_key")
    ordered = by_product.orderBy("unit_usd").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = counts.select(
        "product_key", "unit_usd", "n",
        F.sum("n").over(ordered).alias("upto"),
        F.sum("n").over(by_product).alias("total"))
    # Middle ranks (1-based): lo = (total + 1) div 2, hi = total div 2 + 1.
    lo = F.floor((F.col("total") + 1) / 2)
    hi = F.floor(F.col("total") / 2) + 1

    def covers(rank):
        return (F.col("upto") - F.col("n") < rank) & (F.col("upto") >= rank)

    medians = (cumulative.groupBy("product_key").agg(
        F.max(F.when(covers(lo), F.col("unit_usd"))).alias("lo_value"),
        F.max(F.when(covers(hi), F.col("unit_usd"))).alias("hi_value"))
        .select("product_key", ((F.col("lo_value") + F.col("hi_value")) / 2).alias("median_usd")))
    flagged = priced.join(medians, "product_key")
    outlier = (F.col("unit_usd") > factor * F.col("median_usd")) | (F.col("unit_usd") < F.col("median_usd") / factor)
    return flagged.where(outlier).select("product_key", "date_key", "price", "amount", "currency",
                                         "unit_usd", "median_usd")


# ------------------------------------------------------------------ traffic


def hourly_traffic(events: DataFrame) -> DataFrame:
    """Events and visitors per UTC hour of day, day of week and event type."""
    keyed = events.select(hour_of_day(F.col("time_stamp")).alias("hour_of_day"),
                          day_of_week(utc_date(F.col("time_stamp"))).alias("day_of_week"),
                          "collection", "event_id", "ip")
    return keyed.groupBy("hour_of_day", "day_of_week", "collection").agg(
        F.count_distinct("event_id").alias("events"), F.count_distinct("ip").alias("visitors"))


def place_events(events: DataFrame, geo: DataFrame) -> DataFrame:
    """Events with a ``country_name`` per matching IP-lookup country.

    The lookup is first reduced to distinct (ip, country) pairs, so an
    address listed twice with one country does not double its events.
    """
    countries = geo.select("ip", F.when(F.col("country_name").isNull() | (F.col("country_name") == "-"),
                                        F.lit(UNDEFINED)).otherwise(F.col("country_name"))
                           .alias("geo_country")).distinct().withColumnRenamed("ip", "geo_ip")
    joined = left_lookup(events, countries, events["ip"] == countries["geo_ip"])
    return joined.withColumn("country_name", F.coalesce(F.col("geo_country"), F.lit(UNDEFINED))) \
        .drop("geo_ip", "geo_country")


def traffic_by_country(events: DataFrame, geo: DataFrame) -> DataFrame:
    """Events and visitors per country and event type."""
    placed = place_events(events.select("event_id", "ip", "collection"), geo)
    return placed.groupBy("country_name", "collection").agg(
        F.count_distinct("event_id").alias("events"), F.count_distinct("ip").alias("visitors"))


def funnel_by_day(events: DataFrame) -> DataFrame:
    """Distinct visitors per UTC date who viewed, carted, began and completed checkout.

    Visitors are deduplicated per (date, step) first; the final aggregation
    then only counts rows.
    """
    steps = [("viewed", VIEW), ("carted", ADD_TO_CART), ("began", BEGIN_CHECKOUT), ("bought", CHECKOUT)]
    visits = (events.where(F.col("ip").isNotNull())
              .select(utc_date(F.col("time_stamp")).alias("event_date"), "collection", "ip"))
    days = visits.select("event_date").distinct()
    distinct_steps = (visits.where(F.col("collection").isin([c for _, c in steps]))
                      .distinct()
                      .groupBy("event_date")
                      .agg(*[F.count_if(F.col("collection") == c).alias(n) for n, c in steps]))
    joined = days.join(distinct_steps, "event_date", "left")
    return joined.select("event_date", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
                                         for n, _ in steps])


# ------------------------------------------------------------------ products


def product_conversion(events: DataFrame) -> DataFrame:
    """Views, cart additions and purchases per product, and view-to-purchase rate."""
    touches = events.where(F.col("collection").isin(VIEW, ADD_TO_CART, CHECKOUT)).select(
        "event_id", "collection",
        F.when(F.col("collection") == CHECKOUT,
               F.array_distinct(F.coalesce(F.col("cart_products.product_id"), F.array().cast("array<bigint>"))))
        .otherwise(F.array(F.col("product_id"))).alias("pids"))
    rows = (touches.select("event_id", "collection", F.explode("pids").alias("product_id"))
            .where(F.col("product_id").isNotNull()).distinct())
    counted = rows.groupBy("product_id").agg(
        F.count_if(F.col("collection") == VIEW).alias("views"),
        F.count_if(F.col("collection") == ADD_TO_CART).alias("carts"),
        F.count_if(F.col("collection") == CHECKOUT).alias("purchases"))
    return counted.select(
        "product_id", "views", "carts", "purchases",
        F.when(F.col("views") > 0, F.col("purchases") / F.col("views")).alias("conversion"))


def distinct_orders(events: DataFrame, require_ip: bool = False, require_items: bool = False) -> DataFrame:
    """Completed checkouts, one row per event id (copies are identical)."""
    orders = events.where(F.col("collection") == CHECKOUT)
    if require_ip:
        orders = orders.where(F.col("ip").isNotNull())
    if require_items:
        orders = orders.where(has_elements(F.col("cart_products")))
    return one_row_per_event(orders)


def product_pairs(events: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of different products bought in the same order, in at least
    ``min_orders`` orders.

    A pair can only reach ``min_orders`` if both products do, so products
    bought in fewer orders are removed from every basket before pairs are
    formed. Pairs are then formed inside each basket (a cart's own product
    list) and counted with partial aggregation.
    """
    orders = distinct_orders(events).select(
        "event_id",
        F.array_sort(F.array_distinct(F.filter(F.col("cart_products.product_id"), lambda x: x.isNotNull())))
        .alias("basket"))
    frequent = (orders.select(F.explode("basket").alias("product_id"))
                .groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_orders).select("product_id"))
    membership = orders.select("event_id", F.explode("basket").alias("product_id")) \
        .join(frequent, "product_id", "left_semi")
    baskets = (membership.groupBy("event_id").agg(F.array_sort(F.collect_list("product_id")).alias("basket"))
               .where(F.size("basket") >= 2))
    n = F.size("basket")
    pairs = baskets.select(F.explode(F.flatten(F.transform(
        F.sequence(F.lit(0), n - 2),
        lambda i: F.transform(F.sequence(i + 1, n - 1),
                              lambda j: F.struct(F.element_at("basket", i + 1).alias("product_a"),
                                                 F.element_at("basket", j + 1).alias("product_b")))))).alias("p"))
    return (pairs.groupBy(F.col("p.product_a").alias("product_a"), F.col("p.product_b").alias("product_b"))
            .agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") >= min_orders))


def option_popularity(events: DataFrame) -> DataFrame:
    """Items and distinct products per (option label, value) on purchased items."""
    items = distinct_orders(events).select(F.explode("cart_products").alias("item"))
    pairs = items.select(
        F.col("item.product_id").alias("product_id"),
        F.explode(F.array_distinct(F.col("item.option"))).alias("opt"))
    return pairs.groupBy(F.col("opt.option_label").alias("option_label"),
                         F.col("opt.value_label").alias("value_label")).agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("product_id").alias("products"))


# ------------------------------------------------------------------ buyers


def basket_size_stats(events: DataFrame) -> DataFrame:
    """Monthly orders, items and units per completed checkout."""
    orders = distinct_orders(events, require_items=True).select(
        year_month(utc_date(F.col("time_stamp"))).alias("year_month"),
        F.size("cart_products").alias("items"),
        F.col("cart_products.amount").alias("amounts"))
    per_order = orders.select(
        "year_month", "items",
        F.aggregate(F.filter("amounts", lambda a: a.isNotNull()), F.lit(0).cast("bigint"),
                    lambda acc, a: acc + a).alias("units"),
        F.exists("amounts", lambda a: a.isNotNull()).alias("has_units"))
    return per_order.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items").cast("bigint").alias("items"),
        (F.sum("items") / F.count(F.lit(1))).alias("avg_items"),
        F.max("items").cast("int").alias("max_items"),
        F.sum(F.when(F.col("has_units"), F.col("units"))).cast("bigint").alias("units"))


def repeat_buyers(events: DataFrame) -> DataFrame:
    """Orders, first and last order time per buying address."""
    orders = distinct_orders(events, require_ip=True, require_items=True)
    return orders.groupBy("ip").agg(
        F.count(F.lit(1)).alias("orders"),
        F.timestamp_seconds(F.min("time_stamp")).alias("first_order"),
        F.timestamp_seconds(F.max("time_stamp")).alias("last_order"),
    ).withColumn("is_repeat", F.col("orders") >= 2)


def first_purchase_cohorts(events: DataFrame) -> DataFrame:
    """Buyers per first-order month and months since it.

    Orders are reduced to distinct (ip, month) first; the first month per
    ip is an aggregation, joined back on ip (one row per ip).
    """
    orders = distinct_orders(events, require_ip=True, require_items=True)
    date = utc_date(F.col("time_stamp"))
    months = orders.select("ip", (F.year(date) * 12 + F.month(date) - 1).alias("m")).distinct()
    first = months.groupBy("ip").agg(F.min("m").alias("first_m"))
    joined = months.join(first, "ip")
    cohort = F.format_string("%04d-%02d", F.floor(F.col("first_m") / 12).cast("int"),
                             (F.col("first_m") % 12 + 1).cast("int"))
    return (joined.select(cohort.alias("cohort_month"),
                          (F.col("m") - F.col("first_m")).cast("int").alias("month_offset"), "ip")
            .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("buyers")))


def cart_abandonment(events: DataFrame, window_s: int = SECONDS_PER_DAY) -> DataFrame:
    """Monthly share of cart additions with no checkout from the same
    address within ``window_s`` seconds (inclusive).

    The next checkout of an address is found as the latest one in reversed
    time, in hourly buckets, so that a shared proxy address is split over
    many tasks. A checkout in the addition's own second counts.
    """
    reversed_time = (-F.col("time_stamp")).alias("reversed")
    relevant = events.where(F.col("ip").isNotNull())
    additions = one_row_per_event(relevant.where(F.col("collection") == ADD_TO_CART)) \
        .select("ip", "time_stamp", reversed_time)
    checkouts = relevant.where(F.col("collection") == CHECKOUT).select("ip", reversed_time)
    adds = latest_before(additions, checkouts, "ip", "reversed", [], window_s)
    converted = F.col("latest").isNotNull()
    monthly = adds.select(year_month(utc_date(F.col("time_stamp"))).alias("year_month"),
                          converted.alias("converted")).groupBy("year_month").agg(
        F.count(F.lit(1)).alias("additions"), F.count_if("converted").alias("converted"))
    return monthly.withColumn("abandonment_rate", 1 - F.col("converted") / F.col("additions"))


# ------------------------------------------------------------------ arrivals


def large_orders(checkouts: DataFrame, rates: DataFrame, threshold: float = 5000.0,
                 rates_rows: int | None = None) -> DataFrame:
    """Completed checkouts (one per event id) whose US-dollar value reaches
    ``threshold``. Every item counts, with or without options; an item's
    dollar value is NULL when its price, amount or rate is missing, and the
    order value sums the others."""
    from cartstar.plans.orders import order_values
    return order_values(checkouts, rates, rates_rows).where(F.col("order_usd") >= threshold) \
        .select("event_id", "time_stamp", "ip", "items", "priced_items", "order_usd")


LATE_AFTER_S = 3600
ARRIVAL_CHUNK_ROWS = 100_000


def late_arrivals(events: DataFrame, late_after_s: int = LATE_AFTER_S,
                  chunk_rows: int = ARRIVAL_CHUNK_ROWS) -> DataFrame:
    """Rows arriving more than ``late_after_s`` seconds behind the latest
    event time stored before them, per UTC date.

    Arrival order is the stored order: file path, then row position in the
    file. The running maximum over that order is a three-level prefix scan
    that never orders the whole log in one task: inside chunks of
    ``chunk_rows`` consecutive rows of a file (a window per chunk), across
    the chunks of one file (one summary row per chunk), and across files
    (one summary row per file).
    """
    rows = events.select(F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.row_index").alias("row"), "time_stamp") \
        .withColumn("chunk", F.floor(F.col("row") / chunk_rows))
    before_row = Window.partitionBy("file", "chunk").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    running = rows.withColumn("before_in_chunk", F.max("time_stamp").over(before_row))
    chunk_max = rows.groupBy("file", "chunk").agg(F.max("time_stamp").alias("chunk_max"))
    before_chunk = Window.partitionBy("file").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunk_max.select("file", "chunk", F.max("chunk_max").over(before_chunk).alias("before_chunk"))
    file_max = chunk_max.groupBy("file").agg(F.max("chunk_max").alias("file_max"))
    before_file = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = file_max.select("file", F.max("file_max").over(before_file).alias("before_file"))
    joined = left_lookup(left_lookup(running, chunks, ["file", "chunk"]), files, "file")
    before = F.greatest(F.col("before_in_chunk"), F.col("before_chunk"), F.col("before_file"))
    delay = before - F.col("time_stamp")
    late = joined.where(delay > late_after_s).select(utc_date(F.col("time_stamp")).alias("event_date"),
                                                     delay.alias("delay"))
    return late.groupBy("event_date").agg(F.count(F.lit(1)).alias("late_rows"),
                                          F.max("delay").cast("bigint").alias("max_delay_s"))
