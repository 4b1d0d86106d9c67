"""Entry points: one function per job, taking ``(spark, source_dir)``.

``source_dir`` is the folder holding the four sources as
``<name>.parquet``. Jobs of the stored layers write their tables into the
session's warehouse (see ``cartstar.session.warehouse_root``) and return the
stored copy; the other jobs return a DataFrame that Spark computes when it
is written or collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartstar.operators import flatten
from cartstar.plans import harvest, transform
from cartstar.warehouse import Warehouse

# ---------------------------------------------------------------- flattening


def cart_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per cart item of every event."""
    wh = Warehouse(spark, source_dir)
    return flatten.cart_lines(wh.events(["event_id", "time_stamp", "ip", "collection",
                                         "cart_products.product_id", "cart_products.price",
                                         "cart_products.amount", "cart_products.currency",
                                         "cart_products.option"]))


def option_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per event-level option element."""
    wh = Warehouse(spark, source_dir)
    return flatten.option_rows(wh.events(["event_id", "time_stamp", "ip", "collection",
                                          "product_id", "option"]))


def cart_option_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per option of each cart item."""
    wh = Warehouse(spark, source_dir)
    return flatten.cart_option_rows(wh.events(["event_id", "time_stamp", "ip", "collection",
                                               "cart_products"]))


def sale_lines_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw alloy and diamond values per checkout sale line, before cleaning."""
    wh = Warehouse(spark, source_dir)
    return transform.sale_lines_pivot(wh.events(transform.SALE_SOURCE_COLUMNS))


def parsed_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct cart price texts and their parsed values."""
    wh = Warehouse(spark, source_dir)
    return harvest.parsed_prices(wh.events(["cart_products.price"]))


def normalized_alloys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw alloy codes and their display names."""
    wh = Warehouse(spark, source_dir)
    return harvest.normalized_alloys(wh.events(["option", "cart_products.option"]))


def option_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw alloy and diamond values with their occurrence counts, from the
    stored per-list counts that the option dimensions share."""
    return harvest.option_values_from_counts(Warehouse(spark, source_dir).table("option_value_counts"))


# ------------------------------------------------------------ transform layer


def fact_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the sales fact (and its price-reject side table)."""
    return Warehouse(spark, source_dir).build("fact_sale")


def fact_sale_keep_optionless(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact including checkout items without options."""
    wh = Warehouse(spark, source_dir)
    return wh.sale_lines(keep_optionless=True).select(*transform.FACT_SALE_COLUMNS)


def fact_behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the behaviour fact."""
    return Warehouse(spark, source_dir).build("fact_behavior")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the date dimension."""
    return Warehouse(spark, source_dir).build("dim_date")


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the location dimension."""
    return Warehouse(spark, source_dir).build("dim_location")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the product dimension."""
    return Warehouse(spark, source_dir).build("dim_product")


def dim_alloy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the alloy dimension."""
    return Warehouse(spark, source_dir).build("dim_alloy")


def dim_diamond(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the diamond dimension."""
    return Warehouse(spark, source_dir).build("dim_diamond")


# --------------------------------------------------------------- report layer


def revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the country report from the stored fact and dimension."""
    return Warehouse(spark, source_dir).build("revenue_by_country")


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the monthly report."""
    return Warehouse(spark, source_dir).build("revenue_by_month")


def revenue_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the quarterly report."""
    return Warehouse(spark, source_dir).build("revenue_by_quarter")


def revenue_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the product report."""
    return Warehouse(spark, source_dir).build("revenue_by_product")


def revenue_by_month_legacy_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue on unpadded (legacy) date keys, collisions included."""
    from cartstar.plans import reports
    wh = Warehouse(spark, source_dir)
    return reports.revenue_by_month_legacy_keys(wh.table("fact_sale"), wh.table("dim_date"))


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the transform layer, then the report layer; one row per table."""
    return Warehouse(spark, source_dir).build_all()


# -------------------------------------------------------------------- audits


def _dims(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.table(name) for name in
            ("dim_date", "dim_location", "dim_product", "dim_alloy", "dim_diamond")}


def audit_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension keys held by more than one row."""
    from cartstar.plans import audits
    return audits.audit_duplicate_keys(_dims(Warehouse(spark, source_dir)))


def audit_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact key values without a dimension row, with their lines and revenue."""
    from cartstar.plans import audits
    wh = Warehouse(spark, source_dir)
    return audits.audit_orphan_keys(wh.table("fact_sale"), _dims(wh))


def audit_unknown_currencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currency texts on sale lines that match no rate."""
    from cartstar.plans import audits
    wh = Warehouse(spark, source_dir)
    return audits.audit_unknown_currencies(wh.table("fact_sale"), wh.rates(), wh.rates_rows)


def audit_ambiguous_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checkout price texts the rule reads differently from a plain reading."""
    from cartstar.plans import audits
    wh = Warehouse(spark, source_dir)
    return audits.audit_ambiguous_prices(wh.events(["collection", "cart_products.price"]))


def audit_dropped_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checkout items lost or left without a dollar total, per reason."""
    from cartstar.plans import audits
    wh = Warehouse(spark, source_dir)
    return audits.audit_dropped_items(
        wh.events(["collection", "cart_products.price", "cart_products.amount", "cart_products.currency",
                   "cart_products.option"]), wh.rates(), wh.rates_rows)


def audit_date_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed dates whose unpadded key collides with another."""
    from cartstar.plans import audits
    return audits.audit_date_key_collisions(Warehouse(spark, source_dir).events(["time_stamp"]))


def audit_geo_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """IP addresses listed more than once in the lookup."""
    from cartstar.plans import audits
    return audits.audit_geo_duplicates(Warehouse(spark, source_dir).source("ip_locations"))


def audit_replayed_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events received more than once."""
    from cartstar.plans import audits
    return audits.audit_replayed_events(Warehouse(spark, source_dir).events())


def audit_uncatalogued_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product ids seen in events that the catalogue does not list."""
    from cartstar.plans import audits
    wh = Warehouse(spark, source_dir)
    return audits.audit_uncatalogued_products(
        wh.events(["collection", "product_id", "cart_products.product_id"]), wh.source("product_catalog"))


# ----------------------------------------------------------------- analytics


def visitor_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and sale lines per visitor address."""
    from cartstar.plans import analytics
    return analytics.visitor_value(Warehouse(spark, source_dir).sale_lines())


def currency_mix_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and revenue per country and currency."""
    from cartstar.plans import analytics
    wh = Warehouse(spark, source_dir)
    return analytics.currency_mix_by_country(wh.table("fact_sale"), wh.table("dim_location"))


def hourly_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and visitors per hour of day, weekday and event type."""
    from cartstar.plans import analytics
    return analytics.hourly_traffic(
        Warehouse(spark, source_dir).events(["event_id", "time_stamp", "ip", "collection"]))


def basket_size_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders, items and units per completed checkout."""
    from cartstar.plans import analytics
    return analytics.basket_size_stats(
        Warehouse(spark, source_dir).events(["event_id", "time_stamp", "collection", "cart_products.amount"]))


def product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products bought together in at least two orders."""
    from cartstar.plans import analytics
    return analytics.product_pairs(
        Warehouse(spark, source_dir).events(["event_id", "collection", "cart_products.product_id"]))


def country_product_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five best-selling products per country and their revenue share."""
    from cartstar.plans import analytics
    wh = Warehouse(spark, source_dir)
    return analytics.country_product_share(wh.table("fact_sale"), wh.table("dim_location"))


def first_purchase_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers per first-order month and months since."""
    from cartstar.plans import analytics
    return analytics.first_purchase_cohorts(
        Warehouse(spark, source_dir).events(["event_id", "time_stamp", "ip", "collection",
                                             "cart_products.product_id"]))


def price_band_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and revenue per line-total band."""
    from cartstar.plans import analytics
    return analytics.price_band_mix(Warehouse(spark, source_dir).table("fact_sale"))


def option_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each option label and value is bought."""
    from cartstar.plans import analytics
    return analytics.option_popularity(
        Warehouse(spark, source_dir).events(["event_id", "collection", "cart_products.product_id",
                                             "cart_products.option"]))


def traffic_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and visitors per country and event type."""
    from cartstar.plans import analytics
    wh = Warehouse(spark, source_dir)
    return analytics.traffic_by_country(wh.events(["event_id", "ip", "collection"]), wh.source("ip_locations"))


def price_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale lines far from their product's median dollar unit price."""
    from cartstar.plans import analytics
    return analytics.price_anomalies(Warehouse(spark, source_dir).table("fact_sale"))


def revenue_by_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and lines per country."""
    from cartstar.plans import analytics
    wh = Warehouse(spark, source_dir)
    return analytics.revenue_by_country_month(wh.table("fact_sale"), wh.table("dim_location"),
                                              wh.table("dim_date"))


def revenue_by_alloy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, lines and units per alloy name."""
    from cartstar.plans import analytics
    wh = Warehouse(spark, source_dir)
    return analytics.revenue_by_alloy(wh.table("fact_sale"), wh.table("dim_alloy"))


def revenue_by_diamond(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and lines per raw diamond label."""
    from cartstar.plans import analytics
    wh = Warehouse(spark, source_dir)
    return analytics.revenue_by_diamond(wh.table("fact_sale"), wh.table("dim_diamond"))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty products with the highest revenue."""
    from cartstar.plans import analytics
    return analytics.top_products(Warehouse(spark, source_dir).table("fact_sale"))


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by country, year and quarter with subtotals."""
    from cartstar.plans import analytics
    wh = Warehouse(spark, source_dir)
    return analytics.revenue_rollup(wh.table("fact_sale"), wh.table("dim_location"), wh.table("dim_date"))


def daily_revenue_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue with a trailing seven-day total."""
    from cartstar.plans import analytics
    return analytics.daily_revenue_rolling(Warehouse(spark, source_dir).table("fact_sale"))


def funnel_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily distinct visitors per shopping step."""
    from cartstar.plans import analytics
    return analytics.funnel_by_day(Warehouse(spark, source_dir).events(["time_stamp", "ip", "collection"]))


def product_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views, cart additions, purchases and conversion per product."""
    from cartstar.plans import analytics
    return analytics.product_conversion(
        Warehouse(spark, source_dir).events(["event_id", "collection", "product_id", "cart_products.product_id"]))


def cart_abandonment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of cart additions not followed by a checkout within a day."""
    from cartstar.plans import analytics
    return analytics.cart_abandonment(
        Warehouse(spark, source_dir).events(["event_id", "time_stamp", "ip", "collection"]))


def repeat_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and first/last order time per buying address."""
    from cartstar.plans import analytics
    return analytics.repeat_buyers(
        Warehouse(spark, source_dir).events(["event_id", "time_stamp", "ip", "collection",
                                             "cart_products.product_id"]))


# --------------------------------------------------------------- approximate


def approx_daily_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct visitors per day, from sketches."""
    from cartstar.plans import approx
    return approx.approx_daily_visitors(Warehouse(spark, source_dir).events(["time_stamp", "ip"]))


def approx_distinct_products_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct products viewed per country."""
    from cartstar.plans import approx
    wh = Warehouse(spark, source_dir)
    return approx.approx_distinct_products_by_country(wh.events(["ip", "collection", "product_id"]),
                                                      wh.source("ip_locations"))


def approx_heavy_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with at least one percent of views, with estimated counts."""
    from cartstar.plans import approx
    return approx.approx_heavy_products(
        Warehouse(spark, source_dir).events(["event_id", "collection", "product_id"]))


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate price quantiles per currency on sale lines."""
    from cartstar.plans import approx
    return approx.approx_price_quantiles(Warehouse(spark, source_dir).table("fact_sale"))


# ------------------------------------------------------------ graphs and ML


def buyer_product_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected communities of buyers and products linked by purchases."""
    from cartstar.plans import graph
    return graph.buyer_product_components(
        Warehouse(spark, source_dir).events(["ip", "collection", "cart_products.product_id"]))


def product_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random-walk importance of products in browsing paths."""
    from cartstar.plans import graph
    return graph.product_rank(
        Warehouse(spark, source_dir).events(["event_id", "time_stamp", "ip", "product_id"]))


def purchase_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase probability of each session from its first three events."""
    from cartstar.plans import ml
    return ml.purchase_propensity(
        Warehouse(spark, source_dir).events(["event_id", "time_stamp", "ip", "collection", "product_id"]))


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten suggested products per visitor address."""
    from cartstar.plans import ml
    wh = Warehouse(spark, source_dir)
    return ml.product_recommendations(
        wh.events(["event_id", "ip", "collection", "product_id", "cart_products.product_id"]),
        wh.source("product_catalog"))


def alloy_preference_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyer segments by chosen metals and stones."""
    from cartstar.plans import ml
    return ml.alloy_preference_segments(
        Warehouse(spark, source_dir).events(["event_id", "ip", "collection", "cart_products.option"]))


def sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Browsing sessions of thirty-minute inactivity gaps (batch form)."""
    from cartstar.plans import sessions as session_plans
    return session_plans.sessions(
        Warehouse(spark, source_dir).events(["event_id", "time_stamp", "ip", "collection", "product_id"]))


# ------------------------------------------------------ stored-layer upkeep


def stage_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate each source against its declared schema and store a typed
    copy; one row per source with the number of rows stored."""
    from cartstar.sources.schemas import SOURCES
    from pyspark.sql import functions as F
    wh = Warehouse(spark, source_dir)
    counts = []
    for name in SOURCES:
        stored = wh.store.replace(wh.source(name), "staged", name, wh.fingerprint)
        counts.append(stored.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    result = counts[0]
    for df in counts[1:]:
        result = result.unionByName(df)
    return result


def load_rate_seed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the exchange-rate lookup and store it byte-exact."""
    return Warehouse(spark, source_dir).build("rates")


def upsert_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the products seen now into the stored product dimension."""
    from cartstar.plans import maintenance
    wh = Warehouse(spark, source_dir)
    updates = maintenance.product_names(wh.events(["product_id", "cart_products.product_id"]),
                                        wh.source("product_catalog"))
    current = wh.store.read("maintained", "dim_product") if wh.store.exists("maintained", "dim_product") else None
    return wh.store.replace(maintenance.upsert(current, updates, "product_key"), "maintained", "dim_product")


def upsert_ip_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the current lookup into the stored one-place-per-address table."""
    from cartstar.plans import maintenance
    wh = Warehouse(spark, source_dir)
    updates = maintenance.one_place_per_ip(wh.source("ip_locations"))
    current = wh.store.read("maintained", "ip_locations") if wh.store.exists("maintained", "ip_locations") else None
    return wh.store.replace(maintenance.upsert(current, updates, "ip"), "maintained", "ip_locations")


def refresh_fact_sale_dates(spark: SparkSession, source_dir: str, start: str = "2019-11-01",
                            end: str = "2019-12-31") -> DataFrame:
    """Rebuild the sales-fact lines of an inclusive UTC date range and
    replace only those dates in the newest stored fact, whatever sources it was
    built from; returns the rebuilt lines.

    Sale lines never span dates (the event second is a grouping key), so the
    events are filtered to the range before grouping, and the filter reaches
    the Parquet scan.
    """
    from pyspark.sql import functions as F
    from cartstar.plans import maintenance
    wh = Warehouse(spark, source_dir)
    low, high = maintenance.date_range_seconds(start, end)
    first_key, last_key = maintenance.date_keys_between(start, end)
    events = wh.events(transform.SALE_SOURCE_COLUMNS).where(
        (F.col("time_stamp") >= low) & (F.col("time_stamp") < high))
    fresh = transform.fact_sale(events, wh.rates(), wh.source("ip_locations"), rates_rows=wh.rates_rows)
    kept = wh.store.exists("transform", "fact_sale")
    current = wh.store.read("transform", "fact_sale") if kept else wh.table("fact_sale")
    in_range = F.col("date_key").between(first_key, last_key)
    refreshed = current.where(~in_range).unionByName(fresh)
    # Its other dates may stem from older sources, so the result never counts as built from the current ones.
    stored = wh.store.replace(refreshed, "transform", "fact_sale", "refreshed")
    return stored.where(in_range)


# ---------------------------------------------------------------- streaming


def stream_dedup_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each event exactly once from the streamed log."""
    from cartstar.streaming import jobs as streaming
    return streaming.stream_dedup_events(spark, source_dir)


def stream_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and visitors per ten-minute window and type, streamed."""
    from cartstar.streaming import jobs as streaming
    return streaming.stream_event_counts(spark, source_dir)


def stream_fact_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact kept current from the streamed log."""
    from cartstar.streaming import jobs as streaming
    return streaming.stream_fact_sale(spark, source_dir)


def stream_revenue_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly revenue by event time, streamed."""
    from cartstar.streaming import jobs as streaming
    return streaming.stream_revenue_windows(spark, source_dir)


def stream_large_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts for checkouts worth 5,000 dollars or more, streamed."""
    from cartstar.streaming import jobs as streaming
    return streaming.stream_large_orders(spark, source_dir)


def stream_location_enrich(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events with country and city attached, streamed."""
    from cartstar.streaming import jobs as streaming
    return streaming.stream_location_enrich(spark, source_dir)


def stream_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Thirty-minute-gap sessions over the streamed log."""
    from cartstar.streaming import jobs as streaming
    return streaming.stream_sessions(spark, source_dir)


def stream_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late rows per date, measured against arrival (stored) order."""
    from cartstar.plans import analytics
    return analytics.late_arrivals(Warehouse(spark, source_dir).events(["time_stamp"]))


def currency_rate_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, sale lines whose currency has no rate and their share."""
    from cartstar.plans import audits
    wh = Warehouse(spark, source_dir)
    return audits.currency_rate_coverage(wh.table("fact_sale"), wh.rates(), wh.rates_rows)


def revenue_by_stone_and_pearl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and sale lines per stone and pearl colour bought."""
    from cartstar.plans import analytics, transform
    wh = Warehouse(spark, source_dir)
    return analytics.revenue_by_stone_and_pearl(wh.events(transform.SALE_SOURCE_COLUMNS), wh.rates(),
                                                wh.source("ip_locations"), wh.rates_rows)


def session_entry_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase rate of sessions by the event type that opened them."""
    from cartstar.plans import sessions as session_plans
    return session_plans.session_entry_conversion(
        Warehouse(spark, source_dir).events(["event_id", "time_stamp", "ip", "collection", "product_id"]))


# ------------------------------------------------------------ orders and prices


ORDER_COLUMNS = ["event_id", "time_stamp", "ip", "collection", "cart_products.price", "cart_products.amount",
                 "cart_products.currency"]


def last_touch_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue by what last led the buyer to a product."""
    from cartstar.plans import orders
    wh = Warehouse(spark, source_dir)
    return orders.last_touch_revenue(wh.events(ORDER_COLUMNS), wh.rates(), wh.rates_rows)


def open_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each visitor's latest cart that was never bought, with its dollar value."""
    from cartstar.plans import orders
    wh = Warehouse(spark, source_dir)
    return orders.open_carts(wh.events(ORDER_COLUMNS), wh.rates(), wh.rates_rows)


def revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue stage by stage, from ordered items to the four reports."""
    from cartstar.plans import orders
    from cartstar.warehouse import REPORT_TABLES
    wh = Warehouse(spark, source_dir)
    events = wh.events([*ORDER_COLUMNS, "cart_products.product_id", "cart_products.option"])
    return orders.revenue_bridge(events, wh.rates(), wh.table("fact_sale"),
                                 {name: wh.table(name) for name in REPORT_TABLES}, wh.rates_rows)


def product_price_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price history of every product and currency, as periods of constant price."""
    from cartstar.plans import prices
    return prices.product_price_periods(Warehouse(spark, source_dir).events(
        ["time_stamp", "cart_products.product_id", "cart_products.price", "cart_products.currency"]))


def restate_misread_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a sales fact with plainly read prices beside the standard one; revenue per currency in both."""
    from cartstar.plans import prices
    return prices.misread_revenue(Warehouse(spark, source_dir).build("fact_sale_corrected"))


def product_demand_forecast(spark: SparkSession, source_dir: str,
                            cutoff: dt.datetime = dt.datetime(2020, 8, 3)) -> DataFrame:
    """Expected units of every product in the four weeks from the cutoff on."""
    from cartstar.plans import forecast
    return forecast.product_demand_forecast(Warehouse(spark, source_dir).events(
        ["event_id", "time_stamp", "collection", "cart_products.product_id", "cart_products.amount"]), cutoff)


def visitor_peak_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each address's events and its busiest 3,600 seconds, which tell proxies and crawlers from people."""
    from cartstar.operators.dedup import one_row_per_event
    from cartstar.operators.peaks import busiest_stretch
    events = Warehouse(spark, source_dir).events(["event_id", "ip", "time_stamp"])
    peaks = busiest_stretch(one_row_per_event(events.where("ip IS NOT NULL")), "ip", "time_stamp", 3600)
    return peaks.select("ip", F.col("rows").alias("events"), F.col("peak_rows").alias("peak_events"),
                        F.timestamp_seconds("peak_ts").alias("peak_start"))


def preview_rate_file(spark: SparkSession, source_dir: str, csv_path: str) -> DataFrame:
    """Check a new exchange-rate file and show how revenue per currency would change with it."""
    from cartstar.plans import prices
    from cartstar.plans.seeds import check_rates
    from cartstar.sources.readers import read_lookup_csv
    from cartstar.sources.schemas import CURRENCY_RATES
    rates = read_lookup_csv(spark, csv_path, CURRENCY_RATES)
    return prices.restated_revenue(Warehouse(spark, source_dir).table("fact_sale"), rates, check_rates(rates))


def shareable_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a copy of the log for outside analysts, without addresses and engraving texts.

    Pseudonyms depend on the secret in ``cartstar.pseudonym.secret``. Without that setting each run draws its
    own, so pseudonyms of different runs can't be matched.
    """
    import secrets

    from cartstar.plans import sharing
    wh = Warehouse(spark, source_dir)
    secret = spark.conf.get("cartstar.pseudonym.secret", None) or secrets.token_hex(32)
    return wh.store.replace(sharing.shareable_log(wh.events(), secret.encode()), "shared", "event_log")


def session_entry_category_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase rate of sessions by the product category that opened them."""
    from cartstar.plans import sessions as session_plans
    from cartstar.sources.readers import source_path
    categories = spark.read.schema("product_id bigint, category string").parquet(
        source_path(source_dir, "product_categories"))
    return session_plans.session_entry_category_conversion(
        Warehouse(spark, source_dir).events(["event_id", "time_stamp", "ip", "collection", "product_id"]), categories)


def warehouse_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish sources and models as named tables; one row per column with its row and NULL counts."""
    from cartstar.catalog import publish_warehouse
    from cartstar.sources.store import TableStore
    sources = Warehouse(spark, source_dir)
    return publish_warehouse(sources, TableStore(spark, f"{sources.store.root}/catalog"))
