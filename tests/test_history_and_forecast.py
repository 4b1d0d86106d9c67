"""Name history, demand forecast, peak hours, corrected prices and very large totals.
All rows are made up for the tests."""

from __future__ import annotations

import re
import datetime as dt
import random
from collections import Counter

import pytest

import golden
from cartstar.operators.peaks import busiest_stretch
from cartstar.plans import analytics, approx, audits, forecast, prices, transform
from cartstar.plans.names import take_in_catalog
from cartstar.sources.schemas import BEHAVIOR_LOG
from cartstar.sources.store import TableStore


def test_names_open_close_and_return(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    days = [dt.date(2021, month, 1) for month in (1, 2, 3, 4)]
    deliveries = [[(1, "Ring"), (1, "Band"), (2, None), (3, "Pin")], [(1, "Ring"), (2, "Charm")],
                  [(1, "Loop"), (2, "Charm"), (3, "Pin")], [(1, "Ring"), (2, "Charm"), (3, "Pin")]]
    for day, rows in zip(days, deliveries, strict=True):
        take_in_catalog(store, spark.createDataFrame(rows, "product_id bigint, product_name string"), day)
    expected = {(1, "Ring", days[0], days[2]), (1, "Loop", days[2], days[3]), (1, "Ring", days[3], None),
                (2, "Undefined", days[0], days[1]), (2, "Charm", days[1], None),
                (3, "Pin", days[0], days[1]), (3, "Pin", days[2], None)}
    last = spark.createDataFrame(deliveries[-1], "product_id bigint, product_name string")
    again = take_in_catalog(store, last, days[-1])
    assert again.count() == len(expected) and set(map(tuple, again.collect())) == expected
    with pytest.raises(ValueError):
        take_in_catalog(store, last, days[0])
    gone = take_in_catalog(store, last.limit(0), dt.date(2021, 5, 1))
    assert gone.where("valid_to IS NULL").count() == 0


def test_busiest_stretch_matches_a_search(spark):
    draw = random.Random(5)
    times = {key: [draw.randrange(-50, spread) for _ in range(rows)]
             for key, rows, spread in (("hot", 400, 900), ("calm", 12, 4000), ("once", 1, 1))}
    rows = spark.createDataFrame([(k, t) for k, some in times.items() for t in some], "key string, ts bigint")
    for row in busiest_stretch(rows, "key", "ts", 60).collect():
        within = {t: sum(t <= other < t + 60 for other in times[row.key]) for t in times[row.key]}
        peak = max(within.values())
        assert (row.rows, row.peak_rows) == (len(times[row.key]), peak)
        assert row.peak_ts == min(t for t, n in within.items() if n == peak)


def sale(event_id, day, product_id, amount):
    time = int(dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc).timestamp()) + day * 86400
    return (event_id, time, "192.0.2.1", "checkout_success", None, None, None, [(product_id, "1.00", amount, "$", [])])


def test_forecast_follows_a_new_level_and_reads_no_later_events(spark):
    """Every product sells its own number a week, twice as many in the last eight of 40 weeks."""
    sales = [sale(f"{product}-{week}", 7 * week, product, product * (2 if week >= 32 else 1))
             for product in range(1, 9) for week in range(40)] + [sale("none", 3, 99, None), sale("no-id", 3, None, 5)]
    cutoff = dt.datetime(2021, 1, 1) + dt.timedelta(weeks=40)
    known = spark.createDataFrame(sales + sales[:3], BEHAVIOR_LOG)  # the first three arrive twice
    later = spark.createDataFrame([sale("later", 280, 1, 1000), sale("new", 290, 50, 1)], BEHAVIOR_LOG)
    first = forecast.product_demand_forecast(known, cutoff)
    assert sorted(first.collect()) == sorted(forecast.product_demand_forecast(known.union(later), cutoff).collect())
    got = {(row.product_id, row.week_start): row.units_forecast for row in first.collect()}
    weeks = [cutoff.date() + dt.timedelta(weeks=week) for week in range(4)]
    assert set(got) == {(product, week) for product in [*range(1, 9), 99] for week in weeks}
    for product in range(1, 9):
        usual = product * (18 + 2 * 8) / 26
        assert usual < got[product, weeks[0]] <= 2.5 * product
    assert forecast.product_demand_forecast(known.limit(0), cutoff).count() == 0


def test_corrected_prices_by_currency(spark):
    """1234.50 is reported as 123450, and 12,345 as 12.345."""
    _, rates, geo, _ = golden.frames(spark)
    texts = [("1234.50", "$"), ("1,200.00", "$"), ("12,345", "€"), ("free", "€"), ("1234.50", "XXX"), ("7.00", None)]
    events = spark.createDataFrame(
        [(f"e{i}", 1_600_000_000 + i, "192.0.2.1", "checkout_success", None, None, None,
          [(i, text, 2, currency, [("alloy", "white-585")])]) for i, (text, currency) in enumerate(texts)], BEHAVIOR_LOG)
    lines = transform.sale_lines(events, rates, geo, rates_rows=6)
    corrected = prices.corrected_sales(lines, rates, 6)
    assert corrected.count() == len(texts)
    got = {row.currency: tuple(row)[1:] for row in prices.misread_revenue(corrected).collect()}
    assert got == {"$": (2, 1, 249300.0, 4869.0), "€": (2, 1, 26.67, 26665.2), "XXX": (1, 1, None, None),
                   None: (1, 0, 14.0, 14.0)}


def test_very_large_totals_count(spark):
    fact = spark.createDataFrame([("20210101", "a", 1, 1e27), ("20210101", "a", 2, 10.25), ("20210102", "a", 2, 0.5),
                                  ("20210103", "b", 3, None)],
                                 "date_key string, location_key string, product_key bigint, total_price double")
    places = spark.createDataFrame([("a", "Atlantis")], "location_key string, country_name string")
    days = {row.date_key: (row.revenue, row.revenue_7d) for row in analytics.daily_revenue_rolling(fact).collect()}
    assert days == {"20210101": (1e27, 1e27), "20210102": (0.5, 1e27), "20210103": (0.0, 1e27)}
    shares = {(row.country_name, row.rank): (row.product_key, row.revenue, row.share)
              for row in analytics.country_product_share(fact, places).collect()}
    assert shares == {("Atlantis", 1): (1, 1e27, 1.0), ("Atlantis", 2): (2, 10.75, 10.75 / 1e27)}


def test_copies_that_differ_only_in_an_empty_list(spark):
    rows = [("same", 1, None, "view", None, None, None, []), ("same", 1, None, "view", None, None, None, []),
            ("other", 1, None, "view", None, None, None, []), ("other", 1, None, "view", None, None, None, None)]
    got = {row.event_id: row.all_identical
           for row in audits.audit_replayed_events(spark.createDataFrame(rows, BEHAVIOR_LOG)).collect()}
    assert got == {"same": True, "other": False}


def test_estimates_count_empty_texts(spark):
    rows = [("",), ("a",), ("a",), (None,)] + [(f"v{i}",) for i in range(90)]
    estimate = spark.createDataFrame(rows, "ip string").agg(approx.theta_distinct("ip")).first()[0]
    assert estimate == len(Counter(rows)) - 1
