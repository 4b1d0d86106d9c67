"""Whole-table properties: reports add up to the fact, replays and row order
change nothing, and the price rule holds for generated texts."""

from __future__ import annotations

import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartstar import jobs
from cartstar.functions.prices import parse_price
from cartstar.plans import transform
from cartstar.warehouse import Warehouse


def exact_total(df, column):
    value = df.agg(F.sum(F.col(column).cast("decimal(28,2)"))).first()[0]
    return value if value is not None else decimal.Decimal(0)


def test_quarter_and_month_reports_add_up_to_the_fact(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    fact_total = exact_total(wh.table("fact_sale"), "total_price")
    assert exact_total(jobs.revenue_by_quarter(spark, small_dir), "total_revenue") == fact_total
    assert exact_total(jobs.revenue_by_month(spark, small_dir), "total_revenue") == fact_total
    assert exact_total(jobs.price_band_mix(spark, small_dir), "revenue") == fact_total


def test_replayed_log_gives_the_same_fact(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    events = wh.events(transform.SALE_SOURCE_COLUMNS)
    once = transform.fact_sale(events, wh.rates(), wh.source("ip_locations"))
    twice = transform.fact_sale(events.unionByName(events.orderBy(F.rand(3))), wh.rates(),
                                wh.source("ip_locations"))
    assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr)


GROUPED = st.builds(lambda head, groups, cents: head + "".join("," + g for g in groups) + "." + cents,
                    st.from_regex(r"[1-9][0-9]{0,2}", fullmatch=True),
                    st.lists(st.from_regex(r"[0-9]{3}", fullmatch=True), max_size=3),
                    st.from_regex(r"[0-9]{2}", fullmatch=True))


@settings(max_examples=30, deadline=None)
@given(st.lists(GROUPED, min_size=1, max_size=20))
def test_comma_grouped_prices_read_as_written(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for row in df.select("t", parse_price(F.col("t")).alias("p")).collect():
        assert row.p == float(row.t.replace(",", ""))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.,'٫ x", max_size=12), min_size=1, max_size=20))
def test_price_rule_never_fails_and_reads_only_digits(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for row in df.select("t", parse_price(F.col("t")).alias("p")).collect():
        if row.p is not None:
            assert any(ch.isdigit() for ch in row.t)
            assert row.p >= 0
