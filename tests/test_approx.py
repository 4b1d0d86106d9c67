"""Sketch-based answers stay within their stated error of the exact answers
computed here by DuckDB."""

from __future__ import annotations

import math

import pytest

import oracle
from cartstar import jobs


@pytest.fixture(scope="module")
def mid_dir(data_dir):
    return f"{data_dir}/sf0.01"


def test_daily_visitors(spark, mid_dir):
    con = oracle.connect(mid_dir)
    exact = dict(con.execute("""
        SELECT CAST(DATE '1970-01-01' + CAST(floor(time_stamp / 86400) AS INTEGER) AS DATE), count(DISTINCT ip)
        FROM behavior_log WHERE ip IS NOT NULL GROUP BY 1""").fetchall())
    events = dict(con.execute("""
        SELECT CAST(DATE '1970-01-01' + CAST(floor(time_stamp / 86400) AS INTEGER) AS DATE), count(*)
        FROM behavior_log GROUP BY 1""").fetchall())
    got = jobs.approx_daily_visitors(spark, mid_dir).collect()
    assert {r.event_date for r in got} == set(exact)
    for r in got:
        truth = exact[r.event_date]
        assert r.events == events[r.event_date]
        if truth < 100:
            assert r.visitors_estimate == truth
        else:
            assert abs(r.visitors_estimate - truth) <= 0.05 * truth


def test_distinct_products_by_country(spark, mid_dir):
    con = oracle.connect(mid_dir)
    exact = dict(con.execute("""
        WITH c AS (SELECT DISTINCT ip, CASE WHEN country_name IS NULL OR country_name = '-' THEN 'Undefined'
                                            ELSE country_name END AS c FROM ip_locations)
        SELECT coalesce(c.c, 'Undefined'), count(DISTINCT e.product_id)
        FROM behavior_log e LEFT JOIN c ON e.ip = c.ip
        WHERE e.collection = 'view_product' AND e.product_id IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.country_name: r.products_estimate for r in jobs.approx_distinct_products_by_country(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for country, truth in exact.items():
        if truth < 100:
            assert got[country] == truth
        else:
            assert abs(got[country] - truth) <= 0.05 * truth


def test_heavy_products(spark, mid_dir):
    con = oracle.connect(mid_dir)
    counts = dict(con.execute("""
        SELECT product_id, count(DISTINCT event_id) FROM behavior_log
        WHERE collection = 'view_product' AND product_id IS NOT NULL GROUP BY 1""").fetchall())
    total = con.execute("""SELECT count(DISTINCT event_id) FROM behavior_log
        WHERE collection = 'view_product' AND product_id IS NOT NULL""").fetchone()[0]
    got = {r.product_id: r.views_estimate for r in jobs.approx_heavy_products(spark, mid_dir).collect()}
    for pid, n in counts.items():
        if n >= 0.01 * total:
            assert pid in got
        if n < 0.005 * total:
            assert pid not in got
    for pid, estimate in got.items():
        assert abs(estimate - counts[pid]) <= 0.10 * counts[pid]


def test_price_quantiles(spark, mid_dir):
    con = oracle.connect(mid_dir, spark)
    from cartstar.plans.sql import reference_sql
    prices = {}
    for currency, price in con.execute(f"SELECT currency, price FROM ({reference_sql('fact_sale')}) "
                                       "WHERE price IS NOT NULL").fetchall():
        prices.setdefault(currency, []).append(price)
    got = {r.currency: r for r in jobs.approx_price_quantiles(spark, mid_dir).collect()}
    assert set(got) == set(prices)
    for currency, values in prices.items():
        values.sort()
        n = len(values)
        row = got[currency]
        assert row.lines == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            rank = math.ceil(q * n)
            slack = 0 if n < 100 else 0.01 * n
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(k - rank) for k in ranks) <= slack, (currency, q)
