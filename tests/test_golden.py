"""The star schema of a seven-event day, worked out by hand from the rules."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

import golden
from cartstar.plans import reports, transform


def md5(text):
    return hashlib.md5(text.encode("utf-8")).hexdigest()


@pytest.fixture(scope="module")
def star(spark):
    events, rates, geo, products = golden.frames(spark)
    fact = transform.fact_sale(events, rates, geo).cache()
    return {
        "events": events, "rates": rates, "geo": geo, "products": products, "fact": fact,
        "dim_date": transform.dim_date(events), "dim_location": transform.dim_location(geo),
        "dim_product": transform.dim_product(events, products), "dim_alloy": transform.dim_alloy(events),
        "dim_diamond": transform.dim_diamond(events),
    }


def test_fact_lines(star):
    rows = star["fact"].collect()
    got = sorted((r.date_key, r.product_key, r.alloy_key, r.diamond_key, r.price, r.amount, r.currency,
                  r.total_price) for r in rows)
    expected = sorted([
        ("20200111", 101, md5("white 585"), md5("ruby"), 1200.0, 2, "$", 2400.0),
        ("20200111", 102, md5("red white 375"), md5("Undefined"), 60.0, 1, "€", 64.8),
        ("20201101", 101, md5("Undefined"), md5("sapphire"), 1000.5, 1, "£", 1250.63),
        ("20200407", 104, md5("Undefined"), md5("Undefined"), 25.0, 4, "", 100.0),
        ("20200407", 0, md5("Undefined"), md5("Undefined"), 5.0, 1, "XXX", None),
    ])
    assert got == expected
    total = star["fact"].agg(F.sum(F.col("total_price").cast("decimal(20,2)"))).first()[0]
    assert str(total) == "3815.43"


def test_fact_location_keys(star):
    keys = {r.product_key: r.location_key for r in star["fact"].collect()}
    assert keys[101] in {md5("DE-Germany-Berlin-Berlin-10115"), md5("GB-United Kingdom-Undefined-Undefined-Undefined")}
    assert keys[104] == md5("FR-France-Bretagne-Rennes-Undefined")
    assert keys[0] == md5("Undefined-Undefined-Undefined-Undefined-Undefined")


def test_dimensions(star):
    assert {r.date_key for r in star["dim_date"].collect()} == {"20200111", "20201101", "20200407"}
    locations = star["dim_location"].collect()
    assert len(locations) == 4
    assert any(r.country_name == "France" and r.postal_code is None for r in locations)
    assert sorted((r.product_key, r.product_name) for r in star["dim_product"].collect()) == [
        (101, "Ring"), (102, "Necklace"), (103, "Ring"), (104, "Undefined"), (105, "Undefined")]
    assert {r.alloy_name for r in star["dim_alloy"].collect()} == {
        "white 585", "red white 375", "yellow 750", "silver", "Undefined"}
    diamonds = sorted(r.diamond_value_label for r in star["dim_diamond"].collect())
    assert diamonds == ["emerald", "ruby", "sapphire", "unknown"]


def test_reports(star):
    fact = star["fact"]
    country = {r.country_name: (r.num_product, r.total_revenue)
               for r in reports.revenue_by_country(fact, star["dim_location"]).collect()}
    assert country == {"Germany": (2, 2464.8), "United Kingdom": (1, 1250.63), None: (0, 100.0),
                       "Undefined": (1, None)}
    month = {(r.year, r.month): r.total_revenue for r in reports.revenue_by_month(fact, star["dim_date"]).collect()}
    assert month == {(2020, 1): 2464.8, (2020, 4): 100.0, (2020, 11): 1250.63}
    quarter = {(r.year, r.quarter): r.total_revenue
               for r in reports.revenue_by_quarter(fact, star["dim_date"]).collect()}
    assert quarter == {(2020, 1): 2464.8, (2020, 2): 100.0, (2020, 4): 1250.63}
    product = {r.product_name: r.total_revenue
               for r in reports.revenue_by_product(fact, star["dim_product"]).collect()}
    assert product == {"Ring": 3650.63, "Necklace": 64.8, "Undefined": 100.0, None: None}


def test_legacy_keys_count_colliding_dates_twice(star):
    legacy = {(r.year, r.month): r.total_revenue
              for r in reports.revenue_by_month_legacy_keys(star["fact"], star["dim_date"]).collect()}
    assert legacy[(2020, 1)] == 3715.43 and legacy[(2020, 11)] == 3715.43


def test_keep_optionless_adds_the_optionless_item(star):
    extra = transform.fact_sale(star["events"], star["rates"], star["geo"], keep_optionless=True)
    total = extra.agg(F.sum(F.col("total_price").cast("decimal(20,2)"))).first()[0]
    assert str(total) == "3825.43"
    assert extra.count() == star["fact"].count() + 1


def test_behavior_fact(star):
    rows = transform.fact_behavior(star["events"]).collect()
    assert sorted(r.total_price for r in rows) == sorted([2400.0, 60.0, 1000.5, 100.0, 5.0, 0.0, 99.0])
    view = [r for r in rows if r.collection == "view"][0]
    assert (view.alloy, view.diamond, view.pearl, view.stone, view.amount) == (
        "yellow 750", "emerald", "black", "onyx", 0)


def test_replaying_an_event_changes_nothing(spark, star):
    events = star["events"]
    doubled = events.unionByName(events)
    again = transform.fact_sale(doubled, star["rates"], star["geo"])
    key = ["date_key", "location_key", "product_key", "price", "amount", "currency", "total_price"]
    assert sorted(again.select(*key).collect()) == sorted(star["fact"].select(*key).collect())
