"""Deliveries of events, named tables, raw records, rate files and the shareable log.
All records, addresses and texts are made up for the tests."""

from __future__ import annotations

import hashlib
import hmac
import json

import pytest
from pyspark.sql import functions as F

from cartstar import jobs
from cartstar.plans import sharing
from cartstar.plans.seeds import InvalidRates
from cartstar.sources.raw_events import ingest
from cartstar.sources.schemas import BEHAVIOR_LOG
from cartstar.sources.sinks import write_lookup_csv
from cartstar.sources.store import TableStore
from cartstar.warehouse import  Warehouse

FIRST_ENDS, SECOND_STARTS = 1_590_000_000, 1_589_400_000  # the deliveries share a week


@pytest.fixture(scope="module")
def sources(spark, odd_dir):
    return Warehouse(spark, odd_dir)


def assert_same_rows(one, other):
    assert one.exceptAll(other).count() == other.exceptAll(one).count() == 0


def test_raw_records_are_typed_or_set_aside(spark, tmp_path):
    good = {"event_id": "e1", "time_stamp": 5, "ip": None, "collection": "view_cart", "product_id": 2 ** 60, "currency": "",
            "option": [], "cart_products": [{"product_id": 1, "price": "1’234", "amount": 1, "currency": "‏", "option": None},
                                            {"product_id": 2, "price": "", "amount": None, "currency": None, "option": []}]}
    lines = {json.dumps(good): None, json.dumps({"event_id": "e2", "time_stamp": 6, "collection": "search"}): None,
             json.dumps(good)[:60]: "not complete JSON", "": "not complete JSON", "no json": "not complete JSON",
             json.dumps(good) + "}": "not complete JSON", json.dumps(good | {"time_stamp": "n/a"}): "a value doesn't fit its column",
             json.dumps(good | {"cart_products": [{"amount": "two"}]}): "a value doesn't fit its column",
             json.dumps(good | {"cart_products": 3}): "a value doesn't fit its column",
             json.dumps(good | {"event_id": None}): "no event_id or no time_stamp or no collection"}
    source = spark.createDataFrame([(line,) for line in lines], "value string")
    events, aside = ingest(source, TableStore(spark, str(tmp_path)))
    assert events.schema == BEHAVIOR_LOG
    found = {row.event_id: row.asDict(recursive=True) for row in events.collect()}
    assert found == {"e1": good, "e2": dict.fromkeys(good) | {"event_id": "e2", "time_stamp": 6, "collection": "search"}}
    assert {row.line: row.reason for row in aside.collect()} == {line: reason for line, reason in lines.items() if reason}


def test_rate_files_are_checked_and_compared(spark, odd_dir, sources, tmp_path):
    rates = sources.rates()
    odd = spark.createDataFrame([(' a, "b" ', "x", 1), ("‏", "y", 2)], "currency_code string, n string, rate int").select(
        "currency_code", F.col("n").alias("currency_name_of_country"), F.col("rate").cast("decimal(14,11)").alias("exchange_rate_to_usd"))
    write_lookup_csv(rates.unionByName(odd), f"{tmp_path}/same")
    from cartstar.sources.readers import read_lookup_csv
    assert_same_rows(read_lookup_csv(spark, f"{tmp_path}/same", rates.schema), rates.unionByName(odd))
    for row in jobs.preview_rate_file(spark, odd_dir, f"{tmp_path}/same").collect():
        assert row.revenue_now == row.revenue_restated
    write_lookup_csv(rates.unionByName(rates.limit(1)), f"{tmp_path}/repeated")
    write_lookup_csv(rates.withColumn("exchange_rate_to_usd", -F.col("exchange_rate_to_usd")), f"{tmp_path}/negative")
    for name in ("repeated", "negative"):
        with pytest.raises(InvalidRates):
            jobs.preview_rate_file(spark, odd_dir, f"{tmp_path}/{name}")


def test_the_shareable_log_hides_addresses_and_engravings(spark):
    secret, address = b"made up for this test", "10.0.0.7"
    options = [(" Engraving ", "For Ann", "a", None, None, None), ("size", "52", None, None, None, None), None,
               (None, "kept", None, None, None, None)]
    cart = [(1, "5.00", 1, "$", [("engraving", "Ann"), ("alloy", "white")]), None, (2, None, None, None, None), (3, "", 1, "", [])]
    rows = [("e1", 5, address, "view_cart", None, "", options, cart), ("e1", 5, address, "view_cart", None, "", options, cart),
            ("e2", 6, None, "search", 1, None, None, []), ("e3", 7, address.upper() + " ", "search", 1, None, [], None)]
    shared = sharing.shareable_log(spark.createDataFrame(rows, BEHAVIOR_LOG), secret)
    found = {row.event_id: row for row in shared.collect()}
    assert len(found) == shared.count() == 3
    assert found["e1"].visitor == hmac.new(secret, address.encode(), hashlib.sha256).hexdigest() != found["e3"].visitor
    assert found["e2"].visitor is None
    assert found["e1"].option == [(" Engraving ", None, "a", None, None, None), *options[1:]]
    assert found["e1"].cart_products == [(1, "5.00", 1, "$", [("engraving", None), ("alloy", "white")]), *cart[1:]]
    assert (found["e2"].option, found["e2"].cart_products, found["e3"].option, found["e3"].cart_products) == (None, [], [], None)
