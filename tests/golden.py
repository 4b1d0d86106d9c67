"""A seven-event shop day, built in the test, covering replays, options
missing on an item, empty currency, an unknown currency, a NULL address and
a NULL product, with its expected star schema. All rows are made up."""

from __future__ import annotations

import decimal

from cartstar.sources import schemas


def _item(pid, price, amount, currency, options):
    return (pid, price, amount, currency, [(label, value) for label, value in options])


def events_rows():
    event1 = [_item(101, "1,200.00", 2, "$", [("alloy", "white-585"), ("diamond", "ruby")]),
              _item(102, "60,00", 1, "€", [("alloy", "red_white-375")])]
    return [
        ("e1", 1578700800, "192.0.2.1", "checkout_success", None, None, None, event1),
        ("e1", 1578700800, "192.0.2.1", "checkout_success", None, None, None, event1),
        ("e3", 1604188800, "192.0.2.2", "checkout_success", None, None, None,
         [_item(101, "1.000,50", 1, "£", [("diamond", "sapphire")]), _item(103, "10.00", 1, "$", [])]),
        ("e4", 1586217600, "192.0.2.3", "checkout_success", None, None, None,
         [_item(104, "25.00", 4, "", [("alloy", "")])]),
        ("e5", 1586303999, None, "checkout_success", None, None, None,
         [_item(None, "5.00", 1, "XXX", [("diamond", None)])]),
        ("e6", 1586217600, "192.0.2.1", "view", 105, None,
         [(None, None, "yellow-750", "emerald", "black", "onyx")], None),
        ("e7", 1586217600, "192.0.2.2", "cart_view", None, None, None,
         [_item(102, "99.00", 1, "$", [("alloy", "silver")])]),
    ]


GEO = [
    ("192.0.2.1", "DE", "Germany", "Berlin", "Berlin", "10115"),
    ("192.0.2.2", "GB", "United Kingdom", "-", "-", "-"),
    ("192.0.2.3", "FR", "France", "Bretagne", "Rennes", None),
    ("192.0.2.4", "-", "-", "-", "-", "-"),
]

PRODUCTS = [(101, "Ring"), (102, "Necklace"), (103, "Ring"), (999, "Unseen")]

RATES = [("$", "Dollar", decimal.Decimal("1")), ("€", "Euro", decimal.Decimal("1.08")),
         ("£", "Pound", decimal.Decimal("1.25")), ("₫", "Dong", decimal.Decimal("0.00004012345")),
         ("din.", "Dinar", decimal.Decimal("0.009")), (" din.", "Dinar", decimal.Decimal("0.01"))]


def frames(spark):
    return (spark.createDataFrame(events_rows(), schemas.BEHAVIOR_LOG),
            spark.createDataFrame(RATES, schemas.CURRENCY_RATES),
            spark.createDataFrame(GEO, schemas.IP_LOCATIONS),
            spark.createDataFrame(PRODUCTS, schemas.PRODUCT_CATALOG))
