"""Readers and writers keep lookup values byte-exact."""

from __future__ import annotations

import decimal

from cartstar.sources.readers import read_lookup_csv, read_table
from cartstar.sources.schemas import CURRENCY_RATES
from cartstar.sources.sinks import write_lookup_csv


def test_rate_lookup_round_trips_through_csv(spark, tmp_path):
    # Made-up rates: two codes differ only by a leading space, one ends in U+200F.
    rows = [("din.", "Dinar A", decimal.Decimal("0.00900000000")),
            (" din.", "Dinar B", decimal.Decimal("0.01000000000")),
            ("د.ك‏", "Dinar C", decimal.Decimal("3.25000000000")),
            ("$", "Dollar, with comma", decimal.Decimal("1.00000000000"))]
    df = spark.createDataFrame(rows, CURRENCY_RATES)
    path = str(tmp_path / "rates_csv")
    write_lookup_csv(df, path)
    back = read_lookup_csv(spark, path, CURRENCY_RATES)
    assert sorted(back.collect()) == sorted(df.collect())


def test_read_table_scans_a_catalog_table(spark):
    spark.createDataFrame([(1, "Ring")], "product_id bigint, product_name string") \
        .createOrReplaceTempView("catalog_view_for_test")
    assert read_table(spark, "catalog_view_for_test").count() == 1


def test_rate_checks_reject_bad_lookups(spark):
    import pytest
    from cartstar.plans.seeds import InvalidRates, check_rates
    # Made-up rate rows, each breaking one rule.
    good = [("$", "Dollar", decimal.Decimal("1")), ("€", "Euro", decimal.Decimal("1.08"))]
    assert check_rates(spark.createDataFrame(good, CURRENCY_RATES)) == 2
    for bad in ([("$", "Dollar", decimal.Decimal("1")), ("$", "Dollar again", decimal.Decimal("1"))],
                [(None, "Nothing", decimal.Decimal("1"))],
                [("€", "Euro", decimal.Decimal("0"))],
                [("€", "Euro", None)]):
        with pytest.raises(InvalidRates):
            check_rates(spark.createDataFrame(bad, CURRENCY_RATES))
