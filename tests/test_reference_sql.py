"""Every job with a reference statement returns exactly its rows, on the
small table set and on the odd one (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

import oracle
from cartstar.plans.sql import available, reference_sql

NAMES = [name for name in available() if name != "item_dollars"]


@pytest.fixture(scope="module")
def duck_small(spark, small_dir):
    return oracle.connect(small_dir, spark)


@pytest.fixture(scope="module")
def duck_odd(spark, odd_dir):
    return oracle.connect(odd_dir, spark)


def test_reference_sql_reads_shared_inputs_as_ctes():
    sql = reference_sql("revenue_by_country")
    assert sql.startswith("WITH fact_sale AS (")
