"""The exchange-rate lookup: loaded byte-exact and checked before use.

Codes are the currency symbols shops display, matched exactly: ``'din.'``
and ``' din.'`` are two codes with different rates, and some codes end in
an invisible U+200F. Nothing is trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartstar.sources.schemas import RATE


class InvalidRates(ValueError):
    """The rate table breaks one of its rules."""


def check_rates(rates: DataFrame) -> int:
    """Fail on a NULL or repeated code, or a NULL or non-positive rate.

    Returns the row count, by which joins decide whether to broadcast the lookup.
    One aggregation pass; the duplicate check shuffles only code hashes.
    """
    stats = rates.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("currency_code").isNull()).alias("null_codes"),
        F.count_if(F.col("exchange_rate_to_usd").isNull()).alias("null_rates"),
        F.count_if(F.col("exchange_rate_to_usd") <= 0).alias("bad_rates"),
    ).first()
    if stats["null_codes"]:
        raise InvalidRates(f"{stats['null_codes']} rate rows have no currency_code")
    if stats["null_rates"] or stats["bad_rates"]:
        raise InvalidRates(f"{stats['null_rates']} NULL and {stats['bad_rates']} non-positive rates")
    repeated = rates.groupBy("currency_code").count().where(F.col("count") > 1).limit(5).collect()
    if repeated:
        raise InvalidRates("repeated currency codes: " + ", ".join(repr(r["currency_code"]) for r in repeated))
    return int(stats["rows"])


def rate_seed(rates: DataFrame) -> DataFrame:
    """The three columns unchanged, the rate at exactly 11 decimal places."""
    return rates.select("currency_code", "currency_name_of_country",
                        F.col("exchange_rate_to_usd").cast(RATE).alias("exchange_rate_to_usd"))
