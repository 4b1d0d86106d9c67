"""Calendar attributes of epoch-second timestamps, always in UTC.

Dates come from ``date_from_unix_date(floor(seconds / 86400))``, which does
not depend on the session time zone, so results are the same on every
cluster whatever its default zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Short day names used by the date dimension, Sunday first (note 'Tues').
SHORT_DAY_NAMES = ["Sun", "Mon", "Tues", "Wed", "Thu", "Fri", "Sat"]
# English day names, Sunday first.
LONG_DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def utc_date(epoch_seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def utc_timestamp(epoch_seconds: Column) -> Column:
    return F.timestamp_seconds(epoch_seconds)


def date_key(date: Column) -> Column:
    """Zero-padded ``yyyyMMdd`` text."""
    return F.concat(F.lpad(F.year(date).cast("string"), 4, "0"),
                    F.lpad(F.month(date).cast("string"), 2, "0"),
                    F.lpad(F.dayofmonth(date).cast("string"), 2, "0"))


def unpadded_date_key(date: Column) -> Column:
    """Year, month and day without leading zeros, concatenated.

    11 January 2020 and 1 November 2020 both give ``2020111``; the legacy
    monthly report reproduces that collision on purpose.
    """
    return F.concat(F.year(date).cast("string"), F.month(date).cast("string"),
                    F.dayofmonth(date).cast("string"))


def year_month(date: Column) -> Column:
    """``yyyy-MM`` text."""
    return F.concat(F.lpad(F.year(date).cast("string"), 4, "0"), F.lit("-"),
                    F.lpad(F.month(date).cast("string"), 2, "0"))


def hour_of_day(epoch_seconds: Column) -> Column:
    return F.floor(F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def day_of_week(date: Column) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(date)


def calendar_columns(date: Column) -> dict[str, Column]:
    """The date dimension's attributes of one date column, in order."""
    dow = day_of_week(date)
    return {
        "date_key": date_key(date),
        "full_date": date,
        "year": F.year(date),
        "month": F.month(date),
        "quarter": F.quarter(date),
        "day_of_month": F.dayofmonth(date),
        "day_of_week": dow,
        "day_of_week_string": F.element_at(F.array(*[F.lit(n) for n in LONG_DAY_NAMES]), dow),
        "day_of_week_short": F.element_at(F.array(*[F.lit(n) for n in SHORT_DAY_NAMES]), dow),
        "is_weekday_or_weekend": F.when(dow.isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday")),
    }
