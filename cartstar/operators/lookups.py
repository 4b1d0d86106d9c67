"""Joins against lookup tables.

A lookup is broadcast only when its size is proven small: the caller passes
the row count it has checked (or the function counts the lookup, which for a
small lookup is a cheap scan) and the broadcast happens only under the bound.
Otherwise the join is left to the optimizer, which shuffles both sides on
the key, and AQE may still switch to a broadcast at run time from measured
sizes. Skewed keys on the large side are split by AQE's skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows up to which a lookup is broadcast to every task (about 20 MB of short text rows).
BROADCAST_ROW_LIMIT = 200_000


def maybe_broadcast(lookup: DataFrame, known_rows: int | None = None,
                    limit: int | None = None) -> DataFrame:
    """``broadcast(lookup)`` if it has at most ``limit`` rows (default
    ``BROADCAST_ROW_LIMIT``), else ``lookup``.

    Counting stops after ``limit + 1`` rows, so a large lookup is not scanned
    in full just to learn that it is large.
    """
    limit = BROADCAST_ROW_LIMIT if limit is None else limit
    rows = known_rows if known_rows is not None else lookup.limit(limit + 1).count()
    return F.broadcast(lookup) if rows <= limit else lookup


def left_lookup(facts: DataFrame, lookup: DataFrame, on: Column | str | list[str],
                known_rows: int | None = None, limit: int | None = None) -> DataFrame:
    """Left join keeping every fact row; every matching lookup row gives its own row."""
    return facts.join(maybe_broadcast(lookup, known_rows, limit), on, "left")
