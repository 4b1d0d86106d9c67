"""Surrogate keys for dimensions and facts.

A key is the lower-case hex MD5 of its values written as text and joined by
``-``, with NULL written as ``<null>``. The same function keys both the
dimension rows and the fact rows, so equal cleaned values always give equal
keys. Values containing ``-`` can collide (``('a-b', 'c')`` and
``('a', 'b-c')``); ``audit_duplicate_keys`` detects that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "<null>"
SEPARATOR = "-"


def surrogate_key(*columns: Column | str) -> Column:
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                        F.lit(NULL_TOKEN)) for c in columns]
    return F.md5(F.concat_ws(SEPARATOR, *parts))
