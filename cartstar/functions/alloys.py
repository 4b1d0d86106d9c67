"""Alloy codes to display names.

Raw alloy values are codes such as ``white-585``, ``red_white-375`` or
``yellow-750-matte``. The display name keeps the colour words and the
fineness number:

* With an ASCII digit, let ``p`` be the 1-based position of the first one.
  Keep the first ``max(1, p - 2)`` characters with ``_`` and ``-`` turned into
  spaces, then a space, then the first run of digits. Whatever follows that
  run is lost (``yellow-750-matte`` -> ``yellow 750``), and a code without a
  separator loses a letter (``white585`` -> ``whit 585``).
* Without a digit, turn ``_`` and ``-`` into spaces; ``''`` becomes NULL.

Case is kept and nothing is trimmed. Positions count characters, not bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDEFINED = "Undefined"


def _spaced(text: Column) -> Column:
    return F.translate(text, "_-", "  ")


def normalize_alloy(raw: Column) -> Column:
    """Display name of a raw alloy code; NULL for NULL or ``''``."""
    # Everything before the first digit; its length is p - 1.
    before_digit = F.regexp_extract(raw, r"^([^0-9]*)", 1)
    first_digits = F.regexp_extract(raw, r"[0-9]+", 0)
    keep = F.greatest(F.lit(1), F.length(before_digit) - 1)
    with_digit = F.concat(_spaced(F.substring(raw, F.lit(1), keep)), F.lit(" "), first_digits)
    return (F.when(raw.isNull() | (raw == ""), F.lit(None).cast("string"))
            .when(raw.rlike("[0-9]"), with_digit)
            .otherwise(_spaced(raw)))


def alloy_or_default(raw: Column, default: str = UNDEFINED) -> Column:
    """Normalized name, or ``default`` when there is none."""
    return F.coalesce(normalize_alloy(raw), F.lit(default))
