"""Price text to number, under the shop's mixed-locale rule.

Shops print prices in their own style: ``1,234.56``, ``1.234,56``,
``1'234.56``, ``1234٫56`` (Arabic decimal separator U+066B). The rule:

1. If the whole text is one to three digits, any number of ``,ddd`` groups, a
   dot and exactly two digits, drop the commas (``1,234.56`` -> ``1234.56``).
2. Otherwise drop every apostrophe and every dot, then turn every comma and
   every U+066B into a dot (``1.234,56`` -> ``1234.56``).
3. The result is the price if it is ASCII digits, optionally followed by a
   dot and digits; anything else (``''``, ``1 234,56``, ``1,234,567``) is NULL.

The rule misreads some texts on purpose (``1234.56`` -> 123456, ``12,345`` ->
12.345); ``cartstar.plans.audits`` lists such texts.

Everything is a native column expression, so parsing runs inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Comma-grouped thousands with a two-digit fraction, e.g. 1,234,567.89.
COMMA_GROUPED = r"^[0-9]{1,3}(,[0-9]{3})*\.[0-9]{2}\z"
# What a cleaned price must look like to be read as a number.
CLEAN_NUMBER = r"^[0-9]+(\.[0-9]+)?\z"
ARABIC_DECIMAL_SEPARATOR = "٫"


def clean_price_text(text: Column) -> Column:
    """Apply steps 1 and 2 of the rule; NULL stays NULL."""
    return (F.when(text.rlike(COMMA_GROUPED), F.regexp_replace(text, ",", ""))
            .otherwise(_locale_clean(text)))


def _locale_clean(text: Column) -> Column:
    # Remove apostrophes and dots, then map commas and U+066B to dots.
    without_groups = F.translate(text, "'.", "")
    return F.translate(without_groups, "," + ARABIC_DECIMAL_SEPARATOR, "..")


def parsed_price_text(text: Column) -> Column:
    """The cleaned text if it is a well-formed number, else NULL."""
    cleaned = clean_price_text(text)
    return F.when(cleaned.rlike(CLEAN_NUMBER), cleaned)


def parse_price(text: Column) -> Column:
    """Price as a double (the value of the cleaned decimal text)."""
    return parsed_price_text(text).try_cast(T.DoubleType())
