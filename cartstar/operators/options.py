"""Reading option values out of the nested option arrays.

Options come in two encodings on events: labelled (``option_label`` names the
attribute, ``value_label`` holds the value) and wide (label NULL, the value in
a field named after the attribute). Cart item options are labelled only.

The helpers here work on whole arrays with higher-order functions
(``filter``, ``transform``, ``array_max``), so per-item and per-event values
are computed inside the scan stage without exploding every option into its
own row first. NULL arrays are turned into empty arrays before ``concat`` and
``flatten``, which would otherwise return NULL for the whole row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def labelled_values(options: Column, label: str) -> Column:
    """``value_label`` of every option whose label is exactly ``label``."""
    picked = F.transform(F.filter(options, lambda o: o["option_label"] == F.lit(label)),
                         lambda o: o["value_label"])
    return F.coalesce(picked, _empty_strings())


def event_values(options: Column, label: str, wide_field: str) -> Column:
    """Values of event options labelled ``label`` or unlabelled:
    ``value_label`` if set, else the wide field (which may be NULL)."""
    picked = F.transform(
        F.filter(options, lambda o: (o["option_label"] == F.lit(label)) | o["option_label"].isNull()),
        lambda o: F.coalesce(o["value_label"], o[wide_field]))
    return F.coalesce(picked, _empty_strings())


def cart_values(cart: Column, label: str, null_as: str | None = None) -> Column:
    """Values of all cart item options labelled ``label``, flattened over items."""
    def item_values(item: Column) -> Column:
        values = F.transform(F.filter(item["option"], lambda o: o["option_label"] == F.lit(label)),
                             lambda o: o["value_label"] if null_as is None
                             else F.coalesce(o["value_label"], F.lit(null_as)))
        return F.coalesce(values, _empty_strings())
    return F.coalesce(F.flatten(F.transform(cart, item_values)), _empty_strings())


def greatest_labelled(options: Column, label: str) -> Column:
    """Greatest ``value_label`` (binary order) among options labelled ``label``."""
    return F.array_max(labelled_values(options, label))


def greatest_with_fallback(options: Column, matches, wide_field: str | None) -> Column:
    """Greatest of: ``value_label`` where ``matches(label)`` holds, else the
    wide field (NULL when ``wide_field`` is None)."""
    def pick(o: Column) -> Column:
        fallback = o[wide_field] if wide_field else F.lit(None).cast("string")
        return F.when(matches(o["option_label"]), o["value_label"]).otherwise(fallback)
    return F.array_max(F.transform(options, pick))


def has_elements(array: Column) -> Column:
    """True for a non-NULL, non-empty array."""
    return F.coalesce(F.size(array) > 0, F.lit(False))
