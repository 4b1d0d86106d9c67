"""Declared schemas of the four raw sources.

Every column is nullable: the tracking log arrives as sent by browsers. Prices
stay text because shops format them in their own locale; they are parsed by
``cartstar.functions.prices``.
"""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_OPTION = T.StructType([
    T.StructField("option_label", T.StringType()),
    T.StructField("value_label", T.StringType()),
    T.StructField("alloy", T.StringType()),
    T.StructField("diamond", T.StringType()),
    T.StructField("pearlcolor", T.StringType()),
    T.StructField("stone", T.StringType()),
])

CART_OPTION = T.StructType([
    T.StructField("option_label", T.StringType()),
    T.StructField("value_label", T.StringType()),
])

CART_ITEM = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("price", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("currency", T.StringType()),
    T.StructField("option", T.ArrayType(CART_OPTION)),
])

BEHAVIOR_LOG = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("time_stamp", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("collection", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("currency", T.StringType()),
    T.StructField("option", T.ArrayType(EVENT_OPTION)),
    T.StructField("cart_products", T.ArrayType(CART_ITEM)),
])

IP_LOCATIONS = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("postal_code", T.StringType()),
])

PRODUCT_CATALOG = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
])

RATE = T.DecimalType(14, 11)

CURRENCY_RATES = T.StructType([
    T.StructField("currency_code", T.StringType()),
    T.StructField("currency_name_of_country", T.StringType()),
    T.StructField("exchange_rate_to_usd", RATE),
])

SOURCES = {
    "behavior_log": BEHAVIOR_LOG,
    "ip_locations": IP_LOCATIONS,
    "product_catalog": PRODUCT_CATALOG,
    "currency_rates": CURRENCY_RATES,
}


def narrow(schema: T.StructType, paths: list[str]) -> T.StructType:
    """Keep only the named top-level columns (and, for ``a.b`` paths, only the
    named nested fields) so the Parquet reader skips everything else.

    Catalyst prunes one nested field after ``explode`` but reads the whole
    struct as soon as two are used, so jobs that need a few cart fields pass a
    narrowed schema to the reader instead.
    """
    wanted: dict[str, list[str]] = {}
    for path in paths:
        head, _, rest = path.partition(".")
        wanted.setdefault(head, [])
        if rest:
            wanted[head].append(rest)
    fields = []
    for field in schema.fields:
        if field.name not in wanted:
            continue
        sub = wanted[field.name]
        if not sub:
            fields.append(field)
            continue
        fields.append(T.StructField(field.name, _narrow_type(field.dataType, sub), field.nullable))
    return T.StructType(fields)


def _narrow_type(data_type: T.DataType, paths: list[str]) -> T.DataType:
    if isinstance(data_type, T.ArrayType):
        return T.ArrayType(_narrow_type(data_type.elementType, paths), data_type.containsNull)
    if isinstance(data_type, T.StructType):
        return narrow(data_type, paths)
    raise ValueError(f"cannot select nested fields {paths} of {data_type.simpleString()}")
