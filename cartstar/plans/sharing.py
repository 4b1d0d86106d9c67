"""A copy of the event log that can leave the house."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartstar.operators.dedup import whole_events_once

#: Options whose value is text that customers wrote.
PERSONAL_OPTION = "engraving"


def pseudonym(address: Column, secret: bytes) -> Column:
    """A keyed hash (HMAC-SHA-256) of an address; NULL stays NULL.

    Equal addresses have equal pseudonyms. Without the secret they can't be found by hashing all addresses.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, address.cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def _without_personal_text(options: Column) -> Column:
    def masked(option: Column) -> Column:
        personal = F.lower(F.trim(option["option_label"])) == PERSONAL_OPTION
        return option.withField("value_label", F.when(~F.coalesce(personal, F.lit(False)), option["value_label"]))
    return F.transform(options, masked)


def shareable_log(events: DataFrame, secret: bytes) -> DataFrame:
    """Every event once, with a pseudonym in place of the address and without customers' engraving texts.

    All else is unchanged, down to the order of lists and the difference between NULL and empty ones.
    """
    carts = F.transform("cart_products", lambda item: item.withField("option", _without_personal_text(item["option"])))
    return whole_events_once(events).select(
        "event_id", "time_stamp", pseudonym(F.col("ip"), secret).alias("visitor"), "collection", "product_id", "currency",
        _without_personal_text(F.col("option")).alias("option"), carts.alias("cart_products"))
