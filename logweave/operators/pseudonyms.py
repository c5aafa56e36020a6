"""Stable pseudonyms, for logs that are handed on to others."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.columns import col_of

BLOCK = 64


def keyed_digest(text: Column | str, secret: bytes) -> Column:
    """HMAC-SHA256 of the text as lowercase hex, from built-in functions.

    Two keys derived from the secret are literals in the query plan. Keep
    plans and event logs of such jobs as safe as the secret.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = (hashlib.sha256(secret).digest() if len(secret) > BLOCK else secret).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ mask for b in key)) for mask in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(col_of(text), "UTF-8")), 256))), 256)


def pseudonymized_records(records: DataFrame, secret: bytes) -> DataFrame:
    """The records with each host replaced by a pseudonym.

    Equal hosts have equal pseudonyms in every run with the same secret, so
    all figures that group or count hosts stay the same. Without the secret a
    guess cannot be checked. Paths are kept and may name people; see to that
    before giving records away.
    """
    return records.withColumn("host", keyed_digest("host", secret))
