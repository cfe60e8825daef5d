"""Binary record codecs: UTF-8 text and 8-byte big-endian two's-complement longs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_long(n: Column) -> Column:
    """8 big-endian bytes of a bigint (two's complement), as a long serializer writes them."""
    return F.unhex(F.lpad(F.hex(n.cast("bigint")), 16, "0"))


def decode_long(b: Column) -> Column:
    """Signed bigint from 8 big-endian bytes."""
    return F.conv(F.hex(b), 16, -10).cast("bigint")


def encode_text(s: Column) -> Column:
    return F.encode(s, "UTF-8")


def decode_text(b: Column) -> Column:
    return F.decode(b, "UTF-8")
