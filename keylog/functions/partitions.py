"""The topic partition of a key, where a broker's own producers put it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Seed and multiplier of the 32-bit MurmurHash2 by which producers deal keys to partitions.
SEED, MULTIPLIER = 0x9747B28C, 0x5BD1E995


def _low(value: Column) -> Column:
    """The low 32 bits of a ``bigint``; products of two such numbers fit in one here."""
    return value.bitwiseAND(F.lit(0xFFFFFFFF))


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs."""
    return F.transform(F.array(value), use)[0]


def _number_at(data: Column, index: Column) -> Column:
    """Bytes ``4 * index`` to ``4 * index + 3``, as far as there are any, as a little-endian number."""
    digits = F.hex(F.substring(data, index * 4 + 1, F.lit(4)))
    turned = F.concat(F.lit("0"), *[F.substring(digits, at, 2) for at in (7, 5, 3, 1)])
    return F.conv(turned, 16, 10).cast("long")


def murmur2(data: Column) -> Column:
    """The 32-bit MurmurHash2 of binary ``data``, as a ``bigint`` from 0; null for null."""
    size = F.octet_length(data)
    whole = F.floor(size / 4).cast("int")
    numbers = F.transform(F.sequence(F.lit(0), whole), lambda i: _number_at(data, i))
    mixed = F.transform(F.slice(numbers, F.lit(1), whole), lambda k: _low(k * MULTIPLIER))
    mixed = F.transform(mixed, lambda k: _low(k.bitwiseXOR(F.shiftright(k, 24)) * MULTIPLIER))
    start = F.lit(SEED).cast("long").bitwiseXOR(size.cast("long"))
    body = F.aggregate(mixed, start, lambda h, k: _low(h * MULTIPLIER).bitwiseXOR(k))
    rest = F.element_at(numbers, -1)
    all_bytes = _named(body, lambda h: F.when(size % 4 > 0, _low(h.bitwiseXOR(rest) * MULTIPLIER)).otherwise(h))
    last = _named(all_bytes, lambda h: _low(h.bitwiseXOR(F.shiftright(h, 13)) * MULTIPLIER))
    return _named(last, lambda h: h.bitwiseXOR(F.shiftright(h, 15)))


def key_partition(key: Column, partitions: int) -> Column:
    """The partition (``int`` from 0) of a text key in a topic of so many partitions."""
    return (murmur2(F.encode(key, "UTF-8")).bitwiseAND(F.lit(0x7FFFFFFF)) % partitions).cast("int")
