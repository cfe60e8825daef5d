"""Lenient reads of JSON fields, with the coercions of Jackson's ``asInt`` / ``asText``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHOLE_PART = r"^\s*([+-]?\d+)(?:\.\d*)?\s*$"


def parse_object(text: Column, *names: str) -> Column:
    """The fields ``names`` of a JSON text that is one object, as a struct of variants.

    Null for invalid JSON, any other value, and an object with more text behind it. The last
    value of a repeated field counts.
    """
    # Spark's parser stops after the first value. So the text is read as the first of two list
    # entries: only if nothing else stands behind the object is the second one the end mark.
    end = F.xxhash64(text)
    entries = F.concat(F.lit("["), text, F.lit(',{"_end":'), end.cast("string"), F.lit("}]"))
    fields = ", ".join(f"`{name}`: variant" for name in names)
    parsed = F.from_json(entries, f"array<struct<{fields}, _end: bigint>>", _STRICT)
    whole = F.transform(F.array(parsed), lambda e: F.when((F.size(e) == 2) & (e[1]["_end"] == end), e[0]))
    return whole[0]


def field_present(obj: Column, name: str) -> Column:
    """True when the object has the field, even if its value is JSON null."""
    return obj[name].isNotNull()


def field_as_int(obj: Column, name: str) -> Column:
    """Field as a 64-bit integer, leniently: decimals truncate toward zero, quoted numbers count as
    numbers, ``true`` is 1 and ``false`` 0; other text, JSON null, arrays and objects give 0, as do
    numbers beyond 64 bits."""
    whole = F.regexp_extract(field_as_text(obj, name), _WHOLE_PART, 1).try_cast("bigint")
    # Booleans and numbers with an exponent or without a whole part.
    other = F.try_variant_get(obj[name], "$", "decimal(38,18)").try_cast("bigint")
    return F.coalesce(whole, other, F.lit(0).cast("bigint"))


def field_as_text(obj: Column, name: str) -> Column:
    """Field as text (numbers and booleans as their JSON text); null if absent or JSON null."""
    return F.try_variant_get(obj[name], "$", "string")
