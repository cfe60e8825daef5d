"""ISO-8601 instants as epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of a UTC instant: date, 'T', time, 0 to 9 fraction digits, then 'Z'.
INSTANT_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"
_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]X"


def parse_instant_ms(text: Column) -> Column:
    """Epoch milliseconds of an ISO-8601 UTC instant, truncated; null when not such text.

    Field ranges are checked (month 13 or 30 February give null). Sub-millisecond digits are
    dropped toward the past, as ``Instant.toEpochMilli`` does, also before 1970.
    """
    ts = F.try_to_timestamp(text, F.lit(_INSTANT_PATTERN))
    return F.when(text.rlike(INSTANT_TEXT), F.unix_millis(ts))


def format_instant_ms(ms: Column) -> Column:
    """UTC text ``yyyy-MM-ddTHH:mm:ss.SSSZ`` of epoch milliseconds, leaving out ``.000``.

    The milliseconds are added to a zone-less epoch, so the session zone does not shift it.
    """
    local = F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    text = F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    return F.regexp_replace(text, r"\.000Z$", "Z")


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour containing ``ts`` (as a timestamp), whatever the session zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
