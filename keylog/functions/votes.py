"""Parsing of ``user,colour`` votes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colours that count as a favourite colour vote.
DEFAULT_COLORS = ("red", "green", "blue")


def vote_fields(vote: Column) -> Column:
    """Comma-separated fields with trailing empty fields dropped, as ``String.split(",")``."""
    return F.split(F.regexp_replace(vote, r",+\z", ""), ",")


def parse_vote(vote: Column, colors: Sequence[str] = DEFAULT_COLORS) -> Column:
    """Struct ``(voter, color, status)`` of a vote.

    status is ``null`` (no vote), ``no_comma``, ``malformed`` (fewer than two fields after
    dropping trailing empty ones), ``bad_color`` (colour not allowed) or ``valid``. Fields are
    lower-cased and never trimmed; an empty user is a valid user; extra fields are ignored.
    """
    fields = vote_fields(vote)
    voter = F.lower(F.get(fields, 0))
    color = F.lower(F.get(fields, 1))
    status = (
        F.when(vote.isNull(), F.lit("null"))
        .when(~vote.contains(","), F.lit("no_comma"))
        .when(F.size(fields) < 2, F.lit("malformed"))
        .when(color.isin(*colors), F.lit("valid"))
        .otherwise(F.lit("bad_color"))
    )
    keep = status.isin("valid", "bad_color")
    return F.struct(
        F.when(keep, voter).alias("voter"), F.when(keep, color).alias("color"), status.alias("status")
    )
