"""Text functions for the word-count jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_case(text: Column) -> Column:
    """Lower-case text with the Unicode default full mapping, locale-neutral.

    Spark's ``lower`` gives ``İ`` -> ``i̇`` and applies the final-sigma rule, like the JDK.
    """
    return F.lower(text)


def split_on_spaces(text: Column) -> Column:
    """Split on the space character U+0020 only, as ``String.split(" ")`` does.

    Leading and inner empty tokens are kept, trailing ones dropped; a non-empty text of only
    spaces gives no tokens and the empty text gives one empty token. Tabs, newlines and
    no-break spaces stay inside tokens. Null text gives null.
    """
    trimmed = F.rtrim(text)
    only_spaces = (F.length(text) > 0) & (F.length(trimmed) == 0)
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(F.split(trimmed, " "))


def tokenize(text: Column) -> Column:
    """Case-folded tokens of a line, in order."""
    return split_on_spaces(fold_case(text))
