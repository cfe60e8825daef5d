"""An index of landed lines by word, for searches that list first the lines in which a searched word matters most.

A word weighs more in a line the larger its share of the line's tokens, and the fewer lines have it. Words are those of
``keylog.functions.text.tokenize``, compared exactly, the empty word included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.functions.text import fold_case, tokenize
from keylog.operators.joins import lookup_join
from keylog.sources.sinks import write_table
from keylog.sources.topics import RECORD_ID, read_topic


def line_index_df(lines: DataFrame) -> DataFrame:
    """A row per line record and distinct word in it: ``occurrences``, and ``weight`` = share of the line's tokens × ln(lines / lines
    with the word). Null lines, and those without tokens, are not indexed.

    Copies are dropped by a shuffle on the record id, which also serves to count each line's words; so the text is shuffled once,
    and words only to find how many lines have them.
    """
    records = lines.where(F.col("line").isNotNull()).select(*RECORD_ID, "line").dropDuplicates(list(RECORD_ID))
    tokens = records.select(*RECORD_ID, tokenize(F.col("line")).alias("_tokens")).where(F.size("_tokens") > 0)
    words = tokens.select(*RECORD_ID, F.size("_tokens").alias("_size"), F.explode("_tokens").alias("word"))
    counts = words.groupBy(*RECORD_ID, "_size", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_lines"))
    everything = tokens.agg(F.count(F.lit(1)).alias("_all")).scalar()
    weight = F.col("occurrences") / F.col("_size") * F.log(everything / F.col("_lines"))
    return lookup_join(counts, spread, "word", how="inner").select("word", *RECORD_ID, "occurrences", weight.alias("weight"))


def search_df(index: DataFrame, words: Sequence[str]) -> DataFrame:
    """The lines that have any of ``words``, with ``weight`` summed over those they have; sort by it for the best first.

    The filter on the word reaches the scan. In an index written by ``run_line_search_index`` it skips all files and row groups
    without the words.
    """
    found = index.where(F.col("word").isin([fold_case(F.lit(word)) for word in words]))
    return found.groupBy(*RECORD_ID).agg(F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("words"))


def line_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed lines by word, with the word's weight in each."""
    return line_index_df(read_topic(spark, data_dir, "text_lines"))


def run_line_search_index(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the index sorted by word, so that a search reads only the part that holds its words."""
    write_table(line_search_index(spark, data_dir), out_dir, key="word")
