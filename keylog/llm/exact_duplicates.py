"""Exact duplicates by recipes: the ordered list of a text's content-defined chunks.

Only DataFrame functions are used. A text leaves its scan as 32 bytes per chunk, so however long
documents are and however often they repeat, shuffles move recipes and never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.llm.settle import keep_one, settled

#: A chunk runs to the first end of a sentence after 256 characters, or else for 2048 characters, or
#: to the end of the text. Cuts follow the content, so texts that share a passage share its chunks.
CHUNK = r"(?s).{256,2048}?[.!?] |.{1,2048}"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[ \t-\r]+", " ")


def chunks(text: Column) -> Column:
    """The content-defined chunks of a text, in order; together they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def chunk_id(chunk: Column) -> Column:
    """The SHA-256 of a chunk: equal identifiers mean equal chunks."""
    return F.unhex(F.sha2(chunk, 256))


def recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``recipe`` (ordered chunk identifiers) and ``text_sha256`` of each row's normalised text."""
    text = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("text"))
    return text.select("doc_id", F.transform(chunks(F.col("text")), chunk_id).alias("recipe"), F.sha2("text", 256).alias("text_sha256"))


def chunk_store(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each different chunk once: ``chunk_id`` and ``chunk``. With the recipes it holds all texts."""
    found = docs.select(F.explode(chunks(normalised(F.col(text_col)))).alias("chunk"))
    return found.select(chunk_id(F.col("chunk")).alias("chunk_id"), "chunk").dropDuplicates(["chunk_id"])


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts that are equal after white space is normalised.

    Returns a row per row of ``docs``: ``doc_id``, ``keep_id`` (smallest id of its group),
    ``group_size``, ``kept`` (whether it has that id) and ``text_sha256``.

    Null counts as the empty text, and empty texts are equal to each other. Rows that repeat an id
    and its text are all marked alike. Rows without an id give way to those with one; where a group
    has no id at all, ``keep_id`` is null and its rows are kept. Other columns are ignored.
    """
    listed = settled(recipes(docs, id_col, text_col))
    groups = listed.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # Under a struct both sides of the join are shuffled alike, so that a hot group can be split.
    groups = groups.where("group_size > 1").select(F.struct("recipe").alias("at"), "keep_id", "group_size")
    found = listed.withColumn("at", F.struct("recipe")).join(groups, "at", "left")
    alone = F.col("group_size").isNull()
    return found.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each different text, the one with the smallest id."""
    found = exact_duplicates(docs).select("doc_id", F.col("text_sha256").alias("text_key"), "kept")
    return keep_one(docs, found, F.sha2(normalised(F.col("text")), 256))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts in the ``documents`` table."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
