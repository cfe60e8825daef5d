"""Near-duplicate documents by word shingles: SuperMinHash signatures, banding, exact checks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.llm.components import connected_components
from keylog.llm.settle import broadcast_if_small, keep_one, settled
from keylog.llm.shingles import band_keys, set_key, shingle_sets, super_minhash

#: Slots of a signature, and how many of them make a band. Two sets with a similarity of 0.8 share
#: none of the 32 bands once in 20 million cases.
SLOTS, BAND_ROWS = 128, 4
#: A block of a group of candidates holds about so many texts, and so many shingles.
BLOCK_TEXTS, MOST_BLOCK_TEXTS, BLOCK_SHINGLES = 128, 4096, 1_000_000


def _profiles(words: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                sets = shingle_sets([text.as_buffer() if text.is_valid else None for text in part["text"]], words)
                bands = band_keys(super_minhash(sets, SLOTS), BAND_ROWS)
                yield pa.record_batch(
                    {
                        "doc_id": part["doc_id"],
                        "text_key": part["text_key"],
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "set_key": pa.array([set_key(s) if len(s) else None for s in sets], pa.binary()),
                        "bands": pa.ListArray.from_arrays(
                            np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32), bands.ravel()
                        ),
                    }
                )

    return profile


def _links_in_block(words: int, percent: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """Compare the texts of one block with each other, or those of two blocks with one another,
        by their full shingle sets. Gives each text that has a link a row that leads to the least
        text it is connected to within the block."""
        texts = [text.encode() for text in rows["text"]]
        sets = shingle_sets(texts, words)
        keys = [set_key(s) for s in sets]
        # An id that stands on several texts brings them all; only the wanted text has the wanted set.
        chosen = list({key: i for i, (key, wanted) in enumerate(zip(keys, rows["set_key"], strict=True)) if key == wanted}.values())
        sets, keys, block = [sets[i] for i in chosen], [keys[i] for i in chosen], rows["block"].to_numpy()[chosen]
        sizes = np.array([len(s) for s in sets])
        label = np.arange(len(sets))
        if len(sets) > 1:
            terms, flat = np.unique(np.concatenate(sets), return_inverse=True)
            starts = np.cumsum(sizes) - sizes
            two_blocks = rows["low"].iloc[0] != rows["high"].iloc[0]
            marked = np.zeros(len(terms), np.int32)
            for i in range(len(sets)):
                own = flat[starts[i] : starts[i] + sizes[i]]
                marked[own] = 1
                common = np.add.reduceat(marked[flat], starts)
                marked[own] = 0
                linked = 100 * common >= percent * (sizes + sizes[i] - common)
                if two_blocks:
                    linked &= block != block[i]
                    linked[i] = True
                joined = np.unique(label[linked])
                if len(joined) > 1:
                    label[np.isin(label, joined)] = joined[0]
        return pd.DataFrame({"a": keys, "b": [keys[i] for i in label]})[label != np.arange(len(sets))]

    return links


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Returns a row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its set), ``component_id``
    (the smallest id reachable over links, its own included), ``kept`` (whether that is its own) and
    ``text_key`` (64-bit hash of the text, which tells rows with the same id apart).

    Words are separated by ASCII white space, and A-Z count as a-z. Texts with the same set form one
    class. The classes with the same band of signature values form a group of candidates, named by its
    least class; groups with the same name are one. Within a group all pairs are compared by their full
    sets, so no link rests on an estimate. A large group is cut into blocks, and each pair of blocks is
    a unit of work of bounded size.

    Null, empty and blank texts have no shingles and are linked with nothing. Shorter texts than
    ``words`` words count as one shingle. A row without an id can lend no id to its group; alone, its
    component is null and it is kept. Rows that repeat an id and a text are all marked alike. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    keyed = source.withColumn("text_key", F.xxhash64("text"))
    profiles = settled(
        keyed.mapInArrow(_profiles(words), "doc_id long, text_key long, n_shingles long, set_key binary, bands array<long>")
    )
    classes = settled(
        profiles.where("set_key is not null")
        .groupBy("set_key", "n_shingles")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "bands")).alias("first"))
        .select("set_key", "n_shingles", "first.doc_id", "first.bands", F.xxhash64("set_key").alias("node"))
    )

    in_band = classes.select("node", F.explode("bands").alias("band"))
    shared = in_band.groupBy("band").agg(F.min("node").alias("pivot"), F.max("node").alias("most")).where("pivot < most")
    shared = shared.select(F.struct("band").alias("at"), "pivot")
    candidates = in_band.select("node", F.struct("band").alias("at")).join(shared, "at").select("node", "pivot").distinct()

    members = settled(
        candidates.join(classes.drop("bands"), "node").select("pivot", "set_key", "n_shingles", F.col("doc_id").alias("first_id"))
    )
    # Ever more blocks up to 12, then ever larger blocks up to their bound, then again more blocks.
    fitting = F.greatest(F.lit(BLOCK_TEXTS), F.least(F.lit(MOST_BLOCK_TEXTS), F.col("texts") / 12))
    sizes = members.groupBy("pivot").agg(F.count("*").alias("texts"), F.sum("n_shingles").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("texts") / fitting, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    sizes = sizes.select(F.struct("pivot").alias("at"), blocks.alias("blocks"))
    members = members.withColumn("at", F.struct("pivot")).join(sizes, "at").drop("at")
    members = members.withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
    texts = source.join(broadcast_if_small(members), F.col("doc_id").eqNullSafe(F.col("first_id"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    units = texts.select(
        "pivot", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "set_key", "text"
    )
    links = units.groupBy("pivot", "low", "high").applyInPandas(_links_in_block(words, percent), "a binary, b binary")
    linked = connected_components(links)

    named = linked.join(classes.select(F.col("set_key").alias("node"), "doc_id"), "node")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    smallest = smallest.select(F.struct("component").alias("at"), "component_id")
    named = named.withColumn("at", F.struct("component")).join(smallest, "at").select(F.col("node").alias("set_key"), "component_id")
    labels = classes.select("set_key", "doc_id").join(named, "set_key", "left")
    labels = labels.select(F.struct("set_key").alias("at"), F.coalesce("component_id", "doc_id").alias("component_id"))
    out = profiles.select("doc_id", "text_key", "n_shingles", F.struct("set_key").alias("at")).join(labels, "at", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    kept = F.col("doc_id").eqNullSafe(component).alias("kept")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), kept, "text_key")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, the one with the smallest id."""
    return keep_one(docs, near_duplicates(docs), F.xxhash64(F.col("text").cast("string")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, by shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=4)
