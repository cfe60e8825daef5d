"""Packing documents into training sequences of a fixed length by conflict-constrained best fit."""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.llm.exact_duplicates import normalised

#: Words that a bin holds, and documents of one source that it takes at most.
CAPACITY, PER_SOURCE = 2048, 4
#: Documents packed together, and the bytes of their texts: about so many at most.
SHARD_DOCS, SHARD_BYTES = 2048, 1 << 25

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def pieces(text: str | None, capacity: int) -> list[tuple[int, str]]:
    """Sizes and texts of the pieces of a document, each of ``capacity`` words but the last. White
    space stays, so that the pieces together are the text. Null, empty and blank texts give one piece of size 0."""
    words = len((text or "").encode().split())
    if words <= capacity:
        return [(words, text or "")]
    starts = [match.start() for match in _WORD.finditer(text)][::capacity]
    cuts = [0, *starts[1:], len(text)]
    return [(min(capacity, words - i * capacity), text[cuts[i] : cuts[i + 1]]) for i in range(len(starts))]


def best_fit(items: list[tuple[int, int, int]], capacity: int, per_source: int) -> list[int]:
    """The bin of each item ``(size, source, cluster)``, sources and clusters numbered from 0.

    Items come by falling size. Open bins are ordered by the room they have left. Each carries a
    bitmap of its duplicate clusters and one of its sources, with ``per_source`` bits for each of them.
    The search starts at the tightest bin with room enough and goes on to the next until one has
    neither the cluster nor all bits of the source; else a new bin opens.
    """
    full = (1 << per_source) - 1
    room: list[tuple[int, int]] = []
    clusters: list[int] = []
    sources: list[int] = []
    chosen = [0] * len(items)
    for i in sorted(range(len(items)), key=lambda i: -items[i][0]):
        size, source, cluster = items[i]
        at = bisect_left(room, (size, -1))
        while at < len(room) and (clusters[room[at][1]] >> cluster & 1 or sources[room[at][1]] >> source * per_source & full == full):
            at += 1
        if at < len(room):
            left, target = room.pop(at)
        else:
            left, target = capacity, len(clusters)
            clusters.append(0)
            sources.append(0)
        taken = sources[target] >> source * per_source & full
        clusters[target] |= 1 << cluster
        sources[target] |= (taken + 1) << source * per_source
        insort(room, (left - size, target))
        chosen[i] = target
    return chosen


def _cut(capacity: int):
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            for start in range(0, len(rows), 256):
                some = rows.iloc[start : start + 256]
                found = [list(enumerate(pieces(text, capacity))) for text in some["text"]]
                out = some.drop(columns="text").loc[some.index.repeat([len(parts) for parts in found])]
                flat = [(k, size, piece) for parts in found for k, (size, piece) in parts]
                out["piece"], out["n_words"], out["text"] = zip(*flat, strict=True)
                yield out

    return cut


def _pack_shard(capacity: int, per_source: int):
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "cluster", "piece", "text"], na_position="last", ignore_index=True)
        source, cluster = pd.factorize(rows["source"], use_na_sentinel=False)[0], pd.factorize(rows["cluster"])[0]
        rows["bin"] = best_fit(list(zip(rows["n_words"].tolist(), source.tolist(), cluster.tolist(), strict=True)), capacity, per_source)
        rows["bin_offset"] = rows.groupby("bin")["n_words"].cumsum() - rows["n_words"]
        return rows[["shard", "doc_id", "piece", "n_words", "text", "bin", "bin_offset"]]

    return pack


def pack(docs: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE, cluster_col: str | None = None) -> DataFrame:
    """Pack all documents into bins of ``capacity`` words.

    ``docs`` has ``doc_id``, ``text`` and ``source``; documents with the same value of ``cluster_col``,
    or without it those whose texts are equal but for white space, never share a bin. Neither do more
    than ``per_source`` documents of one source. A longer document is cut into pieces, which fill bins
    of their own but for the last.

    Returns a row per piece: ``shard`` and ``bin`` (which together name the bin), ``doc_id``, ``piece``,
    ``n_words``, ``bin_offset`` (words before it in the bin) and ``text``. Null texts count as empty, and
    texts without words take a place of size 0. A null source is a source of its own. Other columns are ignored.

    Pieces are cut where documents are read, then dealt by a hash to shards, as many as the number of documents and the size of
    their texts call for. Each shard is packed by itself. So a task's memory is bounded however long documents are, a source or
    group of copies of any size is spread over all shards, and the bins left open at the end are few per shard.
    """
    text = F.col("text").cast("string")
    cluster = F.xxhash64(normalised(text)) if cluster_col is None else F.xxhash64(cluster_col)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), text.alias("text"), cluster.alias("cluster"))
    count, size = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    shards = max(count // SHARD_DOCS, size // SHARD_BYTES) + 1
    # Ids travel as text: beside a null, pandas would turn them into fractions.
    cut = rows.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(_cut(capacity), "doc_id string, source string, cluster long, piece int, n_words long, text string")
    dealt = cut.withColumn("shard", F.pmod(F.xxhash64("doc_id", "cluster", "piece"), F.lit(shards)))
    schema = "shard long, doc_id string, piece int, n_words long, text string, bin long, bin_offset long"
    packed = dealt.groupBy("shard").applyInPandas(_pack_shard(capacity, per_source), schema)
    return packed.select("shard", "bin", F.col("doc_id").cast("long").alias("doc_id"), "piece", "n_words", "bin_offset", "text")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table packed into training sequences."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"))
