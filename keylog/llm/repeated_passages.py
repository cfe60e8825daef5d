"""Byte strings that occur more than once in a corpus, found through a cover sample of suffixes.

A difference cover is a sample of positions such that any two positions have sampled ones at the same
distance behind them. Here the sample follows the content: of the suffixes that start in a window of
bytes, the one with the least hash of its first 64 bytes. Equal windows then have their sampled suffix
at the same place, with far fewer samples than a cover by residues needs.

Windows are dealt to buckets by their sampled suffix. Neighbouring windows with the same sample are one
segment, ranked by its whole string, so that long repeats are settled by two ranks and never window by
window. Segments that share a sample but not a rank are cut into a few blocks of windows. All windows of
a block hold the same core of bytes, so only blocks whose core occurs again are taken apart into windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.llm.settle import broadcast_if_small, settled
from keylog.llm.shingles import prefix_sums, substring_hashes

#: Length of a repeated string, and of the part of a suffix by which samples are chosen.
LENGTH, GRAM = 200, 64
#: Blocks of windows that a segment is cut into at most.
BLOCKS = 4
_PLACE_BITS = 24
#: Texts handled together in a task.
_TEXTS = 200


def _segments(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Each segment's place, its sample's hash, and its rank. A place holds the first window in its upper
    half, then the distance to the last one, then the distance from there to the sample."""
    windows = len(text) - length + 1
    if windows < 1:
        return (np.zeros(0, np.int64),) * 3
    sums = prefix_sums(text)
    starts = np.arange(len(text) - GRAM + 1)
    bits = np.uint64(max(_PLACE_BITS, len(text).bit_length()))
    grams = substring_hashes(sums, starts, starts + GRAM)
    least = (grams >> bits << bits) | starts.astype(np.uint64)
    # Least over each run of length - GRAM + 1 grams, by runs of 1, 2, 4, ... of them.
    span, width = 1, length - GRAM + 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    sample = (least[:windows] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.diff(sample, prepend=-1))
    last = np.append(first[1:], windows) - 1
    sample = sample[first]
    place = first << 32 | (last - first) << 16 | (sample - last)
    return place, grams[sample].view(np.int64), substring_hashes(sums, first, last + length).view(np.int64)


def _blocks(text: bytes, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of windows (first and last, in the halves of a number) of the segments at ``places``, and
    the hash of the bytes that all windows of a run hold. Runs are cut at set distances from the sample."""
    first = places >> 32
    last = first + (places >> 16 & 0xFFFF)
    sample = last + (places & 0xFFFF)
    width = -(-(length - GRAM + 1) // BLOCKS)
    end = sample[:, None] - width * np.arange(BLOCKS)
    start = end - width + 1
    low, high = np.maximum(start, first[:, None]), np.minimum(end, last[:, None])
    some = low <= high
    return (low << 32 | high)[some], substring_hashes(prefix_sums(text), end[some], start[some] + length).view(np.int64)


def _windows(text: bytes, runs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """All windows of ``runs``, each as a run of one, and their hashes."""
    at = np.unique(np.concatenate([np.arange(run >> 32, (run & 0xFFFFFFFF) + 1) for run in runs.tolist()]))
    return at << 32 | at, substring_hashes(prefix_sums(text), at, at + length).view(np.int64)


def _per_text(work: Callable[..., tuple[np.ndarray, ...]], length: int, names: list[str]):
    """Rows that ``work`` gives for each text, and for its list ``at`` where there is one, with the text's ``doc``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(start, _TEXTS)
                lists = [(at.values.to_numpy(),) for at in part["at"]] if "at" in part.schema.names else [()] * part.num_rows
                found = [work(text, *at, length) for text, at in zip(_texts(part), lists, strict=True)]
                doc = np.repeat(part["doc"].to_numpy(), [len(x[0]) for x in found])
                yield pa.record_batch([doc, *map(np.concatenate, zip(*found, strict=True))], ["doc", *names])

    return rows


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text.as_buffer().to_pybytes() if text.is_valid else b"" for text in batch["text"]]


def _covered(length: int):
    def covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Join runs of windows into the runs of bytes that they cover (start and end)."""
        for batch in batches:
            out = []
            for runs in batch["runs"]:
                runs = np.sort(runs.values.to_numpy())
                start, end = runs >> 32, np.maximum.accumulate((runs & 0xFFFFFFFF) + length)
                new = np.append(True, start[1:] > end[:-1])
                out.append(start[new] << 32 | end[np.append(new[1:], True)])
            yield pa.record_batch([batch["doc"], pa.array(out, pa.list_(pa.int64()))], ["doc", "gone"])

    return covered


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, gone in zip(_texts(batch), batch["gone"].to_pylist(), strict=True):
            kept, at = [], 0
            for run in gone or ():
                kept.append(text[at : run >> 32])
                at = run & 0xFFFFFFFF
            kept = b"".join([*kept, text[at:]])
            out.append((len(text), len(text) - len(kept), len(gone or ()), hashlib.sha256(kept).hexdigest(), kept))
        columns = [pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()), strict=True)]
        yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` another row has too."""
    keys = rows.groupBy(key).agg(F.count("*").alias("places")).where("places > 1").select(F.struct(key).alias("of"))
    return rows.withColumn("of", F.struct(key)).join(keys, "of", "left_semi").drop("of")


def _with_texts(source: DataFrame, rows: DataFrame, at: str) -> DataFrame:
    """``doc``, ``text`` and the list of its values ``at`` in ``rows``, for texts that have any."""
    lists = rows.groupBy("doc").agg(F.collect_list(at).alias("at"))
    return source.select("doc", "text").join(broadcast_if_small(lists, _weight("at")), "doc")


def _weight(runs: str) -> Column:
    return 1 + F.size(runs) / 4


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes (65 to 65,535) that also starts anywhere else.

    Returns a row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept_sha256`` and ``kept`` (the bytes left, which may begin or end within a character).

    Strings lie within one text, read as UTF-8, but both places may be in the same text and overlap. All
    copies go, the first one too. Null texts count as empty; shorter texts than ``length`` stay whole.
    Rows that repeat a text count as separate places.
    """
    text = F.col("text").cast("string")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64("doc_id", text).alias("doc"))
    segments = source.select("doc", "text").mapInArrow(
        _per_text(_segments, length, ["place", "sample", "rank"]), "doc long, place long, sample long, rank long"
    )
    buckets = segments.groupBy("sample").agg(F.count("*").alias("places"), (F.min("rank") != F.max("rank")).alias("mixed"))
    buckets = settled(buckets.where("places > 1").select(F.struct("sample").alias("of"), "mixed"))
    shared = settled(segments.select("doc", "place", "rank", F.struct("sample").alias("of")).join(buckets, "of").drop("of"))

    # A repeated segment is settled; one of its places stands for it among the windows of its bucket.
    tag = F.xxhash64("doc", "place")
    mixed = shared.where("mixed").select("doc", "place", "rank", F.struct("rank").alias("of"))
    ranks = mixed.groupBy("rank").agg(F.count("*").alias("places"), F.min(tag).alias("leader"))
    ranked = settled(mixed.drop("rank").join(ranks.select(F.struct("rank").alias("of"), "places", "leader"), "of").drop("of"))
    closed = shared.where("not mixed").select("doc", "place").unionByName(ranked.where("places > 1").select("doc", "place"))
    opened = ranked.where((F.col("places") == 1) | (tag == F.col("leader")))

    found = "doc long, run long, hash long"
    blocks = settled(_with_texts(source, opened, "place").mapInArrow(_per_text(_blocks, length, ["run", "hash"]), found))
    windows = settled(_with_texts(source, _repeated(blocks, "hash"), "run").mapInArrow(_per_text(_windows, length, ["run", "hash"]), found))

    first = F.shiftright("place", 32)
    last = first + F.shiftright("place", 16).bitwiseAND(F.lit(0xFFFF))
    runs = closed.select("doc", F.shiftleft(first, 32).bitwiseOR(last).alias("run")).unionByName(_repeated(windows, "hash").select("doc", "run"))
    gone = runs.groupBy("doc").agg(F.collect_list("run").alias("runs")).mapInArrow(_covered(length), "doc long, gone array<long>")
    return source.join(broadcast_if_small(gone, _weight("gone")), "doc", "left").select("doc_id", "text", "gone").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each row of the ``documents`` table without its repeated passages."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept")
