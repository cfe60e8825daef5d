"""Toxicity scores by a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from keylog.llm.settle import whole_row
from keylog.llm.shingles import words_of_texts

#: Terms share 2**TERM_BITS slots; a pair of terms interacts by the product of two vectors of FACTORS numbers.
TERM_BITS, FACTORS = 18, 8
#: Besides whole words, their first so many bytes are terms, which join the forms of inflected words.
STEM = 4
#: The model is fitted on at most so many labelled documents of either label, those with the least hash of their id.
SAMPLE_PER_LABEL = 4000
#: Only terms get a weight whose shares of toxic and of other documents in the sample lie apart by so
#: many standard errors, so that the model can't learn single documents by heart.
LEAST_CONTRAST = 5.0
EPOCHS, BATCH, RATE, DECAY = 40, 64, 0.1, 1e-4
#: Documents are toxic from this score on.
THRESHOLD = 0.7


def term_features(texts: list[bytes | None], known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots and values (damped counts) of the terms of each text, and where each text's terms end.
    With ``known``, slots map to columns, and those that map to -1 are left out."""
    terms, values, sizes = [], [], []
    for words, stems in zip(words_of_texts(texts), words_of_texts(texts, STEM), strict=True):
        texts_here = len(words[1]) - 1
        docs = np.tile(np.repeat(np.arange(texts_here), np.diff(words[1])), 2)
        slots = (np.concatenate((words[0], ~stems[0])) >> np.uint64(64 - TERM_BITS)).astype(np.int64)
        if known is not None:
            slots = known[slots]
            docs, slots = docs[slots >= 0], slots[slots >= 0]
        keys = np.sort((docs << TERM_BITS) | slots)
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        terms.append((keys[starts] & ((1 << TERM_BITS) - 1)).astype(np.int32))
        values.append(np.log1p(np.diff(starts, append=len(keys))).astype(np.float32))
        sizes.append(np.bincount(keys[starts] >> TERM_BITS, minlength=texts_here))
    if not sizes:
        return np.zeros(0, np.int32), np.zeros(0, np.float32), np.zeros(0, np.int64)
    return np.concatenate(terms), np.concatenate(values), np.cumsum(np.concatenate(sizes))


@dataclass
class FactorizationMachine:
    """A logistic model with a weight per term, and one per pair of terms: the product of their vectors.

    ``known`` gives the column of each slot, -1 for slots without weight."""

    known: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def log_odds(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each row of term values, with the sums of its terms' vectors."""
        total = rows @ self.vectors
        pairs = (total**2 - rows**2 @ self.vectors**2).sum(axis=1) / 2
        return self.bias + rows @ self.weights + pairs, total

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """The probability that each text is toxic."""
        terms, values, ends = term_features(texts, self.known)
        out = np.zeros(len(texts))
        for start in range(0, len(texts), 64):
            rows = _matrix(terms, values, np.concatenate(([0], ends))[start : start + 65], len(self.weights))
            out[start : start + 64] = _probability(self.log_odds(rows)[0])
        return out


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


def _matrix(terms: np.ndarray, values: np.ndarray, cuts: np.ndarray, width: int) -> np.ndarray:
    rows = np.zeros((len(cuts) - 1, width), np.float32)
    rows[np.repeat(np.arange(len(cuts) - 1), np.diff(cuts)), terms[cuts[0] : cuts[-1]]] = values[cuts[0] : cuts[-1]]
    return rows


def _contrast(samples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    none = [np.zeros(0, np.int32)]
    shares, docs = [], []
    for value in (0, 1):
        chosen = [terms for (terms, _), label in zip(samples, labels, strict=True) if label == value]
        docs.append(max(1, len(chosen)))
        shares.append(np.bincount(np.concatenate(chosen or none), minlength=1 << TERM_BITS) / docs[-1])
    both = (shares[0] * docs[0] + shares[1] * docs[1]) / sum(docs)
    return np.abs(shares[1] - shares[0]) / np.sqrt(np.maximum(both * (1 - both), 1e-9) * (1 / docs[0] + 1 / docs[1]))


def fit(samples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> FactorizationMachine:
    """Fit by stochastic gradients with a step size per parameter (AdaGrad). ``samples`` holds the
    slots and values of each text's terms."""
    known = np.full(1 << TERM_BITS, -1, np.int32)
    used = np.flatnonzero(_contrast(samples, labels) >= LEAST_CONTRAST)
    known[used] = np.arange(len(used))
    draw = np.random.default_rng(17)
    model = FactorizationMachine(
        known, 0.0, np.zeros(len(used), np.float32), draw.normal(0, 0.01, (len(used), FACTORS)).astype(np.float32)
    )
    columns = [(known[terms][known[terms] >= 0], values[known[terms] >= 0]) for terms, values in samples]
    seen_bias, seen_weights, seen_vectors = 1e-6, np.full_like(model.weights, 1e-6), np.full_like(model.vectors, 1e-6)
    for _ in range(EPOCHS):
        order = draw.permutation(len(samples))
        for start in range(0, len(order), BATCH):
            chosen = order[start : start + BATCH]
            cuts = np.cumsum([0, *[len(columns[i][0]) for i in chosen]])
            rows = _matrix(*(np.concatenate([columns[i][k] for i in chosen]) for k in (0, 1)), cuts, len(used))
            odds, total = model.log_odds(rows)
            off = ((_probability(odds) - labels[chosen]) / len(chosen)).astype(np.float32)
            step = off @ rows + DECAY * model.weights
            steps = rows.T @ (off[:, None] * total) - (off @ rows**2)[:, None] * model.vectors + DECAY * model.vectors
            seen_bias += off.sum() ** 2
            seen_weights += step**2
            seen_vectors += steps**2
            model.bias -= RATE * float(off.sum()) / np.sqrt(seen_bias)
            model.weights -= RATE * step / np.sqrt(seen_weights)
            model.vectors -= RATE / 5 * steps / np.sqrt(seen_vectors)
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a third of all, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def _texts(batch: pa.RecordBatch) -> list:
    return [text.as_buffer() if text.is_valid else None for text in batch["text"]]


def train(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """A model of ``labels.toxic`` from the texts of ``docs``. Held-out documents lend no label; neither
    do rows with a null id or label. An id labelled twice counts as toxic if any of its labels is 1.
    Without any usable label all scores are near 0."""
    usable = labels.where("doc_id is not null and toxic is not null").where(~held_out(F.col("doc_id")))
    usable = usable.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = [usable.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_LABEL) for value in (0, 1)]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, values, ends = term_features(_texts(batch))
            at = np.concatenate(([0], ends)).astype(np.int32)
            columns = [pa.ListArray.from_arrays(at, terms), pa.ListArray.from_arrays(at, values), batch["doc_id"], batch["toxic"]]
            yield pa.record_batch(columns, ["terms", "values", "doc_id", "toxic"])

    sampled = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    rows = sampled.mapInArrow(features, "terms array<int>, values array<float>, doc_id long, toxic int").toArrow().sort_by("doc_id")
    samples = [(terms.values.to_numpy(), values.values.to_numpy()) for terms, values in zip(rows["terms"], rows["values"], strict=True)]
    if not samples:
        return FactorizationMachine(np.full(1 << TERM_BITS, -1, np.int32), -14.0, np.zeros(0, np.float32), np.zeros((0, FACTORS), np.float32))
    return fit(samples, rows["toxic"].to_numpy().astype(float))


def _scored_rows(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``row``, a struct of all columns, and ``toxicity``."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield pa.record_batch([part["row"], pa.array(model.score(_texts(part)), pa.float64())], ["row", "toxicity"])

    packed = docs.select(whole_row(docs), F.col("text").cast("string").alias("text"))
    return packed.mapInArrow(scored, StructType([packed.schema["row"], StructField("toxicity", DoubleType())]))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1, computed from the whole text alone; it replaces a
    column of that name. Null and empty texts get what the model gives to a text without terms."""
    return _scored_rows(docs.drop("toxicity"), model).select("row.*", "toxicity")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score as toxic; null and empty texts stay."""
    return _scored_rows(docs, train(docs, labels)).where(F.col("toxicity") < THRESHOLD).select("row.*")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each row of the ``documents`` table, learned from ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    toxic = (F.col("toxicity") >= THRESHOLD).cast("int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), toxic.alias("predicted"))
