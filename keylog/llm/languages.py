"""Languages of texts: the mean of hashed subword embeddings, judged by a linear softmax that may decline.

A text is taken as all its subwords of two to four bytes, inside words and across their edges. Each subword's hash
has a vector, and the mean of a text's vectors is mapped to a probability for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Subwords share 2**BITS vectors of SIZE numbers.
BITS, SIZE = 14, 16
LENGTHS = (2, 3, 4)
#: The model learns from about SAMPLE_DOCS documents at most, equally many of each language that has enough, drawn by the hash of
#: their id; and from so many subwords of each, spread evenly over the whole text.
SAMPLE_DOCS, SAMPLE_SUBWORDS = 6000, 600
EPOCHS, BATCH, RATE = 3, 64, 0.05
#: Of the sampled documents kept for calibration that pass the threshold, at least this share is right.
PRECISION = 0.99
#: What texts without letters get.
UNKNOWN = "und"

#: ASCII letters in lower case and bytes of other characters stay, all else parts words.
_BYTES = np.array([b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)], np.uint8)


def subwords(text: str) -> np.ndarray:
    """The hashed subwords of a text, as numbers of their vectors."""
    mapped = _BYTES[np.frombuffer(b" " + text.encode("utf-8", "replace") + b" ", np.uint8)]
    gap = mapped == 32
    mapped = mapped[~(gap & np.append(False, gap[:-1]))].astype(np.uint32)
    found, gram = [], mapped
    for length in range(2, max(LENGTHS) + 1):
        if len(gram) < 2:
            break
        gram = gram[:-1] | mapped[length - 1 :] << np.uint32(8 * (length - 1))
        if length in LENGTHS:
            found.append((gram * np.uint32(2654435761) + np.uint32(length * 40503)) * np.uint32(2246822519) >> np.uint32(32 - BITS))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def _softmax(odds: np.ndarray) -> np.ndarray:
    shares = np.exp(odds - odds.max(axis=-1, keepdims=True))
    return shares / shares.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """``odds`` holds the log-odds that a subword adds for each language: its vector times the softmax weights."""

    languages: list[str]
    odds: np.ndarray
    bias: np.ndarray
    threshold: float = 1.0

    def probabilities(self, text: str) -> np.ndarray:
        found = subwords(text)
        return _softmax(np.bincount(found, minlength=1 << BITS) @ self.odds / max(1, len(found)) + self.bias)


def fit(samples: list[np.ndarray], labels: np.ndarray, languages: list[str]) -> LanguageModel:
    """Learn by stochastic gradients from three quarters of the samples (subwords of each text, and the number of its
    language), then sharpen or soften the probabilities and set the threshold by the last quarter."""
    draw = np.random.default_rng(7)
    order = draw.permutation(len(samples))
    taught, checked = order[len(order) // 4 :], order[: len(order) // 4]
    bias = np.zeros(len(languages), np.float32)
    vectors, weights = draw.normal(0, 0.1, (1 << BITS, SIZE)).astype(np.float32), draw.normal(0, 0.1, (SIZE, len(languages))).astype(np.float32)
    parameters = [vectors, weights, bias]
    squares = [np.full_like(parameter, 1e-12) for parameter in parameters]
    for _ in range(EPOCHS):
        draw.shuffle(taught)
        for at in range(0, len(taught), BATCH):
            some = taught[at : at + BATCH]
            shares = np.stack([np.bincount(samples[i], minlength=1 << BITS) / len(samples[i]) for i in some]).astype(np.float32)
            mean = shares @ vectors
            error = _softmax(mean @ weights + bias)
            error[np.arange(len(some)), labels[some]] -= 1
            # A step size for each number, which falls with its gradients so far, so that rare subwords learn too.
            for parameter, square, slope in zip(parameters, squares, (shares.T @ (error @ weights.T), mean.T @ error, error.sum(axis=0)), strict=True):
                square += slope**2
                parameter -= RATE * slope / np.sqrt(square)
    model = LanguageModel(languages, vectors @ weights, bias)
    if len(checked):
        odds = np.stack([model.odds[samples[i]].mean(axis=0) + bias for i in checked])
        right = labels[checked]
        loss = {factor: -np.log(_softmax(odds * factor)[np.arange(len(right)), right] + 1e-9).mean() for factor in 2.0 ** np.arange(-6, 4.5, 0.5)}
        factor = min(loss, key=loss.get)
        model.odds, model.bias = model.odds * factor, bias * factor
        shares = _softmax(odds * factor)
        score, hit = shares.max(axis=1), shares.argmax(axis=1) == right
        ranked = np.argsort(-score, kind="stable")
        precise = np.flatnonzero(np.cumsum(hit[ranked]) >= PRECISION * np.arange(1, len(ranked) + 1))
        model.threshold = float(score[ranked[precise[-1]]]) if len(precise) else 1.0
    return model


def train(docs: DataFrame) -> LanguageModel:
    """Learn the languages named by ``lang`` from ``text``. Rows with a null in either, and texts without letters, teach nothing."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "lang", "text")
    counts = known.groupBy("lang").count()
    languages = [row.lang for row in counts.select("lang").orderBy("lang").collect()]
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0)), np.zeros(0))
    shares = counts.select("lang", (F.lit(SAMPLE_DOCS / len(languages)) / F.col("count")).alias("share"))
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [subwords(text) for text in batch["text"].to_pylist()]
            spread = [words[np.linspace(0, len(words) - 1, min(len(words), SAMPLE_SUBWORDS)).astype(int)].astype(np.int32) for words in found]
            yield pa.record_batch([batch["lang"], batch["hash"], pa.array(spread, pa.list_(pa.int32()))], ["lang", "hash", "words"])

    # One row for each language.
    chosen = known.join(F.broadcast(shares), "lang").where(place < F.col("share")).select("lang", F.xxhash64("doc_id").alias("hash"), "text")
    table = chosen.mapInArrow(sampled, "lang string, hash long, words array<int>").toArrow()
    table = table.sort_by([("hash", "ascending"), ("lang", "ascending")])
    number = {language: i for i, language in enumerate(languages)}
    samples = [np.asarray(words.values) for words in table["words"]]
    return fit(samples, np.array([number[language] for language in table["lang"].to_pylist()]), languages)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` of each row of ``docs``: the likeliest language of the whole text, its
    calibrated probability, and whether that passes the model's threshold.

    Null texts, texts without letters, and all texts if nothing was learned, get ``UNKNOWN``, 0 and false. Repeated rows
    each give a row. Only ``doc_id`` and ``text`` are read.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                names, scores = [], []
                for text in part["text"].to_pylist():
                    if text and model.languages and any(map(str.isalpha, text)):
                        shares = model.probabilities(text)
                        names.append(model.languages[int(shares.argmax())])
                        scores.append(float(shares.max()))
                    else:
                        names.append(UNKNOWN)
                        scores.append(0.0)
                accepted = [name != UNKNOWN and score >= model.threshold for name, score in zip(names, scores, strict=True)]
                yield pa.record_batch([part["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())], ["doc_id", "lang_pred", "score", "accepted"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(judge, "doc_id long, lang_pred string, score double, accepted boolean")


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, from which the model learns nothing."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each row of the ``documents`` table, by a model of those rows that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_languages(docs, train(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
