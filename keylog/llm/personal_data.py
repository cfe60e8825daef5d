"""Personal data in texts: broad candidates, scored by boosted trees, kept above a calibrated threshold."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which their spans are listed.
KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match starts with a whole run of digits and never gives digits back, so that long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Generators of further candidates, which overlap each other and the strict formats: any run of digits
#: with the usual separators, and what follows the name in addresses with their signs spelled out.
_DIGITS = re.compile(r"[+(]?[0-9][0-9\x20().\-/]{5,40}[0-9]")
_SPELLED = re.compile(r"\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]+(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]+)+", re.IGNORECASE)
#: Numbers that are none of the kinds.
_DATE = re.compile(r"(?<![0-9])(?:(?:19|20)[0-9]{2}([./-])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([./-])[0-3]?[0-9]\2(?:19|20)[0-9]{2})(?![0-9])")
_DECIMAL = re.compile(r"[0-9]+\.[0-9]+")
#: Words before a candidate that speak of a kind.
_CONTEXT = tuple(re.compile(words, re.IGNORECASE) for words in (r"mail|contact|write", r"\bip\b|host|server|address", r"card|visa|master|credit|pay", r"phone|tel|call|fax|mobile|cell"))

#: The model is fitted on the candidates of at most so many documents, those with the least hash of their id.
SAMPLE_DOCS = 20_000
TREES, RATE, LEAST_LEAF, BINS = 30, 0.3, 20, 32
#: Of the examples that the model accepts in a held-out third of them, at least so many are right.
PRECISION = 0.99


def _luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def _at_most_255(digits: str) -> bool:
    value = digits.lstrip("0")
    return len(value) <= 3 and int(value or 0) <= 255


def _name_before(text: str, at: int, free: int) -> int:
    """Where the longest local part of an address starts that ends at ``at``, not before ``free``."""
    while at > free and text[at - 1].isascii() and (text[at - 1].isalnum() or text[at - 1] in "._%+-"):
        at -= 1
    return at


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of the strict formats, leftmost first and without overlaps in a kind."""
    out, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = _name_before(text, at, free)
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            out.append((0, start, free))
        at = text.find("@", max(at + 1, free))
    out += [(1, *m.span()) for m in _IP.finditer(text) if all(_at_most_255(part) for part in m[0].split("."))]
    for kind, pattern, least, most in ((2, _CARD, 13, 19), (3, _PHONE, 9, 15)):
        for match in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", match[0])
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                out.append((kind, *match.span()))
    return out


def candidates(text: str) -> list[tuple[int, int, int]]:
    """Spans of broad generators, with the kind that their format suggests. Dates and decimals are left out."""
    out, free = [], 0
    for match in _SPELLED.finditer(text):
        start = _name_before(text, match.start(), free)
        if start < match.start():
            free = match.end()
            out.append((0, start, free))
    for match in _DIGITS.finditer(text):
        digits = sum(c.isdigit() for c in match[0])
        if digits < 13 and (_DATE.search(match[0]) or _DECIMAL.fullmatch(match[0])):
            continue
        quads = _IP.fullmatch(match[0]) and max(map(len, match[0].split("."))) <= 3
        out.append((1 if quads else 2 if digits >= 13 and not match[0].lstrip("(").startswith("00") else 3, *match.span()))
    return out


def apart(spans: list[tuple[int, int, int]], others: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Those of ``spans`` that overlap none of ``others``."""
    others = sorted(others, key=lambda span: span[1])
    starts, reach = [start for _, start, _ in others], [0, *accumulate((end for _, _, end in others), max)]
    return [span for span in spans if reach[bisect_left(starts, span[2])] <= span[1]]


def refuted(text: str, kind: int, start: int, end: int) -> bool:
    """Whether a check shows that a candidate is not of its kind: a top-level domain without letters, a part
    of an IP address over 255, a wrong check digit or number of digits, digits of a longer word."""
    span = text[start:end]
    if kind == 0:
        return re.search(r"[A-Za-z]{2,}\Z", span) is None
    if re.search("[0-9A-Za-z_]", text[max(0, start - 1) : start] + text[end : end + 1]):
        return True
    if kind == 1:
        return not all(map(_at_most_255, span.split(".")))
    digits = re.sub("[^0-9]", "", span)
    if kind == 2:
        return len(digits) > 19 or not _luhn(digits)
    return not 9 <= len(digits.removeprefix("00")) <= 15


def _loosened(kind: int, span: str) -> list[str]:
    """Other ways to write a strict span, which the strict formats miss."""
    if kind == 0:
        name, domain = span.split("@")
        return [f"{name} [at] {domain}", f"{name}(at){domain}", f"{name} [at] {domain.replace('.', ' [dot] ')}"]
    if kind == 2:
        digits = re.sub("[^0-9]", "", span)
        return [sign.join(digits[i : i + 4] for i in range(0, len(digits), 4)) for sign in (".", "/", " - ")]
    if kind == 3:
        national = re.sub(r"^\+[0-9]+[^0-9(]+", "", span)
        return [span[1:], f"00{span[1:]}", national, *[sign.join(re.findall("[0-9]+", national)) for sign in " -."]]
    return []


def _spoiled(kind: int, span: str) -> str:
    """A number changed so that a check refutes it: another check digit, or too few digits."""
    if kind == 2:
        return span[:-1] + str((int(span[-1]) + 1) % 10)
    places = [m.end() for m in re.finditer("[0-9]", span)]
    return span[: places[7]]


def examples(text: str) -> Iterator[tuple[list[float], float]]:
    """Features and labels to learn from. Right are the strict spans of a text, written in a way that the strict
    formats miss; wrong are such numbers once spoiled, and the candidates that a check refutes. Candidates
    that nothing confirms or refutes are left out: they are what the model is to judge."""
    strict = strict_spans(text)
    for kind, start, end in strict:
        before, after = text[max(0, start - 30) : start], text[end : end + 1]
        forms = [f for f in _loosened(kind, text[start:end]) if candidates(f) == [(kind, 0, len(f))] and not refuted(f, kind, 0, len(f))]
        if forms:
            form = forms[crc32(text[start:end].encode()) % len(forms)]
            for written, label in ((form, 1.0), *([(_spoiled(kind, form), 0.0)] if kind else [])):
                yield features(before + written + after, kind, len(before), len(before) + len(written)), label
    for kind, start, end in apart(candidates(text), strict):
        if refuted(text, kind, start, end):
            yield features(text, kind, start, end), 0.0


def features(text: str, kind: int, start: int, end: int) -> list[float]:
    """Format and context of a candidate."""
    span, before = text[start:end], text[max(0, start - 30) : start]
    digits = re.sub("[^0-9]", "", span)
    groups = [len(g) for g in re.findall("[0-9]+", span)] or [0]
    return [
        kind, len(span), len(digits), len(set(digits)), len(groups), max(groups), min(groups),
        span.startswith("+"), span.count("("), span.count("."), span.count("-") + span.count(" "), span.count("/"),
        len(digits) > 1 and _luhn(digits), *[bool(words.search(before)) for words in _CONTEXT],
    ]


@dataclass
class BoostedTrees:
    """Trees of depth two for the log-odds, each fitted to what the ones before left over."""

    base: float = 0.0
    trees: list[tuple] = field(default_factory=list)
    threshold: float = 1.0

    def score(self, rows: np.ndarray) -> np.ndarray:
        odds = np.full(len(rows), self.base)
        for tree in self.trees:
            odds += _leaf_values(tree, rows)
        return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


def _leaf_values(tree: tuple, rows: np.ndarray) -> np.ndarray:
    if len(tree) == 1:
        return np.full(len(rows), tree[0])
    column, cut, low, high = tree
    return np.where(rows[:, column] <= cut, _leaf_values(low, rows), _leaf_values(high, rows))


def _grow(rows: np.ndarray, pull: np.ndarray, weight: np.ndarray, depth: int) -> tuple:
    """The tree whose leaves lower the log-loss most, by first and second derivatives."""
    leaf = (RATE * pull.sum() / (weight.sum() + 1),)
    best = (1e-6, None)
    for column in range(rows.shape[1]) if depth else ():
        for cut in np.unique(np.quantile(rows[:, column], np.linspace(0, 1, BINS), method="lower"))[:-1]:
            low = rows[:, column] <= cut
            if min(low.sum(), (~low).sum()) >= LEAST_LEAF:
                gain = sum(pull[x].sum() ** 2 / (weight[x].sum() + 1) for x in (low, ~low)) - pull.sum() ** 2 / (weight.sum() + 1)
                best = max(best, (gain, (column, cut)), key=lambda x: x[0])
    if best[1] is None:
        return leaf
    low = rows[:, best[1][0]] <= best[1][1]
    return (*best[1], _grow(rows[low], pull[low], weight[low], depth - 1), _grow(rows[~low], pull[~low], weight[~low], depth - 1))


def fit(rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Fit on two thirds of the examples, and set the threshold on the last: midway between the least score of
    a right one from which on ``PRECISION`` of them are right, and the next wrong one below. Where there are
    too few examples, nothing is added."""
    model = BoostedTrees(threshold=2.0)
    test = np.arange(len(rows)) % 3 == 2
    if min(labels[~test].sum(), (1 - labels[~test]).sum()) < LEAST_LEAF:
        return model
    share = labels[~test].mean()
    model.base = float(np.log(share / (1 - share)))
    for _ in range(TREES):
        score = model.score(rows[~test])
        model.trees.append(_grow(rows[~test], labels[~test] - score, score * (1 - score), 2))
    score = model.score(rows[test])
    order = np.argsort(-score, kind="stable")
    precise = np.cumsum(labels[test][order]) / np.arange(1, len(order) + 1) >= PRECISION
    last = np.append(np.diff(score[order]) != 0, True)
    if (precise & last).any():
        accepted = order[: np.flatnonzero(precise & last)[-1] + 1]
        least = score[accepted][labels[test][accepted] == 1].min()
        model.threshold = float(least + score[(labels[test] == 0) & (score < least)].max(initial=0)) / 2
    return model


def train(docs: DataFrame) -> BoostedTrees:
    """Learn which candidates are personal data from the strict spans and from what checks refute."""

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, labels = [], []
            for text in batch["text"].to_pylist():
                for row, label in examples(text or ""):
                    rows.append(row)
                    labels.append(label)
            yield pa.record_batch({"features": pa.array(rows, pa.list_(pa.float64())), "label": pa.array(labels, pa.float64())})

    least = docs.select(F.xxhash64("doc_id").alias("hash")).orderBy("hash").limit(SAMPLE_DOCS).agg(F.max("hash")).first()[0]
    chosen = docs.where(F.xxhash64("doc_id") <= F.lit(least)).select("text")
    rows = chosen.mapInArrow(sampled, "features array<double>, label double").toArrow()
    if not rows.num_rows:
        return BoostedTrees(threshold=2.0)
    table = np.column_stack([rows["label"].to_numpy(), np.array(rows["features"].to_pylist())])
    table = table[np.lexsort(table.T)]
    return fit(table[:, 1:], table[:, 0])


def find_spans(text: str | None, model: BoostedTrees) -> tuple[list, list]:
    """Strict spans of a text, and the further ones that the model adds apart from them."""
    if not text:
        return [], []
    strict = strict_spans(text)
    new = [c for c in apart(candidates(text), strict) if not refuted(text, *c)]
    if new and model.trees:
        score = model.score(np.array([features(text, *span) for span in new], float))
        return strict, [span for span, p in zip(new, score, strict=True) if p >= model.threshold]
    return strict, []


def find_personal_data(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """``doc_id``, ``strict`` and ``added`` of each row of ``docs``: arrays of structs ``kind``, ``start``
    and ``end`` (exclusive, in characters), ordered by kind, then start. Null texts have none. Time and
    memory grow in proportion to a text's length, whatever it holds.

    Strict spans follow fixed formats and checks. Added ones are candidates that touch none of these,
    that no check refutes, and that the model scores at its threshold or above.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def named(found: list) -> list[dict]:
        return [{"kind": KINDS[kind], "start": start, "end": end} for kind, start, end in sorted(found)]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [find_spans(text, model) for text in part["text"].to_pylist()]
                columns = [pa.array([named(pair[i]) for pair in found], spans) for i in (0, 1)]
                yield pa.record_batch([part["doc_id"], *columns], ["doc_id", "strict", "added"])

    kind = "array<struct<kind:string,start:int,end:int>>"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(find, f"doc_id long, strict {kind}, added {kind}")


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each row of the ``documents`` table: numbers by kind, and where it stands."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, train(docs))

    def number(kind: str):
        return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(name: str):
        return F.transform(name, lambda s: F.struct(F.array_position(F.array(*[F.lit(k) for k in KINDS]), s["kind"]), s["start"], F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("text")))

    def joined(spans):
        return F.array_join(F.transform(F.array_sort(spans), lambda s: s["text"]), ",")

    return found.select("doc_id", *map(number, KINDS), F.sha2(joined(listed("strict")), 256).alias("base_sha256"), joined(F.concat(listed("strict"), listed("added"))).alias("spans"))
