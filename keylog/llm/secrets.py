"""Secrets in texts: known formats, and tokens that pass a battery of randomness tests.

Only DataFrame functions are used, so texts stay in the JVM and nothing is shuffled but a small
table of counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known formats in the order in which spans with the same start are listed. A match counts if the
#: given group of it has the given length at least.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FORMATS = (("assign", ASSIGN, 1, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]{32,}", 0, 32))
#: Tokens that the randomness tests look at.
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
LOWER = "^[a-z0-9]+$"
#: Encodings by their pattern, narrow ones first: the symbols, and the classes of symbols with their number.
ENCODINGS = (
    ("^[0-9a-f]+$", "0123456789abcdef", (10, 6)),
    ("^[0-9A-F]+$", "0123456789ABCDEF", (10, 6)),
    ("^[A-Z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", (26, 10)),
    (LOWER, "abcdefghijklmnopqrstuvwxyz0123456789", (26, 10)),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", (26, 26, 10, 4)),
)
CLASS_RUN = "[a-z]+|[A-Z]+|[0-9]+|[+/_-]+"
#: Share of ordinary words among the tokens reported, at most; and the greatest sum of deviations.
FALSE_SHARE, MOST_DEVIATION = 0.01, 9
#: Matches in a text are handled by so many at a time, so that time grows little faster than their number.
BLOCK = 256


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _in_blocks(values: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` on every BLOCK values of an array, as an array."""
    return _named(values, lambda all_: F.transform(F.sequence(F.lit(1), F.greatest(F.size(all_), F.lit(1)), F.lit(BLOCK)), lambda i: use(F.slice(all_, i, F.lit(BLOCK)))))


def _located(text: Column, pattern: str) -> Column:
    """All matches with their first character's place: what lies between the matches is measured.

    An array that grows is copied at each step, so places are added up within blocks first, then over the blocks."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(found.alias("token"), F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"))
    span_type = "struct<start:int,end:int,token:string>"
    start = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{span_type}>").alias("spans"))
    first_block = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<array<{span_type}>>").alias("spans"))

    def moved(span: Column, by: Column) -> Column:
        return F.struct((span["start"] + by).alias("start"), (span["end"] + by).alias("end"), span["token"].alias("token"))

    def add(done: Column, pair: Column) -> Column:
        first = done["end"] + pair["gap"]
        last = first + F.coalesce(F.char_length(pair["token"]), F.lit(0))
        span = F.struct(first.alias("start"), last.alias("end"), pair["token"].alias("token"))
        return F.struct(last.alias("end"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        spans = F.transform(block["spans"], lambda span: moved(span, done["end"]))
        return F.struct((done["end"] + block["end"]).alias("end"), F.concat(done["spans"], F.array(spans)).alias("spans"))

    blocks = _in_blocks(pairs, lambda some: F.aggregate(some, start, add))
    spans = F.filter(F.flatten(F.aggregate(blocks, first_block, add_block)["spans"]), lambda span: span["token"].isNotNull())
    return F.when(F.size(found) > 0, spans).otherwise(start["spans"])


def _deviation(token: Column, symbols: str, classes: tuple[int, ...]) -> Column:
    """By how many standard errors a token differs from random symbols, summed over three tests."""
    length, kinds = F.char_length(token), len(symbols)
    counts = F.transform(F.array(*[F.lit(c) for c in symbols]), lambda c: (length - F.char_length(F.replace(token, c, F.lit("")))).cast("double"))
    squares = F.aggregate(counts, F.lit(0.0), lambda total, n: total + n * n)
    uniformity = (squares * kinds / length - length - (kinds - 1)) / math.sqrt(2 * (kinds - 1))
    change = 1 - sum((n / kinds) ** 2 for n in classes)
    runs = (F.regexp_count(token, F.lit(CLASS_RUN)) - 1 - (length - 1) * change) / F.sqrt((length - 1) * change * (1 - change))
    values = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(symbols), c).cast("double"))
    middle, spread = (kinds + 1) / 2, (kinds**2 - 1) / 12
    products = F.zip_with(F.slice(values, 1, length - 1), F.slice(values, 2, length - 1), lambda a, b: (a - middle) * (b - middle))
    serial = F.aggregate(products, F.lit(0.0), lambda total, x: total + x) / (spread * F.sqrt(length - 1))
    return F.greatest(uniformity, F.lit(0.0)) + F.abs(runs) + F.abs(serial)


def deviation(token: Column) -> Column:
    """The deviation of a token under the narrowest encoding that has all its symbols."""
    out = None
    for pattern, symbols, classes in ENCODINGS:
        one = _deviation(token, symbols, classes)
        out = F.when(token.rlike(pattern), one) if out is None else out.when(token.rlike(pattern), one)
    return out


def _limit_class(token: Column) -> Column:
    """The class of a token's length; tokens of lower-case letters and digits, which are nearest to words, have their own."""
    length = F.least(F.floor(F.log2(F.char_length(token)) * 2), F.lit(20)).cast("int")
    return F.when(token.rlike(LOWER) & ~token.rlike(ENCODINGS[0][0]), length + 100).otherwise(length)


def _limits(docs: DataFrame, text: Column) -> dict[int, int]:
    """For each class of tokens, the greatest deviation at which they are reported.

    Words of letters alone show how ordinary text does in the tests. The limit is where their number
    is a hundredth of that of the other tokens that pass. Words in lower case count with a capital too,
    so that they also bound the classes of mixed case. There are 40 classes at most.
    """
    found = docs.select(F.explode(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))).alias("token"))
    cases = F.when(F.col("token").rlike("^[a-z]+$"), F.array("token", F.initcap("token"))).otherwise(F.array("token"))
    token = found.select(F.explode(cases).alias("token"))
    word = F.col("token").rlike("^[A-Za-z]?[a-z]+$").cast("int")
    counted = (
        token.select(_limit_class(F.col("token")).alias("class"), F.ceil(deviation(F.col("token"))).alias("deviation"), word.alias("word"))
        .where(F.col("deviation") <= MOST_DEVIATION)
        .groupBy("class", "deviation")
        .agg(F.sum("word").alias("words"), F.sum(1 - F.col("word")).alias("others"))
    )
    limits, passed = {}, {}
    for row in counted.orderBy("class", "deviation").collect():
        words, others = passed.get(row["class"], (0, 0))
        passed[row["class"]] = words, others = words + row.words, others + row.others
        if words <= FALSE_SHARE * others:
            limits[row["class"]] = row.deviation
    return limits


def _span(span: Column, rank: int, kind: str) -> Column:
    return F.struct(span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"), F.lit(kind).alias("kind"))


def _known(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    def long_enough(span: Column) -> Column:
        return F.char_length(F.regexp_extract(span["token"], pattern, group)) >= least

    return F.transform(F.filter(_located(text, pattern), long_enough), lambda span: _span(span, rank, kind))


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``secrets``: an array of structs ``start``, ``rank`` (of the kind),
    ``end`` (exclusive; both in characters) and ``kind``, ordered by start and kind.

    The kinds are those of ``FORMATS``, each found leftmost first and without overlaps, and ``random``:
    tokens of 20 characters or more, apart from the others, whose symbols look drawn at random by the
    evenness of their counts, the runs of one class of symbols, and the correlation of neighbours.
    Null texts have none.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    limits = _limits(docs, text)
    known = F.concat(*[_known(text, rank, *form) for rank, form in enumerate(FORMATS)])
    found = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "secrets"], known.alias("secrets"))
    limit_of = F.create_map(*[F.lit(x) for pair in (limits or {-1: -1}).items() for x in (pair[0], float(pair[1]))])

    def overlap(span: Column, start: Column, end: Column) -> Column:
        return (span["start"] < end) & (start < span["end"])

    def new(tokens: Column) -> Column:
        """Those of some neighbouring tokens that are apart from the known secrets and look random."""
        start, end = F.get(tokens, F.lit(0))["start"], F.element_at(F.slice(tokens, -1, 1), 1)["end"]

        def chosen(near: Column) -> Column:
            apart = lambda token: ~F.exists(near, lambda other: overlap(other, token["start"], token["end"]))
            return F.filter(tokens, lambda token: apart(token) & (deviation(token["token"]) <= F.coalesce(limit_of[_limit_class(token["token"])], F.lit(-1.0))))

        return F.when(F.size(tokens) > 0, _named(F.filter("secrets", lambda other: overlap(other, start, end)), chosen)).otherwise(tokens)

    tokens = F.flatten(_in_blocks(_located(text, TOKEN), lambda some: _named(some, new)))
    random = F.transform(tokens, lambda span: _span(span, len(FORMATS), "random"))
    return found.withColumn("secrets", F.array_sort(F.concat("secrets", random)))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each row of the ``documents`` table: numbers by kind, and where they stand."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind, *_ in FORMATS]
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))
