"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keylog.llm.settle import broadcast_if_small, settled, whole_row

#: Relative weights, dealt to the sources in their order again and again.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix over words of the corpus, and how often a document may stand in the mix at most.
SHARE, MOST_COPIES = 1.5, 2.0
#: Phases tried per source when rates are rounded, and the relative error at which Newton's method ends.
PHASES, TOLERANCE, MOST_ROUNDS = 64, 1e-4, 40


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``source``, ``source_size`` and ``target``: words that each source gives to the mix.

    ``sizes`` has one row per source. Weights go to the sources by code point, null last. The sources
    share ``share`` times all words by weight; none gets over twice its own, and what it can't give
    goes to the others by weight. So a target is the lesser of twice the size and the weight times a
    common level, and the level is the greatest that any set of the soonest filled sources implies.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    everything = Window.partitionBy(F.lit(0))
    ranked = sizes.withColumn("weight", weight).withColumn("most", MOST_COPIES * F.col("source_size"))
    filled = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(filled), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    level = F.max("level").over(everything)
    return (
        ranked.withColumn("level", left / open_weight)
        .withColumn("target", F.least("most", F.col("weight") * level))
        .select("source", "source_size", "target")
    )


def _rate(tilt: Column) -> Column:
    return F.least(F.lit(MOST_COPIES), F.exp(tilt * F.col("size") / F.col("mean_size")))


def _solve(sizes: DataFrame, goals: DataFrame) -> DataFrame:
    """The tilt of each source and length class: Newton's method on the dual, one distributed sum
    over the table of sizes per round. A step out of the known bracket is replaced by its middle."""
    ratio = F.log(F.col("target") / F.col("source_size"))
    classes = (
        sizes.groupBy("source", "length_class")
        .agg(F.sum(F.col("size") * F.col("docs")).alias("words"), (F.sum(F.col("size") * F.col("docs")) / F.sum("docs")).alias("mean_size"))
        .join(goals.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .select(
            "source", "length_class", "mean_size",
            (F.col("words") * F.col("target") / F.col("source_size")).alias("goal"),
            ratio.alias("tilt"), F.least(F.lit(0.0), 2 * ratio).alias("low"), F.lit(1.5).alias("high"), F.lit(1.0).alias("error"),
        )
    )
    state = settled(classes)
    sizes = sizes.select(F.struct("source", "length_class").alias("at"), "size", "docs")
    for _ in range(MOST_ROUNDS):
        at = state.select(F.struct("source", "length_class").alias("at"), "mean_size", "goal", "tilt", "low", "high")
        rate = _rate(F.col("tilt"))
        taken = F.col("size") * F.col("docs") * rate
        slope = F.when(rate < MOST_COPIES, taken * F.col("size") / F.col("mean_size")).otherwise(0.0)
        summed = sizes.join(at, "at").groupBy("at", "mean_size", "goal", "tilt", "low", "high").agg(F.sum(taken).alias("taken"), F.sum(slope).alias("slope"))
        over = F.col("taken") > F.col("goal")
        bracket = summed.withColumn("low", F.when(over, F.col("low")).otherwise(F.col("tilt"))).withColumn("high", F.when(over, F.col("tilt")).otherwise(F.col("high")))
        step = F.col("tilt") + F.log(F.col("goal") / F.col("taken")) * F.col("taken") / F.nullif(F.col("slope"), F.lit(0.0))
        error = F.abs(F.col("taken") / F.col("goal") - 1)
        within = step.isNotNull() & (step >= F.col("low")) & (step <= F.col("high"))
        moved = F.when(error < TOLERANCE, F.col("tilt")).when(within, step).otherwise((F.col("low") + F.col("high")) / 2)
        state = settled(
            bracket.select("at.source", "at.length_class", "mean_size", "goal", moved.alias("tilt"), "low", "high", error.alias("error"))
        )
        if (state.agg(F.max("error")).first()[0] or 0.0) < TOLERANCE:
            break
    return state.select("source", "length_class", "mean_size", "tilt")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Decide how often each document stands in a mix whose sources meet their targets.

    Returns the struct ``row``, with all columns of ``docs``, and the struct ``mix``: ``size`` (words),
    ``source_size``, ``target`` (words of its source in the corpus and in the mix), and ``copies``.

    Among all rates that meet the token constraints, those are taken that differ least from 1 in
    relative entropy; they have the form exp(tilt * size). Each source has one constraint per class of
    lengths (powers of two), so that long documents keep their share. A rate is rounded to copies by
    comparing its fraction with a hash of the id, shifted by a phase that a source's documents share:
    of 64 phases, the one that brings the source nearest to its target.

    Null texts, and those without words, have size 0 and stay once. A null source is a source of its
    own. Reruns agree, also on other numbers of partitions. Rows that repeat an id and size are treated alike.
    """
    size = word_count(F.col(text_col))
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("mix")), F.lit(1 << 30)) / (1 << 30)
    length_class = F.floor(F.log2(F.greatest(F.col("size"), F.lit(1))))
    narrow = settled(docs.select(F.col(source_col).alias("source"), size.alias("size"), draw.alias("draw")))
    narrow = narrow.withColumn("length_class", length_class)
    sizes = settled(narrow.groupBy("source", "length_class", "size").agg(F.count("*").alias("docs")))
    goals = settled(targets(sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))))
    solved = _solve(sizes.where("size > 0"), goals.where("target > 0"))
    tilts = broadcast_if_small(solved.select(F.struct("source", "length_class").alias("at"), "mean_size", "tilt"))

    def with_rate(rows: DataFrame) -> DataFrame:
        found = rows.withColumn("at", F.struct("source", "length_class")).join(tilts, "at", "left")
        return found.withColumn("rate", F.coalesce(_rate(F.col("tilt")), F.lit(1.0)))

    def copies(phase: Column) -> Column:
        shifted = F.col("draw") + phase
        return F.floor(F.col("rate") + shifted - F.floor(shifted)).cast("long")

    tried = with_rate(narrow.where("size > 0")).groupBy("source").agg(
        *[F.sum(F.col("size") * copies(F.lit(i / PHASES))).alias(f"words_{i}") for i in range(PHASES)]
    )
    misses = F.array(*[F.struct(F.abs(F.col(f"words_{i}") - F.col("target")), F.lit(i / PHASES).alias("phase")) for i in range(PHASES)])
    phases = (
        goals.join(tried.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left")
        .select(F.struct("source").alias("of"), "source_size", "target", F.coalesce(F.array_min(misses)["phase"], F.lit(0.0)).alias("phase"))
    )
    row = docs.select(whole_row(docs), docs[source_col].alias("source"), size.alias("size"), draw.alias("draw"))
    row = with_rate(row.withColumn("length_class", length_class)).withColumn("of", F.struct("source")).join(broadcast_if_small(phases), "of")
    decided = F.struct("size", "source_size", "target", copies(F.col("phase")).alias("copies"))
    return row.select("row", decided.alias("mix"))


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as its source's target asks for."""
    return mix(docs).select("row", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies").cast("int")))).select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What each row of the ``documents`` table gives to the mix, in words."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    decided = mix(docs.select("doc_id", "text", "source")).select("row.doc_id", "mix.*")
    return decided.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
