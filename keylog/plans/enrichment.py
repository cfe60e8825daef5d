"""Purchase enrichment: each purchase joined to its user's profile.

Two answers exist and both are offered. *As of*: the profile live when the purchase arrived —
profile changes and purchases are merged into one log per user (on equal append time a
profile change comes first, then partition and offset), and each purchase takes the latest
earlier profile record; none, or a tombstone, is a miss. *Final*: a replay against the final
profile table. Purchases with a null user or a null purchase are not enriched.

The as-of join is a ``keyed_scan`` over the merged log, so a user who buys very often does not
land in one task. The user's final profile is computed by a partial aggregate and placed
ahead of the user's log rows in the same scan, so comparing as-of with final needs no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.operators.joins import lookup_join
from keylog.operators.keyed_scan import LastSeen, keyed_scan
from keylog.operators.tables import latest_per_key
from keylog.sources.sinks import write_table
from keylog.sources.topics import read_topic


def counted_purchases_df(purchases: DataFrame) -> DataFrame:
    return purchases.where(F.col("user_key").isNotNull() & F.col("purchase").isNotNull())


def enriched_text(purchase: Column, profile: Column, matched: Column) -> Column:
    """``Purchase=<p>,UserInfo=[<u>]`` on a match, ``Purchase=<p>,UserInfo=null`` on a miss."""
    hit = F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo=["), profile, F.lit("]"))
    miss = F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo=null"))
    return F.when(matched, hit).otherwise(miss)


def asof_profiles_df(
    purchases: DataFrame, changes: DataFrame, with_final: bool = False, num_partitions: int | None = None, isolate_input: bool = False
) -> DataFrame:
    """Per counted purchase: ``asof_found``/``asof_profile`` and, optionally, the final profile.

    ``isolate_input`` reads each topic once, for one more shuffle (see ``keyed_scan``).

    Output columns: topic_part, log_offset, user_key, purchase, asof_found, asof_profile and,
    with ``with_final``, final_found (the user has any profile record) and final_profile.
    """
    changes = changes.where(F.col("user_key").isNotNull())
    cols = ["_phase", "append_ts", "_kind", "topic_part", "log_offset", "user_key", "profile", "purchase"]
    log = [
        changes.select(
            F.lit(1).alias("_phase"), "append_ts", F.lit(0).alias("_kind"), "topic_part", "log_offset",
            "user_key", "profile", F.lit(None).cast("string").alias("purchase"),
        ),
        counted_purchases_df(purchases).select(
            F.lit(1).alias("_phase"), "append_ts", F.lit(1).alias("_kind"), "topic_part", "log_offset",
            "user_key", F.lit(None).cast("string").alias("profile"), "purchase",
        ),
    ]
    carries = [LastSeen("asof_profile", "profile", where=(F.col("_phase") == 1) & (F.col("_kind") == 0))]
    if with_final:
        final = latest_per_key(changes, "user_key", ["profile"])
        log.append(final.select(
            F.lit(0).alias("_phase"), "append_ts", F.lit(-1).alias("_kind"), "topic_part", "log_offset",
            "user_key", "profile", F.lit(None).cast("string").alias("purchase"),
        ))
        carries.append(LastSeen("final_profile", "profile", where=F.col("_phase") == 0))
    merged = log[0].select(*cols)
    for part in log[1:]:
        merged = merged.unionByName(part.select(*cols))
    scanned = keyed_scan(
        merged,
        key="user_key",
        order=["_phase", "append_ts", "_kind", "topic_part", "log_offset"],
        carries=carries,
        dedupe=["_phase", "_kind", "topic_part", "log_offset"],
        num_partitions=num_partitions,
        isolate_input=isolate_input,
    )
    out = ["topic_part", "log_offset", "user_key", "purchase",
           F.col("asof_profile_found").alias("asof_found"), "asof_profile"]
    if with_final:
        out += [F.col("final_profile_found").alias("final_found"), "final_profile"]
    return scanned.where(F.col("_kind") == 1).select(*out)


def _matched(found: str, profile: str) -> Column:
    return F.col(found) & F.col(profile).isNotNull()


def enrich_left_df(asof: DataFrame) -> DataFrame:
    matched = _matched("asof_found", "asof_profile")
    return asof.select(
        "topic_part", "log_offset", "user_key",
        enriched_text(F.col("purchase"), F.col("asof_profile"), matched).alias("enriched"),
    )


def enrich_inner_df(asof: DataFrame) -> DataFrame:
    return enrich_left_df(asof.where(_matched("asof_found", "asof_profile")))


def final_profiles_df(changes: DataFrame) -> DataFrame:
    """Final profile table: last record per user in log order, tombstones removed."""
    latest = latest_per_key(changes.where(F.col("user_key").isNotNull()), "user_key", ["profile"])
    return latest.where(F.col("profile").isNotNull()).select("user_key", F.col("profile").alias("_profile"))


def enrich_final_df(purchases: DataFrame, changes: DataFrame, how: str) -> DataFrame:
    """Replay: purchases joined to the final profile table (``how`` is ``left`` or ``inner``)."""
    joined = lookup_join(
        counted_purchases_df(purchases).select("topic_part", "log_offset", "user_key", "purchase").distinct(),
        final_profiles_df(changes),
        "user_key",
        how=how,
    )
    return joined.select(
        "topic_part", "log_offset", "user_key",
        enriched_text(F.col("purchase"), F.col("_profile"), F.col("_profile").isNotNull()).alias("enriched"),
    )


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of landed topics
# ---------------------------------------------------------------------------------------------


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_topic(spark, data_dir, "purchases"), read_topic(spark, data_dir, "profile_changes")


def enrich_purchases_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the profile live when it arrived, misses kept."""
    return enrich_left_df(asof_profiles_df(*_inputs(spark, data_dir)))


def enrich_purchases_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases with the profile live when they arrived, misses dropped."""
    return enrich_inner_df(asof_profiles_df(*_inputs(spark, data_dir)))


def enrich_purchases_left_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay: every purchase with the user's final profile, misses kept."""
    return enrich_final_df(*_inputs(spark, data_dir), how="left")


def enrich_purchases_inner_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay: purchases with the user's final profile, misses dropped."""
    return enrich_final_df(*_inputs(spark, data_dir), how="inner")


def enrich_purchases_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both as-of outputs from one read of the purchases, tagged ``inner`` and ``left``."""
    asof = asof_profiles_df(*_inputs(spark, data_dir), isolate_input=True)
    matched = _matched("asof_found", "asof_profile")
    targets = F.when(matched, F.array(F.lit("left"), F.lit("inner"))).otherwise(F.array(F.lit("left")))
    return asof.select(
        F.explode(targets).alias("output"), "topic_part", "log_offset", "user_key",
        enriched_text(F.col("purchase"), F.col("asof_profile"), matched).alias("enriched"),
    )


def purchases_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases with no live profile on arrival, with the reason."""
    asof = asof_profiles_df(*_inputs(spark, data_dir), with_final=True)
    reason = F.when(F.col("asof_found"), "deleted").when(F.col("final_found"), "not_yet").otherwise("never")
    return asof.where(~_matched("asof_found", "asof_profile")).select(
        "topic_part", "log_offset", "user_key", reason.alias("reason")
    )


def enrich_asof_vs_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases whose as-of profile differs from the final one (a replay disagrees)."""
    asof = asof_profiles_df(*_inputs(spark, data_dir), with_final=True)
    a = F.when(F.col("asof_found"), F.col("asof_profile"))
    f = F.when(F.col("final_found"), F.col("final_profile"))
    return asof.select("topic_part", "log_offset", "user_key", a.alias("asof_profile"), f.alias("final_profile")).where(
        ~F.col("asof_profile").eqNullSafe(F.col("final_profile"))
    )


def purchase_count_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per user over all time."""
    purchases = counted_purchases_df(read_topic(spark, data_dir, "purchases"))
    return purchases.select("topic_part", "log_offset", "user_key").distinct().groupBy("user_key").agg(
        F.count(F.lit(1)).alias("purchases")
    )


# ---------------------------------------------------------------------------------------------
# Jobs that write their outputs
# ---------------------------------------------------------------------------------------------


def run_enrichment(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Read purchases once; write the left-join output, then the inner output derived from it.

    Outputs: ``left/`` and ``inner/``, each keyed by user.
    """
    asof = asof_profiles_df(*_inputs(spark, data_dir), isolate_input=True)
    matched = _matched("asof_found", "asof_profile")
    left = asof.select(
        "topic_part", "log_offset", "user_key", matched.alias("_matched"),
        enriched_text(F.col("purchase"), F.col("asof_profile"), matched).alias("enriched"),
    )
    write_table(left, f"{out_dir}/_left_tagged", key="user_key")
    tagged = spark.read.parquet(f"{out_dir}/_left_tagged")
    write_table(tagged.drop("_matched"), f"{out_dir}/left", key="user_key")
    write_table(tagged.where(F.col("_matched")).drop("_matched"), f"{out_dir}/inner", key="user_key")
