"""Jobs on users and what they buy: retention after sign-up, shopping sessions, and erasure of deleted profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.functions.instants import utc_day
from keylog.operators.joins import lookup_join
from keylog.operators.running_fold import Carry, Step, running_fold
from keylog.plans.enrichment import asof_profiles_df, enriched_text
from keylog.plans.profiles import profile_changes_df
from keylog.sources.sinks import write_table
from keylog.sources.topics import LOG_ORDER, read_topic

_WEEK_MICROS = 7 * 86_400_000_000


def retention_df(purchases: DataFrame, changes: DataFrame) -> DataFrame:
    """Per week of sign-up and week since then: the users who signed up, and those of them who bought.

    A user signs up with their first profile; later deletes do not change that.
    """
    signups = changes.where("user_key is not null and profile is not null").groupBy("user_key").agg(F.min("append_ts").alias("_since"))
    signups = signups.withColumn("cohort", F.trunc(utc_day(F.col("_since")), "week"))
    bought = purchases.where("user_key is not null and purchase is not null").select("user_key", "append_ts")
    passed = F.unix_micros("append_ts") - F.unix_micros("_since")
    weeks = lookup_join(bought, signups, "user_key", how="inner").where(passed >= 0)
    buyers = (
        weeks.select("cohort", F.floor(passed / _WEEK_MICROS).cast("int").alias("week"), "user_key")
        .distinct()
        .groupBy("cohort", "week")
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    users = signups.groupBy("cohort").agg(F.count(F.lit(1)).alias("users"))
    return buyers.join(users, "cohort").select("cohort", "week", "users", "buyers")


def mark_erased_df(changes: DataFrame) -> DataFrame:
    """Profile changes with ``erased``: whether the user deleted their profile at any time after it."""
    position = F.struct(*LOG_ORDER)
    deletes = changes.where(F.col("profile").isNull()).groupBy("user_key").agg(F.max(position).alias("_deleted"))
    erased = F.col("profile").isNotNull() & F.coalesce(position < F.col("_deleted"), F.lit(False))
    return lookup_join(changes, deletes, "user_key").withColumn("erased", erased).drop("_deleted")


def without_erased_df(purchases: DataFrame, changes: DataFrame) -> DataFrame:
    """Purchases with the profile live when they arrived, unless its user has deleted it since."""
    # The mark travels as the first character of the profile through the scan that finds it.
    mark = F.when(F.col("erased"), F.lit("-")).otherwise(F.lit("+"))
    marked = mark_erased_df(changes).withColumn("profile", F.concat(mark, F.col("profile")))
    found = asof_profiles_df(purchases, marked)
    erased = F.coalesce(F.col("asof_profile").startswith("-"), F.lit(False))
    profile = F.expr("substring(asof_profile, 2)")
    text = enriched_text(F.col("purchase"), profile, F.col("asof_profile").isNotNull() & ~erased)
    return found.select("topic_part", "log_offset", "user_key", text.alias("enriched"), erased.alias("erased"))


#: Number of the session, microseconds between it and the session before, and the time of its last purchase so far.
Session = tuple[int, int | None, int | None]


def new_after(gap: dt.timedelta) -> Step:
    """The rule that a purchase more than ``gap`` after the one before starts a new session."""
    most = gap // dt.timedelta(microseconds=1)

    def step(state: Session, at: int) -> Session:
        number, away, last = state
        if last is not None and at - last <= most:
            return number, away, at
        return number + 1, None if last is None else at - last, at

    return step


def same_sessions(new_begin: Session, begin: Session, end: Session) -> Session:
    """The end of a stretch of purchases, if it holds as many sessions wherever it begins."""
    return new_begin[0] + end[0] - begin[0], end[1], end[2]


def sessions_df(purchases: DataFrame, rule: Step, carry: Carry | None = same_sessions, num_partitions: int | None = None) -> DataFrame:
    """Purchases of each user grouped into sessions. ``rule`` gets a ``Session`` and the time of the next purchase in
    microseconds, and returns the session to which that belongs."""
    bought = purchases.where("user_key is not null and purchase is not null").select("topic_part", "log_offset", "append_ts", "user_key").distinct()
    timed = bought.withColumn("_at", F.unix_micros("append_ts"))
    numbered = running_fold(timed, "user_key", LOG_ORDER, ["_at"], (0, None, None), rule, "session long, away long, last long", carry, num_partitions)
    sessions = numbered.groupBy("user_key", "session").agg(
        F.min("append_ts").alias("from_ts"), F.max("append_ts").alias("to_ts"), F.count(F.lit(1)).alias("purchases"), F.max("away").alias("away")
    )
    return sessions.select("user_key", "session", "from_ts", "to_ts", "purchases", F.expr("away div 1000").alias("away_ms"))


def purchase_sessions(spark: SparkSession, data_dir: str, gap: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Shopping sessions: how much each user buys at a time, and how soon they come back."""
    return sessions_df(read_topic(spark, data_dir, "purchases"), new_after(gap))


def buyer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each sign-up week buy in each week after signing up."""
    return retention_df(read_topic(spark, data_dir, "purchases"), read_topic(spark, data_dir, "profile_changes"))


def erase_deleted_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched purchases in which no profile text remains that its user has since deleted."""
    return without_erased_df(read_topic(spark, data_dir, "purchases"), profile_changes_df(spark, data_dir))


def run_erase_deleted_profiles(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the purchases to ``purchases/``, and to ``profile_changes/`` the changelog without erased
    profiles, deletes kept."""
    write_table(erase_deleted_profiles(spark, data_dir), f"{out_dir}/purchases")
    kept = mark_erased_df(profile_changes_df(spark, data_dir)).where(~F.col("erased")).drop("erased")
    write_table(kept, f"{out_dir}/profile_changes")
