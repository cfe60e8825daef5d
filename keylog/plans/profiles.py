"""User profile table jobs: the changelog of profiles read as a table that changes.

A record with a null profile is a delete (tombstone). The last record of a user in log order
wins, even when a producer retry lands an older value after a newer one in the table's rows,
because log order, not row order, decides. Keys are compared exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.operators.keyed_scan import LastSeen, keyed_scan
from keylog.operators.tables import latest_per_key, live_table
from keylog.plans.topics import PARTITIONS, published_df, write_topic
from keylog.sources.sinks import write_table
from keylog.sources.topics import LOG_ORDER, RECORD_ID, read_topic

DEFAULT_AS_OF = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
DEFAULT_DIFF_FROM = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
DEFAULT_DIFF_TO = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)


def profile_changes_df(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile changes with a user key (records without one are dropped)."""
    return read_topic(spark, data_dir, "profile_changes").where(F.col("user_key").isNotNull())


def live_profiles_df(changes: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Live profile table (optionally as it stood at ``at``): user, profile, updated_at."""
    where = F.col("append_ts") <= F.lit(at) if at is not None else None
    table = live_table(changes, "user_key", "profile", where=where)
    return table.select("user_key", "profile", F.col("append_ts").alias("updated_at"))


def compact_changelog_df(changes: DataFrame) -> DataFrame:
    """Last record per user, tombstones kept, as a compacted topic holds the changelog."""
    return latest_per_key(changes, "user_key", ["profile"]).select(
        "user_key", "topic_part", "log_offset", "append_ts", "profile"
    )


def profile_versions_df(changes: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Each change with the span it was current: until the user's next record, or open.

    The scan runs in reverse log order, so "the record seen just before" is the next record.
    """
    rows = changes.select("topic_part", "log_offset", "append_ts", "user_key", "profile")
    scanned = keyed_scan(
        rows,
        key="user_key",
        order=[F.col(c).desc() for c in LOG_ORDER],
        carries=[LastSeen("_next", "append_ts", exclusive=True)],
        dedupe=list(RECORD_ID),
        num_partitions=num_partitions,
    )
    return scanned.select(
        "topic_part", "log_offset", "user_key", "profile",
        F.col("append_ts").alias("valid_from"), F.col("_next").alias("valid_to"),
    )


def snapshot_diff_df(changes: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Keyed records that turn the snapshot at ``since`` into the one at ``until``.

    Both snapshots come from one aggregate (two conditional maxima per user), so the changelog
    is shuffled once. ``profile`` is null for a delete.
    """
    packed = F.struct(*[F.col(c) for c in LOG_ORDER], F.col("profile"))
    both = changes.where(F.col("append_ts") <= F.lit(max(since, until))).groupBy("user_key").agg(
        F.max(F.when(F.col("append_ts") <= F.lit(since), packed)).alias("_a"),
        F.max(F.when(F.col("append_ts") <= F.lit(until), packed)).alias("_b"),
    )
    before, after = F.col("_a.profile"), F.col("_b.profile")
    change = F.when(before.isNull(), "insert").when(after.isNull(), "delete").otherwise("update")
    return both.where(~before.eqNullSafe(after)).select("user_key", after.alias("profile"), change.alias("change"))


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of landed topics
# ---------------------------------------------------------------------------------------------


def profile_table_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live user profile table."""
    return live_profiles_df(profile_changes_df(spark, data_dir))


def profile_changelog_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile changelog compacted to the last record per user."""
    return compact_changelog_df(profile_changes_df(spark, data_dir))


def profile_snapshot_at(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The profile table as it stood at ``at``."""
    return live_profiles_df(profile_changes_df(spark, data_dir), at=at)


def profile_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile change with the span in which it was current."""
    return profile_versions_df(profile_changes_df(spark, data_dir))


def profile_diff_records(
    spark: SparkSession, data_dir: str, since: dt.datetime = DEFAULT_DIFF_FROM, until: dt.datetime = DEFAULT_DIFF_TO
) -> DataFrame:
    """Changes between two profile snapshots as keyed records, deletes as null profiles."""
    return snapshot_diff_df(profile_changes_df(spark, data_dir), since, until)


# ---------------------------------------------------------------------------------------------
# Jobs that write their outputs
# ---------------------------------------------------------------------------------------------


def run_profile_table(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    write_table(profile_table_latest(spark, data_dir), out_dir, key="user_key")


def run_compact_changelog(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    write_table(profile_changelog_compact(spark, data_dir), out_dir, key="user_key")


def run_profile_diff(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    write_table(profile_diff_records(spark, data_dir), out_dir, key="user_key")


def run_publish_profile_diff(
    spark: SparkSession, data_dir: str, out_dir: str,
    since: dt.datetime = DEFAULT_DIFF_FROM, until: dt.datetime = DEFAULT_DIFF_TO, partitions: int = PARTITIONS,
) -> None:
    """Publish the changes between two snapshots as a ``profile_changes`` topic of their own, appended at ``until``.

    Read after the changelog up to ``since``, it gives the table at ``until``.
    """
    placed = published_df(profile_diff_records(spark, data_dir, since, until), "user_key", ["user_key"], partitions)
    message = (F.col("log_offset") * partitions + F.col("topic_part")).alias("msg_id")
    write_topic(placed.select("*", message, F.lit(until).alias("append_ts")), out_dir, "profile_changes")
