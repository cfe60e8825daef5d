"""Favourite-colour jobs: users per current favourite colour, with counts that fall as well as rise.

Votes are ``user,colour`` text. A vote is valid when it has a comma, at least two fields once
trailing empty fields are dropped, and a colour (lower-cased, untrimmed) from the allow-list.
Each user counts once, under the colour of their latest valid vote in log order; an invalid
vote leaves the earlier one in place, and a colour that empties stays in the table at 0.

A changed vote becomes two signed changes: leave the old colour (-1), join the new one (+1).
The previous colour of a user comes from ``keyed_scan``, so a user who votes very often is
spread over many tasks; the running count of a colour (only a few colours, each very hot) is
another ``keyed_scan`` over the signed changes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.functions.instants import hour_start
from keylog.functions.votes import DEFAULT_COLORS, parse_vote
from keylog.operators.changelog import period_totals
from keylog.operators.fence import evaluate_once
from keylog.operators.keyed_scan import LastSeen, RunningSum, keyed_scan
from keylog.operators.tables import latest_per_key
from keylog.sources.codecs import encode_long
from keylog.sources.sinks import write_table
from keylog.sources.topics import LOG_ORDER, RECORD_ID, read_topic


def parsed_votes_df(votes: DataFrame, colors: Sequence[str] = DEFAULT_COLORS) -> DataFrame:
    """Every vote row with ``voter``, ``color`` and ``status`` (copies not removed)."""
    return evaluate_once(votes.select("topic_part", "log_offset", "append_ts", parse_vote(F.col("vote"), colors).alias("_v")).select(
        "topic_part", "log_offset", "append_ts", "_v.voter", "_v.color", "_v.status"
    ))


def valid_votes_df(parsed: DataFrame) -> DataFrame:
    """Valid votes re-keyed by user (copies may remain; callers de-duplicate as needed)."""
    return parsed.where(F.col("status") == "valid").select("topic_part", "log_offset", "append_ts", "voter", "color")


def current_colors_df(valid: DataFrame) -> DataFrame:
    """Each user's colour of their latest valid vote."""
    latest = latest_per_key(valid, "voter", ["color"])
    return latest.select("voter", "color", F.col("append_ts").alias("voted_at"))


def color_counts_df(valid: DataFrame) -> DataFrame:
    """Users per current colour, for every colour that ever had a valid vote (zeros kept).

    One aggregate per voter gives the latest colour and the set of colours the voter ever
    chose (bounded by the allow-list). Exploding the set and counting the voters whose latest
    colour is the one exploded gives every voted colour exactly once, emptied colours at 0,
    in a single pass with no join.
    """
    packed = F.struct(*[F.col(c) for c in LOG_ORDER], F.col("color"))
    per_voter = valid.groupBy("voter").agg(F.max(packed).alias("_l"), F.collect_set("color").alias("_ever"))
    pairs = per_voter.select(F.explode("_ever").alias("color"), F.col("_l.color").alias("_current"))
    return pairs.groupBy("color").agg(
        F.sum(F.when(F.col("color") == F.col("_current"), 1).otherwise(0)).cast("bigint").alias("count")
    )


def vote_deltas_df(valid: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Signed changes per valid vote: step 0 leaves the previous colour (-1), step 1 joins (+1)."""
    scanned = keyed_scan(
        valid,
        key="voter",
        order=list(LOG_ORDER),
        carries=[LastSeen("_prev", "color", exclusive=True)],
        dedupe=list(RECORD_ID),
        num_partitions=num_partitions,
    )
    changes = F.array(
        F.when(
            F.col("_prev_found"),
            F.struct(F.lit(0).alias("step"), F.col("_prev").alias("color"), F.lit(-1).alias("delta")),
        ),
        F.struct(F.lit(1).alias("step"), F.col("color").alias("color"), F.lit(1).alias("delta")),
    )
    return (
        scanned.select("topic_part", "log_offset", "append_ts", F.explode(changes).alias("_c"))
        .where(F.col("_c").isNotNull())
        .select("topic_part", "log_offset", "append_ts", "_c.step", "_c.color", "_c.delta")
    )


def running_color_counts_df(deltas: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Each signed change with its colour's count right after it (log order of the vote, step)."""
    scanned = keyed_scan(
        deltas,
        key="color",
        order=[*LOG_ORDER, "step"],
        carries=[RunningSum("count", "delta")],
        dedupe=[*RECORD_ID, "step"],
        num_partitions=num_partitions,
        isolate_input=True,
    )
    return scanned.select("topic_part", "log_offset", "step", "color", "count")


def encode_color_counts_df(counts: DataFrame) -> DataFrame:
    """Colour-count records: UTF-8 colour bytes, count as 8 big-endian bytes."""
    return counts.select(F.encode("color", "UTF-8").alias("key"), encode_long(F.col("count")).alias("value"))


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of landed topics
# ---------------------------------------------------------------------------------------------


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_votes_df(read_topic(spark, data_dir, "color_votes"))


def parse_color_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vote record parsed into user and colour, with the reason for each rejection."""
    return _parsed(spark, data_dir).select("topic_part", "log_offset", "voter", "color", "status").distinct()


def user_color_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid votes re-keyed by user, one row per vote record, in the intermediate topic's shape."""
    return valid_votes_df(_parsed(spark, data_dir)).distinct()


def user_current_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current favourite colour and when it was voted."""
    return current_colors_df(valid_votes_df(_parsed(spark, data_dir)))


def color_vote_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid vote as signed changes of the colour counts."""
    return vote_deltas_df(valid_votes_df(_parsed(spark, data_dir))).drop("append_ts")


def favorite_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per current favourite colour, zeros kept."""
    return color_counts_df(valid_votes_df(_parsed(spark, data_dir)))


DEFAULT_AS_OF = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def favorite_color_at(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Users per colour as the counts stood at ``at``: votes appended at or before it, zeros kept.

    The time filter reaches the Parquet scan, so later files and row groups are skipped.
    """
    votes = read_topic(spark, data_dir, "color_votes").where(F.col("append_ts") <= F.lit(at))
    return color_counts_df(valid_votes_df(parsed_votes_df(votes)))


def color_versions_df(valid: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Each valid vote with the span in which it was its user's current colour.

    The scan runs in reverse log order, so "the vote seen just before" is the user's next one.
    """
    scanned = keyed_scan(
        valid,
        key="voter",
        order=[F.col(c).desc() for c in LOG_ORDER],
        carries=[LastSeen("_next", "append_ts", exclusive=True)],
        dedupe=list(RECORD_ID),
        num_partitions=num_partitions,
    )
    return scanned.select(
        "topic_part", "log_offset", "voter", "color",
        F.col("append_ts").alias("valid_from"), F.col("_next").alias("valid_to"),
    )


def user_color_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid vote with the time span in which it was the user's favourite colour."""
    return color_versions_df(valid_votes_df(_parsed(spark, data_dir)))


def favorite_color_each(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rise and fall of every colour count, one row per signed change."""
    return running_color_counts_df(vote_deltas_df(valid_votes_df(_parsed(spark, data_dir))))


def favorite_color_hourly_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of arrival, the count of each colour touched by a vote of that hour."""
    deltas = vote_deltas_df(valid_votes_df(_parsed(spark, data_dir)))
    totals = period_totals(deltas, "color", hour_start(F.col("append_ts")), sums={"count": F.col("delta")})
    return totals.select(F.col("_period").alias("hour"), "color", F.col("count").cast("bigint"))


def favorite_color_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour counts encoded as the colour output topic's binary records."""
    return encode_color_counts_df(favorite_color(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Jobs that write their outputs
# ---------------------------------------------------------------------------------------------


def run_parse_color_votes(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write parsed votes to ``votes/`` and malformed or null votes to ``quarantine/``."""
    parsed = parse_color_votes(spark, data_dir)
    write_table(parsed.where(F.col("status").isin("valid", "bad_color")), f"{out_dir}/votes")
    write_table(parsed.where(~F.col("status").isin("valid", "bad_color")), f"{out_dir}/quarantine")


def run_user_color_changes(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the re-keyed user-to-colour records, keyed by user, keeping their log order columns."""
    write_table(user_color_changes(spark, data_dir), out_dir, key="voter")


def run_favorite_color(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the intermediate user-to-colour records, read them back as a table and count.

    Outputs: ``user_colors/`` (re-keyed valid votes), ``quarantine/`` (malformed and null
    votes) and ``counts/`` (users per colour).
    """
    parsed = _parsed(spark, data_dir)
    write_table(
        parsed.where(~F.col("status").isin("valid", "bad_color")).drop("append_ts").distinct(),
        f"{out_dir}/quarantine",
    )
    write_table(valid_votes_df(parsed).distinct(), f"{out_dir}/user_colors", key="voter")
    through = spark.read.parquet(f"{out_dir}/user_colors")
    write_table(color_counts_df(through), f"{out_dir}/counts")


def run_favorite_color_encoded(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    write_table(favorite_color_encoded(spark, data_dir), out_dir)
