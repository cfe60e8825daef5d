"""Topics dealt to partitions by their keys, and the index of lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keylog.functions.partitions import key_partition, murmur2
from keylog.plans import profiles, search, topics
from keylog.sources.topics import TOPICS, read_topic
from tests.topics import write_records


def _murmur2(data: bytes) -> int:
    """The hash as its definition states it, byte by byte."""
    m, h = 0x5BD1E995, 0x9747B28C ^ len(data)
    for i in range(0, len(data) - len(data) % 4, 4):
        k = int.from_bytes(data[i : i + 4], "little") * m & 0xFFFFFFFF
        h = h * m & 0xFFFFFFFF ^ (k ^ k >> 24) * m & 0xFFFFFFFF
    if len(data) % 4:
        h = (h ^ int.from_bytes(data[-(len(data) % 4) :], "little")) * m & 0xFFFFFFFF
    h = (h ^ h >> 13) * m & 0xFFFFFFFF
    return h ^ h >> 15


def test_keys_go_where_producers_put_them(spark):
    keys = ["guest", "alice", "", "a", "ab", "abc", "abcd", "abcde", "ßπ€", "𝄞 clef", "x" * 1001, None]
    rows = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: (r.h, r.p) for r in rows.select("k", murmur2(F.encode("k", "UTF-8")).alias("h"), key_partition(F.col("k"), 8).alias("p")).collect()}
    assert got["guest"][1] == 6 and got["alice"][1] == 5 and got[None] == (None, None)
    for key in keys[:-1]:
        want = _murmur2(key.encode())
        assert got[key] == (want, (want & 0x7FFFFFFF) % 8)


def _model(records, parts):
    """Republish records one after the other."""
    seen, ends, out = set(), {}, set()
    for r in sorted(records, key=lambda r: (r.append_ts, r.topic_part, r.log_offset)):
        if r.msg_id in seen:
            continue
        seen.add(r.msg_id)
        if r[4] is not None:
            part = (_murmur2(r[4].encode()) & 0x7FFFFFFF) % parts
            out.add((r.msg_id, part, ends.get(part, 0), r.append_ts, r[4], r[5]))
            ends[part] = ends.get(part, 0) + 1
    return out


def test_republished_topics_equal_a_plain_loop_and_stay_as_they_are(spark, odd, sf001, tmp_path):
    for name, folder in (("odd", odd), ("more", sf001)):
        once, twice = str(tmp_path / name), str(tmp_path / f"{name}-again")
        topics.run_copartition_user_topics(spark, folder, once)
        topics.run_copartition_user_topics(spark, once, twice)
        for topic in topics.USER_TOPICS:
            got = [tuple(r) for r in read_topic(spark, once, topic).collect()]
            assert len(got) == len(set(got)) and set(got) == _model(read_topic(spark, folder, topic).collect(), 8)
            assert set(got) == {tuple(r) for r in read_topic(spark, twice, topic).collect()}


def test_one_key_with_most_records_is_numbered_by_many_tasks(spark):
    rows = spark.range(5000).select(
        F.col("id").alias("msg_id"), F.lit(0).alias("topic_part"), F.col("id").alias("log_offset"),
        F.timestamp_seconds(F.col("id")).alias("append_ts"), F.lit("guest").alias("user_key"), F.lit("p").alias("purchase"),
    )
    out = topics.republished_df(rows, *TOPICS["purchases"], num_partitions=6)
    assert out.select(F.spark_partition_id()).distinct().count() > 1
    assert out.where("topic_part = 6 and log_offset = msg_id").count() == 5000


def test_published_snapshot_diff_turns_one_table_into_the_other(spark, sf001, tmp_path):
    since, until = profiles.DEFAULT_DIFF_FROM, profiles.DEFAULT_DIFF_TO
    profiles.run_publish_profile_diff(spark, sf001, str(tmp_path / "diff"))
    diff = read_topic(spark, str(tmp_path / "diff"), "profile_changes")
    before = read_topic(spark, sf001, "profile_changes").where(F.col("append_ts") <= F.lit(since))
    both = profiles.live_profiles_df(before.unionByName(diff)).select("user_key", "profile")
    want = profiles.profile_snapshot_at(spark, sf001, until).select("user_key", "profile")
    assert {tuple(r) for r in both.collect()} == {tuple(r) for r in want.collect()}
    assert diff.count() == diff.select("msg_id").distinct().count() == diff.select("topic_part", "log_offset").distinct().count() > 0
    assert diff.where(F.col("append_ts") != F.lit(until.astimezone(dt.timezone.utc))).isEmpty()


def test_search_lists_the_lines_where_a_word_matters_most(spark, tmp_path):
    # Lines made up for this test.
    lines = ["the red fox", "the fox and the fox den", "the Fox", "the sea", None, "   "]
    write_records(spark, str(tmp_path), "text_lines", [(None, line) for line in lines])
    search.run_line_search_index(spark, str(tmp_path), str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    assert {r.weight for r in index.where("word = 'the'").collect()} == {0.0}
    found = search.search_df(index, ["FOX", "sea"])
    assert [r.log_offset for r in found.orderBy(F.desc("weight"), "log_offset").collect()][:2] == [3, 2]
    assert {r.log_offset for r in found.collect()} == {0, 1, 2, 3}
    assert "In(word, [fox,sea])" in found._jdf.queryExecution().executedPlan().toString()
