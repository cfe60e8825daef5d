"""Mixing, packing, toxicity scores, similar vectors and archive audits."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keylog.llm.exact_duplicates import drop_exact_duplicates
from keylog.llm.fixity import archive_records, audit, placed_digests
from keylog.llm.mixing import mix, mixed, targets
from keylog.llm.near_duplicates import drop_near_duplicates
from keylog.llm.packing import pack
from keylog.llm.similar_vectors import similar_vectors
from keylog.llm.toxicity import THRESHOLD, drop_toxic, held_out, score_toxicity, train


def test_targets_fill_sources_to_twice_their_size(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 400), (None, 90)], "source string, source_size long")
    found = {row.source: row.target for row in targets(sizes).collect()}
    # 900 words: a stops at 20 and null (weight 5) at 180; b and c share 700 by 2 to 1, but b stops at 200.
    assert found == {"a": 20.0, None: 180.0, "b": 200.0, "c": 500.0}


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(1)
    rows = [(i, "w " * int(draw.lognormvariate(4, 1)), draw.choice("aaaab") if i % 9 else None, 0) for i in range(900)] + [(900, None, "a", 1), (901, "", "z", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix int")
    found = mix(docs).select("row.doc_id", "row.source", "mix.*").collect()
    assert len(found) == len(rows) and max(row.copies for row in found) <= 2
    for source in ("a", "b", None):
        own = [row for row in found if row.source == source]
        assert abs(sum(r["size"] * r.copies for r in own) / own[0].target - 1) < 0.02
    assert mixed(docs).columns == docs.columns and mixed(docs.limit(0)).count() == 0
    assert sorted(map(str, mix(docs.repartition(7)).select("row.doc_id", "mix.copies").collect())) == sorted(f"Row(doc_id={r.doc_id}, copies={r.copies})" for r in found)


def test_bins_hold_whole_texts_without_conflicts(spark):
    draw = random.Random(2)
    rows = [(i, " ".join(["w"] * draw.choice([3, 40, 90, 250]) + [str(i % 50)]), draw.choice(["a", "a", "b", None])) for i in range(300)]
    rows += [(500, None, "a"), (501, " \n", "a"), (502, "same text", "b")] + [(600 + i, "same  text", "a") for i in range(40)]
    found = pack(spark.createDataFrame(rows, "doc_id long, text string, source string"), capacity=100, per_source=3).collect()
    source, bins, texts = {row[0]: row[2] for row in rows}, {}, {}
    for row in sorted(found, key=lambda row: (row.doc_id, row.piece)):
        bins.setdefault((row.shard, row.bin), []).append(row)
        texts[row.doc_id] = texts.get(row.doc_id, "") + row.text
    assert texts == {row[0]: row[1] or "" for row in rows}
    for content in bins.values():
        assert sum(row.n_words for row in content) <= 100
        assert max([source[row.doc_id] for row in content].count(s) for s in ("a", "b", None)) <= 3
        assert sum(" ".join(row.text.split()) == "same text" for row in content) <= 1


def test_long_documents_are_packed_by_many_tasks(spark):
    long = " ".join(map(str, range(6_000_000)))
    docs = spark.createDataFrame([(2**60 + 1, long, "a"), (None, "no id", None)], "doc_id long, text string, source string")
    found = pack(docs).drop("text")
    assert found.select("shard").distinct().count() > 1
    rows = found.where("doc_id is not null").agg(F.min("doc_id"), F.max("doc_id"), F.sum("n_words"), F.max("n_words"), F.count("*")).first()
    assert tuple(rows) == (2**60 + 1, 2**60 + 1, 6_000_000, 2048, 2930)
    assert pack(docs.limit(0)).count() == 0


def test_toxicity_on_documents_kept_out_of_training(spark):
    # Made-up insults stand for real ones.
    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(900):
        text = draw.choices(words, k=80)
        if i % 3 == 0:
            text[5:8] = draw.sample(["blorgface", "snarfhead", "glumphbrain"], 3)
        rows.append((i, " ".join(text), i % 3 == 0, "x"))
    docs = spark.createDataFrame([(*r[:2], 9.0) for r in rows] + [(5000, None, 1.0), (None, "", 1.0)], "doc_id long, text string, toxicity double")
    labels = spark.createDataFrame([(r[0], int(r[2])) for r in rows] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scored = score_toxicity(docs.drop("toxicity"), train(docs, labels)).where(held_out(F.col("doc_id"))).collect()
    right = [(row.toxicity >= THRESHOLD) == (row.doc_id % 3 == 0) for row in scored if row.doc_id < 900]
    assert len(right) > 200 and sum(right) / len(right) > 0.95
    assert drop_toxic(docs.limit(0), labels.limit(0)).count() == 0


@pytest.mark.parametrize("stage", [drop_exact_duplicates, drop_near_duplicates, mixed, pack, lambda docs: drop_toxic(docs, docs.select("doc_id", F.lit(0).alias("toxic")))])
def test_columns_with_clashing_and_odd_names(spark, stage):
    texts = ["one two three four five six", "one two three four five six", "seven eight nine ten eleven", None]
    names = "at long, of long, row long, key long, size long, kept long, `a.b` long, `c``d` long"
    docs = spark.createDataFrame([(i, text, "s", *range(8)) for i, text in enumerate(texts)], f"doc_id long, text string, source string, {names}")
    found = stage(docs)
    assert found.count() >= 3
    if stage is not pack:
        assert found.columns == docs.columns and {tuple(row)[3:] for row in found.collect()} == {tuple(range(8))}


def test_vectors_link_as_in_a_full_comparison(spark):
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(40, 16))
    table = np.concatenate([c + draw.normal(size=(n, 16)) * 0.25 for c, n in zip(centres, draw.choice([1, 3, 60], 40), strict=True)])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(table)]
    rows += [(9000, rows[0][1]), (9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [1.0, 2.0])]
    found = {row.vec_id: row for row in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    usable = np.array([v for _, v in rows[: len(table) + 1]], np.float32).astype(float)
    usable /= np.linalg.norm(usable, axis=1)[:, None]
    linked = usable @ usable.T >= 0.9
    ids = [row[0] for row in rows[: len(table) + 1]]
    true = sum(linked.sum(axis=1) - 1)
    assert 0.97 * true <= sum(row.n_links for row in found.values()) <= true
    reach = np.arange(len(ids))
    for _ in ids:
        reach = np.where(linked, reach[None, :], len(ids)).min(axis=1)
    assert sum(found[i].component_id != ids[r] for i, r in zip(ids, reach, strict=True)) <= len(ids) * 0.02
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(9001, 9006))
    assert similar_vectors(spark.createDataFrame(rows[:0], "vec_id long, embedding array<float>")).count() == 0


def test_audit_finds_the_damaged_records(spark):
    rows = [(f"archive{i % 3}", i * 1000, f"record {i}") for i in range(3000)]
    replica = [r for r in rows if r[1] != 77000]
    replica[5] = (*replica[5][:2], "damaged")
    replica[2000] = (*replica[2000][:2], None)
    replica.append(("archive9", 0, "new"))
    primary, copy = (spark.createDataFrame(x, "archive string, offset long, record string") for x in (rows, replica))
    found = {(row.archive, row.offset, row.fault) for row in audit(primary, copy).collect()}
    assert found == {("archive2", 77000, "missing"), ("archive9", 0, "extra"), (*replica[5][:2], "changed"), (*replica[2000][:2], "changed")}
    assert audit(primary, primary).count() == 0
    assert audit(primary.limit(0), primary.limit(0)).count() == 0


def test_records_are_placed_end_to_end_by_their_digests(spark):
    rows = [(i, f"http://site/{i}" if i % 5 else None, "é" * (i % 7) if i % 3 else None) for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = archive_records(pages, (F.lit("made/up/file"), F.col("page_id")))
    at, want = 0, set()
    for row in sorted(records.collect(), key=lambda row: row.row):
        body = row.record.encode()
        want.add((at, hashlib.sha256(body).hexdigest()))
        at += len(body)
    assert {(row.offset, row.hash) for row in placed_digests(records).collect()} == want
    damaged = placed_digests(records, F.when(F.col("row") == 3, "x").otherwise(F.col("record")))
    assert [row.fault for row in audit(placed_digests(records), damaged).collect()] == ["changed"]
