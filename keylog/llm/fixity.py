"""Fixity audit of web archives: hash trees over two replicas lead to the records that differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keylog.llm.settle import settled

#: A leaf of the tree covers 2**LEAF_BITS bytes of an archive, each node above it 2**FAN_BITS ranges;
#: LEVELS of them reach over 2**42 bytes.
LEAF_BITS, FAN_BITS, LEVELS = 18, 6, 4
#: Records per archive, for archives made from pages.
ARCHIVE_RECORDS = 4096


def archive_records(pages: DataFrame, place: tuple[Column, Column]) -> DataFrame:
    """WARC records of ``pages`` (``page_id``, ``url``, ``html``): ``archive``, ``row`` (its order there), ``record``.

    ``place`` gives the file that holds a page and its row there. Each run of 4096 rows of a file becomes
    an archive, so that archives have a bounded size and come out the same in every run. Null urls and pages count as empty.
    """
    file, row = place
    body = F.coalesce(F.col("html").cast("string"), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(F.col("url").cast("string"), F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return pages.select(
        F.concat_ws("-", F.sha1(F.element_at(F.split(file, "/"), -1)), F.floor(row / ARCHIVE_RECORDS)).alias("archive"),
        row.alias("row"), F.concat(head, body, F.lit("\r\n\r\n")).alias("record"),
    )


def record_digest(record: Column) -> Column:
    """The SHA-256 of a record; null counts as empty."""
    return F.sha2(F.coalesce(record.cast("binary"), F.lit(b"")), 256)


def placed_digests(records: DataFrame, stored: Column | None = None) -> DataFrame:
    """``archive``, ``offset``, ``row`` and ``hash`` of the records of ``archive_records``, laid end to end.

    Records are hashed where they are read; only their lengths and hashes are shuffled. ``stored`` is what a copy holds in a record's place.
    """
    digest = record_digest(F.col("record") if stored is None else stored)
    short = records.select("archive", "row", F.octet_length("record").cast("long").alias("size"), digest.alias("hash"))
    before = Window.partitionBy("archive").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return short.select("archive", F.coalesce(F.sum("size").over(before), F.lit(0)).cast("long").alias("offset"), "row", "hash")


def _digest(children: str) -> Column:
    """One hash for the ordered list of a range's children."""
    parts = F.transform(F.sort_array(F.collect_list(F.struct(children, "hash"))), lambda c: F.concat_ws(":", c[children], c["hash"]))
    return F.sha2(F.array_join(parts, ","), 256)


def _tree(leaves: DataFrame) -> list[DataFrame]:
    """The levels of the tree, the lowest first: ``archive``, ``range`` and ``hash``."""
    at = F.shiftright("offset", LEAF_BITS)
    levels = [settled(leaves.groupBy("archive", at.alias("range")).agg(_digest("offset").alias("hash")))]
    for _ in range(LEVELS):
        above = levels[-1].withColumnRenamed("range", "child").groupBy("archive", F.shiftright("child", FAN_BITS).alias("range"))
        levels.append(settled(above.agg(_digest("child").alias("hash"))))
    return levels


def _differing(one: DataFrame, two: DataFrame, key: str) -> DataFrame:
    other = two.select(F.col("archive").alias("archive2"), F.col(key).alias("key2"), F.col("hash").alias("hash2"))
    both = one.join(other, (F.col("archive") == F.col("archive2")) & (F.col(key) == F.col("key2")), "full")
    return both.where(~F.col("hash").eqNullSafe(F.col("hash2"))).select(
        F.coalesce("archive", "archive2").alias("archive"), F.coalesce(key, "key2").alias(key), "hash", "hash2"
    )


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas, each given as ``archive``, ``offset`` and ``record``, or ``hash`` in its place.

    Each replica is hashed where it lies, record by record, and the hashes are joined into a tree over
    ranges of offsets. The roots are compared first; below a range that agrees, nothing is looked at.
    Returns ``archive``, ``offset``, ``fault`` (``missing`` or ``extra`` in the replica, or ``changed``)
    and both hashes. A record that is null counts as an empty one. Rows that repeat an archive and offset
    are hashed together, in the order of their hashes.
    """
    hashed = []
    for copy in (primary, replica):
        digest = F.col("hash") if "hash" in copy.columns else record_digest(F.col("record"))
        one = copy.select("archive", F.col("offset").cast("long").alias("offset"), digest.alias("hash"))
        hashed.append(settled(one.groupBy("archive", "offset").agg(F.array_join(F.sort_array(F.collect_list("hash")), "+").alias("hash"))))
    levels = list(zip(*map(_tree, hashed), strict=True))
    suspect = settled(_differing(*levels[-1], "range").select("archive", "range"))
    for pair in reversed(levels[:-1]):
        above = suspect.withColumnRenamed("range", "above")
        under = [level.withColumn("above", F.shiftright("range", FAN_BITS)).join(above, ["archive", "above"], "left_semi") for level in pair]
        suspect = settled(_differing(*under, "range").select("archive", "range"))
    at = F.shiftright("offset", LEAF_BITS)
    under = [copy.withColumn("range", at).join(suspect, ["archive", "range"], "left_semi") for copy in hashed]
    fault = F.when(F.col("hash2").isNull(), "missing").when(F.col("hash").isNull(), "extra").otherwise("changed")
    return _differing(*under, "offset").select("archive", "offset", fault.alias("fault"), F.col("hash").alias("primary_sha256"), F.col("hash2").alias("replica_sha256"))
