"""Near-duplicate embeddings: a small-world graph per shard, searched for every vector."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.llm.components import connected_components
from keylog.llm.settle import settled
from keylog.llm.small_world import BATCH, LINKS, SmallWorld, build, search

#: Least cosine of a link.
COSINE = 0.9
#: Graphs, and blocks of queries that each is searched for. A shard grows with the table, up to SHARD_VECTORS.
SHARDS, BLOCKS, SHARD_VECTORS = 8, 4, 1_000_000
#: Width of the first beam, the queries whose links are also found by comparing all vectors, as many probes with a link each, and the share
#: of those links that a search must find.
BEAM, AUDITED, RECALL = 32, 128, 0.98


def _unit(vectors: pd.Series) -> np.ndarray:
    table = np.stack(vectors.to_numpy()).astype(np.float64)
    return table / np.linalg.norm(table, axis=1)[:, None]


def _graph_of_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """The graph as a table: a row per node with its links in all layers, in the order of the nodes."""
    rows = rows.sort_values("node", ignore_index=True)
    graph = build(_unit(rows["embedding"]).astype(np.float32))
    rows["place"] = np.arange(len(rows))
    rows["links"] = list(np.concatenate(graph.layers, axis=1).astype(np.int32))
    return rows[["size", "shard", "node", "vectors", "place", "links", "embedding"]]


def _probes(vectors: np.ndarray, least: float) -> np.ndarray:
    """A unit vector beside each of ``vectors``, in a random direction and barely near enough to be linked to it."""
    cosine = min(1.0, least + 0.01 * (1 - least))
    aside = np.random.default_rng(0).standard_normal(vectors.shape)
    aside -= np.einsum("qd,qd->q", aside, vectors)[:, None] * vectors
    length = np.linalg.norm(aside, axis=1)[:, None]
    return np.where(length > 1e-6, cosine * vectors + np.sqrt(1 - cosine**2) * aside / np.maximum(length, 1e-6), vectors)


def _links_in_shard(least: float):
    def links(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        """Search one graph for a block of queries. Gives each query the number of vectors linked to it, without its own copies,
        and one link that leads towards the least node of all that are connected here."""
        if index.empty or queries.empty:
            return pd.DataFrame({"a": [], "b": [], "links": []}).astype("int64")
        index = index.sort_values("place", ignore_index=True)
        exact, asked = _unit(index["embedding"]), _unit(queries["embedding"])
        width = len(index["links"][0])
        table = np.stack(index["links"].to_numpy()).astype(np.int64)
        layers = np.split(table, width // LINKS, axis=1)
        graph = SmallWorld(exact.astype(np.float32), layers, 0)
        nodes, own, weight = index["node"].to_numpy(), queries["node"].to_numpy(), index["vectors"].to_numpy()

        def found(some: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
            """The places that a search finds for each vector, and which of them are linked to it."""
            ids, _ = search(graph, some.astype(np.float32), beam)
            sims = np.einsum("qd,qkd->qk", some, exact[ids])
            return ids, (ids >= 0) & (sims >= least)

        # Few queries may have links, so probes that have one for certain show whether a search misses any.
        some = np.unique(np.linspace(0, len(own) - 1, AUDITED).astype(int))
        beside = np.unique(np.linspace(0, len(index) - 1, AUDITED).astype(int))
        audited = np.concatenate((asked[some], _probes(exact[beside], least)))
        itself = np.concatenate((own[some], np.zeros(len(beside), np.int64)))
        probe = np.arange(len(audited)) >= len(some)
        near = [np.flatnonzero((exact @ one >= least) & (free | (nodes != node))) for one, node, free in zip(audited, itself, probe, strict=True)]
        beam = min(BEAM, len(index))
        while beam < len(index):
            ids, linked = found(audited, beam)
            # Beams full of links are widened below for each query by itself.
            tested = [(true, row) for true, row, full in zip(near, ids, linked.all(axis=1), strict=True) if not full]
            missed = sum((~np.isin(true, row)).sum() for true, row in tested)
            if missed <= (1 - RECALL) * sum(len(true) for true, _ in tested):
                break
            beam = min(beam * 2, len(index))
        label: dict[int, int] = {}

        def root(x: int) -> int:
            while label.setdefault(x, x) != x:
                label[x] = x = label[label[x]]
            return x

        counts = np.zeros(len(own), np.int64)
        waiting = np.arange(len(own))
        while len(waiting):
            wider = []
            step = max(16, BATCH * BEAM // beam)
            for at in range(0, len(waiting), step):
                some = waiting[at : at + step]
                ids, linked = found(asked[some], beam)
                full = linked.all(axis=1) & (beam < len(index))
                wider.append(some[full])
                for q, places, keep in zip(some[~full], ids[~full], linked[~full], strict=True):
                    hit = places[keep]
                    hit = hit[nodes[hit] != own[q]]
                    counts[q] = weight[hit].sum()
                    for other in {root(int(node)) for node in nodes[hit]} | {int(own[q])}:
                        a, b = root(int(own[q])), root(other)
                        label[max(a, b)] = min(a, b)
            waiting, beam = np.concatenate(wider), min(beam * 4, len(index))
        ends = {int(node) for node in own} | set(label)
        at_home = dict(zip(own.tolist(), counts.tolist(), strict=True))
        return pd.DataFrame([(node, root(node), at_home.get(node, 0)) for node in ends], columns=["a", "b", "links"])

    return links


def similar_vectors(vectors: DataFrame, least: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is ``least`` or more, and group them by links.

    Returns a row per row of ``vectors``: ``vec_id``, ``n_links`` (other vectors linked to it),
    ``component_id`` (the smallest id reachable, its own included) and ``kept`` (whether that is its own).

    Equal vectors are searched for once. The others are dealt to shards at random; each shard gets a
    hierarchical small-world graph, and every vector is looked for in every shard. Beams widen until
    an exact comparison of some queries, and of probes made to have a link, finds too little missing, and for a query whose whole beam is
    linked, until it is not. Cosines are then computed in double precision, so no false link remains.

    Vectors that are null, empty or zero, or hold nulls, NaN or infinities, link with nothing, nor do
    vectors of different lengths. Rows that repeat an id and a vector count each, and are marked alike.
    """
    value = F.col(vector_col).cast("array<double>")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & (F.aggregate(value, F.lit(0.0), lambda total, x: total + x * x) > 0), F.lit(False))
    source = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.when(usable, value).alias("embedding"))
    source = source.withColumn("node", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding")))
    distinct = settled(
        source.where("embedding is not null").groupBy("node", "embedding").agg(F.count("*").alias("vectors"), F.min("vec_id").alias("vec_id"))
    )
    shards = max(SHARDS, distinct.count() // SHARD_VECTORS + 1)
    dealt = distinct.select(F.size("embedding").alias("size"), F.pmod("node", F.lit(shards)).cast("int").alias("shard"), "node", "vectors", "embedding")
    graphs = settled(
        dealt.groupBy("size", "shard").applyInPandas(
            _graph_of_shard, "size int, shard int, node long, vectors long, place int, links array<int>, embedding array<double>"
        )
    )
    indexes = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
    block = F.pmod(F.xxhash64("node"), F.lit(BLOCKS)).cast("int")
    queries = dealt.select("size", "node", "embedding", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    at = ["size", "shard", "block"]
    links = settled(indexes.groupBy(*at).cogroup(queries.groupBy(*at)).applyInPandas(_links_in_shard(least), "a long, b long, links long"))

    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    component = connected_components(links)
    known = distinct.select("node", "vec_id", "vectors").join(counts, "node").join(component, "node")
    smallest = known.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    smallest = smallest.select(F.struct("component").alias("at"), "component_id")
    known = known.withColumn("at", F.struct("component")).join(smallest, "at")
    known = known.select(F.struct("node").alias("at"), (F.col("links") + F.col("vectors") - 1).alias("n_links"), "component_id")
    out = source.select("vec_id", F.struct("node").alias("at")).join(known, "at", "left")
    alone = F.col("at.node").isNull()
    component_id = F.when(alone, F.col("vec_id")).otherwise(F.col("component_id"))
    return out.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar vectors in the ``embeddings`` table."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
