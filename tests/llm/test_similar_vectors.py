"""Link searches widen their beam for missed links only, not for neighbours too far away to be linked."""

from __future__ import annotations

import numpy as np
import pandas as pd

from keylog.llm import similar_vectors


def test_beam_stays_narrow_where_links_are_rare(monkeypatch):
    draw = np.random.default_rng(5)
    apart = draw.standard_normal((4000, 64))
    near = apart[:200] + 0.2 * draw.standard_normal((200, 64))
    vectors = np.concatenate((apart, near))[draw.permutation(4200)]
    rows = pd.DataFrame({"size": 64, "shard": 0, "node": np.arange(4200), "vectors": 1, "embedding": list(vectors)})
    widths = []
    search = similar_vectors.search
    monkeypatch.setattr(similar_vectors, "search", lambda graph, queries, beam: widths.append(beam) or search(graph, queries, beam))
    links = similar_vectors._links_in_shard(0.9)(similar_vectors._graph_of_shard(rows), rows)

    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert links.set_index("a")["links"].sort_index().tolist() == linked.tolist()
    assert linked.sum() >= 400 and set(widths) == {similar_vectors.BEAM}


def test_probes_are_barely_linked():
    vectors = similar_vectors._unit(pd.Series(list(np.random.default_rng(1).standard_normal((50, 8)))))
    cosines = np.einsum("qd,qd->q", vectors, similar_vectors._probes(vectors, 0.9))
    assert (cosines >= 0.9).all() and (cosines < 0.902).all()
    assert np.allclose(similar_vectors._probes(np.array([[1.0], [-1.0]]), 0.9), [[1.0], [-1.0]])
