"""Hierarchical navigable small-world graphs over unit vectors, searched for many queries at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Links per node, candidates looked at when a node is linked, and nodes or queries handled together.
LINKS, BUILD_BEAM, BATCH = 24, 48, 512


@dataclass
class SmallWorld:
    """``layers`` holds a table of links per layer, the topmost first; a row of -1 is a node that the
    layer lacks. The last layer has all nodes. ``entry`` is a node of every layer."""

    vectors: np.ndarray
    layers: list[np.ndarray]
    entry: int


def _best(sims: np.ndarray, count: int) -> np.ndarray:
    if sims.shape[1] > count:
        some = np.argpartition(-sims, count - 1, axis=1)[:, :count]
    else:
        some = np.broadcast_to(np.arange(sims.shape[1]), sims.shape)
    return np.take_along_axis(some, np.argsort(-np.take_along_axis(sims, some, 1), axis=1, kind="stable"), 1)


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Beam search in one layer: per query the nodes nearest to it, best first, and their cosines.
    In each step every query looks at the links of its best node that it has not yet followed."""
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, -1] = True
    ids = np.full((len(queries), beam), -1)
    sims = np.full((len(queries), beam), -2.0, np.float32)
    ids[:, 0], sims[:, 0] = start, np.einsum("qd,qd->q", queries, vectors[start])
    seen[rows, start] = True
    followed = ids < 0
    while len(rows):
        at = np.where(followed[rows], -3.0, sims[rows]).argmax(axis=1)
        rows, at = rows[~followed[rows, at]], at[~followed[rows, at]]
        if not len(rows):
            break
        followed[rows, at] = True
        near = links[ids[rows, at]]
        fresh = ~seen[rows[:, None], near]
        seen[rows[:, None], near] = True
        cosines = np.where(fresh, np.einsum("qd,qkd->qk", queries[rows], vectors[near]), -2.0).astype(np.float32)
        all_sims = np.concatenate((sims[rows], cosines), axis=1)
        keep = _best(all_sims, beam)
        sims[rows] = np.take_along_axis(all_sims, keep, 1)
        ids[rows] = np.take_along_axis(np.concatenate((ids[rows], np.where(fresh, near, -1)), axis=1), keep, 1)
        followed[rows] = np.take_along_axis(np.concatenate((followed[rows], ~fresh), axis=1), keep, 1)
    return ids, sims


def _spread(vectors: np.ndarray, ids: np.ndarray, sims: np.ndarray, count: int) -> np.ndarray:
    """Of each row's candidates, best first, those nearer to the row's node than to a candidate taken
    before; places left over go to the best of the others. So links also lead out of tight clusters."""
    between = np.einsum("rad,rbd->rab", vectors[ids], vectors[ids])
    taken = np.zeros(ids.shape, bool)
    for k in range(ids.shape[1]):
        covered = (taken & (between[:, k] > sims[:, k, None])).any(axis=1)
        taken[:, k] = (ids[:, k] >= 0) & ~covered
    order = _best(np.where(ids < 0, -9.0, sims + 4.0 * taken), count)
    return np.take_along_axis(ids, order, 1)


def _insert(vectors: np.ndarray, links: np.ndarray, old: np.ndarray, new: np.ndarray, start: np.ndarray) -> None:
    """Link ``new`` nodes with each other and with the ``old`` ones of a layer, in both directions."""
    within = vectors[new] @ vectors[new].T
    np.fill_diagonal(within, -2.0)
    near = _best(within, min(BUILD_BEAM, len(new)))
    ids, sims = new[near], np.take_along_axis(within, near, 1)
    ids = np.where(sims > -2, ids, -1)
    if len(old):
        found, cosines = _walk(vectors, links, vectors[new], start, BUILD_BEAM)
        ids, sims = np.concatenate((ids, found), axis=1), np.concatenate((sims, cosines), axis=1)
    order = _best(np.where(ids < 0, -9.0, sims), min(BUILD_BEAM, ids.shape[1]))
    chosen = _spread(vectors, np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1), links.shape[1])
    links[new, : chosen.shape[1]] = chosen
    # The way back: each node linked to chooses anew among its links and those that now lead to it.
    source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
    source, target = source[target >= 0], target[target >= 0]
    cosines = np.einsum("ld,ld->l", vectors[source], vectors[target])
    order = np.lexsort((-cosines, target))
    source, target = source[order], target[order]
    nodes, first, sizes = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, sizes)
    incoming = np.full((len(nodes), links.shape[1]), -1)
    fits = place < links.shape[1]
    incoming[np.repeat(np.arange(len(nodes)), sizes)[fits], place[fits]] = source[fits]
    for at in range(0, len(nodes), BATCH):
        some = nodes[at : at + BATCH]
        both = np.concatenate((links[some], incoming[at : at + BATCH]), axis=1)
        both = np.sort(both, axis=1)
        both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
        sims = np.where(both >= 0, np.einsum("rd,rkd->rk", vectors[some], vectors[both]), -9.0)
        order = _best(sims, both.shape[1])
        links[some] = _spread(vectors, np.take_along_axis(both, order, 1), np.take_along_axis(sims, order, 1), links.shape[1])


def _descend(graph: SmallWorld, queries: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
    start = np.full(len(queries), graph.entry)
    for links in layers:
        start = _walk(graph.vectors, links, queries, start, 4)[0][:, 0]
    return start


def build(vectors: np.ndarray) -> SmallWorld:
    """A graph over unit vectors, which should come in random order: the first 1/16 of them also stand
    in the layer above, the first 1/256 in the one above that, and so on."""
    graph = SmallWorld(vectors, [], 0)
    sizes = [len(vectors)]
    while sizes[-1] > 256:
        sizes.append(sizes[-1] // 16)
    for size in reversed(sizes):
        links = np.full((len(vectors), LINKS), -1)
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + max(64, min(done, BATCH))))
            _insert(vectors, links, np.arange(done), new, _descend(graph, vectors[new], graph.layers) if graph.layers else np.zeros(len(new), int))
            done = new[-1] + 1
        graph.layers.append(links)
    return graph


def search(graph: SmallWorld, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Per query the ``beam`` nearest nodes that the graph leads to, best first (-1 beyond their end), and their cosines."""
    start = _descend(graph, queries, graph.layers[:-1])
    return _walk(graph.vectors, graph.layers[-1], queries, start, beam)
