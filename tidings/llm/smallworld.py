"""Navigable small-world graphs over unit vectors, built and searched for many vectors at once.

Every vector is a node of the lowest level; each further level keeps one in
``LINKS`` of them.  A search walks down from the top and keeps a beam of the
best nodes met.  All queries advance together, so a step is a few NumPy
operations rather than a Python loop over nodes.
"""

from __future__ import annotations

import numpy as np

#: Links of a node on upper levels; the lowest level has twice as many.
LINKS = 16
BUILD_BEAM = 48
#: Nodes whose links are followed in one step.
STRIDE = 4
#: A beam of more than one in so many nodes is widened to the whole graph.
WIDEST_SHARE = 32
#: Queries times nodes that are searched at once.
VISITED_CELLS = 1 << 23


class Graph:
    """``vectors`` has unit rows; ``levels`` holds each level's neighbours, padded with -1."""

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray]):
        self.vectors, self.levels = vectors, levels

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Nodes and similarities of the ``beam`` best nodes met by each query, best first; -1 pads."""
        nodes, close = np.full((len(queries), beam), -1, np.int32), np.full((len(queries), beam), -2, np.float32)
        rows = max(1, VISITED_CELLS // max(1, len(self.vectors)))
        for start in range(0, len(queries) if len(self.vectors) else 0, rows):
            part = slice(start, start + rows)
            entry = np.zeros((len(queries[part]), 1), np.int32)
            for level in self.levels[:0:-1]:
                entry = _walk(self.vectors, level, queries[part], entry, 1)[0]
            nodes[part], close[part] = _walk(self.vectors, self.levels[0], queries[part], entry, beam)
        return nodes, close

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, node and similarity of every pair found with at least the similarity ``least``.

        A query whose whole beam is that close may have more such nodes, so its
        beam is widened.  Beyond a small share of the graph, the beam takes in
        every node.
        """
        found, waiting = [], np.arange(len(queries))
        while len(waiting):
            if beam * WIDEST_SHARE > len(self.vectors):
                rows = max(1, VISITED_CELLS // max(1, len(self.vectors)))
                for start in range(0, len(waiting), rows):
                    part = waiting[start:start + rows]
                    close = queries[part] @ self.vectors.T
                    row, node = np.nonzero(close >= least)
                    found.append((part[row], node, close[row, node]))
                break
            nodes, close = self.search(queries[waiting], beam)
            full = close[:, -1] >= least
            row, column = np.nonzero((close >= least) & ~full[:, None])
            found.append((waiting[row], nodes[row, column], close[row, column]))
            waiting, beam = waiting[full], beam * 4
        if not found:
            return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.float32)
        return tuple(np.concatenate(parts) for parts in zip(*found))


def _without_repeats(nodes: np.ndarray) -> np.ndarray:
    """Each row sorted, with all but one of equal nodes set to -1."""
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = -1
    return nodes


def _closeness(vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    close = np.full(nodes.shape, -2, np.float32)
    row, column = np.nonzero(nodes >= 0)
    close[row, column] = np.einsum("id,id->i", vectors[nodes[row, column]], queries[row])
    return close


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Follow the links of the best nodes until no node of any beam is left to follow."""
    n = len(queries)
    nodes_out, close_out = np.full((n, beam), -1, np.int32), np.full((n, beam), -2, np.float32)
    visited = np.zeros((n, len(vectors) + 1), bool)  # the last column stands for padding
    visited[:, -1] = True
    going = np.arange(n)
    nodes = _without_repeats(entry)
    np.put_along_axis(visited, nodes, True, axis=1)
    close = _closeness(vectors, queries, nodes)
    followed = nodes < 0
    while len(going):
        order = np.argsort(-close, axis=1)[:, :beam]
        nodes, close, followed = (np.take_along_axis(a, order, axis=1) for a in (nodes, close, followed))
        # the first STRIDE nodes of each beam that were not followed yet
        turn = np.cumsum(~followed, axis=1)
        chosen = ~followed & (turn <= STRIDE)
        done = turn[:, -1] == 0
        if done.any():
            width = nodes.shape[1]
            nodes_out[going[done], :width], close_out[going[done], :width] = nodes[done], close[done]
            keep = ~done
            going, nodes, close, followed, chosen, turn = (a[keep] for a in (going, nodes, close, followed, chosen, turn))
            if not len(going):
                break
        row, column = np.nonzero(chosen)
        next_nodes = np.full((len(going), STRIDE, links.shape[1]), -1, np.int32)
        next_nodes[row, turn[row, column] - 1] = links[nodes[row, column]]
        followed |= chosen
        fresh = _without_repeats(next_nodes.reshape(len(going), -1))
        fresh[visited[going[:, None], fresh]] = -1
        visited[going[:, None], fresh] = True
        nodes, followed = np.hstack([nodes, fresh]), np.hstack([followed, fresh < 0])
        close = np.hstack([close, _closeness(vectors, queries[going], fresh)])
    return nodes_out, close_out


def _diverse(vectors: np.ndarray, nodes: np.ndarray, close: np.ndarray, keep: int) -> np.ndarray:
    """Up to ``keep`` neighbours for each row of candidates, best first, none closer to another than to the row's node.

    This leaves links out of groups of near copies.  Rows with too few such
    neighbours are filled with the best others.
    """
    order = np.argsort(-close, axis=1, kind="stable")
    nodes, close = np.take_along_axis(nodes, order, axis=1), np.take_along_axis(close, order, axis=1)
    points = vectors[nodes]
    between = points @ points.transpose(0, 2, 1)
    taken = np.zeros(nodes.shape, bool)
    for i in range(nodes.shape[1]):
        nearest = np.where(taken, between[:, i], -2).max(axis=1)
        taken[:, i] = (nodes[:, i] >= 0) & (close[:, i] > nearest) & (taken.sum(axis=1) < keep)
    order = np.argsort(~taken, axis=1, kind="stable")[:, :keep]
    out = np.take_along_axis(nodes, order, axis=1)
    return np.pad(out, ((0, 0), (0, keep - out.shape[1])), constant_values=-1)


def _connect(vectors: np.ndarray, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
    """Link new nodes to their neighbours and back; a full node keeps a diverse choice."""
    links[new] = chosen
    back, fresh = chosen.ravel(), np.repeat(new, chosen.shape[1])
    back, fresh = back[back >= 0], fresh[back >= 0]
    order = np.argsort(back, kind="stable")
    back, fresh = back[order], fresh[order]
    targets, first, counts = np.unique(back, return_index=True, return_counts=True)
    # links of targets, and room for what is added, in slices of as many rows as fit
    room = int(counts.max(initial=0))
    wide = np.full((len(targets), links.shape[1] + room), -1, np.int32)
    wide[:, :links.shape[1]] = links[targets]
    slot = np.arange(len(back)) - np.repeat(first, counts)
    wide[np.repeat(np.arange(len(targets)), counts), links.shape[1] + slot] = fresh
    rows = max(1, (1 << 22) // wide.shape[1] ** 2)
    for start in range(0, len(targets), rows):
        nodes = _without_repeats(wide[start:start + rows])
        own = targets[start:start + rows]
        links[own] = _diverse(vectors, nodes, _closeness(vectors, vectors[own], nodes), links.shape[1])


def build(vectors: np.ndarray, seed: int = 0) -> Graph:
    """A graph of the rows, which must be unit vectors in no particular order.

    Rows are added in batches of up to half the nodes present; those of a batch
    are compared with one another as well.
    """
    n = len(vectors)
    rng = np.random.default_rng(seed)
    height = np.floor(-np.log(1 - rng.random(n)) / np.log(LINKS)).astype(int)
    if n:
        height[0] = height.max()  # searches start here
    levels = [np.full((n, 2 * LINKS if level == 0 else LINKS), -1, np.int32) for level in range(int(height.max(initial=0)) + 1)]
    start = min(1, n)
    while start < n:
        new = np.arange(start, min(n, start + max(1, min(start // 2, 512))), dtype=np.int32)
        points = vectors[new]
        among = points @ points.T
        np.fill_diagonal(among, -2)
        entry = np.zeros((len(new), 1), np.int32)
        for level in range(len(levels) - 1, -1, -1):
            here = height[new] >= level
            beam = BUILD_BEAM if here.any() else 1
            nodes, close = _walk(vectors[:start], levels[level][:start], points, entry, beam)
            entry = nodes[:, :1]
            if here.any():
                peers = np.where(here[None, :], among[here], -2)
                width = min(LINKS, len(new))
                best = np.argpartition(-peers, width - 1, axis=1)[:, :width]
                peer_close = np.take_along_axis(peers, best, axis=1)
                peer_nodes = np.where(peer_close > -2, new[best], -1)
                nodes, close = np.hstack([nodes[here], peer_nodes]), np.hstack([close[here], peer_close])
                # only half the room is used now, the rest is for links that come back
                chosen = _diverse(vectors, nodes, close, LINKS)
                chosen = np.pad(chosen, ((0, 0), (0, levels[level].shape[1] - LINKS)), constant_values=-1)
                _connect(vectors, levels[level], new[here], chosen)
        start = int(new[-1]) + 1
    return Graph(vectors, levels)
