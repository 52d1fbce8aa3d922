"""Near copies of vectors against all pairs."""

import numpy as np
import pytest

from tidings.llm import embeddings, smallworld

SCHEMA = "vec_id long, embedding array<float>, label int"


def clustered(seed: int, singles: int, groups: list[int], length: int = 24) -> np.ndarray:
    rng = np.random.default_rng(seed)
    vectors = [rng.standard_normal((singles, length))]
    for size in groups:
        vectors.append(rng.standard_normal(length) + 0.12 * rng.standard_normal((size, length)))
    return np.vstack(vectors).astype(np.float32)


def by_all_pairs(rows) -> dict:
    """(n_links, component) of every row."""
    def usable(v):
        return bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)

    ids = [i for i, v in rows if usable(v)]
    vectors = [np.asarray(v, np.float64) / np.linalg.norm(np.asarray(v, np.float64)) for _, v in rows if usable(v)]
    links, component = {i: 0 for i, _ in rows}, {i: i for i, _ in rows}
    pairs = [(i, j) for x, i in enumerate(ids) for y, j in enumerate(ids)
             if x < y and len(vectors[x]) == len(vectors[y]) and vectors[x] @ vectors[y] >= 0.95]
    for i, j in pairs:
        links[i] += 1
        links[j] += 1
        low, high = sorted((component[i], component[j]))
        component = {node: low if c == high else c for node, c in component.items()}
    return {i: (links[i], component[i]) for i, _ in rows}


@pytest.mark.parametrize("shard_vectors", [16384, 90])
def test_links_equal_all_pairs(spark, monkeypatch, shard_vectors):
    monkeypatch.setattr(embeddings, "SHARD_VECTORS", shard_vectors)
    vectors = clustered(3, 200, [2, 3, 60, 2])
    rows = [(1000 - i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000 + i, rows[5][1]) for i in range(7)] + [(1, (vectors[5] * 3).tolist())]  # copies, and one of another size
    rows += [(3000 + i, v) for i, v in enumerate([None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23,
                                                  [float("inf")] * 24, [1.0, 0.0], [1.0, 0.01]])]
    got = embeddings.link_vectors(spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == by_all_pairs(rows)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got) and len(got) == len(rows)


def test_no_vectors(spark):
    assert embeddings.link_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_graph_finds_what_all_pairs_find():
    vectors = clustered(4, 5000, [2] * 300 + [150], 48)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = vectors[np.random.default_rng(0).permutation(len(vectors))]
    graph = smallworld.build(vectors)
    beam = embeddings.audited_beam(graph, 0.95)
    assert beam * smallworld.WIDEST_SHARE <= len(vectors)  # by the graph, not by looking at every node
    query, node, close = graph.within(vectors, 0.95, beam)
    expected = int((vectors @ vectors.T >= 0.95).sum())
    assert len(set(zip(query.tolist(), node.tolist()))) == len(query) >= 0.98 * expected
    assert np.allclose(close, (vectors[query] * vectors[node]).sum(axis=1), atol=1e-5)
    # groups of near copies are not cut off from the rest
    pairs = query != node
    assert pairs.sum() >= 0.98 * (expected - len(vectors))
