"""Near copies among embeddings, by cosine.

Equal vectors form one class, which is compared once however often it occurs.
Classes are dealt to shards of about ``SHARD_VECTORS``, and each shard gets a
hierarchical navigable small-world graph.  Every class is then searched for in
every shard, its own and those after it, so each pair of shards meets once.

A beam's width comes from an audit of each graph: vectors moved away from
stored ones as far as a link may reach must lead back to them, checked against
all vectors of the shard.  The beam is widened until ``MIN_RECALL`` of these
links are found, and wider still for a vector that has more links than fit.

The rows of a graph and the vectors searched for in it stream past one task,
which holds one graph at a time.  Shards are taken ``SHARDS_PER_PASS`` at a
time, so the copies of vectors on their way never take more than a few times
the input's disk.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm import smallworld
from tidings.llm.components import connected_components
from tidings.llm.tables import stored

# Ship this code with the functions below so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(smallworld)

MIN_COSINE = 0.95
SHARD_VECTORS = 16384
SHARDS_PER_PASS = 2
MIN_RECALL = 0.99
AUDITED = 300
FIRST_BEAM = 32
#: Similarities of single precision are this exact; closer calls are made in double precision.
SINGLE_ERROR = 1e-5


def link_vectors(rows: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of (vec_id, embedding).

    ``n_links`` counts the other rows with a cosine of at least ``min_cosine``
    that were found; no row below it is linked.  ``component_id`` is the smallest
    vec_id reachable over links, and ``kept`` says whether it is the row's own.
    Vectors that are null, empty, zero or hold a null or non-finite number link
    with nothing, nor do vectors of different lengths with each other.  Rows
    with the same vec_id are rows of their own.
    """
    rows = rows.select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where(finite & F.exists("embedding", lambda x: x != 0))
    classes = stored(usable.groupBy("embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
                     .withColumn("number", F.monotonically_increasing_id()), "vector-classes")
    n_shards = max(1, -(-classes.count() // SHARD_VECTORS))
    dealt = classes.select("number", "copies", "embedding", F.size("embedding").alias("length"),
                           F.pmod(F.xxhash64("number"), F.lit(n_shards)).cast("int").alias("shard"))
    graph_rows = "length int, shard int, place int, number long, copies long, embedding array<double>, links array<int>, beam int"
    graphs = stored(dealt.groupBy("length", "shard").applyInPandas(_graph_builder(min_cosine), graph_rows), "vector-graphs")

    found = None
    for first in range(0, n_shards, SHARDS_PER_PASS):
        links = stored(_search_pass(graphs, first, min(first + SHARDS_PER_PASS, n_shards), min_cosine), "vector-links")
        found = links if found is None else found.unionByName(links)
    counts = found.where("b IS NULL").groupBy(F.col("a").alias("number")).agg(F.sum("n").alias("n"))
    components = connected_components(found.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "number")

    linked = classes.join(counts, "number", "left").join(components, "number", "left")
    linked = stored(linked.select("embedding", "first", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                                  F.coalesce("component", "number").alias("component")), "linked-vectors")
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    found = linked.join(smallest, "component").select("embedding", "n_links", "component_id")
    return rows.join(found, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _unit(embeddings) -> np.ndarray:
    """Unit rows in double precision, safe for very large and small numbers."""
    vectors = np.stack([np.asarray(e, np.float64) for e in embeddings])
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def audited_beam(graph: smallworld.Graph, min_cosine: float, seed: int = 0) -> int:
    """The least beam, doubled from ``FIRST_BEAM``, that finds ``MIN_RECALL`` of the links of moved vectors."""
    vectors = graph.vectors
    rng = np.random.default_rng(seed)
    moved = vectors[rng.integers(0, len(vectors), AUDITED)]
    away = rng.standard_normal(moved.shape).astype(np.float32)
    away -= (away * moved).sum(axis=1, keepdims=True) * moved
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-9)
    reach = min_cosine + (1 - min_cosine) / 100
    probes = reach * moved + np.sqrt(1 - reach * reach) * away
    expected = int((probes @ vectors.T >= min_cosine).sum())
    beam = FIRST_BEAM
    while beam < len(vectors) and len(graph.within(probes, min_cosine, beam)[0]) < MIN_RECALL * expected:
        beam *= 2
    return beam


def _graph_builder(min_cosine: float):
    def build(group: pd.DataFrame) -> pd.DataFrame:
        # in an order that has nothing to do with the vectors
        group = group.sort_values("number").sample(frac=1, random_state=0)
        graph = smallworld.build(_unit(group["embedding"]).astype(np.float32))
        links = np.hstack(graph.levels)
        return pd.DataFrame({
            "length": group["length"].to_numpy(), "shard": group["shard"].to_numpy(), "place": np.arange(len(group), dtype=np.int32),
            "number": group["number"].to_numpy(), "copies": group["copies"].to_numpy(), "embedding": list(group["embedding"]),
            "links": list(links), "beam": np.int32(audited_beam(graph, min_cosine))})

    return build


def _search_pass(graphs: DataFrame, first: int, end: int, min_cosine: float) -> DataFrame:
    """a, b, n: the links of all vectors with those of shards ``first`` to ``end`` - 1, from each shard and those before it.

    Rows without b say how many rows the class a is linked with; the others
    connect linked classes.
    """
    def pairs(shards) -> DataFrame:
        return graphs.withColumn("other", F.explode(shards))

    stored_rows = pairs(F.sequence(F.lit(0), F.col("shard"))).where(F.col("shard").between(first, end - 1)).select(
        "length", F.col("shard").alias("target"), F.col("other").alias("origin"), F.lit(0).alias("searched"), "place", "number",
        "copies", "embedding", "links", "beam")
    searched = pairs(F.sequence(F.greatest("shard", F.lit(first)), F.lit(end - 1))).where(F.col("shard") < end).select(
        "length", F.col("other").alias("target"), F.col("shard").alias("origin"), F.lit(1).alias("searched"), "place", "number",
        "copies", "embedding", F.lit(None).cast("array<int>").alias("links"), "beam")
    keys = ["length", "target", "origin"]
    together = stored_rows.unionByName(searched).repartition(*keys).sortWithinPartitions(*keys, "searched", "place")
    return together.mapInPandas(_searcher(min_cosine), "a long, b long, n long")


def _searcher(min_cosine: float):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, parts, target = None, [], None
        for batch in batches:
            for key, rows in batch.groupby(["length", "target", "origin"]):
                if key != current:
                    current, parts, target = key, [], None
                asked = rows["searched"].to_numpy() == 1
                if not asked.all():
                    parts.append(rows[~asked])
                if target is None and parts and asked.any():
                    target, parts = _Target(pd.concat(parts)), []
                if target and asked.any():  # the shard may hold no vector of this length
                    yield target.links(rows[asked], min_cosine, key[1] == key[2])

    return search


class _Target:
    """A shard's graph, put together from its rows."""

    def __init__(self, rows: pd.DataFrame):
        self.numbers, self.copies = rows["number"].to_numpy(), rows["copies"].to_numpy()
        self.exact, self.beam = _unit(rows["embedding"]), int(rows["beam"].iloc[0])
        links = np.stack(rows["links"].to_numpy()).astype(np.int32)
        wide = 2 * smallworld.LINKS
        levels = [links[:, :wide], *np.split(links[:, wide:], (links.shape[1] - wide) // smallworld.LINKS or 1, axis=1)]
        self.graph = smallworld.Graph(self.exact.astype(np.float32), [level for level in levels if level.shape[1]])

    def links(self, rows: pd.DataFrame, min_cosine: float, own: bool) -> pd.DataFrame:
        numbers, copies, exact = rows["number"].to_numpy(), rows["copies"].to_numpy(), _unit(rows["embedding"])
        query, node, close = self.graph.within(exact.astype(np.float32), min_cosine - SINGLE_ERROR, self.beam)
        if own:  # each pair once
            later = numbers[query] < self.numbers[node]
            query, node, close = query[later], node[later], close[later]
        sure = close >= min_cosine + SINGLE_ERROR
        unsure = np.nonzero(~sure)[0]
        sure[unsure] = np.einsum("id,id->i", exact[query[unsure]], self.exact[node[unsure]]) >= min_cosine
        query, node = query[sure], node[sure]

        here = np.bincount(query, self.copies[node], len(rows)).astype(np.int64)
        there = np.bincount(node, copies[query], len(self.numbers)).astype(np.int64)
        joined = _tree(query, node + len(rows), len(rows) + len(self.numbers))
        all_numbers = np.concatenate([numbers, self.numbers])
        counted = pd.DataFrame({"a": all_numbers, "b": None, "n": np.concatenate([here, there])})
        edges = pd.DataFrame({"a": all_numbers[joined[0]], "b": all_numbers[joined[1]], "n": 0})
        return pd.concat([counted[counted["n"] > 0].astype({"b": "Int64"}), edges.astype({"b": "Int64"})])


def _tree(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (node, root) that connect what the pairs (a, b) connect, at most one for each of the ``n`` nodes."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            break
    node = np.nonzero(root != np.arange(n))[0]
    return node, root[node]
