"""Mean silhouettes of the top cuts of merge trees, to choose a number of clusters.

A silhouette needs the mean distance of a point to every cluster.  The sums of
these distances are computed once, for the finest cut; each merge above it adds
two of them.  Points meet in blocks, whose distances NumPy sums at once, so a
large group is split over many tasks and no pair of points becomes a row.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.operators.clustering import GROUP, cut_tree
from tidings.operators.pairs import salted_join

# Ship this module's code with the functions below so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_POINTS = 1000


def cut_silhouettes(points: DataFrame, tree: DataFrame, group: str, k_max: int = 10, id_col: str = "outlet_id",
                    features: str = "features") -> DataFrame:
    """group, k, silhouette, best for every k from 2 to ``k_max``, or to one less than the group's points.

    ``tree`` is the merge table of :func:`clustering.linkage_tree` over the same
    groups.  A point alone in its cluster has silhouette 0, as has one whose
    mean distances are all 0.  The best k has the largest mean after rounding to
    9 decimals; of equal ones it is the smallest.
    """
    finest = cut_tree(points, tree, k_max, id_col, group=group)
    placed = points.select(F.col(group).alias(GROUP), id_col, features).join(finest, id_col)
    clusters = placed.groupBy(GROUP, "cluster_id").agg(F.count("*").alias("n")).groupBy(GROUP).agg(
        F.array_sort(F.collect_list(F.struct("cluster_id", "n"))).alias("clusters"))
    last = tree.groupBy(GROUP).agg((F.max("step") - (k_max - 1)).alias("_cut"))
    merges = tree.join(last, GROUP).filter(F.col("step") > F.col("_cut")).groupBy(GROUP).agg(
        F.array_sort(F.collect_list(F.struct("step", "a", "b"))).alias("merges"))
    # at most k_max clusters and merges for each group
    groups = clusters.join(merges, GROUP)

    position = F.array_position(F.transform("clusters", lambda c: c["cluster_id"]), F.col("cluster_id")) - 1
    members = placed.join(groups, GROUP).select(GROUP, id_col, features, position.cast("int").alias("own"))
    sums = _distance_sums(members, k_max, id_col, features)
    summed = sums.join(groups, GROUP).mapInPandas(_silhouettes(k_max), f"{GROUP} string, k int, total double, points long")
    means = summed.groupBy(GROUP, "k").agg((F.sum("total") / F.sum("points")).alias("silhouette"))
    best = means.groupBy(GROUP).agg(F.max_by("k", F.struct(F.round("silhouette", 9), -F.col("k"))).alias("_best"))
    return means.join(best, GROUP).select(F.col(GROUP).alias(group), "k", "silhouette", (F.col("k") == F.col("_best")).alias("best"))


def _distance_sums(members: DataFrame, k_max: int, id_col: str, features: str) -> DataFrame:
    """group, id, own and sums: each point's summed distances to the ``k_max`` clusters of its group."""
    blocks = members.groupBy(GROUP).agg(F.ceil(F.count("*") / BLOCK_POINTS).alias("_blocks"))
    block = F.pmod(F.xxhash64(id_col), F.col("_blocks"))
    packed = members.join(blocks, GROUP).groupBy(GROUP, block.alias("block")).agg(
        F.collect_list(F.struct(F.col(id_col).alias("id"), "own", F.col(features).alias("at"))).alias("rows"))
    left = packed.select(GROUP, "block", F.col("rows").alias("points"))
    right = packed.select(GROUP, F.col("rows").alias("others"))
    columns = [f"s{i}" for i in range(k_max)]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, points, others in zip(batch[GROUP], batch["points"], batch["others"]):
                here, there = (np.array([r["at"] for r in rows], dtype=np.float64) for rows in (points, others))
                squares = sum((here[:, None, axis] - there[None, :, axis]) ** 2 for axis in range(here.shape[1]))
                member = np.eye(k_max)[[r["own"] for r in others]]
                out = pd.DataFrame(np.sqrt(squares) @ member, columns=columns)
                out.insert(0, "own", np.array([r["own"] for r in points], dtype=np.int32))
                out.insert(0, "id", [r["id"] for r in points])
                out.insert(0, GROUP, group)
                yield out

    schema = f"{GROUP} string, id long, own int, {', '.join(f'{c} double' for c in columns)}"
    pairs = salted_join(left, right, [GROUP], "block", chunk=4).select(GROUP, "points", "others")
    return (pairs.mapInPandas(add, schema).groupBy(GROUP, "id", "own")
            .agg(F.array(*[F.sum(c) for c in columns]).alias("sums")))


def _silhouettes(k_max: int):
    """Sum up the silhouettes of each batch's points for every cut."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, rows in batch.groupby(GROUP):
                clusters, merges = rows["clusters"].iloc[0], rows["merges"].iloc[0]
                ids = [c["cluster_id"] for c in clusters]
                sums, own = np.stack(rows["sums"].to_numpy()).astype(np.float64)[:, :len(ids)], rows["own"].to_numpy().copy()
                sizes = np.array([c["n"] for c in clusters], dtype=np.float64)
                steps = [(ids.index(m["a"]), ids.index(m["b"])) for m in merges[len(merges) + 1 - len(ids):]]
                found = []
                for k in range(len(ids), 1, -1):
                    if sizes.sum() > k:  # more points than clusters
                        found.append((group, k, float(_points_silhouettes(sums, own, sizes).sum()), len(rows)))
                    a, b = steps[len(ids) - k]
                    sums[:, a] += sums[:, b]
                    sizes[a] += sizes[b]
                    sizes[b] = 0
                    own[own == b] = a
                yield pd.DataFrame(found, columns=[GROUP, "k", "total", "points"])

    return score


def _points_silhouettes(sums: np.ndarray, own: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """(b - a) / max(a, b) of every point; clusters of size 0 were merged away."""
    row = np.arange(len(sums))
    inside = sums[row, own] / np.maximum(sizes[own] - 1, 1)
    means = np.where(sizes > 0, sums / np.maximum(sizes, 1), np.inf)
    means[row, own] = np.inf
    outside = means.min(axis=1)
    larger = np.maximum(inside, outside)
    defined = (sizes[own] > 1) & (larger > 0)
    return np.where(defined, (outside - inside) / np.where(defined, larger, 1), 0.0)
