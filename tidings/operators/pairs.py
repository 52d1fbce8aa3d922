"""Skew-aware equi-joins that produce each pair once.

A join key shared by a large share of all rows (a hot term, a bucket of
identical vectors, a dense grid cell, one big group) would put all its rows in
one task.  Here every key gets ``ceil(rows / chunk)`` salt values: left rows
take one salt by hashing their id, right rows are replicated once per salt.
Each (a, b) pair on a key still meets exactly once, and no task holds more
than about ``chunk`` left rows of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.config import materialize

DEFAULT_CHUNK = 4096


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str,
                chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``keys`` with per-key salting.

    The number of salts of a key is taken from the number of ``left`` rows
    carrying it; ``left_id`` spreads those rows over the salts.
    """
    keys = list(keys)
    sizes = left.groupBy(*keys).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(float(chunk)))).cast("int").alias("_salts"))
    salted_left = (left.join(sizes, on=keys, how="inner")
                   .withColumn("_salt", F.pmod(F.xxhash64(F.col(left_id)), F.col("_salts")).cast("int"))
                   .drop("_salts"))
    salted_right = (right.join(sizes, on=keys, how="inner")
                    .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
                    .drop("_salts"))
    return salted_left.join(salted_right, on=[*keys, "_salt"], how="inner").drop("_salt")


def salted_self_pairs(df: DataFrame, keys: Sequence[str], id_col: str, payload: Sequence[str],
                      chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Rows ``keys..., a, b, <payload>_a, <payload>_b`` for every pair with equal keys and a < b.

    ``df`` must hold one row per (keys, id).
    """
    left = df.select(*keys, F.col(id_col).alias("a"), *[F.col(p).alias(f"{p}_a") for p in payload])
    right = df.select(*keys, F.col(id_col).alias("b"), *[F.col(p).alias(f"{p}_b") for p in payload])
    return salted_join(left, right, keys, "a", chunk).filter(F.col("a") < F.col("b"))


def blocked_all_pairs(df: DataFrame, id_col: str, payload: Sequence[str], blocks: int) -> DataFrame:
    """Every ordered pair (a, b), diagonal included, through a blocks x blocks grid.

    Rows are hashed into ``blocks`` groups; each (row block, column block)
    cell is one join key, so the quadratic work is spread evenly over
    ``blocks * blocks`` keys instead of being one cartesian product.
    """
    block = F.pmod(F.xxhash64(F.col(id_col)), F.lit(blocks)).cast("int")
    cells = F.sequence(F.lit(0), F.lit(blocks - 1))
    left = df.select(F.col(id_col).alias("a"), *[F.col(p).alias(f"{p}_a") for p in payload],
                     block.alias("_row"), F.explode(cells).alias("_col"))
    right = df.select(F.col(id_col).alias("b"), *[F.col(p).alias(f"{p}_b") for p in payload],
                      block.alias("_col"), F.explode(cells).alias("_row"))
    return left.join(right, on=["_row", "_col"], how="inner").drop("_row", "_col")


def dense_index(df: DataFrame, order: Sequence, name: str = "idx") -> DataFrame:
    """Add consecutive 1-based positions in ``order`` without a single-partition window.

    The frame is range-sorted, each partition counts its rows, and the tiny
    per-partition count table gives every partition its starting offset.
    """
    ordered = (df.orderBy(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = materialize(ordered)
    firsts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    offsets = firsts.select(
        "_pid", "_first",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (ordered.join(F.broadcast(offsets), on="_pid", how="inner")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_mid") - F.col("_first") + 1)
                        .cast("bigint"))
            .drop("_pid", "_mid", "_first", "_offset"))
