"""Deal documents to shards of equal bytes, words and rows.

Vector bin packing: equal texts form a group, and each group goes to the shard
whose remaining capacity has the highest dot product with the group's demand.
Only groups that matter for the balance are placed one by one; the many light
ones are gathered by hash into a fixed number of blocks that are placed whole.
The packing itself therefore sees a few thousand rows, however many documents
there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.tables import fresh_name, n_words, stored

N_SHARDS = 16
#: Light groups are gathered into this many blocks.
BLOCKS_PER_SHARD = 256
#: A group with at least this share of a shard's bytes, words or rows is placed by itself.
HEAVY_SHARE = 1 / 64
#: How much an even share of bytes, words and rows matters.
WEIGHTS = np.array([8.0, 1.0, 1.0])
#: Rows of a shard that are numbered together.
NUMBERED_TOGETHER = 1 << 16


def text_size(text: Column | str) -> Column:
    """UTF-8 bytes and one for the end of the record; null counts as no text."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def pack(demand: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard of each row of ``demand``, whose columns are shares of one shard's bytes, words and rows.

    The largest go first; ties go to the lower shard.  All three count to the
    end.  Where a group has many short texts they cannot all be even, so bytes
    weigh more.
    """
    left = np.ones((n_shards, demand.shape[1]))
    shards = np.zeros(len(demand), np.int32)
    for i in np.argsort(-demand.max(axis=1, initial=0), kind="stable"):
        shards[i] = best = int(np.argmax(left @ (demand[i] * WEIGHTS)))
        left[best] -= demand[i]
    return shards


def assign_shards(documents: DataFrame, n_shards: int = N_SHARDS, column: str = "shard") -> DataFrame:
    """``documents`` with the shard of each row in ``column`` (0 to ``n_shards`` - 1).

    Rows with equal texts share a shard, unless together they exceed a whole
    shard; such a group is split by doc_id into pieces that fit.  A null text
    counts as empty.  Other columns stay as they are; an existing ``column`` is
    replaced.
    """
    documents = documents.drop(column)
    spark = documents.sparkSession
    key, unit, pieces = (fresh_name(documents, name) for name in ("text_key", "unit", "pieces"))
    keyed = documents.withColumn(key, F.xxhash64(F.coalesce("text", F.lit(""))))
    rows = stored(keyed.select(
        F.col(key).alias("key"), "doc_id", text_size("text").alias("size"), n_words("text").alias("words")), "shard-sizes")

    sums = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.count("*").alias("rows")]
    capacity = [max(x or 0, 1) / n_shards for x in rows.agg(*sums).first()]
    share = F.greatest(*(F.col(name) / size for name, size in zip(("size", "words", "rows"), capacity, strict=True)))
    # Shares add up to three times the number of shards at most, which bounds the heavy groups.
    heavy = stored(rows.groupBy("key").agg(*sums).where(share >= HEAVY_SHARE).select(
        F.col("key").alias(key), F.ceil(share).alias(pieces)), "heavy-groups")

    def with_unit(df: DataFrame) -> DataFrame:
        light = F.pmod(F.col(key), F.lit(n_shards * BLOCKS_PER_SHARD))
        part = F.xxhash64(key, F.pmod(F.xxhash64("doc_id"), F.col(pieces)))
        # A hash is never null, not even that of a light group, which has no pieces.
        own = F.when(F.col(pieces).isNotNull(), part).otherwise(light)
        return df.join(F.broadcast(heavy), key, "left").withColumn(unit, own).drop(pieces)

    units = with_unit(rows.withColumnRenamed("key", key)).groupBy(unit).agg(*sums).orderBy(unit).toPandas()
    shards = pack(units[["size", "words", "rows"]].to_numpy(float) / capacity, n_shards)
    placed = spark.createDataFrame(list(zip(units[unit].tolist(), shards.tolist(), strict=True)), f"{unit} long, {column} int")
    return with_unit(keyed).join(F.broadcast(placed), unit).drop(key, unit)


def number_slots(rows: DataFrame, shard: str = "shard", column: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in an order fixed by their hash.

    A shard is numbered in parts side by side, each from the count of rows before it.
    """
    part, before = fresh_name(rows, "part"), fresh_name(rows, "before")
    n_parts = 1 + rows.count() // NUMBERED_TOGETHER
    order = F.xxhash64(*rows.columns)
    rows = rows.withColumn(part, F.pmod(order, F.lit(n_parts)))
    counts = rows.groupBy(shard, part).count()
    ahead = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(shard, part, F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias(before))
    number = F.row_number().over(Window.partitionBy(shard, part).orderBy(order)) - 1
    return rows.withColumn(column, number.cast("long")).join(counts, [shard, part]).withColumn(column, F.col(column) + F.col(before)).drop(part, before)
