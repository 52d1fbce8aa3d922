"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard documents.

Each stage is a function of (spark, documents, folder of tables) and works on all
that the stage before has kept.  ``run`` writes every stage's result to the
session's shared work folder and reads it back, so a lost executor never costs
more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import decontamination, jaccard, mixing, quality, sharding
from tidings.llm.tables import fresh_name, settled, stored
from tidings.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good(docs, quality.train_quality_model(docs, read_table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies (5-word shingles, 80 percent alike): the one with the smallest doc_id.

    Rows are told apart by a number of their own, so a doc_id may be null or
    repeated.  A row without one is kept only if its whole group has none.
    """
    row = fresh_name(docs, "row_number")
    # Stored, every row keeps its number however often the table is read.
    docs = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "number"))["number"]

    def kept() -> DataFrame:
        classes = jaccard.link_similar(docs.select(F.col(row).alias("doc_id"), "text"), shingle_words=5, min_percent=80)
        ids = docs.select(F.col(row).alias("number"), F.col("doc_id").alias("id"))
        return classes.join(ids, classes["doc_id"] == ids["number"]).groupBy("component_id").agg(first.alias(row)).select(row)

    # The list grows with the corpus, and its file is far smaller than the list in memory: never send it whole to every task.
    return docs.join(settled(spark, kept, "kept-documents").hint("merge"), row, "left_semi").drop(row)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages, even reordered."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source meets its target."""
    return mixing.mix_sources(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard that each row belongs to."""
    return sharding.assign_shards(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, over the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
