"""Classifier quality metrics derived from one pair-count table.

Every metric comes from ``pair_counts``: the number of rows per (actual,
predicted) pair, optionally per group.  That table is produced by a single
aggregation with map-side partial counts and has at most
``groups x labels x labels`` rows, so everything after it is cheap however
large the scored table is.

Per label ``L``: ``tp`` = rows with both equal to ``L``, ``A`` = rows with
actual ``L``, ``P`` = rows predicted ``L``; precision ``tp / P``, recall
``tp / A``, F1 ``2 tp / (A + P)``, a zero denominator giving 0.  Macro F1
averages over a fixed label list; macro precision and recall over every
label seen in either column.  A label outside the fixed list still counts as
an error for accuracy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.config import checkpoint_root, materialize


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def pair_counts(df: DataFrame, actual: str = "actual", predicted: str = "predicted",
                groups: Sequence[str] = ()) -> DataFrame:
    """groups..., actual, predicted, n."""
    return (df.groupBy(*groups, F.col(actual).alias("actual"), F.col(predicted).alias("predicted"))
            .agg(F.count(F.lit(1)).alias("n")))


def per_label(pairs: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """groups..., label, tp, actual_n, predicted_n, precision, recall, f1 for every seen label."""
    sides = pairs.select(*groups, F.explode(F.array(
        F.struct(F.col("actual").alias("label"), F.col("n").alias("a"), F.lit(0).cast("bigint").alias("p"),
                 F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("tp")),
        F.struct(F.col("predicted").alias("label"), F.lit(0).cast("bigint").alias("a"), F.col("n").alias("p"),
                 F.lit(0).cast("bigint").alias("tp")),
    )).alias("s")).select(*groups, "s.*")
    totals = sides.groupBy(*groups, "label").agg(F.sum("tp").alias("tp"), F.sum("a").alias("actual_n"),
                                                 F.sum("p").alias("predicted_n"))
    return totals.select(
        *groups, "label", "tp", "actual_n", "predicted_n",
        _ratio(F.col("tp"), F.col("predicted_n")).alias("precision"),
        _ratio(F.col("tp"), F.col("actual_n")).alias("recall"),
        _ratio(2 * F.col("tp"), F.col("actual_n") + F.col("predicted_n")).alias("f1"))


def summary(pairs: DataFrame, labels: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """groups..., n, accuracy, macro_f1, macro_precision, macro_recall.

    Without groups there is always exactly one row (all zeros for no rows).
    """
    keys = list(groups) or ["_all"]
    if not groups:
        pairs = pairs.withColumn("_all", F.lit(0))
    # the pair counts are tiny; materialise them once so the scoring pipeline
    # behind them runs a single time for all the metrics below
    checkpoint_root(pairs.sparkSession)
    pairs = materialize(pairs)
    overall = pairs.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(F.lit(0))).alias("hits"))
    labelled = per_label(pairs, keys)
    observed = labelled.groupBy(*keys).agg(F.avg("precision").alias("macro_precision"),
                                           F.avg("recall").alias("macro_recall"))
    fixed = overall.select(*keys, F.explode(F.array(*[F.lit(x) for x in labels])).alias("label"))
    f1 = (fixed.join(labelled.select(*keys, "label", "f1"), on=[*keys, "label"], how="left")
          .groupBy(*keys)
          .agg((F.sum(F.coalesce(F.col("f1"), F.lit(0.0))) / F.lit(float(len(labels)))).alias("macro_f1")))
    joined = overall.join(observed, on=keys, how="left").join(f1, on=keys, how="left")
    if not groups:
        # one row even when nothing was scored
        joined = pairs.sparkSession.range(1).select(F.lit(0).alias("_all")).join(joined, on="_all", how="left")
    return joined.select(
        *groups,
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        _ratio(F.col("hits"), F.col("n")).alias("accuracy"),
        F.coalesce(F.col("macro_f1"), F.lit(0.0)).alias("macro_f1"),
        F.coalesce(F.col("macro_precision"), F.lit(0.0)).alias("macro_precision"),
        F.coalesce(F.col("macro_recall"), F.lit(0.0)).alias("macro_recall"))


def confusion_matrix(pairs: DataFrame, labels: Sequence[str]) -> DataFrame:
    """actual, predicted, n over the fixed label grid, zero cells included, in label order."""
    spark = pairs.sparkSession
    grid = spark.createDataFrame(
        [(a, p, i * len(labels) + j) for i, a in enumerate(labels) for j, p in enumerate(labels)],
        "actual string, predicted string, cell int")
    return (grid.join(pairs, on=["actual", "predicted"], how="left")
            .select("actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "cell")
            .orderBy("cell").drop("cell"))
