"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.config import work_dir
from tidings.sources.tables import file_system_of

#: Words are runs of characters other than blank and tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


#: Spark's setting to delete the shuffle files of a query when it ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Joins by hash instead of by sorting, wherever the parts of one side turn out this small.
HASHED_JOINS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


def stored(df: DataFrame, job: str, settings: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` to the session's shared work folder and read it back.

    The written table ends the lineage, so a lost executor costs a re-read and
    not a recomputation, and Spark knows its real size when it picks a join.
    What was shuffled to make the table is deleted as soon as it is written.
    ``settings`` of the session hold while the table is made.
    """
    spark = df.sparkSession
    path, settings = work_dir(spark, job), {DROP_SHUFFLES: "true"} | (settings or {})
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    if _passing:
        _passing[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


#: Paths of the tables stored in each call of ``settled`` that is under way.
_passing: list[list[str]] = []


def settled(spark: SparkSession, make: Callable[[], DataFrame], job: str, settings: dict[str, str] | None = None) -> DataFrame:
    """Store what ``make`` returns, and delete the tables that were stored to make it."""
    _passing.append([])
    try:
        made = stored(make(), job, settings)
        kept = _passing[-1].pop()
    finally:
        for path in _passing.pop():
            file_system, folder = file_system_of(spark, path)
            file_system.delete(folder, True)
    if _passing:
        _passing[-1].append(kept)
    return made


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def uniform(*columns: Column | str) -> Column:
    """A number in [0, 1) that depends on the given values alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def n_words(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
