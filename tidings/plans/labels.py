"""Batch jobs over the label stream table (``label_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.config import spread
from tidings.operators import labels as lb
from tidings.sources.tables import read_table


def read_label_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """msg_id, line_no, label: one row per non-empty line of every message."""
    messages = spread(read_table(spark, base_dir, "label_lines"))
    return lb.split_label_lines(messages)


def label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """label, n over the whole table; replayed messages count again."""
    return lb.label_counts(read_label_lines(spark, base_dir))


def top_k_labels(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """rank, label, n of the ``k`` largest counts (ties by label)."""
    top = lb.top_k(label_counts(spark, base_dir), k, with_rank=True)
    return top.select("rank", "label", "n")


# Equivalent SQL (DuckDB, over the tables registered as views) for the label jobs.
READ_LABEL_LINES_SQL = """
WITH msgs AS (
    SELECT msg_id, string_split(payload, chr(10)) AS pieces FROM label_lines
), numbered AS (
    SELECT msg_id, pieces, unnest(range(1, len(pieces) + 1)) AS i FROM msgs
), trimmed AS (
    SELECT msg_id, CAST(i AS INTEGER) AS line_no,
           CASE WHEN right(pieces[i], 1) = chr(13) THEN left(pieces[i], length(pieces[i]) - 1)
                ELSE pieces[i] END AS label
    FROM numbered
)
SELECT msg_id, line_no, label FROM trimmed WHERE label <> ''
"""

LABEL_COUNTS_SQL = f"""
SELECT label, count(*) AS n FROM ({READ_LABEL_LINES_SQL}) lines GROUP BY label
"""

TOP_K_LABELS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, label) AS INTEGER) AS rank, label, n
FROM ({LABEL_COUNTS_SQL}) counts
ORDER BY n DESC, label
LIMIT 10
"""
