"""Tables stored as one file or as a folder of part files, odd values, and replayed batches."""

import os

import pytest
from pyspark.sql import functions as F

from tidings.functions.text import fold_case, tokenize
from tidings.operators.posts import parse_lines
from tidings.sources.tables import FEED_LINES_SCHEMA, LABEL_LINES_SCHEMA, read_table, stream_table


@pytest.mark.parametrize("parts", [None, 1, 3])
def test_streams_read_every_table_layout(spark, sf001, tmp_path, parts):
    folder = sf001
    if parts:
        folder = str(tmp_path)
        read_table(spark, sf001, "label_lines").repartition(parts).write.parquet(os.path.join(folder, "label_lines.parquet"))
    stream = stream_table(spark, folder, "label_lines", LABEL_LINES_SCHEMA)
    name = f"rows_{parts}"
    query = stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
    assert query.awaitTermination(120)
    assert spark.table(name).count() == read_table(spark, sf001, "label_lines").count()


def test_an_object_followed_by_text_is_malformed(spark):
    # Made-up feed lines.
    post = '{"id": 1, "truncated": false, "text": "hi", "lang": "en"}'
    payloads = [post, post + " junk", post + "," + post, '{"limit": {}}', "{bad", "", f" {post} \r"]
    lines = spark.createDataFrame([(i, "t", None, p) for i, p in enumerate(payloads)], FEED_LINES_SCHEMA)
    got = {r["line_id"]: r["parse_outcome"] for r in parse_lines(lines).collect()}
    assert got == {0: None, 1: "malformed", 2: "malformed", 3: "control", 4: "malformed", 5: "blank", 6: None}


def test_period_before_a_quote_and_single_letter_folding(spark):
    row = spark.range(1).select(tokenize(F.lit('"stop." Then go.')).alias("t"), fold_case(F.lit("ΟΔΟΣ İI")).alias("f")).first()
    assert row["t"] == ["``", "stop.", "''", "Then", "go", "."]
    assert row["f"] == "οδοσ ii"
