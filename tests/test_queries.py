"""Named jobs over the sf0.01 tables, checked against equivalent SQL or invariants."""

import duckdb
import pytest

from tidings.plans import feed, labels

TABLES = ["feed_lines", "label_lines", "labelled_posts", "nb_reviews", "lexicon", "mail_docs",
          "spam_dictionaries", "outlets"]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def _norm(rows):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else tuple(v) if isinstance(v, list) else v
                        for v in r) for r in rows)


@pytest.mark.parametrize("job,sql", [
    (labels.read_label_lines, labels.READ_LABEL_LINES_SQL),
    (labels.label_counts, labels.LABEL_COUNTS_SQL),
    (labels.top_k_labels, labels.TOP_K_LABELS_SQL),
])
def test_matches_equivalent_sql(spark, sf001, duck, job, sql):
    got = [tuple(r) for r in job(spark, sf001).collect()]
    assert _norm(got) == _norm(duck.execute(sql).fetchall())


def test_feed_outcomes_partition_the_feed(spark, sf001, duck):
    report = {r["outcome"]: r["n"] for r in feed.feed_quality_report(spark, sf001).collect()}
    assert sum(report.values()) == duck.execute("SELECT count(*) FROM feed_lines").fetchall()[0][0]
    rejects = feed.feed_rejects(spark, sf001).count()
    assert rejects == sum(report.get(k, 0) for k in ["blank", "malformed", "control", "null_truncated",
                                                        "missing_text"])
