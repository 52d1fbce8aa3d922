import os

from tidings.operators import labels as lb


def _messages(spark, rows):
    return spark.createDataFrame(rows, "msg_id long, source string, payload string")


def test_split_label_lines(spark):
    rows = [(1, "a", "Positive\n"), (2, "a", "Negative\r\nNeutral\n"), (3, "a", "\nPositive"),
            (4, "a", " positive \n\n"), (5, "a", ""), (6, "a", "X\r\r\n")]
    got = [(r["msg_id"], r["line_no"], r["label"])
           for r in lb.split_label_lines(_messages(spark, rows)).orderBy("msg_id", "line_no").collect()]
    assert got == [(1, 1, "Positive"), (2, 1, "Negative"), (2, 2, "Neutral"), (3, 2, "Positive"),
                   (4, 1, " positive "), (6, 1, "X\r")]


def test_top_k_and_series(spark):
    counts = spark.createDataFrame([(f"l{i:02d}", i % 4) for i in range(14)], "label string, n long")
    top = lb.top_k(counts, 10, with_rank=True).orderBy("rank").collect()
    assert len(top) == 10 and top[0]["n"] == 3 and top[0]["label"] == "l03"
    series = lb.ranked_series(lb.top_k(counts, 10)).first()
    assert series["labels"] == [r["label"] for r in top] and series["counts"] == [r["n"] for r in top]
    empty = lb.ranked_series(lb.top_k(counts.limit(0), 10)).first()
    assert empty["labels"] == [] and empty["counts"] == []


def test_every_author_has_one_vote(spark):
    # Made-up posts: author 1 posts three times, author 2 once; the last row is delivered again.
    rows = [("t", "a", 1, "Positive"), ("t", "b", 1, "Positive"), ("t", "c", 1, "Positive"), ("t", "d", 2, "Negative")]
    schema = "topic string, post string, user_id long, label string"

    def shares(rows):
        return {r["sentiment"]: tuple(r)[2:] for r in lb.author_shares(spark.createDataFrame(rows, schema)).collect()}

    assert shares(rows) == {"Positive": (3, 1, 0.75, 0.5), "Negative": (1, 1, 0.25, 0.5)}
    assert shares(rows + [rows[-1], rows[0]]) == shares(rows)
    # posts without an author stand for themselves; an author's vote is divided among their posts
    mixed = [("t", "a", None, "Positive"), ("t", "b", None, "Neutral"), ("t", "c", 7, "Neutral"), ("t", "d", 7, "Positive")]
    assert shares(mixed) == {"Positive": (2, 2, 0.5, 0.5), "Neutral": (2, 2, 0.5, 0.5)}
