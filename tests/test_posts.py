from pyspark.sql import functions as F

from tidings.operators import posts as po

# made-up feed lines, one per resolution case and per reject reason
LINES = [
    (1, "t", '{"truncated":false,"text":"A","lang":"en"}'),
    (2, "t", '{"truncated":true,"text":"x","extended_tweet":{"full_text":"B"},"lang":"en"}'),
    (3, "t", '{"truncated":false,"text":"x","retweeted_status":{"truncated":false,"text":"C"}}'),
    (4, "t", '{"truncated":false,"text":"x","retweeted_status":{"truncated":true,"text":"y",'
             '"extended_tweet":{"full_text":"D"}}}'),
    (5, "t", '{"truncated":true,"text":"x","retweeted_status":{"truncated":false,"text":"y",'
             '"extended_tweet":{"full_text":"E"}}}'),
    (6, "t", '{"truncated":false,"text":"F","extended_tweet":{"full_text":"x"}}'),
    (7, "t", '{"limit":{"track":5}}'),
    (8, "t", ""),
    (9, "t", "\r"),
    (10, "t", "{bad"),
    (11, "t", '{"truncated":true,"text":"x"}'),
    (12, "t", '{"truncated":null,"text":"x"}'),
    (13, "t", '{"truncated":false,"text":"G","retweeted_status":null}'),
    (14, "t", '  {"truncated":false,"text":"caf\\u00e9 \\ud83d\\ude00"}  '),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "line_id long, track string, payload string")


def test_resolution_cases(spark):
    got = {r["line_id"]: r["text"] for r in po.resolve_posts(_lines(spark)).collect()}
    assert got == {1: "A", 2: "B", 3: "C", 4: "D", 5: "E", 6: "F", 13: "G", 14: "café 😀"}


def test_reject_reasons(spark):
    got = {r["line_id"]: r["reason"] for r in po.rejected_lines(
        _lines(spark).withColumn("received_at", po.F.current_timestamp())).collect()}
    assert got == {7: "control", 8: "blank", 9: "blank", 10: "malformed", 11: "missing_text",
                   12: "null_truncated"}


def test_parse_keeps_missing_text_rows(spark):
    ids = {r["line_id"] for r in po.parse_posts(_lines(spark)).collect()}
    assert ids == {1, 2, 3, 4, 5, 6, 11, 13, 14}


def test_track_matching(spark):
    rows = [
        ("Loving #Zorvex today", "zorvex", True),
        ("@zorvex rocks", "zorvex", True),
        ("ZORVEX!", "zorvex", True),
        ("zorvexes are here", "zorvex", False),
        ("new phone from zorvex", "zorvex phone", True),
        ("new zorvex", "zorvex phone", False),
        ("big launch", "zorvex,launch", True),
        ("nothing", ",", False),
        ("x", "  ", False),
    ]
    df = spark.createDataFrame(rows, "text string, track string, expected boolean")
    out = df.select("expected", po.matches_track(po.F.col("text"), po.F.col("track")).alias("got")).collect()
    assert [r["got"] for r in out] == [r["expected"] for r in out]


def test_outcomes_cover_every_line(spark):
    lines = _lines(spark).withColumn("track", po.F.lit("a"))
    outcomes = po.line_outcomes(lines).groupBy("outcome").count().collect()
    assert sum(r["count"] for r in outcomes) == len(LINES)
    assert {r["outcome"] for r in outcomes} <= set(po.OUTCOMES)


def test_top_hashtags(spark):
    texts = [("#Game #game on", "Positive"), ("#a#b c# code", "Negative"), ("#game_1, #http://x.y #@you", "Neutral"), ("#game!", "Negative")]
    posts = spark.createDataFrame([("t", t, label) for t, label in texts], "topic string, text string, label string")
    tagged = posts.withColumn("tags", po.hashtags(F.col("text")))
    rows = [tuple(r) for r in po.top_hashtags(tagged, 3).orderBy("rank").collect()]
    assert rows == [("t", 1, "game", 2, 0.5, 0.5), ("t", 2, "a", 1, 0.0, 1.0), ("t", 3, "b", 1, 0.0, 1.0)]
