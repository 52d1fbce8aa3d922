from pyspark.sql import functions as F

from tidings.functions import text as tx

STOP = ["the", "is", "not"]


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("r")).first()["r"]


def test_live_and_evaluation_cleaning(spark):
    # made-up post texts covering each cleaning rule
    cases = [
        ("@Bob the #Movie is GREAT https://x.example/y", "movie great", "movie great"),
        ("not good", "good", "good"),
        ("mail bob@x.org", "mail bobAT_USER", "mail bobAT_USER"),
        ("the URL is long", "url long", "url long"),
        ("café time", "caf time", "café time"),
        ("meet 10:30", "meet 1030", "meet 10:30"),
        ("xp rocks", "rocks", "xp rocks"),
        ("sooo good good", "sooo good good", "sooo good good"),
        ("@only", "", ""),
        (None, "", ""),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "id int, text string")
    out = df.select("id", tx.clean_post("text", STOP).alias("live"),
                    tx.clean_labelled("text", STOP).alias("ev")).orderBy("id").collect()
    for row, (_, live, ev) in zip(out, cases):
        assert row["live"] == live
        assert row["ev"] == ev


def test_clean_post_is_ascii_and_case_blind(spark):
    texts = ["Ünïcödé WOW :-) 😀 東京 don't", "ünïcödé wow :-) 😀 東京 don't"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(tx.clean_post("t").alias("c")).collect()
    assert rows[0]["c"] == rows[1]["c"]
    assert all(ord(ch) < 128 for ch in rows[0]["c"])
    assert "  " not in rows[0]["c"] and rows[0]["c"] == rows[0]["c"].strip()


def test_tokenizer_rules(spark):
    got = _one(spark, tx.tokenize, 'I don\'t know... "quoted" (yes), cannot gonna wanna. 10:30 a,b U.S. end.')
    assert got == ["I", "do", "n't", "know", "...", "``", "quoted", "''", "(", "yes", ")", ",", "can", "not",
                   "gon", "na", "wan", "na", ".", "10:30", "a", ",", "b", "U.S", ".", "end", "."]
    assert _one(spark, tx.tokenize, "") == []
    assert _one(spark, tx.tokenize, "co-op a/b x_y e.g.x") == ["co-op", "a/b", "x_y", "e.g.x"]


def test_masks_and_strips(spark):
    assert _one(spark, tx.mask_urls, "see www.a.b/c and http://x y https://z") == "see URL and URL y URL"
    assert _one(spark, tx.mask_urls, "HTTPS://up.case") == "HTTPS://up.case"
    assert _one(spark, tx.mask_mentions, "name@post.example @ alone @x") == "nameAT_USER @ alone AT_USER"
    assert _one(spark, tx.unwrap_hashtags, "##tag # lone #a#b") == "#tag # lone a#b"
    assert _one(spark, tx.strip_artifacts, "10:30 a‚Ä¶b") == "1030 ab"
    assert _one(spark, tx.blank_non_ascii, "aééb😀c") == "a b c"
    assert _one(spark, tx.strip_emoji, "a😀b東c é") == "abc é"


def test_stopwords_and_emoticons(spark):
    df = spark.createDataFrame([(["The", "the", "...", "!", "URL", "url", "AT_USER", "no", "very", "x", "x"],)],
                               "tokens array<string>")
    kept = df.select(tx.remove_stopwords("tokens").alias("t")).first()["t"]
    assert kept == ["The", "...", "url", "x", "x"]
    emo = spark.createDataFrame([([":-)", "xp", "XP", "xP", "<3", "ok", ";("],)], "tokens array<string>")
    assert emo.select(tx.remove_emoticons("tokens").alias("t")).first()["t"] == ["xP", "ok"]
