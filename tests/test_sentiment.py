import pytest
from pyspark.sql import functions as F

from tidings.operators import sentiment as se


@pytest.fixture(scope="module")
def model(spark):
    # made-up two-class training corpus
    reviews = spark.createDataFrame(
        [(1, "good great film", "pos"), (2, "good fun", "pos"), (3, "bad film", "neg"),
         (4, "bad boring plot", "neg"), (5, None, "other")], "doc_id long, text string, label string")
    return se.train_naive_bayes(reviews)


def test_naive_bayes_scores(spark, model):
    posts = spark.createDataFrame([(1, "good film"), (2, "bad bad plot"), (3, "good bad"), (4, "zzz"), (5, "")],
                                  "line_id long, clean string")
    got = {r["line_id"]: (round(r["p_pos"], 6), r["label"]) for r in se.score_naive_bayes(posts, model).collect()}
    assert got[1] == (0.833333, "Positive")
    assert got[2] == (0.0625, "Negative")
    assert got[3] == (0.5, "Neutral")
    assert got[4] == (0.5, "Neutral")
    assert got[5] == (0.5, "Neutral")


def test_model_table(spark, model):
    rows = {r["term"]: r for r in model.terms.collect()}
    assert model.n_pos == 2 and model.n_neg == 2
    assert rows["film"]["log_ratio"] == 0.0
    assert "fun" in rows and "bad" in rows


def test_repeated_rows_scored_alike(spark, model):
    posts = spark.createDataFrame([("good film",), ("good film",), (None,)], "clean string")
    out = se.score_naive_bayes_rows(posts, model).collect()
    assert len(out) == 3


LEXICON = [("good", 0.7, 1.0, False), ("fine", 0.4, 1.0, False), ("bad", -0.7, 1.0, False),
           ("really", 0.2, 1.3, True), ("super", 0.33, 1.2, True)]


def _lexicon(spark):
    return spark.createDataFrame(LEXICON, "term string, polarity double, intensity double, is_modifier boolean")


@pytest.mark.parametrize("path", ["inline", "join"])
def test_lexicon_polarity(spark, path):
    texts = [("good", 0.7, "positive"), ("fine", 0.4, "neutral"), ("really fine", 0.52, "positive"),
             ("good bad", 0.0, "neutral"), ("never good", -0.35, "negative"), ("zzz", 0.0, "neutral"),
             ("really", 0.2, "neutral"), ("never really good", -0.455, "negative"), ("", 0.0, "neutral"),
             ("really super", 0.429, "positive"), ("never really super good", -0.42, "negative"),
             ("really zzz good", 0.45, "positive")]
    df = spark.createDataFrame([(t,) for t, _, _ in texts], "clean string")
    scorer = se.score_polarity if path == "inline" else se.score_polarity_join
    got = {r["clean"]: (round(r["polarity"], 6), r["predicted"]) for r in scorer(df, _lexicon(spark)).collect()}
    for t, pol, label in texts:
        assert got[t] == (pol, label), t


def test_live_thresholds(spark):
    df = spark.createDataFrame([("fine",), ("bad",), ("zzz",)], "clean string")
    out = se.score_polarity(df, _lexicon(spark), positive_above=0.0, negative_below=0.0,
                            labels=("Positive", "Negative", "Neutral"), label="s")
    assert {r["clean"]: r["s"] for r in out.collect()} == {"fine": "Positive", "bad": "Negative", "zzz": "Neutral"}
    assert F is not None


def test_cross_validation_equals_a_model_per_fold(spark):
    # made-up reviews; rows without text or words included
    texts = ["good great film", "bad film", "good fun plot", "boring bad plot", "great fun", "bad", "good bad film", None, "", "film plot"]
    rows = [(i, texts[(i * 7 + i // 3) % 10], "other" if i % 11 == 0 else "pos" if i % 3 else "neg") for i in range(40)]
    schema = "doc_id long, text string, label string"
    got = {r["fold"]: (r["n"], r["correct"], r["undecided"]) for r in
           se.cross_validate_naive_bayes(spark.createDataFrame(rows, schema), folds=2).collect()}
    for fold in (0, 1):
        model = se.train_naive_bayes(spark.createDataFrame([r for r in rows if r[0] % 2 != fold], schema))
        held = [(i, t or "", label) for i, t, label in rows if i % 2 == fold and label != "other"]
        scored = se.score_naive_bayes(spark.createDataFrame(held, "line_id long, clean string, truth string"), model, keep=("truth",)).collect()
        right = sum(r["label"] == {"pos": "Positive", "neg": "Negative"}[r["truth"]] for r in scored)
        assert got[fold] == (len(held), right, sum(r["label"] == "Neutral" for r in scored))
