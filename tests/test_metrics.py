from tidings.operators import metrics as mx

LABELS = ["positive", "negative", "neutral"]


def _pairs(spark, rows):
    df = spark.createDataFrame(rows, "actual string, predicted string")
    return mx.pair_counts(df)


def test_fixture_metrics(spark):
    rows = ([("positive", "positive")] * 2 + [("positive", "neutral")] + [("negative", "positive")]
            + [("negative", "negative")] + [("negative", "neutral")] + [("neutral", "neutral")] * 2)
    s = mx.summary(_pairs(spark, rows), LABELS).first()
    assert s["n"] == 8
    assert round(s["accuracy"], 6) == 0.625
    assert round(s["macro_precision"], 6) == 0.722222
    assert round(s["macro_recall"], 6) == 0.666667
    assert round(s["macro_f1"], 6) == 0.611111
    cm = [(r["actual"], r["predicted"], r["n"]) for r in mx.confusion_matrix(_pairs(spark, rows), LABELS).collect()]
    assert cm[0] == ("positive", "positive", 2) and cm[1] == ("positive", "negative", 0) and len(cm) == 9


def test_label_set_difference(spark):
    rows = [("positive", "positive"), ("negative", "negative")]
    s = mx.summary(_pairs(spark, rows), LABELS).first()
    assert s["macro_precision"] == 1.0 and s["macro_recall"] == 1.0
    assert round(s["macro_f1"], 6) == 0.666667


def test_unexpected_labels_count_as_errors(spark):
    rows = [(" positive", "positive"), ("", "neutral"), ("neutral", "neutral")]
    s = mx.summary(_pairs(spark, rows), LABELS).first()
    assert round(s["accuracy"], 6) == round(1 / 3, 6)
    per = {r["label"]: r for r in mx.per_label(_pairs(spark, rows)).collect()}
    assert set(per) == {" positive", "positive", "", "neutral"}


def test_empty_input_gives_zero_row(spark):
    empty = spark.createDataFrame([], "actual string, predicted string")
    s = mx.summary(mx.pair_counts(empty), LABELS).collect()
    assert len(s) == 1 and s[0]["n"] == 0 and s[0]["accuracy"] == 0.0
