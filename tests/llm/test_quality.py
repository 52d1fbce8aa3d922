import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tidings.llm import quality
from tests.llm.samples import ODD_TEXTS, prose

BLANK = r"[^\x20\x09-\x0D]+"


def counts_by_hand(text):
    """The same counts, one text and one rule at a time."""
    text = text or ""
    words = re.findall(BLANK, text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(BLANK, line)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def labelled(n):
    """Made-up rows: plain prose is good, prose full of signs is not."""
    for i in range(n):
        text = prose(i, 30 + i % 50)
        yield (text, 1) if i % 3 else (text.replace(" ", "*** ") if i % 2 else text.upper().replace(" ", "!! "), 0)


def test_counts_match_the_plain_rules(spark):
    texts = ODD_TEXTS + [prose(i, 5 * i, 5 + 40 * (i % 5)) for i in range(60)] + [(prose(7, 40) + "\n") * 3]
    model = quality.fit(pa.array([], pa.string()), np.zeros(0))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = rows.select("doc_id", quality.quality_of(spark, "text", model).alias("q")).select("doc_id", "q.*").collect()
    assert len(got) == len(texts)
    for row in got:
        expected = counts_by_hand(texts[row["doc_id"]])
        assert tuple(row)[1:7] == expected, texts[row["doc_id"]]
        assert row["kept"] != expected[-1]


def test_classifier_is_accurate_on_held_out_rows(spark):
    rows = list(labelled(400))
    model = quality.fit(pa.array([t for t, _ in rows[:300]]), np.array([q for _, q in rows[:300]]))
    for _, part in quality.texts_of(pa.array([t for t, _ in rows[300:]])):
        p = model.probability(part)
        truth = np.array([q for _, q in rows[300:]])
        assert ((p >= 0.5) == truth).mean() > 0.97


def test_training_ignores_rows_without_label_or_text_and_keeps_columns(spark):
    texts = [t for t, _ in labelled(60)] + [None]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, q) for i, (_, q) in enumerate(labelled(60))] + [(60, 1), (None, 0), (3, None), (3, 1), (999, 0)], "doc_id long, quality int")
    model = quality.train_quality_model(documents, labels, rows_per_class=15)
    kept = quality.keep_good(documents, model)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (_, q) in enumerate(labelled(60)) if q}


def test_no_labels_and_no_documents(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.keep_good(documents, quality.train_quality_model(documents, labels)).count() == 0


def test_toxic_documents_are_rejected_however_good(spark):
    def text(i):
        # Made-up insults: one that stands alone and one that begins longer words.
        split = prose(i, 40 + i % 50).split(" ")
        if i % 4 == 0:
            split[5::9] = [("Grobbel!" if i % 8 else f"schnurf{k}") for k in range(len(split[5::9]))]
        return " ".join(split)

    quality_rows = list(labelled(120))
    texts = [t for t, _ in quality_rows] + [text(i) for i in range(1000, 1400)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame(
        [(i, q, None) for i, (_, q) in enumerate(quality_rows)] + [(120 + i, 1, int(i % 4 == 0)) for i in range(300)],
        "doc_id long, quality int, toxic int")
    model = quality.train_quality_model(documents, labels)
    unseen = documents.where("doc_id >= 420")
    clean = {120 + i for i in range(300, 400) if i % 4}
    assert {r["doc_id"] for r in quality.keep_good(unseen, model).collect()} == clean
    verdicts = unseen.select("doc_id", quality.quality_of(spark, "text", model).alias("q")).where("q.kept")
    assert {r["doc_id"] for r in verdicts.collect()} == clean
