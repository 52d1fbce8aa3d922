import math
from collections import Counter

import pytest

from tidings.llm.backoff import ngram_counts, score_documents
from tests.llm.samples import ODD_TEXTS, prose


def scores_by_hand(texts):
    split = [[w.lower() for w in (t or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").replace("\x0b", " ").replace("\x0c", " ").split(" ") if w] for t in texts]
    one = Counter(w for words in split for w in words)
    two = Counter(p for words in split for p in zip(words, words[1:]))
    total = sum(one.values())
    backed_off = 0
    for words in split:
        score, own = 0.0, Counter(zip(words, words[1:]))
        for i, w in enumerate(words):
            pair = (words[i - 1], w)
            seen = two[pair] - own[pair] if i else 0
            backed_off += i > 0 and not seen
            score += math.log(seen / one[words[i - 1]] if seen else (0.4 if i else 1) * one[w] / total)
        yield len(words), score
    assert backed_off > 100


@pytest.mark.parametrize("frequent", [1 << 18, 100, 0])
def test_scores_equal_the_definition(spark, frequent):
    texts = [prose(i, 10 + i, 300) for i in range(80)] + [t.lower() if t else t for t in ODD_TEXTS]
    rows = [*enumerate(texts), (0, texts[0]), (None, "w1 w2 w3"), (None, None)]
    got = score_documents(spark.createDataFrame(rows, "doc_id long, text string"), frequent).collect()
    by_hand = [(i, n, score) for (i, _), (n, score) in zip(rows, scores_by_hand([t for _, t in rows]), strict=True)]

    def order(row):
        return row[0] is None, row[0] or 0, row[1]

    assert len(got) == len(rows)
    for row, (i, n, score) in zip(sorted(got, key=order), sorted(by_hand, key=order), strict=True):
        assert (row["doc_id"], row["n_words"]) == (i, n)
        assert row["log_score"] == pytest.approx(score, abs=1e-6)
        assert (row["perplexity"] is None) == (n == 0)


def test_only_pairs_of_other_documents_count(spark):
    documents = spark.createDataFrame([(1, "red fox red fox"), (2, "red fox"), (3, "red hen")], "doc_id long, text string")
    got = {r["doc_id"]: r["log_score"] for r in score_documents(documents).collect()}
    share = math.log(4 / 8)
    assert got[1] == pytest.approx(share + math.log(1 / 4) + math.log(0.4 * 4 / 8) + math.log(1 / 4))
    assert got[2] == pytest.approx(share + math.log(2 / 4))
    assert got[3] == pytest.approx(share + math.log(0.4 * 1 / 8))


def test_portions_share_out_all_ngrams(spark):
    documents = spark.createDataFrame([(prose(i, 10 + i, 300),) for i in range(20)], "text string")
    whole = ngram_counts(documents).collect()
    portions = [ngram_counts(documents, i, 3).collect() for i in range(3)]
    assert Counter(row for rows in portions for row in rows) == Counter(whole)
    assert max(map(len, portions)) < len(whole) / 2


def test_empty_table(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
