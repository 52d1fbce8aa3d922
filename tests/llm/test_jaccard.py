import random
import re
from itertools import combinations

import numpy as np
import pytest

from tidings.llm.components import connected_components
from tidings.llm.jaccard import Plan, link_similar, signatures
from tests.llm.samples import ODD_TEXTS, words


def sets_by_hand(text, n):
    w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set())


def components_by_hand(sets, percent):
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * len(x & y) >= percent * len(x | y):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: find(i) for i in sets}


def changed(text, rng, n):
    """Made-up near copies: words replaced, left out, repeated or added."""
    text = list(text)
    for _ in range(n):
        i = rng.randrange(len(text))
        text[i:i + 1] = rng.choice([[f"w{rng.randrange(400)}"], [], [text[i]] * 2, [text[i], "new"]])
    return text


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_components_equal_all_pairs(spark, n, percent):
    rng = random.Random(n)
    texts = []
    for size in (4, 9, 12, 25, 60, 150, 300):
        base = words(size, size)
        texts += [changed(base, rng, rng.randrange(1 + size // 8)) for _ in range(45)]
        chain = base
        for _ in range(12):  # each near the one before, the last far from the first
            chain = changed(chain, rng, max(1, size // 60))
            texts.append(chain)
    line = words(99, 12)
    texts += [line + words(1000 + i, 15 + i) for i in range(40)]
    texts = [" ".join(t) for t in texts] + [texts and " ".join(texts[-1]).upper()] * 30 + ODD_TEXTS * 2
    rng.shuffle(texts)
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, x int")
    sets = {i: sets_by_hand(t, n) for i, t in enumerate(texts)}
    expected = components_by_hand(sets, percent)
    got = link_similar(documents, n, percent).collect()
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(s) for i, s in sets.items()}
    assert {r["doc_id"]: r["component_id"] for r in got} == expected
    assert len(set(expected.values())) < len(texts) - 300 // n


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 1000 + i) for i in range(200)] + [(5, 5)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {1000 + i: 7 for i in range(200)} | {7: 7, 5: 5}


def test_empty_table(spark):
    assert link_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_that_just_link_share_a_signature(percent):
    rng, plan = np.random.default_rng(percent), Plan(percent)
    assert plan.least.max() > 1  # small parts of large sets are left out
    for low, high in ((5, 40), (200, 700), (700, 3000)):
        for _ in range(60):
            larger = int(rng.integers(low, high))
            keys = rng.integers(1, 1 << 63, 2 * larger, dtype=np.uint64)
            # any split of the allowed differences between the two sets
            only_larger = int(rng.integers(0, larger * (100 - percent) // 100 + 1))
            common = larger - only_larger
            only_smaller = max(0, min(only_larger, common * 100 // percent - larger))
            a, b = keys[:larger], np.append(keys[:common], keys[larger:larger + only_smaller])
            assert 100 * common >= percent * (larger + only_smaller)
            owner = np.repeat([0, 1], [len(a), len(b)])
            values, counts = signatures(np.append(a, b), owner, np.array([len(a), len(b)]), plan)
            assert len(a) == len(b) == common or set(values[:counts[0]]) & set(values[counts[0]:])
