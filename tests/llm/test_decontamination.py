import random

import numpy as np

from tidings.llm.decontamination import drop_leaks, find_leaks, tiles
from tests.llm.samples import ODD_TEXTS, prose, words


def tiles_by_hand(a, b, min_tile):
    """Greedy string tiling as first described: scan all pairs for the longest free match, mark it, repeat."""
    free_a, free_b, found = [True] * len(a), [True] * len(b), []
    while True:
        best = (min_tile - 1, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and free_a[i + n] and free_b[j + n]:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < min_tile:
            return found
        found.append((i, j, n))
        for k in range(n):
            free_a[i + k] = free_b[j + k] = False


def test_tiles_equal_the_exhaustive_search():
    rng = random.Random(5)
    for _ in range(60):
        a = [rng.randrange(3) for _ in range(rng.randrange(40))]
        b = [rng.randrange(3) for _ in range(rng.randrange(25))]
        seeds = [(i, j) for i in range(len(a) - 2) for j in range(len(b) - 2) if a[i:i + 3] == b[j:j + 3]]
        got = tiles(np.array([i for i, _ in seeds], int), np.array([j for _, j in seeds], int), 3)
        assert sorted(got) == sorted(tiles_by_hand(a, b, 3))


def test_reordered_and_changed_passages_are_found(spark):
    item = words(1, 40)
    moved = item[25:] + item[10:25] + item[:10]
    texts = {
        1: " ".join(item), 2: prose(2, 300) + " ".join(moved).upper() + " " + prose(3, 300), 3: prose(4, 500),
        4: " ".join(item[:12]) + " " + prose(5, 50), 5: "; ".join(item) + "!",
    }
    documents = spark.createDataFrame(list(texts.items()) + [(10 + i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, None), (9, "too short"), (None, prose(4, 500))], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in find_leaks(documents, benchmark).collect()}
    assert set(found) == {(1, 7), (2, 7), (5, 7)}
    assert found[1, 7]["n_tiles"] == 1 and found[1, 7]["longest_tile"] == 40
    assert found[2, 7]["n_tiles"] == 3 and found[2, 7]["n_covered"] == 40
    kept = drop_leaks(documents.withColumn("leaks", documents["text"]), benchmark)
    assert kept.columns == ["doc_id", "text", "leaks"]
    assert kept.count() == documents.count() - 3


def test_short_items_are_found_as_whole_lines(spark):
    texts = {1: "Some words.\nParis, France!\nMore words", 2: "I like Paris, France a lot", 3: "paris france", 4: "So:\n42\n\n 42", 5: "Room 42\n", 6: "Paris\nFrance", 7: "\n", 8: None}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Paris, France"), (2, "42"), (3, "42."), (4, "?"), (5, "")], "item_id long, text string")
    found = [tuple(r) for r in find_leaks(documents, benchmark).collect()]
    assert sorted(found) == [(1, 1, 2, 2, 1, 2), (3, 1, 2, 2, 1, 2), (4, 2, 1, 1, 1, 1), (4, 3, 1, 1, 1, 1)]
    assert sorted(r["doc_id"] for r in drop_leaks(documents, benchmark).collect()) == [2, 5, 6, 7, 8]


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, prose(1, 30))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string")
    assert find_leaks(documents.limit(0), benchmark).count() == 0
    assert find_leaks(documents, benchmark.limit(0)).count() == 0
    assert drop_leaks(documents, benchmark.limit(0)).count() == 1
