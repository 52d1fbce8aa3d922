import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tidings.llm import repeats
from tidings.llm.repeats import match_lengths, remove_repeats
from tests.llm.samples import ODD_TEXTS, prose


def test_match_lengths_equal_all_comparisons():
    rng = random.Random(2)
    for _ in range(80):
        pieces = [bytes(rng.choices(b"ab", k=rng.randrange(1, 14))) for _ in range(rng.randrange(1, 6))]
        suffixes = [(i, j) for i, p in enumerate(pieces) for j in range(len(p))]

        def common(a, b):
            x, y = pieces[a[0]][a[1]:], pieces[b[0]][b[1]:]
            return next((k for k, (u, v) in enumerate(zip(x, y)) if u != v), min(len(x), len(y)))

        expected = {a: max((common(a, b) for b in suffixes if a != b), default=0) for a in suffixes}
        got = match_lengths(pieces)
        assert {(i, j): int(got[i][j]) for i, j in suffixes} == expected, pieces


def kept_by_hand(texts, length):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = {i + k for i in range(len(d) - length + 1) if count[d[i:i + length]] > 1 for k in range(length)}
        runs = sum(i - 1 not in gone for i in gone)
        yield len(d), len(gone), runs, bytes(b for i, b in enumerate(d) if i not in gone)


def test_removed_bytes_equal_the_definition(spark):
    passage, other = prose(1, 60), prose(2, 90).replace("w", "é")
    texts = [prose(10 + i, 40 + i) + passage[i:] + prose(50 + i, 20) + other[: 40 * i] for i in range(12)]
    texts += [texts[3], texts[3] + "x", passage + passage, "ab" * 300, "z" * 200, "z" * 199, "q" * 201] + ODD_TEXTS
    documents = spark.createDataFrame([*enumerate(texts), (5, texts[5])], "doc_id long, text string")
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in remove_repeats(documents).collect()}
    expected = list(kept_by_hand([*texts, texts[5]], 200))
    assert got == dict(enumerate(expected[:-1]))


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_single_anchors_are_dropped_across_batches():
    rng = np.random.default_rng(0)
    rows = sorted((int(a), int(r), int(f)) for a, r, f in rng.integers(0, [30, 3, 3], (60, 3)))
    counts = Counter(a for a, _, _ in rows)
    expected = sorted({r for r in rows if counts[r[0]] > 1})
    for size in (1, 2, 7, 60):
        batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[i:i + size])], names=["anchor", "row", "first"])
                   for i in range(0, 60, size)]
        got = [tuple(r.values()) for batch in repeats._repeated(iter(batches)) for r in batch.to_pylist()]
        assert sorted(got) == expected and len(counts) > len({a for a, _, _ in expected})
