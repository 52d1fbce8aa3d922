from collections import Counter, defaultdict

from tidings.llm.mixing import choose_copies, mix_sources, source_targets
from tests.llm.samples import ODD_TEXTS, prose


def targets_by_hand(sizes):
    """Share, cap what is above, and share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, rest = dict.fromkeys(order, 0.0), set(order), 1.5 * sum(sizes.values())
    while rest > 1e-6 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += rest * weight[s] / total
        rest = sum(max(0, target[s] - 2 * sizes[s]) for s in free)
        for s in list(free):
            if target[s] >= 2 * sizes[s]:
                target[s] = 2 * sizes[s]
                free.discard(s)
    return target


def test_targets_equal_the_repeated_sharing(spark):
    for sizes in ({"a": 100, "b": 1000, "c": 5000, None: 40, "é": 900}, {"a": 0, "b": 0}, {"x": 7}, {None: 3, "a": 1000000}):
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
        expected = targets_by_hand(sizes)
        assert {r["source"] for r in rows} == set(sizes)
        assert all(abs(r["target"] - expected[r["source"]]) < 1e-3 for r in rows)


def rows_of(spark):
    texts = [(i, "abc"[i * i % 3] if i % 11 else None, prose(i, 5 + i % 70)) for i in range(2500)]
    texts += [(5000, "a", prose(1, 20))] * 40 + [(5001, "b", prose(2, 20)), (5001, "b", prose(3, 50))]
    texts += [(6000 + i, "odd", t) for i, t in enumerate(ODD_TEXTS)] + [(None, "a", "no id here")]
    return spark.createDataFrame(texts, "doc_id long, source string, text string")


def test_sources_meet_their_targets(spark):
    documents = rows_of(spark)
    rows = choose_copies(documents).collect()
    assert len(rows) == documents.count()
    taken, target = defaultdict(int), {}
    for r in rows:
        share = r["target"] / r["source_size"]
        assert int(share) <= r["copies"] <= int(share) + 1 or r["size"] == 0 == r["copies"]
        assert r["copies"] <= 2
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    largest = max(r["size"] for r in rows)
    assert all(abs(taken[s] - target[s]) <= largest for s in target)
    again = choose_copies(documents.repartition(7)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))


def test_mix_repeats_rows_as_chosen(spark):
    documents = rows_of(spark).withColumnRenamed("source", "source").selectExpr("*", "'x' as size", "1 as copies")
    mixed = mix_sources(documents)
    assert mixed.columns == documents.columns
    wanted = Counter()
    for r in choose_copies(documents).collect():
        wanted[r["doc_id"]] += r["copies"]
    assert Counter(r["doc_id"] for r in mixed.collect()) == +wanted
    assert mix_sources(documents.limit(0)).count() == 0


def test_inclusion_follows_the_share(spark):
    documents = spark.createDataFrame([(i, "ab"[i % 2], " ".join(["w"] * (1 + i % 5))) for i in range(300)], "doc_id long, source string, text string")
    mean = Counter()
    for seed in range(6):
        for r in choose_copies(documents, seed=1000 * seed).collect():
            mean[r["source"], r["size"]] += r["copies"] / 6 / 30
    shares = {r["source"]: r["target"] / r["source_size"] for r in choose_copies(documents).collect()}
    assert all(abs(m - shares[s]) < 0.2 for (s, _), m in mean.items())
