from collections import defaultdict

import numpy as np
import pytest

from tidings.llm.sharding import assign_shards, number_slots, pack, text_size
from tests.llm.samples import ODD_TEXTS, prose


@pytest.fixture(scope="module")
def documents(spark):
    texts = [prose(i, 20 + i % 60) for i in range(1500)] + [prose(0, 25)] * 900 + [prose(3, 30)] * 20 + ODD_TEXTS
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, unit string")


def test_shards_are_even_and_hold_groups_together(spark, documents):
    rows = assign_shards(documents, 8).withColumn("size", text_size("text")).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(documents.count()))
    load, where = defaultdict(int), defaultdict(set)
    for r in rows:
        load[r["shard"]] += r["size"]
        where[r["text"] or ""].add(r["shard"])
    mean = sum(load.values()) / 8
    assert len(load) == 8 and all(abs(x - mean) < 0.05 * mean for x in load.values())
    split = [t for t, shards in where.items() if len(shards) > 1]
    assert split == [prose(0, 25)]  # the only group larger than a shard
    assert rows[0]["unit"] == "kept"


def test_words_and_rows_are_even_too():
    demand = np.random.default_rng(1).uniform(0.5, 1.5, (2000, 3))
    demand *= 8 / demand.sum(axis=0)
    shards = pack(demand, 8)
    load = np.stack([np.bincount(shards, column, 8) for column in demand.T])
    assert abs(load - 1).max() < 0.01


def test_light_groups_are_packed_in_a_fixed_number_of_blocks(spark, monkeypatch):
    packed = []
    monkeypatch.setattr("tidings.llm.sharding.BLOCKS_PER_SHARD", 64)
    monkeypatch.setattr("tidings.llm.sharding.pack", lambda demand, n: packed.append(len(demand)) or pack(demand, n))
    texts = spark.range(20_000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    load = [r["count"] for r in assign_shards(texts, 4).groupBy("shard").count().collect()]
    assert packed == [4 * 64]
    assert len(load) == 4 and max(load) - min(load) < 100


def test_slots_have_no_gaps(spark, documents, monkeypatch):
    monkeypatch.setattr("tidings.llm.sharding.NUMBERED_TOGETHER", 100)
    slots = defaultdict(list)
    for r in number_slots(assign_shards(documents.select("doc_id", "text")).select("doc_id", "shard")).collect():
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_table(spark, documents):
    assert number_slots(assign_shards(documents.limit(0))).count() == 0
