import os

import corpus_pipeline
from tests.llm.samples import prose
from tidings.llm.tables import settled, stored
from tidings.sources.tables import read_table


def test_near_copies_are_told_apart_without_usable_ids(spark):
    alone, twice, thrice = (prose(i, 60) for i in (1, 2, 3))
    rows = [(None, alone, "a"), (None, prose(4, 60), "b"), (7, twice, "c"), (7, twice, "c"), (7, prose(5, 60), "d"),
            (None, thrice, "e"), (9, thrice + " more", "f"), (8, thrice, "g")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_copies(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted(r["source"] for r in kept.collect()) == ["a", "b", "c", "d", "g"]


def test_lists_of_documents_are_not_sent_to_every_task(spark):
    documents = spark.createDataFrame([(i, prose(i, 60), "a") for i in range(8)], "doc_id long, text string, source string")
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.mix_to_weights):
        plan = stage(spark, documents, "")._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_tables_on_the_way_are_deleted(spark):
    made = []

    def make():
        inner = settled(spark, lambda: stored(spark.range(5), "first").selectExpr("id + 1 AS id"), "second")
        made.extend([inner, stored(inner.selectExpr("id * 2 AS id"), "third")])
        return made[1].where("id > 2")

    kept = settled(spark, make, "fourth")
    assert sorted(r[0] for r in kept.collect()) == [4, 6, 8, 10]
    for table in made:
        path = table.inputFiles()[0].removeprefix("file://") if table.inputFiles() else ""
        assert not os.path.exists(path)


def test_all_stages_in_order(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    documents = {r["doc_id"]: r for r in read_table(spark, folder, "documents").collect()}
    rows = corpus_pipeline.run(spark, folder).collect()
    assert 0 < len({r["doc_id"] for r in rows}) < len(documents)
    for r in rows:
        assert r["text"] == documents[r["doc_id"]]["text"] and 0 <= r["shard"] < 16
