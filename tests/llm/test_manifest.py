"""The Merkle manifest against trees built by hand."""

import hashlib
import zlib

from pyspark.sql import functions as F

from tests.llm.samples import ODD_TEXTS
from tidings.llm import manifest, queries

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each node the digests beside its path."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i - i % 16
            path += nodes[first:i] + nodes[i + 1:first + 16]
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], paths


def by_hand(rows) -> list[tuple]:
    sources = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], leaf(r))):
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(r) for r in sources[name]]) for name in names]
    root, above = tree([subroot for subroot, _ in trees])
    return [(row[0], leaf(row), subroot, root, digest(*path, *upper))
            for name, (subroot, paths), upper in zip(names, trees, above) for row, path in zip(sources[name], paths)]


def documents():
    # ids far apart, negative and dense ones; sources of one, 16, 17 and several hundred rows
    rows = [(i * 7919 - 40000, "large", "en", i, f"Text {i}") for i in range(300)]
    rows += [(i, None, None, None, f"t{i}") for i in range(17)]
    rows += [(100 + i, "é", "de", 1, text) for i, text in enumerate(ODD_TEXTS)] + [(5, "", "en", 0, "alone")]
    return rows + [(1000 + i, f"s{i:02}", "en", 2, "same") for i in range(20)]


def test_equals_a_tree_built_by_hand(spark):
    rows = documents()
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("tree", F.lit(1)).withColumn("nodes", F.lit("x"))
    got = manifest.build_manifest(frame.repartition(5))
    beside = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    found = got.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256), "source",
                       manifest.fold("leaf", "proof").alias("folded")).collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(by_hand(rows))
    assert all(r["folded"] == r["root"] for r in found)
    assert {r["doc_id"]: r["source"] for r in found} == {r[0]: r[1] for r in rows}


def test_rows_without_an_id_of_their_own(spark):
    rows = [(None, "a", None, None, "x"), (None, "a", None, None, "y"), (3, "a", None, None, "z"), (3, "a", None, None, "z"),
            (3, "a", None, None, "w"), (9, "a", None, None, None), (None, None, None, None, None)]
    got = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"]) for r in got) == sorted(r[1:4] for r in by_hand(rows))
    assert manifest.build_manifest(spark.createDataFrame([], SCHEMA)).collect() == []


def test_query_finds_the_changed_rows(spark, tmp_path):
    rows = [(i, "s", "en", 1, text) for i, text in enumerate(["Capital É", "small", None, "ABC"] * 10)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in queries.manifest_proofs(spark, str(tmp_path)).collect()}
    assert {i for i, r in got.items() if not r["verified"]} == {
        r[0] for r in rows if zlib.crc32(str(r[0]).encode()) % 5 == 0 and r[4] in ("Capital É", "ABC")}
    assert sorted((i, r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for i, r in got.items()) == sorted(by_hand(rows))
