"""Merkle manifest of a dataset: prove that any one row belongs to it, and find changed ones.

The rows of a source, in order of doc_id, are the leaves of a tree; the roots of
all sources are the leaves of one more, whose root stands for the dataset.  A
row's proof holds the digests beside its path, so that one leaf and its proof
give the root again.

Leaves find their places without sorting the table.  The doc_ids of a source
are bits of bitmaps with ``BITMAP_IDS`` places each.  A directory adds up the
bits before each bitmap; with the bits before a doc_id in its own bitmap, that
is the leaf's place.  Then the digests meet in runs of ``FANOUT`` slots, level
by level.  No step gathers more than a run or a bitmap, however large a source
is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.tables import stored
from tidings.operators.pairs import dense_index

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Nodes that are hashed together.
FANOUT = 16
#: Places of a bitmap, the number that Spark's bitmap functions work with.
BITMAP_IDS = 1 << 15
#: Bitmaps that share an entry of the upper directory.
DIRECTORY_BITMAPS = 1 << 12


def leaf_digest(*values: Column | str) -> Column:
    """The digest of a row: every value with its length in bytes before it, and a null as ``-``."""
    def field(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def build_manifest(documents: DataFrame, claim: Column | None = None) -> DataFrame:
    """doc_id, source, leaf, claim, subroot, root and proof of every row.

    ``proof`` holds, from the leaf up, the digests ``left`` and ``right`` of a
    node in its run, each joined to one string.  ``claim`` may be any other
    digest for the row, to be tried against the proof with :func:`fold`.

    A null source comes first and is a source like any other.  Rows with a null
    doc_id come first in their source.  Repeated doc_ids are ordered by their
    leaves; the rows of their bitmaps have to be sorted, those without a doc_id
    in one task for each source.  An empty table gives no rows.
    """
    leaf = leaf_digest(*FIELDS)
    rows = stored(documents.select(
        # a key that sorts as the sources do, with null first
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), "doc_id",
        leaf.alias("digest"), (leaf if claim is None else claim).alias("claim")), "manifest-leaves")
    levels = _reduce(_place(rows), "doc_id", "claim")

    subroots = levels[-1].select("tree", "digest")
    sources = dense_index(subroots, ["tree"]).select(
        F.lit("").alias("tree"), (F.col("idx") - 1).alias("place"), F.lit(subroots.count()).alias("nodes"), "digest",
        F.col("tree").alias("source_tree"))
    upper = _reduce(sources, "source_tree")
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    top = upper[-1].select("tree", F.col("digest").alias("root"), no_path.alias("proof"))
    tops = _descend(upper, top, "root").select(
        F.col("node.source_tree").alias("tree"), F.struct("root", F.col("node.digest").alias("subroot")).alias("roots"), "proof")
    found = _descend(levels, tops, "roots")
    source = F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30))
    return found.select("node.doc_id", source.alias("source"), F.col("node.digest").alias("leaf"), "node.claim",
                        "roots.subroot", "roots.root", "proof")


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and a proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def _place(rows: DataFrame) -> DataFrame:
    """Add each row's place among its tree's leaves, and their number."""
    bit = F.coalesce(F.col("doc_id").bitwiseAND(BITMAP_IDS - 1), F.lit(0))
    bitmap = F.coalesce(F.floor(F.col("doc_id") / BITMAP_IDS), F.lit(-(1 << 60)))
    rows = rows.withColumns({"bit": bit, "bitmap": bitmap})
    bitmaps = rows.groupBy("tree", "bitmap").agg(F.bitmap_construct_agg("bit").alias("bits"), F.count("*").alias("ids"))
    bitmaps = stored(bitmaps.withColumn("part", F.floor(F.col("bitmap") / DIRECTORY_BITMAPS)), "id-bitmaps")

    earlier = (Window.unboundedPreceding, -1)
    parts = bitmaps.groupBy("tree", "part").agg(F.sum("ids").alias("part_ids")).select(
        "tree", "part", F.sum("part_ids").over(Window.partitionBy("tree").orderBy("part").rowsBetween(*earlier)).alias("parts_before"),
        F.sum("part_ids").over(Window.partitionBy("tree")).alias("nodes"))
    ahead = F.sum("ids").over(Window.partitionBy("tree", "part").orderBy("bitmap").rowsBetween(*earlier))
    directory = bitmaps.withColumn("before", ahead).join(parts, ["tree", "part"]).select(
        "tree", "bitmap", "bits", "nodes", (F.col("ids") > F.bitmap_count("bits")).alias("repeats"),
        (F.coalesce("before", F.lit(0)) + F.coalesce("parts_before", F.lit(0))).alias("before"))

    placed = rows.join(directory, ["tree", "bitmap"])
    columns = ["tree", "nodes", "digest", "doc_id", "claim"]
    whole, rest = F.floor(F.col("bit") / 8).cast("int"), F.col("bit") % 8
    byte = F.conv(F.hex(F.substring("bits", whole + 1, F.lit(1))), 16, 10).cast("int")
    rank = F.bitmap_count(F.substring("bits", F.lit(1), whole)) + F.bit_count(byte.bitwiseAND(F.pow(2, rest).cast("int") - 1))
    unique = placed.where(~F.col("repeats")).select(*columns, (F.col("before") + rank).alias("place"))
    order = Window.partitionBy("tree", "bitmap").orderBy("doc_id", "digest")
    repeated = placed.where("repeats").drop("bits").select(*columns, (F.col("before") + F.row_number().over(order) - 1).alias("place"))
    return unique.unionByName(repeated)


def _reduce(nodes: DataFrame, *carried: str) -> list[DataFrame]:
    """Hash runs of nodes until every tree has one: a table of runs for each level.

    A tree that has a single node already keeps it while others go on.
    """
    levels = []
    while True:
        members = F.array_sort(F.collect_list(F.struct("place", "digest", *carried)))
        runs = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("run")).agg(F.first("nodes").alias("nodes"), members.alias("members"))
        digests = F.transform("members", lambda m: m["digest"])
        digest = F.when(F.col("nodes") == 1, digests[0]).otherwise(F.sha2(F.array_join(digests, ""), 256))
        levels.append(stored(runs.withColumn("digest", digest), "manifest-runs"))
        if levels[-1].where(F.col("nodes") > FANOUT).isEmpty():
            return levels
        nodes = levels[-1].select("tree", F.col("run").alias("place"), F.ceil(F.col("nodes") / FANOUT).alias("nodes"), "digest")
        carried = ()


def _descend(levels: list[DataFrame], tops: DataFrame, carried: str) -> DataFrame:
    """tree, node, proof and ``carried`` of every leaf, from the proofs of the trees' roots."""
    down = tops.withColumn("run", F.lit(0).cast("long"))
    digests = F.transform("members", lambda m: m["digest"])
    for level in reversed(levels):
        nodes = level.join(down, ["tree", "run"]).select(
            "tree", carried, "proof", "nodes", digests.alias("digests"), F.posexplode("members").alias("slot", "node"))
        beside = F.struct(F.array_join(F.slice("digests", F.lit(1), F.col("slot")), "").alias("left"),
                          F.array_join(F.slice("digests", F.col("slot") + 2, F.lit(FANOUT)), "").alias("right"))
        step = F.when(F.col("nodes") > 1, F.array(beside)).otherwise(F.array().cast("array<struct<left:string,right:string>>"))
        down = nodes.select("tree", carried, F.col("node.place").alias("run"), "node", F.concat(step, "proof").alias("proof"))
    return down
