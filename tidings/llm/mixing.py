"""Mix sources so that each gives a set number of words.

A source with target T and S words needs T / S copies of each document.  The
whole part is taken as it is; the fractions are rounded by pivotal dependent
rounding.  Two documents of a source trade words at random until one of them is
wholly in or out; the other goes on to the next pair.  Trades keep both the
expected copies of every document and the words of the source, so a source
misses its target by one document at most.  The pairing is a reduction tree:
bounded groups are rounded side by side, and what each leaves open meets in
groups of the next level.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.tables import fresh_name, n_words, settled, stored, uniform

#: Weights of the sources in their order, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words.
TOTAL_SHARE = 1.5
#: Copies of a source that the mix takes at most.
MAX_COPIES = 2
#: Documents or leftovers that are rounded together.
GROUP_SIZE = 64

_UNIT = "struct<id: bigint, n: int, size: bigint, mass: double>"


def source_targets(sizes: DataFrame) -> DataFrame:
    """source, source_size, n_documents (with words) and target for the rows (source, size).

    Weights go to the sources by code point, null last.  No target exceeds
    ``MAX_COPIES`` times the source's size; the excess is shared by weight among
    the others until none is above.  That ends at one level of words per weight:
    with the sources ordered by cap per weight, the highest level at which all
    before are capped.
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.when(F.col("size") > 0, 1)).alias("n_documents"))
    place = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(WEIGHTS)))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), place.cast("int") + 1)
    cap = MAX_COPIES * F.col("source_size")
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    from_here = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (TOTAL_SHARE * total - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("weight").over(from_here)
    return (sources.withColumn("weight", weight).withColumn("level", level)
            .withColumn("level", F.max("level").over(Window.partitionBy()))
            .withColumn("target", F.least(cap.cast("double"), F.col("level") * F.col("weight")))
            .drop("weight", "level"))


def _round(units: Column, seed: int) -> Column:
    """Trade words through a list of units: the keys that end up in, and the unit that is left open.

    ``mass`` is the expected number of a unit's words in the mix.
    """
    nobody = F.lit(None).cast(_UNIT)

    def with_mass(unit: Column, mass: Column) -> Column:
        return F.struct(unit["id"].alias("id"), unit["n"].alias("n"), unit["size"].alias("size"), mass.alias("mass"))

    def step(state: Column, b: Column) -> Column:
        a = state["open"]
        room_a, room_b = a["size"] - a["mass"], b["size"] - b["mass"]
        to_a, to_b = F.least(room_a, b["mass"]), F.least(a["mass"], room_b)
        up = uniform(a["id"], a["n"], b["id"], b["n"], F.lit(seed)) * (to_a + to_b) < to_b
        key = lambda unit: F.struct(unit["id"].alias("id"), unit["n"].alias("n"))
        joined = a["mass"] + b["mass"]
        # Which unit is settled, and whether it is in; the other keeps the rest of the words.
        a_in, b_in = up & (room_a <= b["mass"]), ~up & (room_b <= a["mass"])
        left = (F.when(a_in, with_mass(b, joined - a["size"])).when(b_in, with_mass(a, joined - b["size"]))
                .when(up, with_mass(a, joined)).otherwise(with_mass(b, joined)))
        picked = (F.when(a_in, F.array_append(state["picked"], key(a)))
                  .when(b_in, F.array_append(state["picked"], key(b))).otherwise(state["picked"]))
        return F.when(a.isNull(), F.struct(b.alias("open"), state["picked"].alias("picked"))).otherwise(
            F.struct(left.alias("open"), picked.alias("picked")))

    start = F.struct(nobody.alias("open"), F.array().cast("array<struct<id: bigint, n: int>>").alias("picked"))
    return F.aggregate(units, start, step)


def choose_copies(documents: DataFrame, seed: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """How often the mix takes each document: doc_id, n, size, source, source_size, target, copies, and ``keep``.

    ``n`` numbers the rows that share a doc_id.  ``size`` is in words; null and
    empty texts have none and are never taken.  A null source is a source of its
    own.  The outcome depends on the rows and ``seed`` alone.
    """
    sizes = stored(documents.select("doc_id", "source", n_words("text").alias("size"), F.xxhash64("text").alias("text_hash"), *keep), "mix-sizes")
    sources = stored(source_targets(sizes), "mix-sources")
    # Rows of one doc_id are told apart by a number that follows from their content.
    order = Window.partitionBy("doc_id").orderBy(F.col("source").asc_nulls_last(), "size", "text_hash")
    rows = sizes.withColumn("n", F.row_number().over(order)).drop("text_hash")
    same_source = rows["source"].eqNullSafe(sources["source"])
    share = F.col("target") / F.col("source_size")
    rows = rows.join(sources, same_source).drop(sources["source"]).withColumn("share", F.when(F.col("size") > 0, share).otherwise(0.0))

    unit = F.struct(F.col("doc_id").cast("long").alias("id"), "n", "size", ((F.col("share") - F.floor("share")) * F.col("size")).alias("mass"))
    group = F.pmod(F.xxhash64("doc_id", "n", F.lit(seed)), F.ceil(F.col("n_documents") / GROUP_SIZE))
    level = (rows.where(F.col("share") > F.floor("share"))
             .select(F.xxhash64("source").alias("source"), group.alias("group"), unit.alias("unit")))
    most = sources.agg(F.max("n_documents")).first()[0] or 0
    picked, depth = None, 0
    while True:
        depth += 1
        ordered = F.sort_array(F.collect_list("unit"))
        level = stored(level.groupBy("source", "group").agg(_round(ordered, seed + depth).alias("done"))
                       .select("source", "group", "done.*"), "mix-level")
        keys = level.select(F.inline("picked"))
        picked = keys if picked is None else picked.unionByName(keys)
        most = -(-most // GROUP_SIZE)
        if most <= 1:
            break
        level = level.where("open is not null").select("source", F.floor(F.col("group") / GROUP_SIZE).alias("group"), F.col("open").alias("unit"))
    last = level.where(uniform("open.id", "open.n", F.lit(seed)) * F.col("open.size") < F.col("open.mass")).select("open.id", "open.n")
    picked = picked.unionByName(last).select("id", F.col("n").alias("picked_n"))

    in_mix = rows["doc_id"].cast("long").eqNullSafe(picked["id"]) & (rows["n"] == picked["picked_n"])
    copies = F.floor("share") + F.when(F.col("picked_n").isNotNull(), 1).otherwise(0)
    return rows.join(picked, in_mix, "left").select(
        "doc_id", "n", "size", "source", "source_size", "target", copies.cast("int").alias("copies"), *keep)


def mix_sources(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``documents`` as often as chosen, with the columns it came with."""
    row, copies = (fresh_name(documents, name) for name in ("mix_row", "mix_copies"))
    # Stored, every row keeps its number, by which the choice among narrow rows finds its text again.
    documents = stored(documents.withColumn(row, F.monotonically_increasing_id()), "documents-to-mix")
    chosen = settled(documents.sparkSession, lambda: choose_copies(documents, seed, (row,)).where("copies > 0").select(
        row, F.col("copies").alias(copies)), "chosen-copies")
    repeated = F.explode(F.array_repeat(F.lit(1), F.col(copies)))
    # The choice grows with the corpus, and its file is far smaller than the choice in memory: never send it whole to every task.
    return documents.join(chosen.hint("merge"), row).withColumn(copies, repeated).drop(row, copies)
