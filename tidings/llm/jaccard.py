"""Exact Jaccard join of documents on word n-gram sets, with PartEnum signatures.

Two sets of similar size link only if few elements differ.  The element domain
is cut by hash into groups of two parts.  With more groups than half the allowed
differences, some group has at most one differing element, hence a part in which
both sets agree: enumerating the subsets of one part of every group gives
signatures of which linked sets share at least one.

Parts of one or two elements are shared by every set that holds a common phrase.
Large sets agree in many parts, so their small parts make no signatures.  The
hash that cuts the domain knows nothing of the sets; two sets that just link then
miss each other with a probability near exp(-``SURE_PARTS``), about 2e-9.

A signature may be shared by thousands of sets, so pairs are not enumerated.  The
least set with a signature leads the others that have it, and all sets with the
same leader form one candidate group.  Groups are compared twice, in blocks of
bounded size: first by parity sketches, whose differing bits never outnumber the
differing elements, which dismisses almost all unlike sets without their
elements, then by the elements themselves.  A block reports for every set one
other that it hangs together with, so the rows grow with the sets and not with
their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidings.llm.components import connected_components
from tidings.llm.hashing import SPACE, U64, Texts, grams, mix, texts_of
from tidings.llm.tables import settled, stored

#: Words in a shingle and the similarity, in percent, from which two sets link.
SHINGLE_WORDS = 3
MIN_PERCENT = 90

PARTS = 2
#: 64-bit words of a parity sketch; doubled until there are as many bits as elements.
PARITY_WORDS = 16
#: Sets, and elements or sketch words, that a block of a candidate group holds on average at most.
BLOCK_SETS = 1024
BLOCK_ITEMS = 1 << 18
#: Columns of the membership matrix that are held at a time.
MATRIX_COLUMNS = 4096
#: Parts with few elements are left out where two sets still agree in so many others, on average.
SURE_PARTS = 20
MOST_LEAST = 6
#: Signatures that are packed into one set of rows for the shuffle.
PACK_SIGNATURES = 1 << 20
#: Bits of a set's key that hold its size, so that keys sort by size first.
SIZE_BITS = 22


class Plan:
    """Size bands and allowed differences for one threshold."""

    def __init__(self, min_percent: int):
        self.percent = min_percent
        # Wide enough that a set and the largest it may link with lie in the same or in neighbouring bands.
        ratio, ends = (100 / min_percent) ** 2, [1]
        while ends[-1] < 1 << 40:
            ends.append(int(ends[-1] * ratio) + 1)
        self.ends = np.array(ends)
        # J >= t means: differing elements <= (1 - t) / (1 + t) * sum of sizes.
        self.differences = 2 * self.ends * (100 - min_percent) // (100 + min_percent)
        # The fewest elements of a part that makes a signature, as many as leave enough parts to rely on.
        self.least = np.ones(len(self.ends), np.int64)
        for band in range(1, len(self.ends)):
            while self.least[band] < MOST_LEAST and self._agreeing(band, int(self.least[band]) + 1) >= SURE_PARTS:
                self.least[band] += 1

    def _agreeing(self, band: int, least: int) -> float:
        """How many parts with ``least`` elements two barely similar sets of a band agree in, on average."""
        parts = PARTS * (self.differences[band] // 2 + 2)
        found = []
        for size, common in ((self.ends[band - 1], self.percent / 100), (self.ends[band], 2 * self.percent / (100 + self.percent))):
            differ, mean = 2 * size * (100 - self.percent) / (100 + self.percent), size * common / parts
            fewer = sum(math.exp(-mean) * mean ** k / math.factorial(k) for k in range(least))
            found.append(parts * math.exp(-differ / parts) * (1 - fewer))
        return min(found)

    def bands(self, size: np.ndarray) -> np.ndarray:
        """For each set the band of its size, and that of the largest set it may link with."""
        return np.searchsorted(self.ends, np.stack([size, size * 100 // self.percent]))


def shingles(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes and their text, ordered by both.  A text of fewer words is one shingle."""
    texts = texts.lower_ascii()
    starts, ends, text = texts.spans(SPACE)
    words = texts.hash_spans(starts, ends)
    keys, at = grams(words, text, n)
    found, owner = [keys], [text[at]]
    n_words = np.bincount(text, minlength=len(texts))
    for short in range(1, n):
        keys, at = grams(words, text, short)
        whole = n_words[text[at]] == short
        found.append(mix(keys[whole] + U64(short)))
        owner.append(text[at[whole]])
    keys, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[new], owner[new]


def signatures(keys: np.ndarray, owner: np.ndarray, size: np.ndarray, plan: Plan) -> tuple[np.ndarray, np.ndarray]:
    """All signatures of a slice of sets, and how many each set has."""
    bands = plan.bands(size)
    use = (plan.differences[bands] > 0) & (size > 0)
    use[1] &= bands[1] != bands[0]
    out, counts = [], np.zeros((2, len(size)), np.int64)
    for row in (0, 1):
        chosen = use[row]
        band = bands[row]
        # One group more than the differences call for: a set may then leave out one that has an empty signature.
        n_groups = np.where(chosen, plan.differences[band] // 2 + 2, 0)
        first = PARTS * np.append(0, np.cumsum(n_groups))
        mine = chosen[owner]
        element, of = keys[mine], owner[mine]
        place = (mix(element + band[of].astype(np.uint64)) >> U64(32)) * (PARTS * n_groups[of]).astype(np.uint64) >> U64(32)
        place = first[of] + place.astype(np.int64)
        sums = np.zeros(first[-1], np.uint64)
        np.add.at(sums, place, mix(element ^ U64(0xA5A5A5A5A5A5A5A5)))
        n_elements = np.bincount(place, minlength=first[-1]).reshape(-1, PARTS)
        filled = n_elements > 0
        sums = sums.reshape(-1, PARTS)
        group_of = np.repeat(np.arange(len(size)), n_groups)
        number = (np.arange(len(sums)) - first[group_of] // PARTS).astype(np.uint64)
        salt = mix((band[group_of].astype(np.uint64) << U64(32)) + number)
        made = np.stack([mix(sums[:, k] + salt + U64(k)) for k in range(PARTS)], 1)
        gaps = np.bincount(group_of[~filled.all(1)], minlength=len(size))
        least = np.where(chosen, plan.least[band], 1)[group_of][:, None]
        keep = np.where(least > 1, n_elements >= least, filled | (gaps > 1)[group_of][:, None])
        out.append((made[keep], np.repeat(group_of, PARTS).reshape(-1, PARTS)[keep]))
        counts[row] = np.bincount(out[row][1], minlength=len(size))
    values, texts = (np.concatenate([out[0][i], out[1][i]]) for i in (0, 1))
    return values[np.argsort(texts, kind="stable")], counts.sum(0)


def _set_keys(keys: np.ndarray, owner: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A key for each set, equal for equal sets and rising with their size; 0 for the empty set."""
    total = np.zeros(len(size), np.uint64)
    np.add.at(total, owner, mix(keys))
    largest = (1 << SIZE_BITS) - 1
    return np.where(size > 0, (np.minimum(size, largest) << (63 - SIZE_BITS)) | (mix(total) >> U64(1 + SIZE_BITS)).astype(np.int64), 0)


def _parities(keys: np.ndarray, owner: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sketches in which every element flips one bit of its set's words, and how many words each set has."""
    doublings = np.ceil(np.log2(np.maximum(size / (64 * PARITY_WORDS), 1))).astype(np.int64)
    words = PARITY_WORDS << doublings
    first = np.append(0, np.cumsum(words))
    bits = np.zeros(first[-1], np.uint64)
    place = mix(keys ^ U64(0x5C5C5C5C5C5C5C5C))
    np.bitwise_xor.at(bits, first[owner] + (place >> U64(32)).astype(np.int64) % words[owner], U64(1) << (place & U64(63)))
    return bits, words


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def sketch_of(text: Column | str, n: int) -> Column:
    """Struct of the size of a text's shingle set, the set's key and its parity sketch."""
    names = ["n_shingles", "set_key", "parity"]
    empty = pa.struct(list(zip(names, [pa.int64(), pa.int64(), pa.list_(pa.int64())])))

    @arrow_udf("n_shingles long, set_key long, parity array<long>")
    def sketch(column: pa.Array) -> pa.Array:
        parts = []
        for _, texts in texts_of(column):
            keys, owner = shingles(texts, n)
            size = np.bincount(owner, minlength=len(texts))
            parity = _lists(*_parities(keys, owner, size))
            parts.append(pa.StructArray.from_arrays([pa.array(size), pa.array(_set_keys(keys, owner, size)), parity], names=names))
        return pa.concat_arrays(parts) if parts else pa.array([], empty)

    return sketch(text)


def shingle_set(text: Column | str, n: int) -> Column:
    """Struct of the key and the elements (distinct shingle hashes) of a text's set."""

    @arrow_udf("set_key long, elements array<long>")
    def hashes(column: pa.Array) -> pa.Array:
        parts = []
        for _, texts in texts_of(column):
            keys, owner = shingles(texts, n)
            size = np.bincount(owner, minlength=len(texts))
            parts.append(pa.StructArray.from_arrays([pa.array(_set_keys(keys, owner, size)), _lists(keys, size)], names=["set_key", "elements"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("set_key", pa.int64()), ("elements", pa.list_(pa.int64()))]))

    # Only this keeps Spark from testing the key, and so cutting all texts into shingles, before a join picks the texts.
    return hashes.asNondeterministic()(text)


def candidate_groups(texts: DataFrame, n: int, plan: Plan) -> DataFrame:
    """Distinct rows (g, x): the sets ``x`` that share a signature of which ``g`` is the least set, ``g`` included.

    Signatures are by far the most numerous rows, so they are shuffled once only,
    packed into long arrays.  Spark then sorts them, and groups of any size stream by.
    """
    slices = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sign(batches):
        made, n_made = [], 0
        for batch in batches:
            for _, some in texts_of(batch.column(0)):
                keys, owner = shingles(some, n)
                size = np.bincount(owner, minlength=len(some))
                made.append((_set_keys(keys, owner, size), *signatures(keys, owner, size, plan)))
                n_made += len(made[-1][1])
                if n_made >= PACK_SIGNATURES:
                    yield pack(made)
                    made, n_made = [], 0
        if made:
            yield pack(made)

    def pack(made):
        sets, values, counts = (np.concatenate(c) for c in zip(*made))
        # Copies have the same signatures: one of them will do.
        first = np.zeros(len(sets), bool)
        first[np.unique(sets, return_index=True)[1]] = True
        values, sets = values[np.repeat(first, counts)], np.repeat(sets[first], counts[first])
        part = ((values >> U64(32)) % U64(slices)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        numbers, sizes = np.unique(part, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(numbers), _lists(values[order], sizes), _lists(sets[order], sizes)], names=["part", "bucket", "x"])

    def lead(batches):
        last, leader = None, 0
        for batch in batches:
            bucket, x = (c.to_numpy() for c in batch.columns)
            if not len(x):
                continue
            new = np.append(True, bucket[1:] != bucket[:-1])
            least = x[np.maximum.accumulate(np.where(new, np.arange(len(x)), 0))]
            if last is not None:
                least[bucket == last] = leader
            last, leader = bucket[-1], least[-1]
            led = x != least
            g = least[led]
            yield pa.RecordBatch.from_arrays([pa.array(np.append(g, g)), pa.array(np.append(g, x[led]))], names=["g", "x"])

    packed = texts.select("text").mapInArrow(sign, "part int, bucket array<long>, x array<long>").repartition("part")
    return packed.select(F.inline(F.arrays_zip("bucket", "x"))).sortWithinPartitions("bucket", "x").mapInArrow(lead, "g long, x long").distinct()


def _may_link(size: np.ndarray, sketches: np.ndarray, owner: np.ndarray, percent: int) -> np.ndarray:
    """Which sets of a block differ in few enough bits to link."""
    words = np.bincount(owner, minlength=len(size))
    near = np.zeros((len(size), len(size)), bool)

    def close(some: np.ndarray, bits: np.ndarray, width: int) -> np.ndarray:
        differ = np.zeros((len(some), len(some)), np.int32)
        for word in np.ascontiguousarray(bits.T):
            differ += np.bitwise_count(word[:, None] ^ word)
        found = differ <= (100 - percent) * (size[some][:, None] + size[some]) // (100 + percent)
        found &= (words[some] == width)[:, None] | (words[some] == width)
        np.fill_diagonal(found, False)
        return found

    for width in np.unique(words):
        # A longer sketch folds into a shorter one, so two sets are compared at the width of the shorter.
        some = np.flatnonzero(words >= width)
        bits = np.zeros((len(some), width), np.uint64)
        for longer in np.unique(words[some]):
            folds = sketches[words[owner] == longer].view(np.uint64).reshape(-1, longer // width, width)
            bits[words[some] == longer] = np.bitwise_xor.reduce(folds, axis=1)
        # A quarter of the words dismisses most sets.
        alive = close(some, bits[:, : width // 4], width).any(1)
        some, bits = some[alive], bits[alive]
        near[np.ix_(some, some)] |= close(some, bits, width)
    return near


def _do_link(size: np.ndarray, elements: np.ndarray, owner: np.ndarray, percent: int) -> np.ndarray:
    """Which sets of a block have a Jaccard similarity of at least ``percent``."""
    _, column, times = np.unique(elements, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times[column] > 1)
    shared = shared[np.argsort(column[shared], kind="stable")]
    column, owner = (np.cumsum(times > 1) - 1)[column[shared]], owner[shared]
    common = np.zeros((len(size), len(size)))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
        start, end = np.searchsorted(column, [first, first + MATRIX_COLUMNS])
        holds = np.zeros((len(size), int(column[end - 1]) - first + 1), np.float32)
        holds[owner[start:end], column[start:end] - first] = 1
        common += holds @ holds.T
    return 100 * common >= percent * (size[:, None] + size - common)


def _first_in_reach(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric relation the first one that chains of it lead to."""
    np.fill_diagonal(near, True)
    label = np.arange(len(near))
    while True:
        lower = np.where(near, label, len(near)).min(1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _deal(groups: DataFrame, volume: Column) -> DataFrame:
    """The rows (g, x, ...) of groups with two sets or more, once for each pair of blocks (low, high) they are in.

    A large group is cut by hash into blocks, and each two blocks meet in one task.
    """
    many = groups.groupBy("g").agg(F.count("*").alias("sets"), F.sum(volume).alias("volume")).where("sets > 1")
    blocks = F.ceil(F.greatest(F.col("sets") / BLOCK_SETS, F.col("volume") / BLOCK_ITEMS)).cast("int")
    dealt = groups.join(many.select("g", blocks.alias("blocks")), "g").withColumn("mine", F.pmod(F.xxhash64("x"), "blocks").cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: (i != F.col("mine")) | (F.col("blocks") == 1))
    dealt = dealt.withColumn("other", F.explode(others))
    return dealt.withColumns({"low": F.least("mine", "other"), "high": F.greatest("mine", "other")}).drop("blocks", "mine", "other")


def _links_within(dealt: DataFrame, near: Callable[..., np.ndarray], percent: int) -> DataFrame:
    """Pairs (a, b) that connect what ``near`` links within each two blocks of the rows (g, low, high, x, n_shingles, items)."""

    def compare(batches):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            cuts = _changes(table)
            if len(cuts):
                yield from found(table, cuts)
                rest = table.slice(cuts[-1])
        if rest is not None:
            yield from found(rest, np.array([0, len(rest)]))

    def found(table, cuts):
        x, size = (table[c].to_numpy() for c in ("x", "n_shingles"))
        items = table["items"].combine_chunks()
        offsets, values = items.offsets.to_numpy(), items.values.to_numpy()
        a, b = [], []
        for start, end in zip(cuts[:-1], cuts[1:]):
            if end - start > 1:
                owner = np.repeat(np.arange(end - start), np.diff(offsets[start:end + 1]))
                first = _first_in_reach(near(size[start:end], values[offsets[start]:offsets[end]], owner, percent))
                linked = np.flatnonzero(first != np.arange(end - start))
                a.append(x[start + first[linked]])
                b.append(x[start + linked])
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    keys = ["g", "low", "high"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long").distinct()


def _changes(table: pa.Table) -> np.ndarray:
    """The rows at which a new block pair starts, the first included."""
    new = np.zeros(len(table), bool)
    new[:1] = True
    for name in ("g", "low", "high"):
        value = table[name].to_numpy()
        new[1:] |= value[1:] != value[:-1]
    return np.flatnonzero(new)


def link_similar(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``documents``.

    Texts are lower-cased (A-Z) and cut into words at white space; two rows link
    when their sets of distinct shingles have a Jaccard similarity of at least
    ``min_percent``.  ``component_id`` is the smallest doc_id within reach.  Rows
    without words have empty sets and link with nothing.
    """
    plan = Plan(min_percent)
    texts = documents.select("doc_id", "text")
    rows = stored(texts.select("doc_id", sketch_of("text", shingle_words).alias("s")).select("doc_id", "s.*"), "shingle-sketches")
    groups = stored(candidate_groups(texts, shingle_words, plan), "candidate-groups")

    one_each = rows.join(groups.select(F.col("x").alias("set_key")).distinct(), "set_key", "left_semi").groupBy(F.col("set_key").alias("x")).agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("parity").alias("items"))
    one_each = stored(one_each, "candidate-sketches")
    # A set's key starts with its size, which bounds the words of its sketch.
    sketch_words = PARITY_WORDS + F.shiftright("x", 63 - SIZE_BITS) / 32
    spark = documents.sparkSession
    alike = settled(spark, lambda: connected_components(
        _links_within(_deal(groups, sketch_words).join(one_each.drop("doc_id"), "x"), _may_link, min_percent)), "alike-sets")

    wanted = alike.join(one_each.select("x", "doc_id", "n_shingles"), alike["node"] == F.col("x")).select(F.col("component").alias("g"), "x", "doc_id", "n_shingles")
    # Stored, its size is known before the join, and texts need no shuffle where it is small.
    wanted = stored(wanted, "candidates")
    sets = texts.join(wanted, "doc_id").select("g", "x", "n_shingles", shingle_set("text", shingle_words).alias("s"))
    # Another row with the same doc_id may hold another text.
    sets = sets.where("x = s.set_key").select("g", "x", "n_shingles", F.col("s.elements").alias("items"))
    components = settled(spark, lambda: connected_components(
        _links_within(_deal(stored(sets, "candidate-sets"), F.size("items")), _do_link, min_percent)), "linked-sets")

    rows = rows.select("doc_id", "n_shingles", "set_key")
    rows = rows.join(components, rows["set_key"] == components["node"], "left").withColumn("component", F.coalesce("component", "set_key"))
    first = rows.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
