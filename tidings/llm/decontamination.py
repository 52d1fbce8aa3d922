"""Find benchmark passages in documents, even cut up and reordered.

Greedy string tiling: word runs that a document and a benchmark item share are
found by rolling Karp-Rabin hashes, joined up to the longest matches, and marked
longest first without overlap.  An item counts as leaked when the marked tiles
cover enough of its words, in whatever order they stand.  An item shorter than
the shortest tile counts where it fills a whole line: inside a sentence, a few
common words say nothing about where they come from.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidings.llm.hashing import PUNCTUATION, U64, Texts, grams, texts_of
from tidings.llm.tables import fresh_name

#: Words in the shortest tile.
MIN_TILE = 4
#: Share of an item's words that tiles must cover.
MIN_COVERAGE = 0.6
#: Bytes of benchmark text that are sent to the executors at a time.
BLOCK_BYTES = 8 << 20

LEAK_FIELDS = ("item_id", "n_words", "n_covered", "n_tiles", "longest_tile")


@dataclass(frozen=True)
class Items:
    """A bounded block of benchmark items as word hashes, with an index of their seeds."""

    ids: np.ndarray
    words: np.ndarray
    offsets: np.ndarray
    seeds: np.ndarray
    seed_at: np.ndarray
    seen: np.ndarray
    min_tile: int
    short: np.ndarray
    short_item: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, texts: pa.Array, min_tile: int) -> Items:
        words, sizes, seeds, seed_at, n = [], [], [], [], 0
        for _, part in texts_of(texts):
            part = part.lower_ascii()
            starts, ends, text = part.spans(PUNCTUATION)
            hashes = part.hash_spans(starts, ends)
            keys, at = grams(hashes, text, min_tile)
            words.append(hashes)
            sizes.append(np.bincount(text, minlength=len(part)))
            seeds.append(keys)
            seed_at.append(at + n)
            n += len(hashes)
        if not sizes:
            words, sizes, seeds, seed_at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        seeds, seed_at = np.concatenate(seeds), np.concatenate(seed_at)
        order = np.argsort(seeds, kind="stable")
        seen = np.zeros(1 << 22, bool)
        seen[seeds >> U64(42)] = True
        words, sizes = np.concatenate(words), np.concatenate(sizes)
        offsets = np.append(0, np.cumsum(sizes))
        short, item = short_runs(words, offsets[:-1], sizes, min_tile)
        by_key = np.argsort(short, kind="stable")
        return cls(ids, words, offsets, seeds[order], seed_at[order], seen, min_tile, short[by_key], item[by_key])

    def shared_seeds(self, keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(word in the documents, word in the items) wherever both start the same ``min_tile`` words."""
        maybe = np.flatnonzero(self.seen[keys >> U64(42)])
        keys, at = keys[maybe], at[maybe]
        low, high = np.searchsorted(self.seeds, keys, "left"), np.searchsorted(self.seeds, keys, "right")
        n = high - low
        first = np.repeat(low - np.append(0, np.cumsum(n)[:-1]), n) if len(n) else n
        return np.repeat(at, n), self.seed_at[first + np.arange(n.sum())]


def short_runs(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, min_tile: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of words with fewer than ``min_tile`` of them, and the number of the run."""
    keys, runs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for size in range(1, min_tile):
        some = np.flatnonzero(sizes == size)
        inside = words[starts[some, None] + np.arange(size)].ravel()
        keys.append(grams(inside, np.repeat(some, size), size)[0])
        runs.append(some)
    return np.concatenate(keys), np.concatenate(runs)


def whole_lines(part: Texts, words: np.ndarray, starts: np.ndarray, text: np.ndarray, items: Items) -> set[tuple[int, int]]:
    """(text, item) for the short items that fill a line."""
    if not len(items.short) or not len(words):
        return set()
    line = np.cumsum(part.data == ord("\n"))[starts] + text
    first = np.flatnonzero(np.diff(line, prepend=-1))
    keys, run = short_runs(words, first, np.diff(np.append(first, len(words))), items.min_tile)
    low, high = np.searchsorted(items.short, keys, "left"), np.searchsorted(items.short, keys, "right")
    return {(int(text[first[run[i]]]), int(item)) for i in np.flatnonzero(high > low) for item in items.short_item[low[i] : high[i]]}


def tiles(left: np.ndarray, right: np.ndarray, min_tile: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (left word, right word, length) from the pairs of words at which shared runs of ``min_tile`` start.

    The longest match is marked first; ties go to the earlier one.  What is left
    of a match after others were marked competes again with its own length.
    """
    order = np.lexsort((left, left - right))
    left, right = left[order], right[order]
    new = np.ones(len(left), bool)
    new[1:] = (np.diff(left) != 1) | (np.diff(right) != 1)
    start = np.flatnonzero(new)
    length = np.diff(np.append(start, len(left))) + min_tile - 1
    queue = [(-int(n), int(left[s]), int(right[s])) for s, n in zip(start, length, strict=True)]
    heapq.heapify(queue)
    taken_left: set[int] = set()
    taken_right: set[int] = set()
    found = []
    while queue:
        n, i, j = heapq.heappop(queue)
        run, rest = 0, []
        for k in range(-n + 1):
            if k < -n and i + k not in taken_left and j + k not in taken_right:
                run += 1
            elif run:
                rest.append((-run, i + k - run, j + k - run))
                run = 0
        if rest == [(n, i, j)]:
            found.append((i, j, -n))
            taken_left.update(range(i, i - n))
            taken_right.update(range(j, j - n))
        else:
            for piece in rest:
                if -piece[0] >= min_tile:
                    heapq.heappush(queue, piece)
    return found


def leaks(column: pa.Array, items: Items, min_coverage: float) -> list[list[dict]]:
    """For each text, the items that tiles cover by at least ``min_coverage``."""
    out: list[list[dict]] = [[] for _ in range(len(column))]
    for row, part in texts_of(column):
        part = part.lower_ascii()
        starts, ends, text = part.spans(PUNCTUATION)
        words = part.hash_spans(starts, ends)
        for i, short in sorted(whole_lines(part, words, starts, text, items)):
            size = int(items.offsets[short + 1] - items.offsets[short])
            out[row + i].append({"item_id": int(items.ids[short]), "n_words": size, "n_covered": size, "n_tiles": 1, "longest_tile": size})
        here, there = items.shared_seeds(*grams(words, text, items.min_tile))
        item = np.searchsorted(items.offsets, there, side="right") - 1
        pair = text[here] * len(items.ids) + item
        order = np.argsort(pair, kind="stable")
        bounds = np.flatnonzero(np.diff(pair[order], prepend=-1, append=-1)) if len(pair) else []
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            some = order[low:high]
            i = int(item[some[0]])
            size = int(items.offsets[i + 1] - items.offsets[i])
            # Each shared seed position covers min_tile words at most, so most chance matches end here.
            if len(np.unique(there[some])) * items.min_tile < min_coverage * size:
                continue
            marked = tiles(here[some], there[some], items.min_tile)
            covered = sum(n for _, _, n in marked)
            if covered >= min_coverage * size:
                out[row + int(text[here[some[0]]])].append({
                    "item_id": int(items.ids[i]), "n_words": size, "n_covered": covered,
                    "n_tiles": len(marked), "longest_tile": max(n for _, _, n in marked)})
    return out


def leak_columns(benchmark: DataFrame, text: Column | str, min_tile: int = MIN_TILE,
                 min_coverage: float = MIN_COVERAGE) -> list[Column]:
    """For each block of benchmark items, a column listing the items that ``text`` leaks.

    The items are dealt by hash to blocks of about ``BLOCK_BYTES``, so a larger
    benchmark makes more blocks and no larger broadcast.  Letter case (ASCII) and
    punctuation are ignored.  Null and empty texts leak nothing; items without
    an id or without words cannot be found.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // BLOCK_BYTES
    columns = []
    for block in range(n_blocks):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])
        shared = benchmark.sparkSession.sparkContext.broadcast(
            Items.of(table["item_id"].to_numpy(), table["text"].combine_chunks(), min_tile))
        columns.append(_leaks_of(shared, min_coverage)(text))
    return columns


def _leaks_of(shared: Broadcast, min_coverage: float):
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in LEAK_FIELDS]))

    @arrow_udf(f"array<struct<{', '.join(f'{name}: long' for name in LEAK_FIELDS)}>>")
    def leaked(column: pa.Array) -> pa.Array:
        return pa.array(leaks(column, shared.value, min_coverage), kind)

    return leaked


def find_leaks(documents: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """One row per document row and benchmark item it leaks: doc_id and the tiling's figures."""
    found = None
    for column in leak_columns(benchmark, F.col("text"), **limits):
        rows = documents.select("doc_id", F.inline(column))
        found = rows if found is None else found.unionByName(rows)
    return found


def drop_leaks(documents: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """The documents that leak no benchmark item, with the columns they came with."""
    for column in leak_columns(benchmark, F.col("text"), **limits):
        name = fresh_name(documents, "leaks")
        documents = documents.withColumn(name, column).where(F.size(name) == 0).drop(name)
    return documents
