"""Remove long byte strings that occur more than once in a corpus.

Every string of ``LENGTH`` bytes has an anchor: the lowest hash of a shorter
string within it.  Equal strings have equal anchors, so only text around
anchors that occur twice needs a search, and equal anchors meet in one place.
There, the different pieces of text are indexed together by a run-length
compressed Burrows-Wheeler transform.  Match lengths are sampled at the ends of
its runs only; in between they follow from the position before.  Streaming over
the pieces then gives the longest match of every position with any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidings.llm.hashing import U64, texts_of
from tidings.llm.tables import stored

LENGTH = 200
ANCHOR = 64
#: Bytes of text that are indexed together; an anchor's pieces are never parted.
INDEX_BYTES = 1 << 20


def _column(fields: dict[str, pa.DataType], rows: list[dict[str, np.ndarray]], counts: list[np.ndarray]) -> pa.Array:
    """A list column of structs from the concatenated values and the number of structs in each row."""
    values = [pa.array(np.concatenate([r[k] for r in rows]) if rows else [], kind) for k, kind in fields.items()]
    offsets = np.append(0, np.cumsum(np.concatenate(counts))) if counts else np.zeros(1)
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.StructArray.from_arrays(values, names=list(fields)))


def anchored(data: np.ndarray, offsets: np.ndarray, hashes: np.ndarray, length: int, width: int):
    """(first, last, anchor) of each run of string starts with the same anchor; ties go to the left."""
    starts = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(offsets[:-1], offsets[1:], strict=True)] or [np.zeros(0, np.int64)]).astype(np.int64)
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64)
    place = U64((1 << 24) - 1)
    ranked = (hashes & ~place) | (np.arange(len(hashes), dtype=np.uint64) & place)
    padded = np.append(ranked, np.full(-len(ranked) % width + width, ~U64(0))).reshape(-1, width)
    # The minimum over any window is that of a block's end and the next one's start.
    head, tail = np.minimum.accumulate(padded, axis=1).ravel(), np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    lowest = np.minimum(tail[starts], head[starts + width - 1])
    new = np.ones(len(starts), bool)
    new[1:] = (lowest[1:] != lowest[:-1]) | (np.diff(starts) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    offset = (lowest[first] & place).astype(np.int64) - (starts[first] & int(place))
    return starts[first], starts[last], hashes[starts[first] + offset % (1 << 24)]


def anchors_of(text: Column | str, length: int, anchor: int) -> Column:
    """The anchors of a text with the byte range of string starts each one stands for."""
    fields = {"anchor": pa.int64(), "first": pa.int32(), "last": pa.int32()}

    @arrow_udf("array<struct<anchor: long, first: int, last: int>>")
    def anchors(column: pa.Array) -> pa.Array:
        rows, counts = [], []
        for _, texts in texts_of(column):
            at = np.arange(max(len(texts.data) - anchor + 1, 0))
            first, last, key = anchored(texts.data, texts.offsets, texts.hash_spans(at, at + anchor), length, length - anchor + 1)
            text_no = texts.text_of(first)
            base = texts.offsets[text_no]
            rows.append({"anchor": key.view(np.int64), "first": first - base, "last": last - base})
            counts.append(np.bincount(text_no, minlength=len(texts)))
        return _column(fields, rows, counts)

    return anchors(text)


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by anchor, row and first, those whose anchor occurs again; equal rows once."""
    held, last = None, None  # a row that may prove to be alone, and the row before the batch
    for batch in batches:
        if not len(batch):
            continue
        anchor, row, first = (batch[name].to_numpy() for name in ("anchor", "row", "first"))
        before = [np.append(value[0] if last is None else last[i], value[:-1]) for i, value in enumerate((anchor, row, first))]
        again = anchor == before[0]
        again[0] &= last is not None
        equal = again & (row == before[1]) & (first == before[2])
        if held is not None and again[0]:
            yield held
        alone = not again[-1]
        held = batch.slice(len(batch) - 1) if alone else None
        followed = np.append(again[1:], False)
        yield batch.filter(pa.array((again | followed) & ~equal))
        last = anchor[-1], row[-1], first[-1]


def _sorted(key: np.ndarray, place_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys and the sorted keys; with the place in the low bits, where there is room, one plain sort does."""
    if int(key.max()).bit_length() + place_bits > 63:
        order = np.argsort(key)
        return order, key[order]
    packed = np.sort((key << place_bits) | np.arange(len(key)))
    return packed & ((1 << place_bits) - 1), packed >> place_bits


def match_lengths(pieces: list[bytes]) -> list[np.ndarray]:
    """For every byte of every piece, the longest string starting there that also starts anywhere else in them."""
    ends = np.cumsum([len(p) + 1 for p in pieces])
    text = np.zeros(ends[-1], np.int64)
    text[np.delete(np.arange(len(text)), ends - 1)] = np.frombuffer(b"".join(pieces), np.uint8)
    text[ends - 1] = 256 + np.arange(len(pieces))  # no two ends are equal, so no match runs over one
    # Suffix order: by as many symbols as one number holds, then by doubling the compared length until all differ.
    bits = int(text.max()).bit_length()
    place_bits = (len(text) + 1).bit_length()
    compared = max((63 - place_bits) // bits, 1)
    padded = np.append(text, np.zeros(compared, np.int64))
    key = np.zeros(len(text), np.int64)
    for k in range(compared):
        key = (key << bits) | padded[k : k + len(text)]
    order, place = np.arange(len(text)), np.arange(len(text))
    rank = np.full(len(text) + len(text), -1)
    while True:
        # Only suffixes that are still tied are sorted again; a tied group keeps its places.
        by, key = _sorted(key, place_bits)
        order[place] = order[place][by]
        new = np.ones(len(key) + 1, bool)
        new[1:-1] = key[1:] != key[:-1]
        rank[order[place]] = np.maximum.accumulate(np.where(new[:-1], place, 0))
        place = place[~(new[:-1] & new[1:])]
        if not len(place):
            break
        tied = order[place]
        key = (rank[tied] << place_bits) | (rank[tied + compared] + 1)
        compared *= 2
    # Run ends of the transform: only there is a match with the suffix before measured byte by byte.
    transform = text[order - 1]
    runs = np.append(0, np.flatnonzero(transform[1:] != transform[:-1]) + 1)
    here, before = order[runs[1:]], order[runs[1:] - 1]
    length, open_ = np.zeros(len(here), np.int64), np.arange(len(here))
    while len(open_):
        same = text[(here[open_] + length[open_]) % len(text)] == text[(before[open_] + length[open_]) % len(text)]
        open_ = open_[same]
        length[open_] += 1
    sampled = np.full(len(text), -1, np.int64)
    sampled[here] = length + here
    sampled[order[0]] = order[0]
    # Inside a run a match is one shorter than that of the position before.
    source = np.maximum.accumulate(np.where(sampled >= 0, np.arange(len(text)), 0))
    with_before = np.maximum(sampled[source] - np.arange(len(text)), 0)[order]
    longest = np.empty(len(text), np.int64)
    longest[order] = np.maximum(with_before, np.append(with_before[1:], 0))
    return [longest[end - len(p) - 1 : end - 1] for end, p in zip(ends, pieces, strict=True)]


def _search(length: int):
    """Mark, in rows (anchor, piece, n) sorted by anchor, the string starts that occur again."""

    def marks(rows: list[tuple[int, bytes, int]]) -> pa.RecordBatch:
        spans = []
        for (_, piece, n), longest in zip(rows, match_lengths([r[1] for r in rows]), strict=True):
            again = (longest >= length) | (n > 1)
            edge = np.flatnonzero(np.diff(again[: len(piece) - length + 1], prepend=False, append=False))
            spans.append([{"from": int(a), "to": int(b) - 1 + length} for a, b in edge.reshape(-1, 2)])
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary()),
             pa.array(spans, pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())])))], names=["anchor", "piece", "spans"])

    def search(batches):
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= INDEX_BYTES and row[0] != rows[-1][0]:
                    yield marks(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[1])
        if rows:
            yield marks(rows)

    return search


def _cut(text: Column | str, units: Column | str, length: int) -> Column:
    @arrow_udf("array<struct<anchor: long, first: int, piece: binary>>")
    def cut(texts: pa.Array, units: pa.Array) -> pa.Array:
        out = []
        for text, some in zip(texts.cast(pa.binary()).to_pylist(), units.to_pylist(), strict=True):
            out.append([{"anchor": u["anchor"], "first": u["first"], "piece": text[u["first"] : u["last"] + length]} for u in some])
        return pa.array(out, pa.list_(pa.struct([("anchor", pa.int64()), ("first", pa.int32()), ("piece", pa.binary())])))

    return cut(text, units)


def _without(text: Column | str, spans: Column | str) -> Column:
    @arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, some in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist(), strict=True):
            text, kept, at, n = text or b"", [], 0, 0
            for span in sorted(some or [], key=lambda s: s["start"]):
                if span["start"] > at or not n:
                    kept.append(text[at : span["start"]])
                    n += 1
                at = max(at, span["end"])
            kept = b"".join([*kept, text[at:]])
            out.append({"n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": n, "kept": kept})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return without(text, spans)


def remove_repeats(documents: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the kept bytes of every row.

    A byte goes if any string of ``length`` bytes over it also starts elsewhere
    in the table, in the same text or another.  All strings are judged on the
    input, so no copy stays.  Matches never run from one text into the next.
    Null counts as empty.
    """
    rows = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    units = rows.select("row", F.inline(anchors_of("text", length, anchor))).repartition("anchor")
    # Most anchors occur once; they are dropped on the way, before anything is written.
    units = stored(units.sortWithinPartitions("anchor", "row", "first").mapInArrow(_repeated, units.schema), "anchors")
    wanted = units.groupBy("row").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("units"))
    pieces = stored(rows.join(wanted, "row").select("row", F.inline(_cut("text", "units", length))), "pieces")

    different = pieces.groupBy("anchor", "piece").agg(F.count("*").alias("n"))
    found = different.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _search(length), "anchor long, piece binary, spans array<struct<from: int, to: int>>")
    found = stored(found.where(F.size("spans") > 0).select("anchor", F.xxhash64("piece").alias("piece"), "spans"), "repeats")
    places = pieces.select("row", "first", "anchor", F.xxhash64("piece").alias("piece")).join(found, ["anchor", "piece"])
    spans = places.select("row", "first", F.inline("spans")).groupBy("row").agg(
        F.collect_list(F.struct((F.col("first") + F.col("from")).alias("start"), (F.col("first") + F.col("to")).alias("end"))).alias("spans"))
    return rows.join(spans, "row", "left").select("doc_id", _without("text", "spans").alias("r")).select("doc_id", "r.*")
