"""Stupid-backoff language-model scores, computed as joins.

The model counts every word and every pair of words in the corpus, keyed and
partitioned by their 64-bit hashes.  A word that follows another one scores
count(pair) / count(previous word), where the pairs of the document itself do
not count: a text cannot vouch for itself.  A pair that no other document has
backs off to ``BACKOFF`` times the word's share of all words.  The first word of
a text scores its share.

The log score of a text is thus the sum over its words as if all backed off, and
for each pair that other documents have, what it gains over backing off.  The
model stores that gain with the pair, so each n-gram needs one lookup: the most
frequent ones where the text is read, all others by exploding them and joining
them to the model.  An n-gram counted once changes nothing and is left out of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidings.llm.hashing import SPACE, U64, Texts, mix, texts_of
from tidings.llm.tables import HASHED_JOINS, settled, stored

#: What a word keeps of its share of all words when its pair is unknown.
BACKOFF = 0.4
#: So many of the most frequent n-grams are sent to every task; all others are joined.
FREQUENT = 1 << 18
#: Under this key stands the number of all words.
ALL_WORDS = 0
#: All n-grams together take several times the disk of their texts, so they are counted, and later
#: looked up, in so many portions, one after the other.
PORTIONS = 2
#: N-grams that are counted together before the shuffle, and rows that leave Python at once.
COUNTED_TOGETHER = 1 << 21
ROWS_AT_ONCE = 1 << 16


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The key of each word, and the text it is in."""
    texts = texts.lower_ascii()
    starts, ends, text = texts.spans(SPACE)
    return texts.hash_spans(starts, ends), text


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first ^ (second << U64(32) | second >> U64(32))


def _pair_key(first: Column, second: Column) -> Column:
    """The same for columns."""
    return first.bitwiseXOR(F.shiftleft(second, 32).bitwiseOR(F.shiftrightunsigned(second, 32)))


def _batches(**columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    size = len(next(iter(columns.values())))
    for i in range(0, size, ROWS_AT_ONCE):
        yield pa.RecordBatch.from_arrays([pa.array(c[i : i + ROWS_AT_ONCE]) for c in columns.values()], names=list(columns))


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key stands, and how often."""
    # NumPy's unique() finds places by a stable sort, which takes several times as long.
    order = np.argsort(keys)
    ranked = keys[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[: len(keys)])
    return order[first], np.diff(np.append(first, len(keys)))


def ngram_counts(documents: DataFrame, portion: int = 0, portions: int = 1) -> DataFrame:
    """(first, second, n) of every word and every pair of words over all texts.

    ``second`` is null for words, and the number of all words stands under ``ALL_WORDS``.
    With several ``portions``, each holds the n-grams whose keys fall to it, and
    the first one the number of all words.
    """

    def fall_here(keys: np.ndarray) -> np.ndarray:
        return keys % U64(portions) == portion

    def combined(found: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        words = np.concatenate([w for w, _ in found])
        follows = np.concatenate([np.append(t[1:] == t[:-1], False) for _, t in found])
        keys, n = np.unique(words[fall_here(words)], return_counts=True)
        if portion == 0:
            keys, n = np.append(keys, U64(ALL_WORDS)), np.append(n, len(words))
        yield from _batches(first=keys.view(np.int64), second=pa.nulls(len(keys), pa.int64()), n=n)
        first = np.flatnonzero(follows)
        pairs = _pair_keys(words[first], words[first + 1])
        here = fall_here(pairs)
        first = first[here]
        at, n = _distinct(pairs[here])
        yield from _batches(first=words[first[at]].view(np.int64), second=words[first[at] + 1].view(np.int64), n=n)

    def count(batches):
        found, size = [], 0
        for batch in batches:
            for _, texts in texts_of(batch.column(0)):
                words, text = _words(texts)
                if len(words):
                    found.append((words, text))
                    size += 2 * len(words)
                if size >= COUNTED_TOGETHER:
                    yield from combined(found)
                    found, size = [], 0
        if size:
            yield from combined(found)

    return documents.select("text").mapInArrow(count, "first long, second long, n long").groupBy("first", "second").agg(F.sum("n").alias("n"))


def backoff_model(documents: DataFrame) -> DataFrame:
    """(gram, n, gain) of every word and pair counted twice or more.

    ``gain`` is null for words.  A pair that n texts other than the scored one
    have adds ln(n) + gain to the score of a text that backs off everywhere.
    """
    counts = reduce(DataFrame.unionByName, [
        stored(ngram_counts(documents, i, PORTIONS).where("n > 1 or first = 0"), "ngram-counts") for i in range(PORTIONS)])
    words = counts.where("second is null").select(F.col("first").alias("gram"), "n")
    n_words = (words.where(F.col("gram") == ALL_WORDS).agg(F.sum("n")).first()[0] or 1)
    before, after = (words.select(F.col("gram").alias(c), F.ln("n").alias(f"ln_{c}")) for c in ("first", "second"))
    pairs = counts.where("second is not null").join(before, "first").join(after, "second")
    gain = F.lit(math.log(n_words / BACKOFF)) - F.col("ln_first") - F.col("ln_second")
    return words.withColumn("gain", F.lit(None).cast("double")).unionByName(
        pairs.select(_pair_key(F.col("first"), F.col("second")).alias("gram"), "n", gain.alias("gain")))


class Frequent:
    """The most frequent n-grams of the model, sorted by key."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, gains: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.counts, self.gains = keys[order], counts[order], gains[order]

    def find(self, keys: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is here, and what it adds to a text that has it ``own`` times."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys))
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        here = self.keys[place] == keys
        n, gain = self.counts[place], self.gains[place]
        word = np.isnan(gain)
        others = np.where(word, n, n - own)
        added = own * (np.log(np.maximum(others, 1)) + np.where(word, 0, gain))
        return here, np.where(here & (others > 0), added, 0.0)


def _distinct_grams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(key, text, count) of each text's distinct words and pairs, and the words of each text."""
    words, text = _words(texts)
    first = np.flatnonzero(text[1:] == text[:-1])
    keys = np.concatenate([words, _pair_keys(words[first], words[first + 1])])
    of = np.concatenate([text, text[first]])
    at, own = _distinct(keys + mix(of.astype(np.uint64)))
    return keys[at].view(np.int64), of[at], own, np.bincount(text, minlength=len(texts))


def _frequent_part(shared: Broadcast):
    @arrow_udf("n_words long, log_score double")
    def score(column: pa.Array) -> pa.Array:
        parts = [(np.zeros(0, np.int64), np.zeros(0))]
        for _, texts in texts_of(column):
            keys, text, own, n_words = _distinct_grams(texts)
            parts.append((n_words, np.bincount(text, shared.value.find(keys, own)[1], len(texts))))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], names=["n_words", "log_score"])

    return score


def explode_rare(rows: DataFrame, shared: Broadcast) -> DataFrame:
    """(row, gram, own) for every distinct n-gram in the rows (row, text) that is not among the frequent ones."""

    def explode(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, texts in texts_of(batch.column(1)):
                keys, text, own, _ = _distinct_grams(texts)
                rare = np.flatnonzero(~shared.value.find(keys, own)[0])
                # Texts stay together, which the shuffle compresses well.
                rare = rare[np.argsort(text[rare], kind="stable")]
                yield from _batches(row=ids[first + text[rare]], gram=keys[rare], own=own[rare].astype(np.int32))

    return rows.select("row", "text").mapInArrow(explode, "row long, gram long, own int")


def score_documents(documents: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """doc_id, n_words, log_score (the sum over all words) and perplexity of every row.

    Words are split at white space and lower-cased (A-Z).  Null and empty texts
    have no words, a score of 0 and no perplexity.  Repeated rows are documents
    of their own, which know each other's pairs.  ``frequent`` only decides which
    n-grams are joined, not the scores.
    """
    spark = documents.sparkSession
    model = settled(spark, lambda: backoff_model(documents), "backoff-model", HASHED_JOINS)
    n_words = model.where(F.col("gram") == ALL_WORDS).agg(F.sum("n")).first()[0] or 1
    top = model.where(F.col("gram") != ALL_WORDS).orderBy(F.col("n").desc(), "gram").limit(frequent)
    top = top.withColumn("gain", F.coalesce("gain", F.lit(math.nan))).toArrow()
    shared = spark.sparkContext.broadcast(Frequent(*(top[c].to_numpy() for c in ("gram", "n", "gain"))))
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))

    added = F.when(F.col("gain").isNull(), F.ln("n")).when(F.col("n") > F.col("own"), F.ln(F.col("n") - F.col("own")) + F.col("gain"))

    def rare_part(portion: int) -> DataFrame:
        # The n-grams are made again here: that is cheaper than to keep them.
        rare = explode_rare(rows.where(F.pmod("row", F.lit(PORTIONS)) == portion), shared).join(model, "gram")
        return stored(rare.groupBy("row").agg(F.sum(F.col("own") * added).alias("log_score")), "rare-ngrams", HASHED_JOINS)

    summed = reduce(DataFrame.unionByName, map(rare_part, range(PORTIONS)))
    scored = rows.select("row", "doc_id", _frequent_part(shared)("text").alias("s"))
    parts = scored.select("row", "doc_id", "s.n_words", "s.log_score", F.lit(1).alias("copies")).unionByName(
        summed.select("row", "log_score", F.lit(0).alias("copies")), allowMissingColumns=True)
    total = parts.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *(F.sum(c).alias(c) for c in ("n_words", "log_score", "copies")))
    size = (F.col("n_words") / F.col("copies")).cast("long")
    # Every word's share is one of all words, and all but the first word back off.
    backed_off = F.when(size > 0, (size - 1) * math.log(BACKOFF) - size * math.log(n_words)).otherwise(0.0)
    one = total.select("doc_id", size.alias("n_words"), (F.coalesce("log_score", F.lit(0.0)) / F.col("copies") + backed_off).alias("log_score"),
                       F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return one.select("doc_id", "n_words", "log_score", F.when(F.col("n_words") > 0, F.exp(-F.col("log_score") / F.col("n_words"))).alias("perplexity"))
