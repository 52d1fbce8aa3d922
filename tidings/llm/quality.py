"""Quality rules for documents: fixed counts plus a trained text classifier.

The classifier is a logistic regression over hashed word and character n-grams,
trained on labelled rows, calibrated on held-out ones, and scored in Arrow
batches against a fixed probability.  It only reads relative frequencies, so
the length of a text does not matter by itself.

Toxic documents can be well written, so a second classifier learns from toxic
labels which words and word beginnings give them away.  A text it recognises is
rejected whatever its quality.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidings.llm.hashing import PUNCTUATION, SPACE, U64, Texts, grams, mix, per_text, repeated, texts_of
from tidings.llm.tables import fresh_name

#: Buckets of the hashed features; the upper half is for character n-grams.
BUCKETS = 1 << 17
#: Scales the mean weight of a text's n-grams to the range of log-odds.
FEATURE_SCALE = 20.0

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
#: A document stays if its calibrated probability of good quality reaches this.
MIN_PROBABILITY = 0.5
#: A document is rejected if its calibrated probability of being toxic reaches this.
TOXIC_PROBABILITY = 0.5
#: Bits of the bucket of a hashed word or word beginning, and the bytes of the beginnings.
TERM_BITS = 18
BEGINNINGS = range(3, 9)
#: A term is a sign of toxic texts if the share of them that hold it is this many standard errors above
#: that of the others, and this much higher in log-odds.
SIGN_ERRORS = 3.5
SIGN_LOG_ODDS = 1.0
#: Labelled rows of each class that a classifier is fitted on at most.
TRAINING_ROWS_PER_CLASS = 800

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True

FIELDS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "probability": pa.float64(), "kept": pa.bool_(),
}
RESULT_TYPE = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "base_failed boolean, probability double, kept boolean")


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of a toxic text: the root of the mean weight of its words and their beginnings, calibrated."""

    weights: np.ndarray
    slope: float
    shift: float

    def score(self, texts: Texts) -> np.ndarray:
        bucket, text, n_words = _terms(texts)
        return np.sqrt(np.bincount(text, self.weights[bucket], len(texts)) / np.maximum(n_words, 1))

    def probability(self, texts: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.score(texts) + self.shift, -50, 50)))


@dataclass(frozen=True)
class QualityModel:
    """Log-odds of good quality: ``bias`` plus the mean weight of a text's n-grams, then calibrated.

    Without a ``toxicity`` model, no text counts as toxic.
    """

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0
    toxicity: ToxicityModel | None = None

    def probability(self, texts: Texts) -> np.ndarray:
        score = np.full(len(texts), self.bias)
        for bucket, text in _features(texts):
            n = np.bincount(text, minlength=len(texts))
            score += FEATURE_SCALE * np.bincount(text, self.weights[bucket], len(texts)) / np.maximum(n, 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -50, 50)))


def _features(texts: Texts):
    """(bucket, text number) of the word 1- and 2-grams, then of the 3- and 4-byte character runs."""
    starts, ends, text = texts.spans(SPACE)
    words = texts.hash_spans(starts, ends)
    pairs, at = grams(words, text, 2)
    yield (np.concatenate([words, pairs]) >> U64(48)).astype(np.int64), np.concatenate([text, text[at]])
    data = texts.data.astype(np.uint32)
    byte_text = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    buckets, owners = [], []
    for n in (3, 4):
        size = len(data) - n + 1
        if size > 0:
            code = data[:size].copy()
            for k in range(1, n):
                code = (code << np.uint32(8)) | data[k : k + size]
            whole = byte_text[:size] == byte_text[n - 1 :]
            buckets.append(((code * np.uint32(2654435761 + 2 * n)) >> np.uint32(16))[whole].astype(np.int64) + BUCKETS // 2)
            owners.append(byte_text[:size][whole])
    if buckets:
        yield np.concatenate(buckets), np.concatenate(owners)


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket, text number) of every word and word beginning, without case and punctuation, and the words per text."""
    texts = texts.lower_ascii()
    starts, ends, text = texts.spans(PUNCTUATION)
    hashes, owners = [texts.hash_spans(starts, ends)], [text]
    for n in BEGINNINGS:
        longer = ends - starts > n
        hashes.append(~texts.hash_spans(starts[longer], starts[longer] + n))
        owners.append(text[longer])
    return (np.concatenate(hashes) >> U64(64 - TERM_BITS)).astype(np.int64), np.concatenate(owners), np.bincount(text, minlength=len(texts))


def fit(texts: pa.Array, good: np.ndarray, steps: int = 60) -> QualityModel:
    """Fit on labelled texts: three quarters train the weights, the rest calibrates them.

    With only one class present there is nothing to tell apart, and every text
    gets that class.
    """
    good = np.asarray(good, float)
    if not len(good) or good.min() == good.max():
        return QualityModel(np.zeros(BUCKETS, np.float32), 20.0 if not len(good) or good[0] else -20.0)
    rows, columns, values = [], [], []
    for first, part in texts_of(texts):
        for bucket, text in _features(part):
            keys, counts = np.unique(text * BUCKETS + bucket, return_counts=True)
            row = keys // BUCKETS
            rows.append(row + first)
            columns.append(keys % BUCKETS)
            values.append(FEATURE_SCALE * counts / np.bincount(text, minlength=len(part))[row])
    row, column, value = map(np.concatenate, (rows, columns, values))
    held = np.zeros(len(good), bool)
    for label in (0, 1):
        held[np.flatnonzero(good == label)[3::4]] = True

    def scores(weights, bias):
        return bias + np.bincount(row, weights[column] * value, len(good))

    share = np.where(good == 1, 0.5 / (good[~held] == 1).sum(), 0.5 / (good[~held] == 0).sum()) * ~held
    weights, bias = np.zeros(BUCKETS), 0.0
    mean, spread = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for step in range(1, steps + 1):
        error = share * (1 / (1 + np.exp(-np.clip(scores(weights, bias), -50, 50))) - good)
        gradient = np.append(np.bincount(column, error[row] * value, BUCKETS) + 1e-5 * weights, error.sum())
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        change = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    model = QualityModel(weights.astype(np.float32), float(bias))
    return model if held.sum() < 8 else _calibrated(model, scores(weights, bias)[held], good[held])


def fit_toxicity(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel | None:
    """Find the signs of toxic texts in three quarters of the labelled texts, and calibrate on the rest.

    With only one class present there is nothing to tell apart, and no model.
    """
    toxic = np.asarray(toxic, int)
    if not len(toxic) or toxic.min() == toxic.max():
        return None
    held = np.zeros(len(toxic), bool)
    for label in (0, 1):
        held[np.flatnonzero(toxic == label)[3::4]] = True
    holding = np.zeros((2, 1 << TERM_BITS))
    for first, part in texts_of(texts):
        bucket, text, _ = _terms(part)
        keys = np.unique((text + first << TERM_BITS) + bucket)
        keys = keys[~held[keys >> TERM_BITS]]
        np.add.at(holding, (toxic[keys >> TERM_BITS], keys & (1 << TERM_BITS) - 1), 1)
    n = np.bincount(toxic[~held], minlength=2)[:, None]
    clean, bad = (holding + 0.5) / (n + 1)
    both = (holding.sum(axis=0) + 1) / (n.sum() + 2)
    errors = (bad - clean) / np.sqrt(both * (1 - both) * (1 / n).sum())
    odds = np.log(bad / clean)
    weights = np.where((errors > SIGN_ERRORS) & (odds > SIGN_LOG_ODDS), odds, 0).astype(np.float32)
    score = np.concatenate([ToxicityModel(weights, 1.0, 0.0).score(part) for _, part in texts_of(texts)])
    used = held if held.sum() >= 8 else ~held
    return ToxicityModel(weights, *_curve(score[used], toxic[used]))


def _calibrated(model: QualityModel, score: np.ndarray, good: np.ndarray) -> QualityModel:
    return replace(model, **dict(zip(("slope", "shift"), _curve(score, good), strict=True)))


def _curve(score: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Platt scaling: slope and shift of a logistic curve over held-out scores, with smoothed targets."""
    n = np.array([(good == 0).sum(), (good == 1).sum()])
    target = np.where(good == 1, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))
    x = np.stack([score, np.ones_like(score)], 1)
    line = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -50, 50)))
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-6 * np.eye(2)
        line = line - np.clip(np.linalg.solve(curve, x.T @ (p - target)), -5, 5)
    return float(max(line[0], 1e-3)), float(line[1])


def train_quality_model(documents: DataFrame, labels: DataFrame, rows_per_class: int = TRAINING_ROWS_PER_CLASS) -> QualityModel:
    """Train on ``labels`` (doc_id, quality 0 or 1, and if known toxic 0 or 1) and the texts they belong to.

    At most ``rows_per_class`` labelled rows of each class are read, picked by a
    hash of their id; the classifiers learn from this bounded sample only.
    Rows without an id, label or text are not used.
    """
    def chosen(kind: str, label: int) -> DataFrame:
        rows = labels.where((F.col(kind) == label) & F.col("doc_id").isNotNull())
        return rows.select("doc_id", F.lit(kind).alias("kind"), F.lit(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)

    kinds = [kind for kind in ("quality", "toxic") if kind in labels.columns]
    sample = reduce(DataFrame.unionByName, [chosen(kind, label) for kind in kinds for label in (0, 1)])
    # All classes are limited above, so the broadcast side has a fixed bound.
    rows = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id")
    table = rows.select("doc_id", "text", "kind", "label").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])

    def labelled(kind: str) -> tuple[pa.Array, np.ndarray]:
        part = table.filter(pc.equal(table["kind"], kind))
        return part["text"].combine_chunks(), part["label"].to_numpy()

    return replace(fit(*labelled("quality")), toxicity=fit_toxicity(*labelled("toxic")))


def measure(texts: Texts, model: QualityModel) -> dict[str, np.ndarray]:
    """All counts and the verdict for a slice of texts."""
    starts, ends, text = texts.spans(SPACE)
    words = texts.hash_spans(starts, ends)
    n_words = np.bincount(text, minlength=len(texts))
    characters = (texts.data & 0xC0) != 0x80

    lines, line_ends, line_text = texts.spans(_NEWLINE)
    word_starts = np.zeros(len(texts.data) + 1, np.int64)
    word_starts[1:][starts] = 1
    word_starts = np.cumsum(word_starts)
    filled = word_starts[line_ends] > word_starts[lines]
    keys = mix(texts.hash_spans(lines[filled], line_ends[filled]) + line_text[filled].astype(np.uint64) * U64(0x9E3779B97F4A7C15))
    first = np.unique(keys, return_index=True)[1]
    n_lines = np.bincount(line_text[filled], minlength=len(texts))

    windows, at = grams(words, text, REPEAT_WINDOW)
    again = at[repeated(mix(windows + text[at].astype(np.uint64) * U64(0x9E3779B97F4A7C15)))]
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + REPEAT_WINDOW, -1)
    n_repeat = np.bincount(text[np.cumsum(cover)[:-1] > 0], minlength=len(texts))

    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_PERCENT * n_words)
    probability = model.probability(texts)
    toxic = model.toxicity.probability(texts) >= TOXIC_PROBABILITY if model.toxicity else np.zeros(len(texts), bool)
    return {
        "n_words": n_words,
        "word_chars": per_text(characters & ~SPACE[texts.data], texts.offsets),
        "n_symbols": per_text(SYMBOLS[texts.data], texts.offsets),
        "n_dup_lines": n_lines - np.bincount(line_text[filled][first], minlength=len(texts)),
        "n_repeat_words": n_repeat,
        "base_failed": failed,
        "probability": probability,
        "kept": ~failed & ~toxic & (probability >= MIN_PROBABILITY),
    }


_NEWLINE = np.zeros(256, bool)
_NEWLINE[0x0A] = True


def quality_of(spark: SparkSession, text: Column | str, model: QualityModel) -> Column:
    """A struct with the counts, the calibrated probability of good quality and the verdict of a text.

    The verdict also rejects toxic texts, however good they are.  A null text counts as empty: no words, so it fails.  The whole text is read.
    """
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf(RESULT_TYPE)
    def quality(column: pa.Array) -> pa.Array:
        parts = [measure(part, shared.value) for _, part in texts_of(column)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([p[name] for p in parts]) if parts else [], kind) for name, kind in FIELDS.items()],
            names=list(FIELDS))

    return quality(text)


def keep_good(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The rows whose text passes the rules, with the columns they came with."""
    name = fresh_name(documents, "quality")
    scored = documents.withColumn(name, quality_of(documents.sparkSession, F.col("text"), model))
    return scored.where(F.col(name)["kept"]).drop(name)
