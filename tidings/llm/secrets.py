"""Find secrets in texts: three fixed rules, and a model of how random a string looks.

Two character Markov models, one of random strings and one of ordinary
identifiers, are trained from labelled samples.  A string whose log-likelihood
ratio favours the random one by enough is reported as well.  All of it is built
from SQL functions; the model is a small table of scores per character pair.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.tables import uniform

#: Kind, pattern, the group whose length counts, and the least length.
RULES = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}+", 0, 16),
)
#: What the model judges: unbroken runs of these characters.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}+"
IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_-]{5,}+"
#: The least log-likelihood ratio, in nats, of a reported string, in total and per pair of characters.
MIN_RATIO = 12.0
MIN_MEAN_RATIO = 0.5
#: About so many documents give the training samples.
TRAINING_DOCUMENTS = 20_000

_SPANS = "array<struct<start: int, kind_no: int, end: int, kind: string, value: string>>"


def matches(text: Column, kind_no: int, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """The leftmost non-overlapping matches of at least ``least`` characters, as spans in code points.

    Splitting at the same pattern gives the text between the matches, and so
    where each one starts.
    """
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["whole"])
        span = F.struct(start.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"), F.lit(kind).alias("kind"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(x["value"]) >= least, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    pieces = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("whole"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(pieces, start, step, lambda s: s["spans"])).otherwise(F.array().cast(_SPANS))


def base_spans(text: Column) -> Column:
    """The spans of the fixed rules, by start and then in the order of the rules."""
    return F.sort_array(F.concat(*(matches(text, i, *rule) for i, rule in enumerate(RULES))))


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair from labelled rows (value, secret).

    Both models are first-order.  What a model has not seen after a character is
    as likely as it is anywhere in its samples, so a narrow choice of identifiers
    still tells that capitals and digits are rare in them.  Characters outside the
    alphabet are passed over; without samples every ratio is 0.
    """
    letters = F.split("value", "")
    pairs = samples.where(F.length("value") > 1).select("secret", F.explode(F.zip_with(
        letters, F.slice(letters, F.lit(2), F.length("value")), lambda a, b: F.concat(a, b))).alias("pair"))
    counts = pairs.groupBy("secret", "pair").count().where(F.col("pair").rlike(r"^[A-Za-z0-9+/_=-]{2}$")).collect()
    seen = np.zeros((2, len(ALPHABET), len(ALPHABET)))
    for row in counts:
        seen[int(row["secret"]), ALPHABET.index(row["pair"][0]), ALPHABET.index(row["pair"][1])] = row["count"]
    anywhere = seen.sum(axis=1, keepdims=True) + 1
    anywhere /= anywhere.sum(axis=2, keepdims=True)
    # as many seen pairs as there are characters weigh as much as the frequencies alone
    likely = (seen + len(ALPHABET) * anywhere) / (seen.sum(axis=2, keepdims=True) + len(ALPHABET))
    return np.log(likely[1] / likely[0]).ravel().tolist()


def labelled_samples(documents: DataFrame, n_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """(value, secret) from about ``n_documents`` documents picked by a hash of their id.

    What the fixed rules find are the random strings; identifiers of documents
    without any finding are the ordinary ones.
    """
    share = n_documents / max(documents.count(), 1)
    picked = documents.where(uniform("doc_id") < share).select(F.coalesce("text", F.lit("")).alias("text"))
    found = picked.withColumn("spans", base_spans(F.col("text")))
    secret = found.select(F.explode("spans.value").alias("value"), F.lit(True).alias("secret"))
    plain = found.where(F.size("spans") == 0).select(F.explode(F.regexp_extract_all("text", F.lit(IDENTIFIER), F.lit(0))).alias("value"), F.lit(False).alias("secret"))
    return secret.unionByName(plain)


def likelihood_ratio(value: Column, ratios: list[float]) -> Column:
    """How much likelier ``value`` is as a random string than as an identifier, in nats; one pass over it."""
    table = F.array(*map(F.lit, ratios))

    def step(state: Column, letter: Column) -> Column:
        place = F.instr(F.lit(ALPHABET), letter)
        ratio = F.when(state["last"] > 0, F.element_at(table, (state["last"] - 1) * len(ALPHABET) + place)).otherwise(0.0)
        return F.struct(place.alias("last"), (state["total"] + ratio).alias("total"))

    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("total"))
    return F.aggregate(F.split(value, ""), start, step, lambda state: state["total"])


def find_secrets(documents: DataFrame, ratios: list[float]) -> DataFrame:
    """doc_id, ``base`` and ``spans`` of every row: the fixed rules' spans, and those with the model's added.

    Spans are structs of start, end (exclusive, in code points), kind and value.
    The model reports strings that no rule has found any part of.  A null text
    counts as empty and has no spans.  Repeated rows each have a row of their own.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("doc_id", base_spans(F.col("text")).alias("base"), matches(F.col("text"), len(RULES), "random", CANDIDATE).alias("candidates"))

    def added(span: Column) -> Column:
        apart = ~F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        ratio = likelihood_ratio(span["value"], ratios)
        return apart & (ratio >= F.greatest(F.lit(MIN_RATIO), MIN_MEAN_RATIO * (F.length(span["value"]) - 1)))

    return rows.select("doc_id", "base", F.sort_array(F.concat("base", F.filter("candidates", added))).alias("spans"))


def span_list(spans: Column | str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
