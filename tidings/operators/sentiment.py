"""Sentiment classifiers as Spark jobs over model tables.

Naive Bayes (live classifier)
    A two-class word-presence model.  With ``N_c`` training documents in class
    ``c`` and ``df_c(w)`` of them containing word ``w``::

        log_ratio(w) = ln((df_pos + 0.5) / (N_pos + 1)) - ln((df_neg + 0.5) / (N_neg + 1))
        prior        = ln((N_pos + 0.5) / (N_neg + 0.5))
        log_odds     = prior + sum of log_ratio over the text's distinct known words
        p_pos        = 1 / (1 + exp(-log_odds))

    A word found in every training document carries no evidence (0).  Words
    are lower-cased and at least three characters long.

Lexicon polarity (evaluation classifier)
    Mean polarity of the matched words.  A modifier multiplies the matched word
    after it, itself a modifier or not (clamped to [-1, 1]), and then has no value
    of its own; ``never`` before a word or before the modifiers ahead of it
    multiplies by -0.5.  Computed in exact decimals so thresholds are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.config import materialize
from pyspark.sql import types as T

from tidings.functions.text import tokenize

# Largest model or lexicon shipped to every executor.  Beyond it the work is
# done with shuffle joins instead.
MAX_BROADCAST_TERMS = 2_000_000
MAX_INLINE_LEXICON = 4096

_SUM_TYPE = T.DecimalType(38, 18)
_VALUE_TYPE = T.DecimalType(12, 6)
_ACC_TYPE = T.DecimalType(38, 12)


@dataclass
class NaiveBayesModel:
    """Model table ``term, df_pos, df_neg, n_pos, n_neg, log_ratio`` plus the prior."""

    terms: DataFrame
    n_pos: int
    n_neg: int
    n_terms: int

    @property
    def prior(self) -> float:
        import math
        return math.log((self.n_pos + 0.5) / (self.n_neg + 0.5))

    def lookup_side(self) -> DataFrame:
        """The model as the build side of a join: broadcast when its size allows."""
        side = self.terms.select("term", "log_ratio")
        return F.broadcast(side) if self.n_terms <= MAX_BROADCAST_TERMS else side


def document_words(tokens: Column, min_chars: int = 3) -> Column:
    """Distinct lower-cased tokens of at least ``min_chars`` characters."""
    lowered = F.transform(tokens, lambda t: F.lower(t))
    return F.array_distinct(F.filter(lowered, lambda t: F.length(t) >= min_chars))


def word_log_ratio(n_pos: Column, n_neg: Column) -> Column:
    """Evidence of a word found in df_pos of n_pos positive and df_neg of n_neg negative documents."""
    ratio = F.log((F.col("df_pos") + 0.5) / (n_pos + 1.0)) - F.log((F.col("df_neg") + 0.5) / (n_neg + 1.0))
    everywhere = (F.col("df_pos") == n_pos) & (F.col("df_neg") == n_neg)
    return F.when(everywhere, F.lit(0.0)).otherwise(ratio)


def train_naive_bayes(reviews: DataFrame, text: str = "text", label: str = "label",
                      pos: str = "pos", neg: str = "neg") -> NaiveBayesModel:
    """Train the word-presence model from labelled documents.

    One shuffle: exploded (word, class) pairs are counted per word with
    map-side partial counts, so frequent words never concentrate raw rows.
    The model table is checkpointed so every later use (and every streaming
    micro-batch) reads the same fixed model.
    """
    docs = (reviews.filter(F.col(label).isin(pos, neg))
            .select(F.col(label).alias("_label"),
                    document_words(tokenize(F.coalesce(F.col(text), F.lit(""))))
                    .alias("_words"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    sizes = docs.agg(F.count_if(F.col("_label") == pos).alias("n_pos"),
                     F.count_if(F.col("_label") == neg).alias("n_neg")).first()
    n_pos, n_neg = int(sizes["n_pos"]), int(sizes["n_neg"])
    per_word = (docs.select("_label", F.explode("_words").alias("term"))
                .groupBy("term")
                .agg(F.count_if(F.col("_label") == pos).alias("df_pos"),
                     F.count_if(F.col("_label") == neg).alias("df_neg")))
    terms = per_word.select(
        "term", "df_pos", "df_neg",
        F.lit(n_pos).cast("bigint").alias("n_pos"), F.lit(n_neg).cast("bigint").alias("n_neg"),
        word_log_ratio(F.lit(n_pos), F.lit(n_neg)).alias("log_ratio"))
    terms = materialize(terms)
    docs.unpersist()
    return NaiveBayesModel(terms=terms, n_pos=n_pos, n_neg=n_neg, n_terms=terms.count())


def label_by_log_odds(log_odds: Column, positive: str = "Positive", negative: str = "Negative",
                      neutral: str = "Neutral", tie: float = 1e-12) -> Column:
    return (F.when(F.abs(log_odds) < F.lit(tie), F.lit(neutral))
            .when(log_odds > 0, F.lit(positive))
            .otherwise(F.lit(negative)))


def score_naive_bayes(posts: DataFrame, model: NaiveBayesModel, key: str = "line_id",
                      clean: str = "clean", keep: tuple[str, ...] = ()) -> DataFrame:
    """``key``, kept columns, log_odds, p_pos, p_neg and label for every post.

    The post's words are the distinct lower-cased space-separated pieces of
    its clean text with at least three characters.  Words are exploded and
    joined to the model (broadcast when the model's size allows, else a
    shuffle join), and the log ratios are summed per post as exact decimals,
    so the result does not depend on partitioning or batch boundaries.
    ``key`` must identify a post.
    """
    words = document_words(F.split(F.col(clean), " "))
    exploded = posts.select(key, *keep, F.explode_outer(words).alias("term"))
    joined = exploded.join(model.lookup_side(), on="term", how="left")
    summed = (joined.groupBy(key, *keep)
              .agg(F.sum(F.coalesce(F.col("log_ratio"), F.lit(0.0)).cast(_SUM_TYPE)).alias("_evidence")))
    log_odds = (F.lit(model.prior) + F.col("_evidence").cast("double"))
    p_pos = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("log_odds")))
    return (summed.select(key, *keep, log_odds.alias("log_odds"))
            .withColumn("p_pos", p_pos)
            .withColumn("p_neg", F.lit(1.0) - F.col("p_pos"))
            .withColumn("label", label_by_log_odds(F.col("log_odds"))))


def cross_validate_naive_bayes(reviews: DataFrame, folds: int = 5, key: str = "doc_id", text: str = "text",
                               label: str = "label", pos: str = "pos", neg: str = "neg") -> DataFrame:
    """fold, n, correct, undecided, accuracy: each fold predicted by a model of all others.

    A row's fold is the remainder of its key.  No model is trained per fold: the
    counts of a word in the other folds are its total less those of the fold.
    """
    docs = materialize(
        reviews.filter(F.col(label).isin(pos, neg))
        .select(F.col(key).alias("_key"), F.pmod(F.col(key), F.lit(folds)).cast("int").alias("fold"),
                (F.col(label) == pos).alias("_pos"),
                document_words(tokenize(F.coalesce(F.col(text), F.lit("")))).alias("_words")))
    counts = [F.count_if("_pos").alias("df_pos"), F.count_if(~F.col("_pos")).alias("df_neg")]

    def elsewhere(by: list[str]) -> list[Column]:
        rows = Window.partitionBy(*by)
        return [(F.sum(c).over(rows) - F.col(c)).alias(c) for c in ("df_pos", "df_neg")]

    # one row per fold, and at most one per fold for each word
    sizes = docs.groupBy("fold").agg(*counts).select("fold", *elsewhere([])).select(
        "fold", F.col("df_pos").alias("n_pos"), F.col("df_neg").alias("n_neg"))
    words = docs.select("_key", "fold", "_pos", F.explode("_words").alias("term"))
    model = words.groupBy("term", "fold").agg(*counts).select("term", "fold", *elsewhere(["term"]))
    known = model.filter("df_pos + df_neg > 0").join(F.broadcast(sizes), "fold")
    ratios = known.select("term", "fold", word_log_ratio(F.col("n_pos"), F.col("n_neg")).cast(_SUM_TYPE).alias("_ratio"))
    evidence = words.join(ratios, ["term", "fold"]).groupBy("_key").agg(F.sum("_ratio").cast("double").alias("_evidence"))

    prior = F.log((F.col("n_pos") + 0.5) / (F.col("n_neg") + 0.5))
    log_odds = prior + F.coalesce("_evidence", F.lit(0.0))
    predicted = (docs.select("_key", "fold", "_pos").join(evidence, "_key", "left").join(F.broadcast(sizes), "fold")
                 .select("fold", "_pos", label_by_log_odds(log_odds, pos, neg, "").alias("_predicted")))
    right = F.col("_predicted") == F.when(F.col("_pos"), pos).otherwise(neg)
    return (predicted.groupBy("fold")
            .agg(F.count("*").alias("n"), F.count_if(right).alias("correct"),
                 F.count_if(F.col("_predicted") == "").alias("undecided"))
            .withColumn("accuracy", F.col("correct") / F.col("n")))


def score_naive_bayes_rows(posts: DataFrame, model: NaiveBayesModel, clean: str = "clean") -> DataFrame:
    """Score rows that have no unique key (repeated rows stay repeated).

    Distinct clean texts are scored once and joined back on the text.
    """
    texts = posts.select(clean).distinct()
    scored = score_naive_bayes(texts, model, key=clean, clean=clean)
    return posts.join(scored, on=clean, how="left")


def lexicon_size_ok(lexicon: DataFrame) -> bool:
    return lexicon.limit(MAX_INLINE_LEXICON + 1).count() <= MAX_INLINE_LEXICON


def lexicon_map(lexicon: DataFrame) -> Column:
    """The lexicon as a literal map term -> (polarity, intensity, is_modifier).

    Only lexicons of a checked, bounded size are inlined into the plan.
    """
    rows = lexicon.select("term", "polarity", "intensity", "is_modifier").limit(MAX_INLINE_LEXICON + 1).collect()
    if len(rows) > MAX_INLINE_LEXICON:
        raise ValueError(f"lexicon larger than {MAX_INLINE_LEXICON} terms")
    entries = []
    for r in rows:
        entries.append(F.lit(r["term"]))
        entries.append(_entry(F.lit(r["polarity"]), F.lit(r["intensity"]), F.lit(bool(r["is_modifier"]))))
    if not entries:
        return F.create_map().cast(f"map<string,{_ENTRY_DDL}>")
    return F.create_map(*entries)


_ENTRY_DDL = "struct<p:decimal(12,6),i:decimal(12,6),m:boolean>"


def _entry(polarity: Column, intensity: Column, is_modifier: Column) -> Column:
    return F.struct(polarity.cast(_VALUE_TYPE).alias("p"), intensity.cast(_VALUE_TYPE).alias("i"),
                    is_modifier.alias("m"))


def polarity_sum_count(tokens: Column, entries: Column, negation: str = "never") -> tuple[Column, Column]:
    """Exact (sum, count) of the per-word polarity values of one text.

    ``tokens`` is the token array and ``entries`` the aligned array of lexicon
    entries (null where a token is not in the lexicon).  One pass over the text:
    a modifier's own value waits until the next token shows whether it counts.
    """
    zero, none = F.lit(0).cast(_ACC_TYPE), F.lit(None)
    start = F.struct(zero.alias("total"), F.lit(0).alias("n"), none.cast(_ACC_TYPE).alias("waiting"),
                     none.cast(_VALUE_TYPE).alias("boost"), F.lit(False).alias("negated"))

    def step(state: Column, word: Column) -> Column:
        entry = word["e"]
        modifier = F.coalesce(entry["m"], F.lit(False))
        one = F.lit(1).cast(_VALUE_TYPE)
        boosted = F.when(state["boost"].isNull(), entry["p"]).otherwise(
            F.least(F.greatest(entry["p"] * state["boost"], -one), one))
        value = F.when(state["negated"], boosted * F.lit(-0.5).cast(_VALUE_TYPE)).otherwise(boosted).cast(_ACC_TYPE)
        counted = F.when(entry.isNull(), state["waiting"]).when(~modifier, value)
        return F.struct(
            (state["total"] + F.coalesce(counted, zero)).cast(_ACC_TYPE).alias("total"),
            (state["n"] + counted.isNotNull().cast("int")).alias("n"),
            F.when(modifier, value).alias("waiting"),
            F.when(modifier, entry["i"]).alias("boost"),
            ((word["t"] == F.lit(negation)) | (modifier & state["negated"])).alias("negated"))

    words = F.zip_with(tokens, entries, lambda t, e: F.struct(t.alias("t"), e.alias("e")))
    end = F.aggregate(words, start, step, lambda s: F.struct(
        (s["total"] + F.coalesce(s["waiting"], zero)).cast(_ACC_TYPE).alias("total"),
        (s["n"] + s["waiting"].isNotNull().cast("int")).alias("n")))
    return end["total"], end["n"]


def polarity_columns(tokens: Column, entries: Column, positive_above: float, negative_below: float,
                     labels: tuple[str, str, str]) -> tuple[Column, Column]:
    """(polarity double, label) from aligned token and entry arrays; thresholds exact."""
    total, count = polarity_sum_count(tokens, entries)
    polarity = F.when(count > 0, (total / count).cast("double")).otherwise(F.lit(0.0))
    pos_bound = F.lit(str(positive_above)).cast(_ACC_TYPE) * count
    neg_bound = F.lit(str(negative_below)).cast(_ACC_TYPE) * count
    positive, negative, neutral = labels
    label = (F.when(total > pos_bound, F.lit(positive))
             .when(total < neg_bound, F.lit(negative))
             .otherwise(F.lit(neutral)))
    return polarity, label


def _clean_tokens(clean: str) -> Column:
    return F.filter(F.split(F.coalesce(F.col(clean), F.lit("")), " "), lambda t: t != "")


def score_polarity(df: DataFrame, lexicon: DataFrame, clean: str = "clean",
                   positive_above: float = 0.4, negative_below: float = 0.0,
                   labels: tuple[str, str, str] = ("positive", "negative", "neutral"),
                   polarity: str = "polarity", label: str = "predicted") -> DataFrame:
    """Add lexicon ``polarity`` and its ``label`` to every row.

    The clean text is split at spaces and every rule looks only at
    neighbouring tokens of the same row.  A lexicon of bounded size is
    inlined as a literal map, making this a narrow projection with no
    shuffle; a larger one goes through :func:`score_polarity_join`.
    """
    if not lexicon_size_ok(lexicon):
        return score_polarity_join(df, lexicon, clean, positive_above, negative_below, labels,
                                   polarity, label)
    lex = lexicon_map(lexicon)
    with_tokens = (df.withColumn("_tok", _clean_tokens(clean))
                   .withColumn("_ent", F.transform("_tok", lambda t: F.try_element_at(lex, t))))
    pol, lab = polarity_columns(F.col("_tok"), F.col("_ent"), positive_above, negative_below, labels)
    return with_tokens.withColumn(polarity, pol).withColumn(label, lab).drop("_tok", "_ent")


def score_polarity_join(df: DataFrame, lexicon: DataFrame, clean: str = "clean",
                        positive_above: float = 0.4, negative_below: float = 0.0,
                        labels: tuple[str, str, str] = ("positive", "negative", "neutral"),
                        polarity: str = "polarity", label: str = "predicted") -> DataFrame:
    """Lexicon scoring for lexicons too large to inline.

    Distinct clean texts are exploded into positioned tokens, joined to the
    lexicon by shuffle, regrouped per text (one text's tokens per group) and
    scored with the same rules; the scores are joined back on the text.
    """
    texts = df.select(F.col(clean).alias("_text")).distinct()
    tokens = texts.select("_text", F.posexplode(_clean_tokens("_text")).alias("pos", "token"))
    lex = lexicon.select(F.col("term").alias("token"),
                         _entry(F.col("polarity"), F.col("intensity"), F.col("is_modifier")).alias("e"))
    matched = tokens.join(lex, on="token", how="left")
    regrouped = (matched.groupBy("_text")
                 .agg(F.sort_array(F.collect_list(F.struct("pos", "token", "e"))).alias("_s"))
                 .select("_text", F.transform("_s", lambda x: x["token"]).alias("_tok"),
                         F.transform("_s", lambda x: x["e"]).alias("_ent")))
    pol, lab = polarity_columns(F.col("_tok"), F.col("_ent"), positive_above, negative_below, labels)
    scored = regrouped.select("_text", pol.alias(polarity), lab.alias(label))
    empty_pol, empty_lab = polarity_columns(F.array().cast("array<string>"),
                                            F.array().cast(f"array<{_ENTRY_DDL}>"),
                                            positive_above, negative_below, labels)
    joined = df.join(scored, df[clean].eqNullSafe(scored["_text"]), "left").drop("_text")
    return (joined.withColumn(polarity, F.coalesce(F.col(polarity), empty_pol))
            .withColumn(label, F.coalesce(F.col(label), empty_lab)))
