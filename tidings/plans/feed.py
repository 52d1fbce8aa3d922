"""Batch jobs over the raw post feed (``feed_lines``).

Each job takes the session and the folder holding the tables and returns a
DataFrame; nothing is collected.  They all start from the same narrow
pipeline - parse, resolve, filter, clean - which Spark fuses with the scan
into whole-stage-codegen stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.config import spread
from tidings.functions import text as tx
from tidings.operators import labels as lb
from tidings.operators import posts as po
from tidings.operators import sentiment as se
from tidings.sources.tables import read_table


def feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "feed_lines"))


def parse_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed posts from raw lines; blank, malformed, control and null-truncated lines drop out."""
    return po.parse_posts(feed_lines(spark, base_dir))


def feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine table: every line that yields no post, with its reason and payload."""
    return po.rejected_lines(feed_lines(spark, base_dir))


def resolve_post_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """line_id, post_id, lang and the post's full text."""
    return po.resolve_posts(feed_lines(spark, base_dir))


def english_posts(spark: SparkSession, base_dir: str, lang: str = "en") -> DataFrame:
    """line_id, post_id, text of posts whose language tag is exactly ``lang``."""
    return po.filter_language(resolve_post_text(spark, base_dir), lang).select("line_id", "post_id", "text")


def track_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts (any language) whose text matches their own connection's track expression."""
    parsed = po.parse_lines(feed_lines(spark, base_dir)).filter(F.col("parse_outcome").isNull())
    matched = parsed.filter(po.matches_track(F.col("resolved_text"), F.col("track")))
    return matched.select("line_id", "post_id", F.col("resolved_text").alias("text"),
                          F.col("track").alias("topic"))


def feed_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per outcome, from blank and malformed through to kept."""
    outcomes = po.line_outcomes(feed_lines(spark, base_dir))
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))


def _text_step(spark: SparkSession, base_dir: str, step) -> DataFrame:
    resolved = resolve_post_text(spark, base_dir)
    return resolved.select("line_id", step(F.col("text")).alias("text"))


def fold_case(spark: SparkSession, base_dir: str) -> DataFrame:
    return _text_step(spark, base_dir, tx.fold_case)


def mask_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    return _text_step(spark, base_dir, tx.mask_urls)


def mask_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _text_step(spark, base_dir, tx.mask_mentions)


def unwrap_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    return _text_step(spark, base_dir, tx.unwrap_hashtags)


def strip_artifacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _text_step(spark, base_dir, tx.strip_artifacts)


def blank_non_ascii(spark: SparkSession, base_dir: str) -> DataFrame:
    return _text_step(spark, base_dir, tx.blank_non_ascii)


def strip_emoji(spark: SparkSession, base_dir: str) -> DataFrame:
    return _text_step(spark, base_dir, tx.strip_emoji)


def tokenize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    resolved = resolve_post_text(spark, base_dir)
    return resolved.select("line_id", tx.tokenize(F.col("text")).alias("tokens"))


def remove_stopwords(spark: SparkSession, base_dir: str, stop_words=None) -> DataFrame:
    tokens = tokenize_text(spark, base_dir)
    return tokens.select("line_id", tx.remove_stopwords(F.col("tokens"), stop_words).alias("tokens"))


def remove_emoticons(spark: SparkSession, base_dir: str) -> DataFrame:
    tokens = tokenize_text(spark, base_dir)
    return tokens.select("line_id", tx.remove_emoticons(F.col("tokens")).alias("tokens"))


def clean_posts(spark: SparkSession, base_dir: str, stop_words=None) -> DataFrame:
    """line_id and the cleaned text the live classifier sees."""
    resolved = resolve_post_text(spark, base_dir)
    return resolved.select("line_id", tx.clean_post(F.col("text"), stop_words).alias("clean"))


def kept_clean_posts(spark: SparkSession, base_dir: str, lang: str = "en") -> DataFrame:
    """Kept live posts (usable, English, tracked) with their clean text."""
    kept = po.kept_posts(feed_lines(spark, base_dir), lang)
    return kept.withColumn("clean", tx.clean_post(F.col("text")))


def kept_lines_model(spark: SparkSession, base_dir: str) -> se.NaiveBayesModel:
    """The live classifier, trained once on the whole review corpus."""
    return se.train_naive_bayes(read_table(spark, base_dir, "nb_reviews"))


def score_naive_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    """line_id, log_odds, p_pos, p_neg, label for every kept live post."""
    model = kept_lines_model(spark, base_dir)
    posts = kept_clean_posts(spark, base_dir)
    return se.score_naive_bayes(posts.select("line_id", "clean"), model)


def topic_hashtags(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags of each topic and how positive and negative their posts are."""
    posts = kept_clean_posts(spark, base_dir).select("line_id", "topic", "clean", po.hashtags(F.col("text")).alias("tags"))
    scored = se.score_naive_bayes(posts, kept_lines_model(spark, base_dir), keep=("topic", "tags"))
    return po.top_hashtags(scored, k)


def sentiment_by_author(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each topic's opinion by posts and by authors, so that busy accounts can be told from broad agreement."""
    kept = po.kept_posts(feed_lines(spark, base_dir), keep=("payload",))
    posts = kept.select("line_id", "topic", "user_id", F.sha2("payload", 256).alias("post"),
                        tx.clean_post(F.col("text")).alias("clean"))
    return lb.author_shares(se.score_naive_bayes(posts, kept_lines_model(spark, base_dir), keep=("topic", "user_id", "post")))


def post_polarity(spark: SparkSession, base_dir: str, positive_above: float = 0.0,
                  negative_below: float = 0.0) -> DataFrame:
    """line_id, topic, polarity, sentiment of kept live posts by lexicon polarity."""
    posts = kept_clean_posts(spark, base_dir)
    lexicon = read_table(spark, base_dir, "lexicon")
    scored = se.score_polarity(posts, lexicon, clean="clean", positive_above=positive_above,
                               negative_below=negative_below, labels=("Positive", "Negative", "Neutral"),
                               label="sentiment")
    return scored.select("line_id", "topic", "polarity", "sentiment")


def classifier_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """nb_label, lexicon_label, n over the kept live posts."""
    model = kept_lines_model(spark, base_dir)
    posts = kept_clean_posts(spark, base_dir).select("line_id", "clean")
    lexicon = read_table(spark, base_dir, "lexicon")
    # the lexicon label is a narrow projection, carried through the Naive Bayes scoring
    with_lexicon = se.score_polarity(posts, lexicon, clean="clean", label="lexicon_label")
    both = se.score_naive_bayes(with_lexicon, model, keep=("lexicon_label",))
    return (both.groupBy(F.col("label").alias("nb_label"), "lexicon_label")
            .agg(F.count(F.lit(1)).alias("n")))

