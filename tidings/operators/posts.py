"""Raw feed lines -> typed posts -> resolved text, with a reason for every reject.

Each feed line gets exactly one outcome, the first that applies:

``blank`` (empty or white space only), ``malformed`` (not a JSON object),
``control`` (no ``truncated`` key), ``null_truncated`` (``truncated`` null or
not a boolean), ``missing_text`` (the field the resolution rules pick is
absent or null), ``not_english`` (language tag other than the wanted one),
``not_tracked`` (text does not match the connection's track expression),
else ``kept``.

All of it is a single narrow projection (one JSON parse per line, a second
key scan only for the few lines whose ``truncated`` did not parse), so it
pipelines with the scan and works unchanged on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.functions.text import WORD_CHARS, WS, fold_case, mask_mentions, mask_urls
from tidings.functions.wordlists import PLACEHOLDERS

REJECT_REASONS = ["blank", "malformed", "control", "null_truncated", "missing_text"]
OUTCOMES = REJECT_REASONS + ["not_english", "not_tracked", "kept"]

_USER = T.StructType([T.StructField("id", T.LongType())])
_EXTENDED = T.StructType([T.StructField("full_text", T.StringType())])

POST_SCHEMA = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("truncated", T.BooleanType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", _USER),
    T.StructField("extended_tweet", _EXTENDED),
    T.StructField("retweeted_status", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("truncated", T.BooleanType()),
        T.StructField("extended_tweet", _EXTENDED),
    ])),
    T.StructField("_corrupt", T.StringType()),
])

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}


def _is_blank(payload: Column) -> Column:
    return F.regexp_like(payload, F.lit(rf"(?U)^[{WS}]*\z"))


def resolved_text(truncated: Column, is_retweet: Column, text: Column, full_text: Column,
                  rt_truncated: Column, rt_text: Column, rt_full_text: Column) -> Column:
    """The post's full text among the truncation and retweet cases.

    A truncated post takes the extended text of its retweeted post or of
    itself; an untruncated retweet takes the retweeted post's extended text
    when that post was truncated, else its short text; otherwise the post's
    own text.  An extended text on an untruncated post is ignored.
    """
    return (F.when(truncated & is_retweet, rt_full_text)
            .when(truncated, full_text)
            .when(is_retweet & F.coalesce(rt_truncated, F.lit(False)), rt_full_text)
            .when(is_retweet, rt_text)
            .otherwise(text))


def parse_lines(lines: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the parsed post columns and a ``parse_outcome`` to every line.

    ``parse_outcome`` is one of the reject reasons or null for a usable post.
    Typed columns: post_id, lang, truncated, text, full_text, user_id,
    created_at, is_retweet, rt_id, rt_truncated, rt_text, rt_full_text and
    the resolved ``resolved_text``.
    """
    raw = F.col(payload)
    # as the only element of a list, an object followed by other text is malformed
    listed = F.from_json(F.concat(F.lit("["), raw, F.lit("]")), T.ArrayType(POST_SCHEMA), _JSON_OPTIONS)
    j = F.filter(listed, lambda post: F.size(listed) == 1)
    # produce the parsed struct through a one-row generator: a filter on it is
    # then applied above the parse instead of being pushed below it with the
    # parse copied into the filter, which would parse every line twice
    parsed = lines.select("*", F.explode_outer(j).alias("_j"))
    keys = F.json_object_keys(F.trim(raw))
    is_retweet = F.col("_j.retweeted_status").isNotNull()
    created = F.try_to_timestamp(F.substring(F.col("_j.created_at"), 5, 64),
                                 F.lit("MMM dd HH:mm:ss Z yyyy"))
    resolved = resolved_text(F.col("_j.truncated"), is_retweet, F.col("_j.text"),
                             F.col("_j.extended_tweet.full_text"),
                             F.col("_j.retweeted_status.truncated"),
                             F.col("_j.retweeted_status.text"),
                             F.col("_j.retweeted_status.extended_tweet.full_text"))
    outcome = (F.when(_is_blank(raw), F.lit("blank"))
               .when(F.col("_j.truncated").isNull(),
                     F.when(keys.isNull() | F.col("_j").isNull(), F.lit("malformed"))
                     .when(~F.array_contains(keys, "truncated"), F.lit("control"))
                     .otherwise(F.lit("null_truncated")))
               .when(resolved.isNull(), F.lit("missing_text")))
    return parsed.select(
        *[c for c in lines.columns],
        F.col("_j.id").alias("post_id"),
        F.col("_j.lang").alias("lang"),
        F.col("_j.truncated").alias("truncated"),
        F.col("_j.text").alias("text"),
        F.col("_j.extended_tweet.full_text").alias("full_text"),
        F.col("_j.user.id").alias("user_id"),
        created.alias("created_at"),
        is_retweet.alias("is_retweet"),
        F.col("_j.retweeted_status.id").alias("rt_id"),
        F.col("_j.retweeted_status.truncated").alias("rt_truncated"),
        F.col("_j.retweeted_status.text").alias("rt_text"),
        F.col("_j.retweeted_status.extended_tweet.full_text").alias("rt_full_text"),
        resolved.alias("resolved_text"),
        outcome.alias("parse_outcome"),
    )


PARSED_POST_COLUMNS = ["line_id", "post_id", "lang", "truncated", "text", "full_text", "user_id",
                       "created_at", "is_retweet", "rt_id", "rt_truncated", "rt_text",
                       "rt_full_text"]


def parse_posts(lines: DataFrame) -> DataFrame:
    """Typed posts: lines whose payload is a JSON object with a boolean ``truncated``."""
    parsed = parse_lines(lines)
    return (parsed.filter(F.col("parse_outcome").isNull()
                          | (F.col("parse_outcome") == "missing_text"))
            .select(*PARSED_POST_COLUMNS))


def resolve_posts(lines: DataFrame) -> DataFrame:
    """line_id, post_id, lang and the resolved text of every usable post."""
    parsed = parse_lines(lines)
    return (parsed.filter(F.col("parse_outcome").isNull())
            .select("line_id", "post_id", "lang", F.col("resolved_text").alias("text")))


def filter_language(df: DataFrame, lang: str = "en") -> DataFrame:
    """Keep rows whose language tag equals ``lang`` exactly."""
    return df.filter(F.col("lang") == F.lit(lang))


def track_alternatives(track: Column) -> Column:
    """A track expression as array<array<string>>: OR over commas, AND over spaces."""
    alternatives = F.transform(
        F.split(track, ","),
        lambda alt: F.filter(F.split(alt, " "), lambda w: w != F.lit("")))
    return F.filter(alternatives, lambda alt: F.size(alt) > 0)


def matches_track(text: Column, track: Column) -> Column:
    """True when some alternative of ``track`` has all its words in ``text``.

    Words of the text are maximal runs of letters, digits and underscores,
    compared without regard to case, so ``#Zorvex`` and ``ZORVEX!`` contain
    ``zorvex`` while ``zorvexes`` does not.
    """
    body = F.coalesce(text, F.lit(""))

    def contains_word(w: Column) -> Column:
        # one case-insensitive scan of the text per track word, bounded by
        # non-word characters on both sides; no word array is built
        pattern = F.concat(F.lit(rf"(?iu)(?<![{WORD_CHARS}])\Q"), w, F.lit(rf"\E(?![{WORD_CHARS}])"))
        return F.regexp_like(w, F.lit(rf"^[{WORD_CHARS}]+$")) & F.regexp_like(body, pattern)

    return F.exists(track_alternatives(track), lambda alt: F.forall(alt, contains_word))


def filter_track(df: DataFrame, text: str = "text", track: str = "track") -> DataFrame:
    """Keep rows whose text matches the row's own track expression."""
    return df.filter(matches_track(F.col(text), F.col(track)))


def line_outcomes(lines: DataFrame, lang: str = "en") -> DataFrame:
    """Every line with its outcome (see module doc) and the parsed columns."""
    parsed = parse_lines(lines)
    outcome = (F.when(F.col("parse_outcome").isNotNull(), F.col("parse_outcome"))
               .when(F.col("lang").isNull() | (F.col("lang") != F.lit(lang)), F.lit("not_english"))
               .when(~matches_track(F.col("resolved_text"), F.col("track")), F.lit("not_tracked"))
               .otherwise(F.lit("kept")))
    return parsed.withColumn("outcome", outcome)


def kept_posts(lines: DataFrame, lang: str = "en", keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines that become live posts: usable, in ``lang`` and matching their track.

    Columns: line_id, post_id, topic (the track value), received_at,
    created_at, user_id, text (resolved, uncleaned) and those in ``keep``.
    """
    return kept_from_parsed(parse_lines(lines), lang, keep)


def kept_from_parsed(parsed: DataFrame, lang: str = "en", keep: tuple[str, ...] = ()) -> DataFrame:
    """:func:`kept_posts` over the output of :func:`parse_lines`."""
    kept = (parsed.filter(F.col("parse_outcome").isNull())
            .filter(F.col("lang") == F.lit(lang))
            .filter(matches_track(F.col("resolved_text"), F.col("track"))))
    return kept.select("line_id", "post_id", F.col("track").alias("topic"), "received_at", "created_at", "user_id",
                       F.col("resolved_text").alias("text"), *keep)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that yield no post, with the reason; nothing is dropped silently."""
    return rejects_from_parsed(parse_lines(lines))


def rejects_from_parsed(parsed: DataFrame) -> DataFrame:
    """:func:`rejected_lines` over the output of :func:`parse_lines`."""
    return (parsed.filter(F.col("parse_outcome").isNotNull())
            .select("line_id", F.col("parse_outcome").alias("reason"), "payload", "received_at"))


def hashtags(text: Column) -> Column:
    """The distinct hashtags of a text, lower-cased and without their #; masked links and mentions are none."""
    masked = mask_mentions(mask_urls(fold_case(text)))
    tags = F.regexp_extract_all(masked, F.lit(rf"#([{WORD_CHARS}]+)"), 1)
    return F.array_distinct(F.filter(tags, lambda t: ~t.isin(*PLACEHOLDERS)))


def top_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """topic, rank, tag, n, positive, negative of the ``k`` tags with most posts in each topic.

    ``posts`` has topic, tags and label; equal counts rank by tag.
    """
    counts = posts.select("topic", "label", F.explode("tags").alias("tag")).groupBy("topic", "tag").agg(
        F.count("*").alias("n"),
        F.avg((F.col("label") == "Positive").cast("int")).alias("positive"),
        F.avg((F.col("label") == "Negative").cast("int")).alias("negative"))
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(F.col("n").desc(), "tag"))
    return counts.withColumn("rank", rank).filter(F.col("rank") <= k).select("topic", "rank", "tag", "n", "positive", "negative")
