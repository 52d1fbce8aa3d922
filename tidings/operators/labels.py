"""Label-stream messages -> one record per label line, and label rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_label_lines(messages: DataFrame, payload: str = "payload",
                      keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """One row per non-empty line of each message.

    The payload splits at every line feed; one carriage return at the end of
    a piece is removed; pieces that are then empty are dropped; a last piece
    without a line feed counts.  ``line_no`` is the 1-based position among
    the pieces before dropping.  No trimming, no case change.  Stateless, so
    it runs unchanged on a stream.
    """
    pieces = messages.select(*keep, F.posexplode(F.split(F.col(payload), "\n", -1)).alias("pos", "piece"))
    label = F.when(F.endswith(F.col("piece"), F.lit("\r")),
                   F.expr("substring(piece, 1, length(piece) - 1)")).otherwise(F.col("piece"))
    return (pieces.select(*keep, (F.col("pos") + 1).cast("int").alias("line_no"), label.alias("label"))
            .filter(F.col("label") != ""))


def label_counts(labels: DataFrame, label: str = "label", keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows per label (and extra keys); partial counts are combined map-side."""
    return labels.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("n"))


def top_k(counts: DataFrame, k: int = 10, order: tuple[str, ...] = ("label",),
          with_rank: bool = False) -> DataFrame:
    """The ``k`` rows first by ``n`` descending, then by ``order`` ascending.

    Planned as a bounded top-k (TakeOrderedAndProject): each partition keeps
    its own ``k`` best rows and only those reach the final merge.  The rank is
    added over at most ``k`` rows.
    """
    ordering = [F.col("n").desc()] + [F.col(c).asc() for c in order]
    top = counts.orderBy(*ordering).limit(k)
    if not with_rank:
        return top
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)).cast("int"))


def ranked_series(top: DataFrame, label: str = "label", order: tuple[str, ...] = ("label",)) -> DataFrame:
    """A ranking as one row of aligned arrays: ``labels`` and ``counts``.

    ``top`` holds at most ``k`` rows, so the single collected list is bounded.
    An empty ranking gives empty arrays.
    """
    keys = [(-F.col("n")).alias("neg_n")] + [F.col(c) for c in order]
    packed = top.agg(F.sort_array(F.collect_list(F.struct(*keys, F.col(label).alias("_label"),
                                                          F.col("n").alias("_n")))).alias("s"))
    return packed.select(
        F.coalesce(F.transform("s", lambda e: e["_label"]), F.array().cast("array<string>")).alias("labels"),
        F.coalesce(F.transform("s", lambda e: e["_n"]), F.array().cast("array<bigint>")).alias("counts"),
    )


def author_shares(posts: DataFrame, labels: tuple[str, ...] = ("Positive", "Negative", "Neutral")) -> DataFrame:
    """topic, sentiment, posts, authors, post_share, author_share: opinion with one vote per author and topic.

    ``posts`` has topic, post, user_id and label.  Rows of one topic with the
    same text in ``post`` are one post, delivered again.  A vote is divided
    evenly among its author's posts in the topic; a post without user_id is an
    author of its own.
    """
    once = (posts.groupBy("topic", "post")
            .agg(F.first("user_id").cast("string").alias("user"), F.first("label").alias("label")))
    # one row per author however much they post, counted before the shuffle
    authors = once.groupBy("topic", F.coalesce("user", "post").alias("author")).agg(
        F.count("*").alias("all"),
        F.array(*[F.struct(F.lit(v).alias("sentiment"), F.count_if(F.col("label") == v).alias("n")) for v in labels]).alias("per_label"))
    votes = authors.select("topic", "all", F.posexplode(F.filter("per_label", lambda v: v["n"] > 0)).alias("place", "vote"))
    counts = votes.groupBy("topic", "vote.sentiment").agg(
        F.sum("vote.n").alias("posts"), F.count("*").alias("authors"),
        F.sum(F.col("vote.n") / F.col("all")).alias("votes"), F.count_if(F.col("place") == 0).alias("voters"))
    topic = Window.partitionBy("topic")
    return counts.select("topic", "sentiment", "posts", "authors",
                         (F.col("posts") / F.sum("posts").over(topic)).alias("post_share"),
                         (F.col("votes") / F.sum("voters").over(topic)).alias("author_share"))
