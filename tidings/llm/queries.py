"""Corpus jobs over a folder of tables, with production settings: f(spark, folder) -> DataFrame."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import backoff, chat, decontamination, embeddings, html, jaccard, manifest, mixing, quality, repair, repeats, secrets, sharding
from tidings.sources.tables import read_table


def speaker_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as each of its participants would hold it."""
    return chat.rotate_perspectives(read_table(spark, folder, "conversations"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = html.extract_main_text(read_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold secrets: counts and a digest of the fixed rules, and all spans."""
    documents = read_table(spark, folder, "documents")
    ratios = secrets.train_ratios(secrets.labelled_samples(documents))
    rows = secrets.find_secrets(documents, ratios)
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return rows.select("doc_id", *counts, F.sha2(secrets.span_list("base"), 256).alias("base_sha256"), secrets.span_list("spans").alias("spans"))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that the corpus holds more than once."""
    rows = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mix_to_target_weights(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a weighted mix of all sources takes from each document."""
    chosen = mixing.choose_copies(read_table(spark, folder, "documents"))
    return chosen.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose sets of 3-word shingles are at least 90 percent alike, as connected components."""
    return jaccard.link_similar(read_table(spark, folder, "documents"), shingle_words=3, min_percent=90)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, numbered without gaps in each."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    rows = sharding.assign_shards(documents).select(
        "doc_id", sharding.text_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "shard")
    rows = sharding.number_slots(rows)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, or its pieces in another order, with the figures of the match."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts of every document, and whether it stays."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train_quality_model(documents, read_table(spark, folder, "labels"))
    return documents.select("doc_id", quality.quality_of(spark, "text", model).alias("q")).select("doc_id", "q.*")


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model of the whole corpus."""
    return backoff.score_documents(read_table(spark, folder, "documents"))


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in the dataset's Merkle tree, tried on a copy in which every fifth text lost its capitals."""
    documents = read_table(spark, folder, "documents")
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    text = F.when(changed, lower).otherwise(F.col("text"))
    rows = manifest.build_manifest(documents, manifest.leaf_digest("doc_id", "source", "lang", "n_chars", text))
    beside = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    proved = rows.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
                         manifest.fold("claim", "proof").alias("folded_root"))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with their near copies, as connected components."""
    return embeddings.link_vectors(read_table(spark, folder, "embeddings"))


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Damage conversations in known ways, repair them, and report on each."""
    turns = read_table(spark, folder, "conversations")
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    key = F.concat_ws(":", *[F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("conv_id", "turn")])
    damage = F.crc32(key) % 20
    damaged = turns.where(damage != 0).select(
        "conv_id", "turn", F.when(damage == 4, "user").otherwise(role).alias("role"),
        F.when(damage == 1, "").when(damage == 2, F.regexp_replace(text, "[.!?]", "")).otherwise(text).alias("text"),
        F.explode(F.when(damage == 3, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))).alias("copy"))
    reports = repair.repair_conversations(damaged).where("report IS NOT NULL").select(F.col("conv_id").alias("repaired"), "report")
    every = turns.select("conv_id").distinct()
    joined = every.join(reports, every["conv_id"].eqNullSafe(reports["repaired"]), "left")
    counts = [F.coalesce(f"report.{c}", F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select("conv_id", *counts, F.coalesce("report.audit", F.lit("")).alias("audit"),
                         F.coalesce("report.sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
