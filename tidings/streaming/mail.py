"""Spam scores of documents as they arrive, by term weights learned once.

``learn`` fits the inverse document frequencies on known documents and one
dictionary and stores them with the dictionary's weights as a small table.
``start_scoring`` loads that table and scores a stream.  Arrivals never change
it, so a document's score depends on nothing but its own text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.config import materialize, spread, work_dir
from tidings.functions.wordlists import SPAM_VOCABULARY
from tidings.operators import similarity as sim
from tidings.plans.spam import with_dictionary
from tidings.sources.tables import read_table, stream_table
from tidings.streaming.labels import run_to_end
from tidings.streaming.sinks import publish, read_epochs, read_published, write_epoch

MAIL_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("mailbox", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])
MODEL_SCHEMA = "term string, term_index int, df bigint, idf double, dictionary_weight double"
SCORE_SCHEMA = "doc_id string, cosine double, epoch bigint"


def learn(known: DataFrame, dictionaries: DataFrame, dict_id: str, model_path: str) -> None:
    """Store term, term_index, df, idf and dictionary_weight of every vocabulary term at ``model_path``."""
    corpus = with_dictionary(known, dictionaries, dict_id)
    terms = sim.vocabulary_terms(sim.prepared_text(F.col("text")))
    counted = materialize(corpus.select("is_dictionary", sim.count_vector(terms).alias("tf")))
    stats = sim.corpus_stats(counted)
    dictionary = counted.filter("is_dictionary").select(sim.weight_vector(F.col("tf"), stats.idf).alias("w")).first()
    weights = dictionary["w"] if dictionary else [0.0] * len(SPAM_VOCABULARY)
    rows = [(term, i, *values) for i, (term, *values) in enumerate(zip(SPAM_VOCABULARY, stats.df, stats.idf, weights))]
    publish(known.sparkSession.createDataFrame(rows, MODEL_SCHEMA), model_path)


def start_scoring(arriving: DataFrame, model_path: str, scores_path: str, checkpoint: str):
    """Score every arriving document once, to the end of the stream; a restart goes on where it stopped."""
    model = read_published(arriving.sparkSession, model_path, MODEL_SCHEMA).orderBy("term_index").collect()
    idf = [r["idf"] for r in model]
    dictionary = sim.literal_vector([r["dictionary_weight"] for r in model])

    def score(batch: DataFrame, epoch_id: int) -> None:
        counts = sim.count_vector(sim.vocabulary_terms(sim.prepared_text(F.col("text"))), [r["term"] for r in model])
        weighted = spread(batch).select("doc_id", counts.alias("tf")).select("doc_id", sim.weight_vector(F.col("tf"), idf).alias("w"))
        write_epoch(weighted.select("doc_id", sim.cosine(F.col("w"), dictionary).alias("cosine")), scores_path, epoch_id)

    return (arriving.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(score).trigger(availableNow=True).start())


def score_arriving_mail(spark: SparkSession, base_dir: str, since: str = "2026-03-16 00:00:00+00:00",
                        dict_id: str = "core") -> DataFrame:
    """doc_id, cosine to the dictionary of every document modified at or after ``since`` (or at an unknown time)."""
    root = work_dir(spark, "arriving-mail")
    known = F.coalesce(F.col("modified_at") < F.lit(since).cast("timestamp"), F.lit(False))
    learn(spread(read_table(spark, base_dir, "mail_docs").filter(known)),
          read_table(spark, base_dir, "spam_dictionaries"), dict_id, f"{root}/model.parquet")
    arriving = stream_table(spark, base_dir, "mail_docs", MAIL_SCHEMA).filter(~known)
    run_to_end(start_scoring(arriving, f"{root}/model.parquet", f"{root}/scores", f"{root}/checkpoint"))
    return read_epochs(spark, f"{root}/scores", SCORE_SCHEMA)
