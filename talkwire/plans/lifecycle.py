"""Jobs around the models: stream scoring, feature-table upserts, embeddings and language tags."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkwire import storage
from talkwire.functions import text as tx
from talkwire.operators import languages
from talkwire.operators import text_features as tf
from talkwire.operators import vectorize as vz
from talkwire.operators.embeddings import mean_vectors
from talkwire.plans import text_models as tm
from talkwire.session import work_path
from talkwire.sources import tables as tb
from talkwire.streaming import score_stream as ss


# ---------------------------------------------------------------- stream scoring

def score_comment_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Fit binary relevance on the training comments, then score comments_test as a file stream."""
    base = work_dir or work_path(spark, "score_comment_stream")
    model = tm.fit_nb_counts(tm.stored_train_rows(spark, data_dir))
    ss.run_scoring(
        spark, model, os.path.join(data_dir, "comments_test*.parquet"), os.path.join(base, "sink"), os.path.join(base, "checkpoint"),
    )
    return ss.read_sink(spark, os.path.join(base, "sink"))


# ---------------------------------------------------------------- feature table upserts

FEATURE_TABLE_COLUMNS = ["id", "comment_text", "num_words", "num_caps", "version"]


def small_feature_table(docs: DataFrame, emoji_names: DataFrame, version: str) -> DataFrame:
    """(id, decoded text, num_words, num_caps, version) for rows with a token."""
    base = tf.decoded_token_rows(docs, emoji_names)
    return base.select(
        "id",
        F.col("t").alias("comment_text"),
        F.size("_w").cast("int").alias("num_words"),
        tx.count_where(F.col("_w"), tx.is_caps_token).alias("num_caps"),
        F.lit(version).alias("version"),
    )


def read_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed snapshot of a feature table."""
    return storage.read_latest(spark, root)


def write_feature_table(df: DataFrame, root: str) -> DataFrame:
    """Publish ``df`` as the next snapshot and return it read back from storage."""
    return storage.publish(df, root)


def upsert_features(spark: SparkSession, root: str, batch_docs: DataFrame, emoji_names: DataFrame) -> DataFrame:
    """Merge a batch into the feature table by id: batch rows replace, new ids are added.

    Only the batch rows are featurised; the rest of the table is carried over by an
    anti-join. A batch holding several rows for one id keeps its last copy by key order
    (rows equal in id are expected to be equal). Re-running the same batch yields the
    same table.
    """
    current = read_feature_table(spark, root)
    batch = small_feature_table(batch_docs.dropDuplicates(["id"]), emoji_names, "batch")
    kept = current.join(batch_docs.select("id").distinct(), "id", "left_anti")
    merged = kept.unionByName(batch).select(*FEATURE_TABLE_COLUMNS)
    return write_feature_table(merged, root)


# ---------------------------------------------------------------- embeddings

def word_embeddings(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Learn word vectors from the comments and average them per comment over its learned words."""
    docs = tb.distinct_comments(tb.read_comments(spark, data_dir)).where(F.col("comment_text").isNotNull())
    return mean_vectors(docs.select("id", vz.word_terms(F.col("comment_text")).alias("words")), **options)


# ---------------------------------------------------------------- language tags

def language_detection(spark: SparkSession, data_dir: str, num_features: int = 1 << 18) -> DataFrame:
    """Tag each comment with a language learned from the labelled ``documents`` table.

    Character n-grams (1 to 3, inside word boundaries) are hashed into ``num_features`` buckets
    and a multinomial naive Bayes model is fitted on documents with a language.
    """
    labelled = spark.read.parquet(tb.table_path(data_dir, "documents")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull()
    )
    docs = tb.distinct_comments(tb.read_comments(spark, data_dir)).where(F.col("comment_text").isNotNull())
    return languages.tag(docs, languages.fit(labelled, num_features))
