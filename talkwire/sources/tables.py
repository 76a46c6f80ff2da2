"""Typed readers for the comment tables and the lexicons.

Every reader takes the folder that holds the tables and applies a declared schema,
so a drifted file fails loudly instead of being silently re-typed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkwire import LABELS

COMMENTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("row_index", T.LongType()),
        T.StructField("comment_text", T.StringType()),
    ]
    + [T.StructField(label, T.IntegerType()) for label in LABELS]
)

COMMENTS_TEST_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("comment_text", T.StringType())]
)

TEST_LABELS_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType())] + [T.StructField(label, T.IntegerType()) for label in LABELS]
)

LEXICON_SCHEMAS = {
    "stop_words": T.StructType([T.StructField("word", T.StringType())]),
    "emoticons": T.StructType(
        [
            T.StructField("pattern", T.StringType()),
            T.StructField("mood", T.StringType()),
            T.StructField("weight", T.IntegerType()),
        ]
    ),
    "slang": T.StructType(
        [
            T.StructField("entry_no", T.LongType()),
            T.StructField("token", T.StringType()),
            T.StructField("replacement", T.StringType()),
        ]
    ),
    "emoji_names": T.StructType([T.StructField("emoji", T.StringType()), T.StructField("name", T.StringType())]),
    "sentiment_words": T.StructType([T.StructField("word", T.StringType()), T.StructField("score", T.IntegerType())]),
    "verb_forms": T.StructType([T.StructField("form", T.StringType()), T.StructField("lemma", T.StringType())]),
    "word_tags": T.StructType([T.StructField("word", T.StringType()), T.StructField("tag", T.StringType())]),
    "spelling_ranks": T.StructType([T.StructField("word", T.StringType()), T.StructField("rank", T.LongType())]),
}

TABLE_SCHEMAS = {
    "comments": COMMENTS_SCHEMA,
    "comments_test": COMMENTS_TEST_SCHEMA,
    "test_labels": TEST_LABELS_SCHEMA,
    **LEXICON_SCHEMAS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema (or as stored when none is declared)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comments")


def read_comments_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comments_test")


def read_test_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_labels")


def read_lexicon(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if name not in LEXICON_SCHEMAS:
        raise ValueError(f"unknown lexicon {name!r}")
    return read_table(spark, data_dir, name)


def read_comments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw training export from CSV: header row, quoted multi-line text, declared schema.

    A multi-line CSV cannot be split across tasks, so convert it to Parquet once and
    read that for every later job.
    """
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .schema(COMMENTS_SCHEMA)
        .csv(path)
    )


def write_comments_csv(df: DataFrame, path: str) -> None:
    """Write a comment table as a quoted, multi-line-safe CSV export with a header row."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def distinct_comments(comments: DataFrame) -> DataFrame:
    """One row per id. Rows equal in id are copies of each other, so any copy may be kept.

    The aggregate hashes on id, which also co-locates every later per-document step.
    """
    return comments.dropDuplicates(["id"])


def labelled_rows(comments: DataFrame) -> DataFrame:
    """Training rows: one per id, non-null text and all six labels set."""
    cond = F.col("comment_text").isNotNull()
    for label in LABELS:
        cond = cond & F.col(label).isNotNull()
    return distinct_comments(comments).where(cond)


def scoring_rows(comments_test: DataFrame) -> DataFrame:
    """Rows to score: comments_test rows with non-null text."""
    return comments_test.where(F.col("comment_text").isNotNull()).select("id", "comment_text")
