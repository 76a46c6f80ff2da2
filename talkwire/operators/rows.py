"""Row-level jobs over the comment export: validation, slicing, projection and filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkwire import LABELS, storage
from talkwire.functions import text as tx
from talkwire.sources.tables import distinct_comments

ID_PATTERN = r"^[0-9a-f]{16}\z"
COMMENT_COLUMNS = ["id", "row_index", "comment_text", *LABELS]


def validation_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: null for a valid row, else the first failed check."""
    bad_label = F.lit(False)
    for label in LABELS:
        bad_label = bad_label | F.col(label).isNull() | ~F.col(label).isin(0, 1)
    reason = (
        F.when(F.col("id").isNull() | ~F.col("id").rlike(ID_PATTERN), F.lit("bad id"))
        .when(F.col("comment_text").isNull(), F.lit("null text"))
        .when(bad_label, F.lit("bad label"))
    )
    return df.withColumn("reason", reason)


def load_comments(comments: DataFrame, clean_path: str | None = None, quarantine_path: str | None = None):
    """Validate the export, drop exact repeats and split it into clean rows and a quarantine.

    Returns ``(clean, quarantine)``. When paths are given both tables are published as
    new snapshots (see ``talkwire.storage``) and the written clean table is returned, so
    later jobs start from storage rather than from this lineage.
    """
    checked = validation_reason(comments.dropDuplicates())
    clean = checked.where(F.col("reason").isNull()).select(*COMMENT_COLUMNS).dropDuplicates(["id"])
    quarantine = checked.where(F.col("reason").isNotNull())
    if quarantine_path:
        storage.publish(quarantine, quarantine_path)
    if clean_path:
        clean = storage.publish(clean, clean_path)
    return clean, quarantine


def first_n_rows(comments: DataFrame, n: int = 3000) -> DataFrame:
    """The first n distinct rows in saved order (row_index ascending).

    Copies share their row_index, so the n-th smallest distinct row_index bounds the
    answer. It is found from the row_index column alone (a top-k over a shuffle of
    8-byte keys); only rows at or below it, at most n distinct ones with their copies,
    are then de-duplicated and sorted.
    """
    firsts = comments.select("row_index").where(F.col("row_index").isNotNull()).distinct().orderBy("row_index").limit(n)
    bound = firsts.agg(F.max("row_index")).collect()[0][0]
    if bound is None:
        return comments.limit(0)
    return comments.where(F.col("row_index") <= F.lit(bound)).dropDuplicates().orderBy("row_index").limit(n)


def select_model_inputs(comments: DataFrame) -> DataFrame:
    """id, text and the six labels in chain order, for rows whose labels are all set."""
    cond = F.lit(True)
    for label in LABELS:
        cond = cond & F.col(label).isNotNull()
    return distinct_comments(comments).where(cond).select("id", "comment_text", *LABELS)


def filter_nonempty(comments: DataFrame) -> DataFrame:
    """Rows whose text holds at least one token (the guard for per-word ratios)."""
    return distinct_comments(comments).where(tx.has_token(F.col("comment_text"))).select("id", "comment_text")


def filter_valid_text(df: DataFrame) -> DataFrame:
    """Rows whose text is a string; empty strings stay."""
    return df.where(F.col("comment_text").isNotNull()).select("id", "comment_text")


def filter_by_label(comments: DataFrame, label: str = "toxic") -> DataFrame:
    """Texts of the comments carrying one label."""
    if label not in LABELS:
        raise ValueError(f"unknown label {label!r}")
    return (
        distinct_comments(comments)
        .where((F.col(label) == 1) & F.col("comment_text").isNotNull())
        .select("id", "comment_text")
    )
