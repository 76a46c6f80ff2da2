"""Score comments arriving as files with a fitted binary-relevance model.

The stream reads Parquet files with a declared schema, tracks progress in a checkpoint
folder and writes every micro-batch to its own sink folder named after the batch id.
A restart from the checkpoint re-runs at most the unfinished batch with the same id
and the same files; a batch whose folder is already committed is skipped, and an
attempt that died before committing is left aside and written again under a fresh
name. Readers take committed folders only, so the sink holds exactly one row per
scored comment: no gaps, no repeats, and nothing is ever deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkwire import LABELS, storage
from talkwire.operators import evaluate as ev
from talkwire.operators import naive_bayes as nb
from talkwire.operators import vectorize as vz
from talkwire.sources.tables import COMMENTS_TEST_SCHEMA


def score_batch(model: nb.ComplementNBModel, batch: DataFrame, t: float = 0.5) -> DataFrame:
    """(id, six 0/1 labels) for rows of a batch with non-null text."""
    rows = batch.where(F.col("comment_text").isNotNull()).select("id", "comment_text")
    probs = nb.binary_relevance_probs(model, nb.text_sums(model, rows, vz.word_terms))
    return probs.select("id", *[ev.threshold(F.col(f"prob_{l}"), t).alias(l) for l in LABELS])


def comment_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet", files_per_trigger: int = 1000) -> DataFrame:
    return (
        spark.readStream.schema(COMMENTS_TEST_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )


def run_scoring(
    spark: SparkSession,
    model: nb.ComplementNBModel,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    glob: str = "*.parquet",
    files_per_trigger: int = 1000,
) -> None:
    """Drain the files now present under ``source_dir`` (a folder or a pattern of folders and files) into ``sink_dir`` and stop."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        prefix = f"batch={batch_id}"
        for name in storage.child_names(spark, sink_dir):
            if (name == prefix or name.startswith(prefix + "-")) and storage.committed(spark, os.path.join(sink_dir, name)):
                return
        target = os.path.join(sink_dir, f"{prefix}-{uuid.uuid4().hex[:8]}")
        score_batch(model, batch).write.mode("errorifexists").parquet(target)

    query = (
        comment_stream(spark, source_dir, glob, files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Union of the committed batch folders of a sink."""
    folders = [
        os.path.join(sink_dir, n)
        for n in sorted(storage.child_names(spark, sink_dir))
        if n.startswith("batch=") and storage.committed(spark, os.path.join(sink_dir, n))
    ]
    if not folders:
        return spark.createDataFrame([], "id string, " + ", ".join(f"{l} int" for l in LABELS))
    return spark.read.parquet(*folders).select("id", *LABELS)
