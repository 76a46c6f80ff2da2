"""Drop lines that many documents share, such as licence lines, menus and templates.

Everything runs as DataFrame expressions. Lines travel as two 64-bit hashes with their document
and position, never as text, so the shuffles stay small next to the documents. Counting is
pre-aggregated on the map side, so a line that sits in every document costs one row per task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
NEVER = -1
# A shared line meets its occurrences in this many parts, so that one line found in a third of all
# documents is no task's whole load.
PARTS = 16


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z alone; letters outside ASCII stay as they are."""
    mapped = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(mapped)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", NEVER)


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Remove lines found in ``min_docs`` documents or more, except in the largest id that holds them.

    A line's key is the line without blanks at its ends, with A-Z in lower case. Keys shorter than
    ``min_chars`` code points are never removed. Returns every input row with the text rebuilt from
    the lines that stay, in order, plus ``n_lines`` (before removal) and ``n_dropped``; input columns
    of those two names are replaced.

    Null and empty texts are one empty line and stay null or empty. Rows that share an id count as
    one document. Rows with a null id keep all their lines and count for no key. An empty table
    gives an empty result.
    """
    row = docs.withColumn("_text_hash", F.xxhash64(text_col))
    line = F.btrim(F.col("_line"), F.lit(BLANKS))
    keyed = (
        row.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("_id"), "_text_hash", F.posexplode(_lines(F.col(text_col))).alias("_pos", "_line"))
        .where(F.char_length(F.col("_line")) >= min_chars)
        .select("_id", "_text_hash", "_pos", line.alias("_line"))
        .where(F.char_length("_line") >= min_chars)
        .withColumn("_line", ascii_lower(F.col("_line")))
        .select("_id", "_text_hash", "_pos", F.xxhash64("_line").alias("_k1"),
                F.xxhash64(F.lit(min_chars), "_line").alias("_k2"))
    )
    shared = (
        keyed.groupBy("_k1", "_k2", "_id").agg(F.lit(1).alias("_one"))
        .groupBy("_k1", "_k2").agg(F.count("_one").alias("_docs"), F.max("_id").alias("_keeper"))
        .where(F.col("_docs") >= min_docs).drop("_docs")
    )
    part = F.pmod(F.xxhash64("_id", "_pos"), F.lit(PARTS)).cast("int")
    shared = shared.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    dropped = (
        keyed.withColumn("_part", part).join(shared, ["_k1", "_k2", "_part"]).where(F.col("_id") != F.col("_keeper"))
        .groupBy("_id", "_text_hash").agg(F.collect_set("_pos").alias("_gone"))
        .withColumnRenamed("_text_hash", "_gone_hash")
    )
    lines = _lines(F.col(text_col))
    places = F.array_except(F.sequence(F.lit(0), F.size("_all") - 1), F.col("_gone"))
    kept = F.concat_ws("\n", F.transform(places, lambda i: F.get(F.col("_all"), i)))
    rebuilt = F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(kept)
    return (
        row.join(dropped, (F.col(id_col) == F.col("_id")) & (F.col("_text_hash") == F.col("_gone_hash")), "left")
        .withColumn("_all", lines)
        .withColumns({text_col: rebuilt, "n_lines": F.size("_all").cast("long"),
                      "n_dropped": F.coalesce(F.size("_gone"), F.lit(0)).cast("long")})
        .drop("_text_hash", "_gone_hash", "_id", "_all", "_gone")
    )
