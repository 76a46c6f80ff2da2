"""Spelling: ranked dictionaries from word counts and corrections within two edits.

An edit deletes a letter, swaps two adjacent letters, or replaces / inserts a letter
a-z. A word's correction comes from the nearest non-empty tier (known word, one edit,
two edits), taking the dictionary word of lowest rank in that tier.

Candidates are found by a symmetric-deletion equi-join: every word and every
dictionary word is expanded into the strings left after deleting up to two letters,
and words meet dictionary entries that share such a key. Two words within two edits
always share a key, so the join misses nothing; each candidate pair is then checked
with Spark's Levenshtein bound (two edits are at most four Levenshtein steps) and
finally with the exact Damerau distance in an Arrow-batched function. Distinct corpus
words are small and few compared with the documents, and the dictionary is fixed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkwire import storage
from talkwire.functions import text as tx

ALPHA_RUN = r"[a-z]+"
MAX_EDITS = 2


def corpus_words(texts: DataFrame, text_col: str = "comment_text") -> DataFrame:
    """Occurrences of a-z runs of the lower-cased text: (word) one row per occurrence."""
    return texts.select(F.explode(F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(ALPHA_RUN), F.lit(0))).alias("word"))


def word_rank_table(texts: DataFrame, text_col: str = "comment_text") -> DataFrame:
    """(word, occurrences, rank): rank 0 for the most frequent word, ties by word.

    Ranks come from a global sort numbered with zipWithIndex, which counts each sorted
    partition and offsets it, instead of a single-task window.
    """
    counts = corpus_words(texts, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    ordered = counts.orderBy(F.desc("occurrences"), F.asc("word"))
    numbered = ordered.rdd.zipWithIndex().map(lambda r: (r[0].word, int(r[0].occurrences), int(r[1])))
    schema = T.StructType(
        [T.StructField("word", T.StringType()), T.StructField("occurrences", T.LongType()), T.StructField("rank", T.LongType())]
    )
    return texts.sparkSession.createDataFrame(numbered, schema)


def deletion_keys(word: Column, depth: int = MAX_EDITS) -> Column:
    """The word and every string left after deleting 1..depth letters (distinct)."""
    keys = F.array(word)
    level = F.array(word)
    for _ in range(depth):
        level = F.array_distinct(
            F.flatten(
                F.transform(
                    level,
                    lambda w: F.transform(
                        F.sequence(F.lit(1), F.greatest(F.length(w), F.lit(1))),
                        lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w))),
                    ),
                )
            )
        )
        keys = F.concat(keys, level)
    return F.array_distinct(keys)


def damerau_distance(a: str, b: str) -> int:
    """Unrestricted Damerau-Levenshtein distance (insert, delete, replace, adjacent swap)."""
    inf = len(a) + len(b)
    d = [[0] * (len(b) + 2) for _ in range(len(a) + 2)]
    d[0][0] = inf
    for i in range(len(a) + 1):
        d[i + 1][0] = inf
        d[i + 1][1] = i
    for j in range(len(b) + 1):
        d[0][j + 1] = inf
        d[1][j + 1] = j
    last_row = {}
    for i in range(1, len(a) + 1):
        last_col = 0
        for j in range(1, len(b) + 1):
            i1 = last_row.get(b[j - 1], 0)
            j1 = last_col
            cost = 1
            if a[i - 1] == b[j - 1]:
                cost = 0
                last_col = j
            d[i + 1][j + 1] = min(
                d[i][j] + cost,
                d[i + 1][j] + 1,
                d[i][j + 1] + 1,
                d[i1][j1] + (i - i1 - 1) + 1 + (j - j1 - 1),
            )
        last_row[a[i - 1]] = i
    return d[len(a) + 1][len(b) + 1]


@F.pandas_udf(T.IntegerType())
def damerau_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    """Null where ``b`` is null."""
    return pd.Series([damerau_distance(x, y) if isinstance(y, str) else None for x, y in zip(a, b)], dtype="Int32")


def spelling_suggestions(words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(word, correction, tier) for each distinct word of ``words`` (column ``word``).

    ``dictionary`` holds (word, rank); lower rank is better. Known words and words without a
    near dictionary word stay in the outer joins, so that the distinct words are found once.
    """
    dic = dictionary.select(F.col("word").alias("dword"), F.col("rank"))
    max_len = dic.agg(F.max(F.length("dword"))).collect()[0][0] or 0
    listed = dic.select(F.col("dword").alias("listed"))
    distinct = words.select("word").distinct().join(listed, F.col("word") == F.col("listed"), "left")
    unknown = F.col("listed").isNull() & (F.length("word") <= max_len + MAX_EDITS)
    wkeys = distinct.select("word", "listed", F.explode_outer(F.when(unknown, deletion_keys(F.col("word")))).alias("wkey"))
    dkeys = dic.select("dword", "rank", F.explode(deletion_keys(F.col("dword"))).alias("key"))
    near = (
        (F.col("wkey") == F.col("key"))
        & (F.abs(F.length("word") - F.length("dword")) <= MAX_EDITS)
        & (F.levenshtein("word", "dword", 2 * MAX_EDITS) >= 0)
    )
    pairs = wkeys.join(dkeys, near, "left").select("word", "listed", "dword", "rank")
    scored = pairs.withColumn("tier", damerau_udf("word", "dword"))
    best = scored.groupBy("word", "listed").agg(
        F.min_by(F.struct("tier", "dword"), F.when(F.col("tier") <= MAX_EDITS, F.struct("tier", "rank", "dword"))).alias("b")
    )
    return best.select(
        "word",
        F.coalesce(F.col("b.dword"), F.col("word")).alias("correction"),
        F.when(F.col("listed").isNotNull(), 0).otherwise(F.coalesce(F.col("b.tier"), F.lit(3))).cast("int").alias("tier"),
    )


def apply_spelling(docs: DataFrame, corrections: DataFrame, text_col: str = "comment_text") -> DataFrame:
    """(id, corrected_text): lower-cased tokens, a-z tokens replaced by their correction."""
    toks = docs.select("id", F.posexplode(tx.tokens(F.lower(F.col(text_col)))).alias("pos", "tok"))
    fix = corrections.where(F.col("word").rlike("^[a-z]+$") & (F.col("word") != F.col("correction")))
    # Stored, so that Spark knows the table's size and sends it to all tasks while it is small.
    fix = storage.stored(fix.select(F.col("word").alias("_w"), "correction"), "spelling-changes")
    joined = toks.join(fix, toks["tok"] == fix["_w"], "left").select("id", "pos", F.coalesce("correction", "tok").alias("tok"))
    return joined.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("pos", "tok"))).alias("_t")).select(
        "id", F.array_join(F.transform("_t", lambda s: s["tok"]), " ").alias("corrected_text")
    )
