"""Jobs that apply the operators of this package to a folder of tables and return checkable digests."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkwire.llm import chat_format, decontaminate, exact_dedup, jaccard_join, line_dedup, lm_score, phrases, pii, repeat_dedup, sentencepiece, topk_search, toxicity


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; ``held_out`` marks the last quarter."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit(docs, read(spark, data_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                                              (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "toxic_spans")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    both = sentencepiece.decode_texts(sentencepiece.encode_texts(docs))
    return both.select("doc_id", "piece_ids", F.size("piece_ids").cast("long").alias("n_pieces"),
                       F.col("decoded").eqNullSafe(F.replace("text", F.lit(sentencepiece.SPACE), F.lit(" "))).alias("round_trip"))


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with invented stand-ins for personal data and secrets, and where they stand.

    The setting ``spark.talkwire.secret`` keys the stand-ins. Without it each run draws a key of its own, and so
    gives other stand-ins.
    """
    secret = hashlib.sha256(spark.conf.get("spark.talkwire.secret", secrets.token_hex(32)).encode()).digest()
    return pii.replace_entities(read(spark, data_dir, "documents").select("doc_id", "text"), secret)


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many of them were dropped as shared, and a digest of what stays."""
    kept = line_dedup.drop_shared_lines(read(spark, data_dir, "documents"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text), then read turns and learned text back from the formatted text."""
    events = turns.withColumns({"seq": F.col("turn"), "kind": F.lit("message")})
    shown = chat_format.render(chat_format.fold_events(events))
    back = chat_format.read_turns(F.col("formatted"))
    learned = chat_format.read_learned(F.col("formatted"), F.col("loss_mask"))
    as_text = F.concat_ws("", F.transform("back", lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))))
    return shown.withColumns({"back": back, "learned": learned}).select(
        "conv_id", F.size("back").cast("long").alias("n_turns"), F.sha2(as_text, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those that lie in benchmark passages, and the benchmark items they come from."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    marked = decontaminate.mark_benchmark_words(docs, read(spark, data_dir, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, the five others with the highest inner product of quantised vectors."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", topk_search.quantize(F.col("embedding")).alias("vector"))
    return topk_search.top_k(vectors, F.col("vec_id") % 50 == 0)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by a Jaccard similarity of 0.9 or more of their three-word shingles."""
    return jaccard_join.similar_documents(read(spark, data_dir, "documents"), words_in=3, percent=90)


def repeated_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes removed because a 200-byte string around them occurs elsewhere, and a digest of the rest."""
    kept = repeat_dedup.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words and how well a network trained on all documents foresees each from both sides."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    common = lm_score.common_words(docs)
    scored = lm_score.score(docs, common, lm_score.train(docs, common))
    return scored.select("doc_id", "n_scored", "log_likelihood", F.try_divide("log_likelihood", "n_scored").alias("mean_log_likelihood"))


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: which of all documents with its text, white space aside, stays, and how many there are."""
    return exact_dedup.find_copies(read(spark, data_dir, "documents"))


def phrases_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language whose words hold together best."""
    return phrases.collocations(read(spark, data_dir, "documents"))
