"""Tell the language of texts by their characters, with multinomial naive Bayes over hashed runs of characters.

Tasks count the runs of the texts they read. Only sums per language and bucket are gathered, so what is sent around
depends on the number of languages and buckets and not on the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkwire.operators.vectorize import bags, char_wb_runs

RUNS = char_wb_runs(1, 3)


def buckets(terms: pa.Array, size: int) -> np.ndarray:
    """The place of each term of 12 bytes at most in a vector of ``size`` places, as MLlib's HashingTF gives it."""
    def turn(x: np.ndarray, by: int) -> np.ndarray:
        return x << np.uint32(by) | x >> np.uint32(32 - by)

    length = pc.binary_length(terms).to_numpy(zero_copy_only=False).astype(np.uint32)
    words = np.array([t.encode() for t in terms.to_pylist()], "S12").view("<u4").reshape(-1, 3)
    h = np.full(len(terms), 42, np.uint32)
    for j in range(3):
        mixed = h ^ turn(words[:, j] * np.uint32(0xCC9E2D51), 15) * np.uint32(0x1B873593)
        # A last word of fewer than four bytes is only mixed in.
        h = np.where(length >= 4 * j + 4, turn(mixed, 13) * np.uint32(5) + np.uint32(0xE6546B64), np.where(length > 4 * j, mixed, h))
    h = h ^ length
    h = (h ^ h >> np.uint32(16)) * np.uint32(0x85EBCA6B)
    h = (h ^ h >> np.uint32(13)) * np.uint32(0xC2B2AE35)
    return (h ^ h >> np.uint32(16)).view(np.int32).astype(np.int64) % size


@dataclass
class LanguageModel:
    """Log shares of the languages, and of each language's buckets (a row each)."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray


def fit(docs: DataFrame, size: int = 1 << 18) -> LanguageModel:
    """Learn from texts with a language (lang, text), both not null. Each count starts from one."""
    shares = docs.groupBy("lang").count().orderBy("lang").collect()
    languages, texts = [r.lang for r in shares], np.array([r["count"] for r in shares], float)
    number = {lang: i for i, lang in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, terms, row, term, n in bags(batches, RUNS):
            lang = np.array([number[l] for l in piece.column("lang").to_pylist()], np.int64)
            place, at = np.unique(lang[row] * size + buckets(terms, size)[term], return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(np.bincount(at, n, len(place)).astype(np.int64))], ["place", "n"])

    sums = docs.select("lang", RUNS(F.col("text")).alias("terms")).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(len(languages) * size)
    counts[sums.column("place").to_numpy()] += sums.column("n").to_numpy()
    counts = counts.reshape(-1, size)
    return LanguageModel(languages, np.log(texts + 1) - np.log((texts + 1).sum()), np.log(counts) - np.log(counts.sum(1, keepdims=True)))


def tag(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(id, language, confidence) for texts (id, comment_text): the likeliest language and its probability."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for piece, terms, row, term, n in bags(batches, RUNS):
            at = buckets(terms, model.weights.shape[1])[term]
            logs = np.stack([p + np.bincount(row, n * w[at], piece.num_rows) for p, w in zip(model.prior, model.weights)])
            best = logs.argmax(0)
            names = pa.array(model.languages, pa.string()).take(pa.array(best))
            yield pa.RecordBatch.from_arrays([piece.column("id"), names, pa.array(1 / np.exp(logs - logs.max(0)).sum(0))], ["id", "language", "confidence"])

    return docs.select("id", RUNS(F.col("comment_text")).alias("terms")).mapInArrow(score, "id string, language string, confidence double")
