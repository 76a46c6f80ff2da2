"""Word vectors from co-occurrence counts, factorised by Spark.

Pairs of words within a window are counted in the tasks that read the texts and added up by an aggregate. What a pair
occurs more often than its words would by chance (positive pointwise mutual information) makes a sparse matrix of words
by words. Its largest singular vectors are found by subspace iteration: each round multiplies the matrix, which stays in
Spark, by the vectors so far, which are sent to the tasks in slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkwire.operators import vectorize as vz
from talkwire.operators.order import ranked
from talkwire.storage import stored

# So many numbers (4 bytes each) of the words' vectors are sent to the tasks at a time.
MOST_SENT_NUMBERS = 25_000_000


def pair_counts(texts: DataFrame, window: int) -> DataFrame:
    """(word, context, n): how often two words stand up to ``window`` places apart, in texts (words, copies).

    Words may be of any type. A null takes up its place, but pairs with nothing.
    """
    kind = texts.schema["words"].dataType.elementType
    schema = T.StructType([T.StructField("word", kind), T.StructField("context", kind), T.StructField("n", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in vz.pieces(batch, batch.column("words").value_lengths()):
                words = piece.column("words")
                coded = words.flatten().dictionary_encode()
                code = coded.indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
                row = np.repeat(np.arange(len(words)), words.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                size, copies = max(1, len(coded.dictionary)), piece.column("copies").to_numpy(zero_copy_only=False)
                keys, times = [], []
                for step in range(1, window + 1):
                    one, other = code[:-step], code[step:]
                    both = (row[:-step] == row[step:]) & (one >= 0) & (other >= 0)
                    keys.append((np.minimum(one, other) * size + np.maximum(one, other))[both])
                    times.append(copies[row[:-step][both]])
                key, at = np.unique(np.concatenate(keys), return_inverse=True)
                n = np.bincount(at, np.concatenate(times), len(key)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*(coded.dictionary.take(pa.array(k)) for k in np.divmod(key, size)), pa.array(n)], schema.names)

    found = texts.select("words", "copies").mapInArrow(count, schema)
    once = found.groupBy(F.least("word", "context").alias("a"), F.greatest("word", "context").alias("b")).agg(F.sum("n").alias("n"))
    pair = lambda word, context, n: F.struct(F.col(word).alias("word"), F.col(context).alias("context"), n.alias("n"))
    return once.select(F.inline(F.when(F.col("a") == F.col("b"), F.array(pair("a", "b", F.col("n") * 2)))
                                .otherwise(F.array(pair("a", "b", F.col("n")), pair("b", "a", F.col("n"))))))


def _association(texts: DataFrame, window: int) -> DataFrame:
    """(idx, places, weights): each word's positive pointwise mutual information with others, in texts of numbered words."""
    near = pair_counts(texts, window).groupBy(F.col("word").alias("idx")).agg(F.collect_list("context").alias("places"), F.collect_list("n").alias("n"))
    near = stored(near, "word-pairs")
    sums = near.select("idx", F.aggregate("n", F.lit(0).cast("long"), lambda a, b: a + b).alias("sum")).toArrow()
    idx = sums.column("idx").to_numpy()
    total = np.zeros(idx.max(initial=-1) + 1)
    total[idx] = sums.column("sum").to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast((total, total.sum()))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, everything = shared.value
        for batch in batches:
            places, n = batch.column("places"), batch.column("n").flatten().to_numpy()
            word = np.repeat(batch.column("idx").to_numpy(), places.value_lengths().to_numpy())
            weight = np.maximum(np.log(n * everything / total[word] / total[places.flatten().to_numpy()]), 0.0).astype(np.float32)
            ends = np.concatenate([[0], np.cumsum(places.value_lengths().to_numpy())])
            yield pa.RecordBatch.from_arrays([batch.column("idx"), places, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(weight))], ["idx", "places", "weights"])

    return stored(near.mapInArrow(weigh, "idx int, places array<int>, weights array<float>"), "word-associations")


def _combined(rows: DataFrame, vectors: DataFrame, size: int, dim: int) -> DataFrame:
    """(key, vector) of ``rows`` (key, places): the vectors (idx, vector) at a row's places, combined.

    They are added up by the row's ``weights``, or averaged if there are none. Places without a vector don't count,
    and rows without a place that counts are left out. ``size`` is more than any place.
    """
    key, weighted = rows.schema[0], "weights" in rows.columns
    width = max(1, min(dim, MOST_SENT_NUMBERS // max(1, size)))
    rows = rows.withColumn("vector", F.array().cast("array<float>"))
    for first in range(0, dim, width):
        table = vectors.select("idx", F.slice("vector", first + 1, width).alias("vector")).toArrow()
        known, sent = np.zeros(size, bool), np.zeros((size, min(width, dim - first)), np.float32)
        at = table.column("idx").to_numpy()
        known[at] = True
        sent[at] = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(at), -1) if len(at) else 0
        shared = rows.sparkSession.sparkContext.broadcast((known, sent))
        last = first + width >= dim
        schema = T.StructType([key, rows.schema["vector"]] if last else rows.schema.fields)

        def combine(batches: Iterator[pa.RecordBatch], shared=shared, names=schema.names) -> Iterator[pa.RecordBatch]:
            known, sent = shared.value
            for batch in batches:
                kept, out = [], []
                for i, (places, before) in enumerate(zip(batch.column("places"), batch.column("vector"))):
                    place = places.values.drop_null().to_numpy()
                    counts = known[place]
                    if counts.any():
                        kept.append(i)
                        new = batch.column("weights")[i].values.to_numpy()[counts] @ sent[place[counts]] if weighted else sent[place[counts]].mean(0, dtype=np.float64)
                        out.append(np.concatenate([before.values.to_numpy(), new.astype(np.float32)]))
                if kept:
                    ends = pa.array(np.arange(len(out) + 1) * len(out[0]), pa.int32())
                    columns = {**{c: batch.column(c).take(pa.array(kept)) for c in names if c != "vector"}, "vector": pa.ListArray.from_arrays(ends, pa.array(np.concatenate(out)))}
                    yield pa.RecordBatch.from_arrays([columns[c] for c in names], names)

        rows = rows.mapInArrow(combine, schema)
        if not last:
            rows = stored(rows, "vector-slices")
    return rows


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.float64)


def _turned(vectors: DataFrame, power: float) -> DataFrame:
    """The vectors (idx, vector) along the principal axes of all, each axis divided by its length to the ``power``."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(m.T @ m for m in map(_matrix, (b for b in batches if b.num_rows)))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["products"])

    total = np.sum(vectors.mapInArrow(products, "products array<double>").toArrow().column(0).to_pylist(), axis=0)
    squares, axes = np.linalg.eigh(total.reshape(int(len(total) ** 0.5), -1))
    turn = axes * np.where(squares > squares[-1] * 1e-10, np.maximum(squares, 1e-300), np.inf) ** (-power / 2)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = (_matrix(batch) @ turn).astype(np.float32)
            ends = pa.array(np.arange(len(out) + 1) * len(turn), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("idx"), pa.ListArray.from_arrays(ends, pa.array(out.ravel()))], ["idx", "vector"])

    return vectors.mapInArrow(apply, vectors.schema)


def _numbered(texts: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """The words (term, idx) of ``min_count`` occurrences or more, and the texts with these numbers for words, else nulls."""
    counts = texts.select(F.explode("words").alias("term"), "copies").groupBy("term").agg(F.sum("copies").alias("n")).where(F.col("n") >= min_count)
    index = ranked(counts, ["term"], "idx").select("term", F.col("idx").cast("int").alias("idx"))
    return index, stored(texts.withColumn("words", vz.term_numbers(index)(F.col("words"))), "numbered-words")


def _learned(texts: DataFrame, size: int, dim: int, window: int, rounds: int, seed: int) -> DataFrame:
    """(idx, vector) of texts of ``size`` numbered words."""
    association = _association(texts, window)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = [np.random.default_rng([seed, i]).standard_normal(dim, np.float32) for i in batch.column("idx").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("idx"), pa.array(start, pa.list_(pa.float32()))], ["idx", "vector"])

    vectors = association.select("idx").mapInArrow(draw, "idx int, vector array<float>")
    if association.isEmpty():
        return vectors
    for left in reversed(range(rounds)):
        vectors = _turned(stored(_combined(association, vectors, size, dim), "word-vectors"), 1.0 if left else 0.5)
    return vectors


def word_vectors(texts: DataFrame, dim: int = 100, window: int = 5, min_count: int = 5, rounds: int = 5, seed: int = 42) -> DataFrame:
    """(word, vector) for words of ``min_count`` occurrences or more that stand near another such word."""
    index, numbered = _numbered(texts, min_count)
    vectors = _learned(numbered, index.count(), dim, window, rounds, seed)
    return stored(index.join(vectors, "idx").select(F.col("term").alias("word"), F.col("vector").cast("array<double>").alias("vector")), "word-vectors")


def mean_vectors(docs: DataFrame, dim: int = 100, window: int = 5, min_count: int = 5, rounds: int = 5, seed: int = 42) -> DataFrame:
    """(id, embedding) from (id, words): the mean vector of each text's learned words, repeats counted each time.

    Texts of equal words get equal vectors. Texts without a learned word have no row.
    """
    texts = stored(docs.where(F.size("words") > 0).select("id", "words", F.lit(1).cast("long").alias("copies")), "word-lists")
    index, numbered = _numbered(texts, min_count)
    size = index.count()
    means = _combined(numbered.select("id", F.col("words").alias("places")), _learned(numbered, size, dim, window, rounds, seed), size, dim)
    return means.select("id", F.col("vector").cast("array<double>").alias("embedding"))
