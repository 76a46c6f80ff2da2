"""Vocabularies, term counts and TF-IDF weights as long (split, id, term, value) tables.

A long table is the distributed form of a sparse document-term matrix. Documents have one row
per id, so each is counted, weighted and normalised where it is read: only the vocabulary is
gathered, by an aggregate keyed by term, and never the rows of the long table. The vocabulary and
document frequencies are fitted on training rows only. They are sent to all tasks as numbers, or
joined by term when they are too many for that.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkwire.functions import text as tx
from talkwire.storage import stored

# So many terms (16 bytes each) are sent to every task; more are joined by a shuffle.
MOST_SENT_TERMS = 5_000_000
# Tasks count so many terms at a time, or those of one document.
PIECE_TERMS = 250_000


@dataclass(frozen=True)
class CharGrams:
    """Terms that are the characters of a string column and runs of two or three neighbours, from ``least`` to ``most``.

    Two spaces in a row part a text: no run holds both. With ``once``, each document counts a term once.
    """

    text: Callable[[Column], Column]
    least: int = 1
    most: int = 2
    once: bool = False

    def __call__(self, text: Column) -> Column:
        return self.text(text)

    def count(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """All terms, and for each text and term of it: the text's row, the term's place, and how often the text has it."""
        texts = texts.fill_null("").to_pylist()
        # Counted from 1, in 21 bits each, so that a pair is never taken for a single character.
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64) + 1
        row = np.repeat(np.arange(len(texts)) << 42, np.fromiter(map(len, texts), np.int64, len(texts)))
        space = points == ord(" ") + 1
        pair = (row[:-1] == row[1:]) & ~(space[:-1] & space[1:])
        if self.most == 3:
            return self._count_with_triples(points, row >> 42, pair)
        found = ([row | points] if self.least == 1 else []) + ([(row[:-1] | points[:-1] << 21 | points[1:])[pair]] if self.most == 2 else [])
        key, count = np.unique(np.concatenate(found), return_counts=True)
        known, term = np.unique(key & (1 << 42) - 1, return_inverse=True)
        terms = [(chr((k >> 21) - 1) if k >> 21 else "") + chr((k & 0x1FFFFF) - 1) for k in known.tolist()]
        return pa.array(terms, pa.string()), key >> 42, term, np.ones_like(count) if self.once else count

    def _count_with_triples(self, points: np.ndarray, row: np.ndarray, pair: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Three characters leave no bits for the row, so runs are numbered first."""
        triple = pair[:-1] & pair[1:]
        runs = [(points, row), ((points[:-1] << 21 | points[1:])[pair], row[:-1][pair]),
                ((points[:-2] << 42 | points[1:-1] << 21 | points[2:])[triple], row[:-2][triple])][self.least - 1 :]
        known, term = np.unique(np.concatenate([code for code, _ in runs]), return_inverse=True)
        key, count = np.unique(np.concatenate([at for _, at in runs]) * len(known) + term, return_counts=True)
        terms = ["".join(chr((k >> bits & 0x1FFFFF) - 1) for bits in (42, 21, 0) if k >> bits) for k in known.tolist()]
        return pa.array(terms, pa.string()), *np.divmod(key, max(1, len(known))), np.ones_like(count) if self.once else count


def _count_arrays(terms: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """What ``CharGrams.count`` gives, for arrays of terms."""
    coded = terms.flatten().dictionary_encode()
    row = np.repeat(np.arange(len(terms), dtype=np.int64), terms.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    key, count = np.unique(row * len(coded.dictionary) + coded.indices.to_numpy(), return_counts=True)
    return coded.dictionary, *np.divmod(key, max(1, len(coded.dictionary))), count


def pieces(batch: pa.RecordBatch, sizes: pa.Array) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of ``PIECE_TERMS`` terms at most, or of one document. ``sizes`` counts each document's terms."""
    ends = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + PIECE_TERMS, "right")))
        yield batch.slice(first, last - first)
        first = last


def bags(batches: Iterator[pa.RecordBatch], terms_of: Callable) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of batches, each with the distinct terms of its documents as ``CharGrams.count`` gives them."""
    chars = isinstance(terms_of, CharGrams)
    for batch in batches:
        column = batch.column("terms")
        for piece in pieces(batch, pc.binary_length(column) if chars else column.value_lengths()):
            yield piece, *(terms_of.count if chars else _count_arrays)(piece.column("terms"))


def count_terms(docs: DataFrame, split: str, terms_of: Callable, keep: tuple[str, ...] = ()) -> DataFrame:
    """(split, id, term, count) for each document's terms, with the columns ``keep`` of the document.

    ``terms_of`` maps the text column to an array of terms, or is a ``CharGrams``.
    """
    rows = docs.select("id", *keep, terms_of(F.col("comment_text")).alias("terms"))
    kept = ["id", *keep]
    schema = T.StructType([*(rows.schema[c] for c in kept), T.StructField("term", T.StringType()), T.StructField("count", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, terms, row, term, n in bags(batches, terms_of):
            yield pa.RecordBatch.from_arrays([*(piece.column(c).take(pa.array(row)) for c in kept), terms.take(pa.array(term)), pa.array(n.astype(np.int64))], schema.names)

    return rows.mapInArrow(count, schema).select(F.lit(split).alias("split"), "id", "term", "count", *keep)


def term_totals(docs: DataFrame, terms_of, marks: list[str]) -> DataFrame:
    """(term, _total, _pos_<mark>...): how often each term occurs, in all documents and in those where a column of ``marks`` is 1.

    Tasks add up what they read, so a term travels once for many documents.
    """
    names = ["term", "_total", *(f"_pos_{m}" for m in marks)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, terms, row, term, count in bags(batches, terms_of):
            marked = (pc.fill_null(pc.equal(piece.column(m), 1), False).to_numpy(zero_copy_only=False) for m in marks)
            sums = [np.bincount(term, values, len(terms)).astype(float) for values in (count, *(count * m[row] for m in marked))]
            yield pa.RecordBatch.from_arrays([terms, *map(pa.array, sums)], names)

    rows = docs.select(*marks, terms_of(F.col("comment_text")).alias("terms"))
    parts = rows.mapInArrow(add, ", ".join(["term string", *(f"{name} double" for name in names[1:])]))
    return parts.groupBy("term").agg(*(F.sum(name).alias(name) for name in names[1:]))


def sent_if_small(table: DataFrame, rows: int, most: int = 1_000_000) -> DataFrame:
    """The table, to be sent to every task of a join if it has ``most`` rows or fewer."""
    return F.broadcast(table) if rows <= most else table


def term_counts(train: DataFrame, test: DataFrame | None, terms_of) -> DataFrame:
    """Per-document term counts; test terms outside the training vocabulary are dropped.

    ``terms_of`` is as in ``count_terms``.
    """
    counts = count_terms(train, "train", terms_of)
    if test is None:
        return counts
    vocab = stored(counts.select("term").distinct(), "vocabulary")
    test_counts = count_terms(test, "test", terms_of)
    return counts.unionByName(test_counts.join(sent_if_small(vocab, vocab.count()), "term", "left_semi"))


def document_frequencies(train_counts: DataFrame) -> DataFrame:
    """(term, df, total): training documents containing the term and its total count."""
    return train_counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("count").alias("total")
    )


def select_vocabulary(train_counts: DataFrame, min_df: float = 1, max_features: int | None = None, n_docs: int | None = None) -> DataFrame:
    """Terms with df >= min_df (a share of documents when a float below 1), then the
    ``max_features`` largest by total count, ties by term in byte order."""
    dfs = document_frequencies(train_counts)
    if isinstance(min_df, float) and min_df < 1.0:
        if n_docs is None:
            raise ValueError("n_docs is needed for a fractional min_df")
        threshold = min_df * n_docs
    else:
        threshold = min_df
    kept = dfs.where(F.col("df") >= F.lit(threshold))
    if max_features is not None:
        kept = kept.orderBy(F.desc("total"), F.asc("term")).limit(max_features)
    return kept.select("term", "df")


def tfidf(counts: DataFrame, n_train: int, vocabulary: DataFrame | None = None, sublinear_tf: bool = False) -> DataFrame:
    """Smoothed TF-IDF, L2-normalised per document.

    idf = ln((1 + N) / (1 + df)) + 1 with N training documents (empty ones included) and
    df from the training rows. ``counts`` holds both splits; ``vocabulary`` restricts
    the terms (all training terms when None).
    """
    train = counts.where(F.col("split") == "train")
    dfs = vocabulary if vocabulary is not None else document_frequencies(train).select("term", "df")
    idf = dfs.select(
        "term",
        (F.log((F.lit(1.0) + F.lit(float(n_train))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"),
    )
    tf_col = (F.lit(1.0) + F.log(F.col("count"))) if sublinear_tf else F.col("count").cast("double")
    raw = counts.join(idf, "term").select("split", "id", "term", (tf_col * F.col("idf")).alias("raw"))
    doc = Window.partitionBy("split", "id")
    return raw.select(
        "split", "id", "term",
        (F.col("raw") / F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(doc))).alias("weight"),
    ).where(F.col("weight") != 0)


def _term_hashes(terms: pa.Array) -> np.ndarray:
    return pd.util.hash_array(terms.to_numpy(zero_copy_only=False), categorize=False)


def _hashed(vocabulary: DataFrame, *columns: str, kind: str = "long") -> list[np.ndarray]:
    """The hashes of all terms, ascending, and columns of numbers in the same order."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_term_hashes(batch.column("term")).view(np.int64)), *batch.columns[1:]], ["hash", *columns])

    schema = ", ".join(["hash long", *(f"{c} {kind}" for c in columns)])
    numbers = vocabulary.select("term", *(F.col(c).cast(kind).alias(c) for c in columns)).mapInArrow(number, schema).toArrow()
    hashes = numbers.column("hash").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return [hashes[order], *(numbers.column(c).to_numpy()[order] for c in columns)]


def term_numbers(vocabulary: DataFrame) -> Callable[[Column], Column]:
    """Replaces each term of an array by its number in ``vocabulary`` (term, idx), or by null if it has none.

    The vocabulary is sent to all tasks, 16 bytes a term.
    """
    shared = vocabulary.sparkSession.sparkContext.broadcast(_hashed(vocabulary, "idx"))

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def number(terms: pa.Array) -> pa.Array:
        hashes, idx = shared.value
        coded = terms.flatten().dictionary_encode()
        wanted = _term_hashes(coded.dictionary)
        place = np.minimum(np.searchsorted(hashes, wanted), max(0, len(hashes) - 1))
        known = hashes[place] == wanted if len(hashes) else np.zeros(len(wanted), bool)
        numbers = pa.array(idx[place] if len(hashes) else place, pa.int32(), mask=~known)
        ends = np.cumsum(terms.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), numbers.take(coded.indices), mask=terms.is_null())

    return number


def _idf(df: np.ndarray, n_train: int) -> np.ndarray:
    return np.log((1.0 + n_train) / (1.0 + df)) + 1.0


def vectorizer(vocabulary: DataFrame, terms_of, n_train: int | None = None) -> Callable[..., DataFrame]:
    """A function from documents (id, comment_text) to (id, features), with the columns it is told to keep.

    ``vocabulary`` (term, df, idx) gives each term its place in the vectors. They hold term counts, or with ``n_train``
    the weights of ``tfidf``. Each is built in the task that reads the document, as the struct behind a sparse vector.
    """
    hashes, df, idx = _hashed(vocabulary, "df", "idx")
    factor = np.ones(len(df)) if n_train is None else _idf(df, n_train)
    shared = vocabulary.sparkSession.sparkContext.broadcast((hashes, factor, idx))
    size = len(idx)

    def build(batches: Iterator[pa.RecordBatch], kept: list[str]) -> Iterator[pa.RecordBatch]:
        hashes, factor, idx = shared.value
        for piece, terms, row, term, count in bags(batches, terms_of):
            wanted = _term_hashes(terms)
            place = np.minimum(np.searchsorted(hashes, wanted), max(0, size - 1))
            known = (hashes[place] == wanted if size else np.zeros(len(wanted), bool))[term]
            row, at, count = row[known], place[term[known]], count[known]
            value = count * factor[at]
            if n_train is not None:
                value = value / np.sqrt(np.bincount(row, value * value, piece.num_rows))[row]
            order = np.lexsort((idx[at], row))
            ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row, minlength=piece.num_rows))]), pa.int32())
            vector = pa.StructArray.from_arrays([
                pa.array(np.zeros(piece.num_rows, np.int8)), pa.array(np.full(piece.num_rows, size, np.int32)),
                pa.ListArray.from_arrays(ends, pa.array(idx[at][order].astype(np.int32))),
                pa.ListArray.from_arrays(ends, pa.array(value[order].astype(np.float64)))], ["type", "size", "indices", "values"])
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in kept), vector], [*kept, "features"])

    def vectors(docs: DataFrame, *keep: str) -> DataFrame:
        kept = ["id", *keep]
        rows = docs.select(*kept, terms_of(F.col("comment_text")).alias("terms"))
        struct = T.StructType([T.StructField("type", T.ByteType()), T.StructField("size", T.IntegerType()),
                               T.StructField("indices", T.ArrayType(T.IntegerType())), T.StructField("values", T.ArrayType(T.DoubleType()))])
        return rows.mapInArrow(lambda batches: build(batches, kept), T.StructType([*(rows.schema[c] for c in kept), T.StructField("features", struct)]))

    return vectors


def term_sums(weights: DataFrame, terms_of) -> Callable[[DataFrame], DataFrame]:
    """A function from documents (id, comment_text) to (id, terms, and each column of ``weights`` summed over the terms).

    ``weights`` has a row of numbers for each term; others don't count. Each document is summed in the task that reads
    it, and in the same order wherever it stands, so equal texts get equal sums.
    """
    columns = weights.columns[1:]
    shared = weights.sparkSession.sparkContext.broadcast(_hashed(weights, *columns, kind="double"))
    names = ["id", "terms", *columns]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, *numbers = shared.value
        for piece, terms, row, term, count in bags(batches, terms_of):
            wanted = _term_hashes(terms)
            place = np.minimum(np.searchsorted(hashes, wanted), max(0, len(hashes) - 1))
            known = (hashes[place] == wanted if len(hashes) else np.zeros(len(wanted), bool))[term]
            row, at, count = row[known], place[term[known]], count[known]
            order = np.lexsort((at, row))
            row, at, count = row[order], at[order], count[order]
            sums = [np.bincount(row, values, piece.num_rows).astype(float) for values in (count, *(count * column[at] for column in numbers))]
            yield pa.RecordBatch.from_arrays([piece.column("id"), *map(pa.array, sums)], names)

    schema = ", ".join(["id string", *(f"{name} double" for name in names[1:])])
    return lambda docs: docs.select("id", terms_of(F.col("comment_text")).alias("terms")).mapInArrow(add, schema)


def weigh_terms(train: DataFrame, test: DataFrame | None, terms_of, n_train: int, vocabulary: DataFrame, sublinear_tf: bool = False) -> DataFrame:
    """``tfidf`` of documents (id, comment_text), each weighted and normalised in the task that reads it.

    ``vocabulary`` (term, df) is a stored table. Its terms are told apart by 64-bit hashes.
    """
    splits = [("train", train), *([("test", test)] if test is not None else [])]
    if vocabulary.count() > MOST_SENT_TERMS:
        counts = [count_terms(docs, split, terms_of) for split, docs in splits]
        return tfidf(counts[0].unionByName(counts[1]) if test is not None else counts[0], n_train, vocabulary, sublinear_tf)

    hashes, df = _hashed(vocabulary, "df")
    shared = vocabulary.sparkSession.sparkContext.broadcast((hashes, _idf(df, n_train)))
    schema = "id string, term string, weight double"

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, idf = shared.value
        for piece, terms, row, term, count in bags(batches, terms_of):
            if not len(hashes):
                return
            wanted = _term_hashes(terms)
            place = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
            known = (hashes[place] == wanted)[term]
            row, term, count = row[known], term[known], count[known]
            raw = (1.0 + np.log(count) if sublinear_tf else count) * idf[place[term]]
            weight = raw / np.sqrt(np.bincount(row, raw * raw, piece.num_rows))[row]
            yield pa.RecordBatch.from_arrays([piece.column("id").take(pa.array(row)), terms.take(pa.array(term)), pa.array(weight)], ["id", "term", "weight"])

    parts = [docs.select("id", terms_of(F.col("comment_text")).alias("terms")).mapInArrow(weigh, schema).select(F.lit(split).alias("split"), "id", "term", "weight")
             for split, docs in splits]
    return parts[0].unionByName(parts[1]) if test is not None else parts[0]


# ---------------------------------------------------------------- term extractors

def word_terms(text: Column) -> Column:
    return tx.vocab_terms(text)


def content_tokens(text: Column, stop_words: list[str]) -> Column:
    """Lower-cased word terms of a text without stop words."""
    return F.filter(tx.vocab_terms(text), lambda x: ~x.isin(stop_words))


def word_ngrams(toks: Column, ngram_max: int = 2) -> Column:
    """Unigrams and n-grams up to ``ngram_max`` (joined by spaces) of a token array.

    ``toks`` must be a plain column reference: it is read inside the array lambda, so
    an expression there would be re-evaluated for every element.
    """
    grams = [toks]
    for n in range(2, ngram_max + 1):
        grams.append(F.filter(F.transform(toks, _gram_builder(toks, n)), lambda g: g.isNotNull()))
    return F.concat(*grams) if len(grams) > 1 else grams[0]


def _gram_builder(toks: Column, n: int):
    def gram(x, i):
        parts = [x] + [F.get(toks, i + k) for k in range(1, n)]
        return F.when(i + n <= F.size(toks), F.concat_ws(" ", *parts))

    return gram


def neighbour_pairs(parts: Column, separator: str = "") -> Column:
    """Each two neighbouring strings of an array, joined."""
    joined = F.zip_with(parts, F.slice(parts, F.lit(2), F.size(parts)), lambda a, b: F.when(b.isNotNull(), F.concat(a, F.lit(separator), b)))
    return F.filter(joined, lambda pair: pair.isNotNull())


@F.pandas_udf(T.StringType())
def without_accents(text: pd.Series) -> pd.Series:
    """Compatibility decomposition (NFKD) without combining marks."""
    def plain(one: str | None) -> str | None:
        if one is None or one.isascii():
            return one
        return "".join(c for c in unicodedata.normalize("NFKD", one) if not unicodedata.combining(c))

    return text.map(plain)


def char_wb_ngrams(text: Column, ngram_min: int = 1, ngram_max: int = 2) -> Column:
    """Character n-grams inside word boundaries: each white-space word padded by one space."""
    words = F.transform(tx.tokens(F.lower(text)), lambda w: F.concat(F.lit(" "), w, F.lit(" ")))

    def grams_of_length(w, n):
        starts = F.sequence(F.lit(1), F.length(w) - n + 1)
        return F.when(F.length(w) <= n, F.array(w)).otherwise(F.transform(starts, lambda i: F.substring(w, i, F.lit(n))))

    def grams_of(w):
        per_n = [grams_of_length(w, n) for n in range(ngram_min, ngram_max + 1)]
        return F.concat(*per_n) if len(per_n) > 1 else per_n[0]

    return F.flatten(F.transform(words, grams_of))


def char_wb_runs(ngram_min: int = 1, ngram_max: int = 2) -> CharGrams:
    """The n-grams of ``char_wb_ngrams``, of 3 characters at most."""
    padded = lambda text: F.transform(tx.tokens(F.lower(text)), lambda w: F.concat(F.lit(" "), w, F.lit(" ")))
    return CharGrams(lambda text: F.array_join(padded(text), ""), ngram_min, ngram_max)
