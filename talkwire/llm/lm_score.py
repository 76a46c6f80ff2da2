"""Score documents by masked pseudo-likelihood: how well each word is foreseen from both its sides.

A small network reads two words to the left and two to the right and gives a probability for each symbol
in between. A symbol is one of the commonest words of the whole corpus or a class of rarer words that
end alike. A rarer word's probability is that of its class times the word's share of the class, by counts
of every word of all documents. Training runs where the documents are: in each round, every task goes
through its documents from the same weights, and Spark averages what they learn. Only tables of bounded
size reach the driver; counts of further words are joined to the texts that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkwire.llm.decontaminate import INSIDE
from talkwire.llm.words import Words, find_words, slices, text_bytes
from talkwire.session import work_path

COMMON, ENDINGS, WIDTH, SIDES = 96, 32, 16, (-2, -1, 1, 2)
SYMBOLS = COMMON + ENDINGS
# The rounds share out all words as targets, so that each is one once; all words are context in each round.
ROUNDS, STEP_WORDS, RATE = 2, 1024, 0.1
# Counts of so many words (16 bytes each) are sent to every task; more are joined by a shuffle.
MOST_SENT_WORDS = 1_000_000
# Bytes with A-Z as a-z, as in word hashes.
FOLDED = np.arange(256)
FOLDED[65:91] += 32


@dataclass
class Vocabulary:
    """Word counts of all documents. Words that are in neither table occur once."""

    common: np.ndarray  # sorted hashes of the commonest words
    totals: np.ndarray  # of each symbol: log of how often its words occur, 0 for a common word
    sent: np.ndarray  # sorted hashes of words that occur often enough to be sent to every task
    logs: np.ndarray  # log of the count of each of them, 0 for a common word
    others: DataFrame | None  # word and n of those that occur more than once but are not sent


def _endings(data: np.ndarray, words: Words) -> np.ndarray:
    """The class of each word by its last two bytes."""
    if not len(words.hash):
        return np.zeros(0, np.int64)
    return (FOLDED[data[words.end - 1]] * 31 + FOLDED[data[np.maximum(words.end - 2, words.start)]]) % ENDINGS


def _look_up(hashes: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of hashes in a sorted table, and whether they are there."""
    if not len(table):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    return at, table[at] == hashes


def _look_up_rare(hashes: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As _look_up, for a large table: each distinct hash is searched for once, in order, which misses the cache less."""
    distinct, place = np.unique(hashes, return_inverse=True)
    at, known = _look_up(distinct, table)
    return at[place], known[place]


def common_words(docs: DataFrame, text_col: str = "text", most_sent: int = MOST_SENT_WORDS) -> Vocabulary:
    """Count the words of all documents and find the commonest."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            data, places = text_bytes(batch.column(text_col))
            words = find_words(data, places, INSIDE)
            word, at, n = np.unique(words.hash, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(_endings(data, words)[at]), pa.array(n, pa.int64())], ["word", "ending", "n"])

    path = work_path(docs.sparkSession, "word-counts")
    docs.select(text_col).mapInArrow(count, "word long, ending long, n long").groupBy("word", "ending").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)

    top = counts.orderBy(F.desc("n"), "word").limit(COMMON).collect()
    common = np.sort(np.array([r["word"] for r in top], np.int64).view(np.uint64))
    totals = np.zeros(ENDINGS)
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n")).collect():
        totals[r["ending"]] = r["n"]
    for r in top:
        totals[r["ending"]] -= r["n"]

    # The more binary digits a count has, the earlier its word is sent.
    digits, room, least = F.length(F.bin("n")), most_sent, 65
    for r in counts.where("n > 1").groupBy(digits.alias("digits")).count().orderBy(F.desc("digits")).collect():
        room -= r["count"]
        if room < 0:
            break
        least = r["digits"]
    else:
        least = 2
    sent = counts.where((F.col("n") > 1) & (digits >= least)).select("word", "n").toArrow()
    word, n = sent.column("word").to_numpy().view(np.uint64), sent.column("n").to_numpy()
    order = np.argsort(word)
    word, logs = word[order], np.where(np.isin(word[order], common), 0, np.log(n[order]))
    others = counts.where((F.col("n") > 1) & (digits < least)).select("word", "n") if least > 2 else None
    return Vocabulary(common, np.concatenate([np.zeros(COMMON), np.log(np.maximum(totals, 1))]), word, logs, others)


def _symbols(column: pa.Array, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, Words]:
    """Each word's symbol, its neighbours' symbols (SYMBOLS beyond a text's ends), and the words."""
    data, places = text_bytes(column)
    words = find_words(data, places, INSIDE)
    at, known = _look_up(words.hash, common)
    own = np.where(known, at, COMMON + _endings(data, words))
    around = np.full((len(SIDES), len(own)), SYMBOLS)
    for row, side in zip(around, SIDES):
        to, of = (slice(-side, None), slice(None, side)) if side < 0 else (slice(None, -side), slice(side, None))
        row[to] = np.where(words.text[to] == words.text[of], own[of], SYMBOLS)
    return own, around, words


class Network:
    """Context embeddings for each side, one hidden layer, and a softmax over all symbols."""

    shapes = ((len(SIDES), SYMBOLS + 1, WIDTH), (WIDTH, SYMBOLS), (1, SYMBOLS))

    def __init__(self, flat: np.ndarray | None = None) -> None:
        sizes = [int(np.prod(s)) for s in self.shapes]
        if flat is None:
            flat = np.random.default_rng(3).normal(0, 0.1, sum(sizes))
        parts = np.split(np.asarray(flat, np.float32).copy(), np.cumsum(sizes)[:-1])
        self.weights = [p.reshape(s) for p, s in zip(parts, self.shapes)]
        self.seen = [np.full(s, 1e-4, np.float32) for s in self.shapes]

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights])

    def foresee(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden layer and log-probabilities of all symbols."""
        sides, out, bias = self.weights
        hidden = np.tanh(reduce(np.add, (side[row] for side, row in zip(sides, around))))
        scores = hidden @ out + bias
        scores -= scores.max(1, keepdims=True)
        return hidden, scores - np.log(np.exp(scores).sum(1, keepdims=True))

    def learn(self, own: np.ndarray, around: np.ndarray) -> None:
        """One step against the mean gradient, each weight at its own pace."""
        hidden, logs = self.foresee(around)
        error = np.exp(logs)
        error[np.arange(len(own)), own] -= 1
        error /= len(own)
        back = (error @ self.weights[1].T) * (1 - hidden**2)
        sides = np.zeros_like(self.weights[0])
        for gradient, row in zip(sides, around):
            marks = np.zeros((len(own), SYMBOLS + 1), np.float32)
            marks[np.arange(len(own)), row] = 1
            gradient += marks.T @ back
        for weight, seen, gradient in zip(self.weights, self.seen, (sides, hidden.T @ error, error.sum(0, keepdims=True))):
            seen += gradient**2
            weight -= RATE * gradient / np.sqrt(seen)


def train(docs: DataFrame, words: Vocabulary, text_col: str = "text", rounds: int = ROUNDS) -> np.ndarray:
    """Weights learned from all documents: each task's result counts by the words it has seen."""
    weights = Network().flat()
    for turn in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast((weights, words.common))

        def learn(batches: Iterator[pa.RecordBatch], turn: int = turn) -> Iterator[pa.RecordBatch]:
            start, common = shared.value
            network, words = Network(start), 0
            for batch in slices(batches, text_col):
                own, around, _ = _symbols(batch.column(text_col), common)
                order = np.random.default_rng(len(own)).permutation(len(own))[turn::rounds]
                for i in range(0, len(order), STEP_WORDS):
                    part = order[i : i + STEP_WORDS]
                    network.learn(own[part], around[:, part])
                words += len(order)
            if words:
                yield pa.RecordBatch.from_arrays([pa.array([float(words)]), pa.array([network.flat()], pa.list_(pa.float32()))], ["words", "weights"])

        learned = docs.select(text_col).mapInArrow(learn, "words double, weights array<float>")
        mean = learned.select("words", F.posexplode("weights")).groupBy("pos").agg((F.sum(F.col("col") * F.col("words")) / F.sum("words")).alias("weight"))
        rows = mean.toArrow()
        if len(rows):
            weights = np.zeros_like(weights)
            weights[rows.column("pos").to_numpy()] = rows.column("weight").to_numpy()
    return weights


def _other_counts(docs: DataFrame, words: Vocabulary, text_col: str) -> DataFrame:
    """Per text with words whose counts are not sent to every task: _hash of the text and _more, the sum of their log counts."""
    shared = docs.sparkSession.sparkContext.broadcast((words.common, words.sent))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, sent = shared.value
        for batch in slices(batches, "text"):
            found = find_words(*text_bytes(batch.column("text")), INSIDE)
            other = ~_look_up(found.hash, common)[1]
            other[other] = ~_look_up_rare(found.hash[other], sent)[1]
            (text, word), times = np.unique(np.stack([found.text[other], found.hash[other].view(np.int64)]), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([batch.column("_hash").take(pa.array(text)), pa.array(word), pa.array(times, pa.int64())], ["_hash", "word", "times"])

    texts = docs.select(F.xxhash64(text_col).alias("_hash"), F.col(text_col).alias("text"))
    # Joined first: this drops words that occur once, and leaves a word's rows together for counting copies of a text once.
    counted = texts.mapInArrow(find, "_hash long, word long, times long").join(words.others, "word")
    once = counted.groupBy("_hash", "word", "n").agg(F.max("times").alias("times"))
    return once.groupBy("_hash").agg(F.sum(F.col("times") * F.log("n")).alias("_more"))


def score(docs: DataFrame, words: Vocabulary, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """Add ``n_scored`` (words) and ``log_likelihood`` (sum of their conditional log-probabilities).

    Null texts and texts without words have 0 of both. Words that were not counted score like those that occur
    once. Input columns of the two names are replaced.
    """
    docs = docs.drop("n_scored", "log_likelihood")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_scored", T.LongType()), T.StructField("log_likelihood", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast((weights, words.common, words.totals, words.sent, words.logs))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, common, totals, sent, counts = shared.value
        network = Network(weights)
        for batch in slices(batches, text_col):
            own, around, found = _symbols(batch.column(text_col), common)
            logs, rare = -totals[own], np.flatnonzero(own >= COMMON)
            at, known = _look_up_rare(found.hash[rare], sent)
            logs[rare[known]] += counts[at[known]]
            for i in range(0, len(own), 4096):
                part = own[i : i + 4096]
                logs[i : i + 4096] += network.foresee(around[:, i : i + 4096])[1][np.arange(len(part)), part]
            new = [pa.array(np.bincount(found.text, minlength=batch.num_rows), pa.int64()), pa.array(np.bincount(found.text, logs, batch.num_rows), pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], schema.names)

    scored = docs.mapInArrow(add, schema)
    if words.others is None:
        return scored
    more = scored.withColumn("_hash", F.xxhash64(text_col)).join(_other_counts(docs, words, text_col), "_hash", "left")
    return more.withColumn("log_likelihood", F.col("log_likelihood") + F.coalesce("_more", F.lit(0.0))).select(schema.names)
