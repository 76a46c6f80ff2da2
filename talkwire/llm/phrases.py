"""Mine phrases whose words stand together more often than their parts would by chance.

The words of all texts are cut by prefix-free parsing. Wherever a short window of words hashes to a multiple of
``CHUNK_WORDS``, one chunk ends with the window and the next begins with it. As content decides, copied passages
give equal chunks wherever they stand. Equal chunks are one row of a dictionary with its frequency, and phrases are
counted within the rows only, each times the frequency. A phrase that starts in the window that two chunks share
counts for the second, so it is counted once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talkwire.llm.bit_table import may_contain, send_members
from talkwire.llm.repeat_dedup import hashes, prefix_sums
from talkwire.llm.words import byte_class, find_words, mix, runs, slices, text_bytes
from talkwire.storage import stored

CHUNK_WORDS = 16
INSIDE = byte_class(b" \t\n\x0b\f\r.,;:!?")
BREAK = ~byte_class(b"\n\x0b\f\r.,;:!?")
# Phrases are added up in batches of so many bytes of text before they are shuffled.
COUNT_BYTES = 4_000_000
SALTS = 64


def _spell(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Texts made of stretches of bytes."""
    sizes = end - start
    places = np.concatenate([[0], np.cumsum(sizes)])
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(data[np.repeat(start - places[:-1], sizes) + np.arange(places[-1])])])


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key stands first, and the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(keys)])
    return order[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _languages(column: pa.Array) -> np.ndarray:
    """A random number for each language of a batch."""
    coded = column.dictionary_encode()
    return mix(coded.indices.to_numpy().astype(np.uint64) + np.uint64(1))


def chunk_dictionary(docs: DataFrame, text_col: str, lang_col: str, longest: int) -> DataFrame:
    """Distinct chunks of texts: lang, chunk (words in lower case with one space between), shared, and n.

    ``shared`` is the number of words at the end with which the next chunk begins.
    """
    window = longest - 1

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, places = text_bytes(batch.column("text"))
            words = find_words(data, places, INSIDE)
            if not len(words.hash):
                continue
            # Words of one piece follow each other without a mark or a text's end between them.
            marks = np.concatenate([[0], np.cumsum(BREAK[data])])
            opens = np.append(True, (words.text[1:] != words.text[:-1]) | (marks[words.start[1:]] != marks[words.end[:-1]]))
            piece = np.cumsum(opens)
            first_word = np.flatnonzero(opens)
            last_word = np.append(first_word[1:], len(piece))
            found = runs(words, window)[0]
            hit = np.flatnonzero((found % np.uint64(CHUNK_WORDS) == 0) & (piece[: len(found)] == piece[window - 1 :]) & ~opens[: len(found)])
            begin = np.sort(np.concatenate([first_word, hit]))
            closes = np.append(opens[begin[1:]], True)
            end = np.where(closes, last_word[piece[begin] - 1], np.append(begin[1:], 0) + window)

            # One space after each word; A-Z in lower case.
            sizes = words.end - words.start + 1
            at = np.concatenate([[0], np.cumsum(sizes)])
            spelled = np.append(data, np.uint8(32))[np.repeat(words.start - at[:-1], sizes) + np.arange(at[-1])]
            spelled[at[1:] - 1] = 32
            spelled += np.where((spelled >= 65) & (spelled <= 90), 32, 0).astype(np.uint8)

            key = hashes(prefix_sums(spelled), at[begin], at[end] - 1) + _languages(batch.column("lang"))[words.text[begin]] + closes
            own, n = _add_up(key, np.ones(len(begin), np.int64))
            lang = batch.column("lang").take(pa.array(words.text[begin[own]]))
            yield pa.RecordBatch.from_arrays([lang, _spell(spelled, at[begin[own]], at[end[own]] - 1), pa.array(np.where(closes[own], 0, window)), pa.array(n)],
                                             ["lang", "chunk", "shared", "n"])

    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    parsed = rows.mapInArrow(parse, "lang string, chunk binary, shared long, n long")
    return parsed.groupBy("lang", "chunk", "shared").agg(F.sum("n").alias("n"))


def count_phrases(chunks: DataFrame, sizes: range, least: int, frequent: DataFrame | None = None) -> DataFrame:
    """Phrases of some numbers of words that occur ``least`` times or more: lang, phrase and n.

    The phrase of no words occurs at every word, and always stays. ``frequent`` names the phrases one word
    shorter than the only size asked for; most longer ones that hold another are not even counted.
    """
    table = send_members(_hashed(frequent, sizes[0] - 1), "hash") if frequent else None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "chunk", COUNT_BYTES):
            data, places = text_bytes(batch.column("chunk"))
            words = find_words(data, places, byte_class(b" "))
            shared, n = (batch.column(c).to_numpy() for c in ("shared", "n"))
            free = np.arange(len(words.hash)) < (words.first[1:] - shared)[words.text]
            languages = _languages(batch.column("lang"))
            for size in sizes:
                found, whole = runs(words, size) if size else (np.zeros(len(words.hash), np.uint64), True)
                counted = free[: len(found)] & whole
                if table:
                    known = may_contain(table.value, runs(words, size - 1)[0])
                    counted &= known[: len(found)] & known[1 : len(found) + 1]
                at = np.flatnonzero(counted)
                first, total = _add_up(mix(found[at] ^ languages[words.text[at]]), n[words.text[at]])
                at = at[first]
                end = words.end[at + size - 1] if size else words.start[at]
                yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(words.text[at])), _spell(data, words.start[at], end), pa.array(total)], ["lang", "phrase", "n"])

    counted = chunks.mapInArrow(count, "lang string, phrase binary, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= least) | (F.length("phrase") == 0)).withColumn("phrase", F.col("phrase").cast("string"))


def _hashed(phrases: DataFrame, size: int) -> DataFrame:
    """The hash of each phrase of ``size`` words."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "phrase"):
            words = find_words(*text_bytes(batch.column("phrase")), byte_class(b" "))
            yield pa.RecordBatch.from_arrays([pa.array(runs(words, size)[0][words.first[:-1]].view(np.int64))], ["hash"])

    return phrases.where(F.size(F.split("phrase", " ")) == size).select("phrase").mapInArrow(hashed, "hash long")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 3, least: int = 10, absorbed: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of 2 to ``longest`` words in each language.

    Words are runs without blanks in pieces between line ends and the marks ``.,;:!?``, with A-Z in lower case.
    Let a be how often a phrase occurs, overlaps included, at least ``least`` times, and l and r the same for
    its parts when it is cut in two. Its score is floor(1,000,000 a a / (l r)) at the cut that scores lowest, of
    equal ones the first. Phrases drop out if a longer one around them occurs ``absorbed`` hundredths as often
    or more. Returns lang, rank, phrase, a, l, r, n (all words of the language) and score. Equal scores rank by
    a, then by phrase in byte order. A null text is empty, a null language is ``und``; repeated rows count each
    time. Other columns take no part. Phrases are told apart by 64-bit hashes within one batch, by bytes otherwise.
    """
    chunks = stored(chunk_dictionary(docs, text_col, lang_col, longest), "chunks")
    counts = stored(count_phrases(chunks, range(3), least), "phrases")
    longer = counts
    for size in range(3, longest + 1):
        longer = stored(count_phrases(chunks, range(size, size + 1), least, longer), "phrases")
        counts = counts.unionByName(longer)

    spaced = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    phrases = counts.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    cuts = phrases.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    scored = (
        cuts.select("lang", "phrase", "a", "k", spaced(F.lit(1), F.col("k")).alias("left"), spaced(F.col("k") + 1, F.col("size")).alias("right"))
        .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
        .withColumn("score", F.expr("1000000 * cast(a as decimal(38, 0)) * a div (cast(l as decimal(38, 0)) * r)"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda start: spaced(start, size))))
    around = phrases.where("size > 2").select("lang", "n", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    left = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < absorbed * F.col("a"), F.lit(True)))

    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    best = lambda keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    # The best of each language are among the best of its parts, so one task gets few rows of a large language.
    few = left.withColumn("part", F.pmod(F.hash("phrase"), F.lit(SALTS))).withColumn("rank", best(["lang", "part"])).where(F.col("rank") <= most)
    top = few.withColumn("rank", best(["lang"])).where(F.col("rank") <= most)
    return top.join(counts.where("phrase = ''").select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
