"""Group the spelling variants of a vocabulary: words that one inserted, deleted or replaced letter parts.

Each word gets an end mark and is rotated to every letter. A rotation without its last letter is the prefix that
all words share which differ in that letter only; the word without the letter is that prefix itself. So one sort of
the rotations by that prefix brings all neighbours together, whichever letter parts them. A group holds at most one
word for each letter of the alphabet, and one more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkwire.llm.repeat_dedup import hashes, prefix_sums
from talkwire.llm.words import Words, byte_class, find_words, slices, text_bytes
from talkwire.operators.order import ranked
from talkwire.storage import stored

END = "\0"
# Longer rotations are cut there, and a hash of the whole is added, so that a word of any length has short rows.
LONG = 100
ROWS = 50_000
LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), 0xC3])


def letter_runs(data: np.ndarray, places: np.ndarray) -> Words:
    """Longest runs of the letters A-Z, a-z and U+00C0 to U+00FF in UTF-8 texts."""
    inside = LETTER[data]
    # In UTF-8 those beyond ASCII are 0xC3 and one more byte.
    inside[1:] |= data[:-1] == 0xC3
    return find_words(np.where(inside, data, 32), places, byte_class(b" "))


def count_words(docs: DataFrame, text_col: str = "text", shortest: int = 6, least: int = 5) -> DataFrame:
    """Words of ``shortest`` letters at least that occur ``least`` times or more: word, with A-Z in lower case, and n.

    Words are longest runs of A-Z, a-z and U+00C0 to U+00FF. Null texts have none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, places = text_bytes(batch.column("text"))
            words = letter_runs(data, places)
            beyond = np.concatenate([[0], np.cumsum(data == 0xC3)])
            own = np.flatnonzero(words.end - words.start - beyond[words.end] + beyond[words.start] >= shortest)
            _, first, n = np.unique(words.hash[own], return_index=True, return_counts=True)
            spelled = [data[a:b].tobytes().lower() for a, b in zip(words.start[own[first]], words.end[own[first]])]
            yield pa.RecordBatch.from_arrays([pa.array(spelled, pa.binary()).cast(pa.string()), pa.array(n)], ["word", "n"])

    texts = docs.select(F.col(text_col).alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _stretches(text: str, starts: range, size: int) -> list[str]:
    if size <= LONG:
        return [text[i : i + size] for i in starts]
    sums, first = prefix_sums(np.frombuffer(text.encode("utf-32-le"), np.uint8)), np.array(starts)
    return [f"{text[i : i + LONG]}{name:016x}" for i, name in zip(starts, hashes(sums, 4 * first, 4 * (first + size)).tolist())]


def rotations(words: DataFrame) -> DataFrame:
    """Rows (prefix, rank, whole, cut) for words with their ranks.

    ``whole``: the prefix is a complete rotation. Otherwise it lacks one letter, and ``cut`` tells whether the row
    also stands for deleting that letter; of equal letters side by side, only the last does.
    """
    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, rows = batch.slice(at, 1000), []
                for word, rank in zip(part.column("word").to_pylist(), part.column("rank").to_pylist()):
                    round_trip, size = f"{word}{END}{word}{END}", len(word)
                    rows += [(prefix, rank, True, False) for prefix in _stretches(round_trip, range(size + 1), size + 1)]
                    lacking = _stretches(round_trip, range(1, size + 1), size)
                    rows += [(prefix, rank, False, a != b) for prefix, a, b in zip(lacking, word, word[1:] + END)]
                    if len(rows) > ROWS:
                        yield _batch(rows)
                        rows = []
                if rows:
                    yield _batch(rows)

    return words.select("word", "rank").mapInArrow(rotate, "prefix string, rank long, whole boolean, cut boolean")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["prefix", "rank", "whole", "cut"])


def neighbours(words: DataFrame) -> DataFrame:
    """For each ranked word with neighbours: rank, how many it has (n_near), and the lowest rank among them (nearest)."""
    def other(members: str, than: Column) -> Column:
        """The lowest rank of a sorted list but for one."""
        return F.when(F.get(members, F.lit(0)) != than, F.get(members, F.lit(0))).otherwise(F.get(members, F.lit(1)))

    def among(member: Column) -> Column:
        shorter = F.when(member["cut"], F.col("shorter"))
        return F.when(member["whole"], F.struct(member["rank"].alias("rank"), F.size("longer").alias("n"), F.get("longer", F.lit(0)).alias("nearest"))).otherwise(
            F.struct(member["rank"].alias("rank"), (F.size("replaced") - 1 + shorter.isNotNull().cast("int")).alias("n"),
                     F.least(other("replaced", member["rank"]), shorter).alias("nearest")))

    ranks = lambda which: F.transform(F.filter("members", which), lambda m: m["rank"])
    groups = (
        rotations(words).groupBy("prefix").agg(F.sort_array(F.collect_list(F.struct("rank", "whole", "cut"))).alias("members")).where(F.size("members") > 1)
        .withColumns({"replaced": ranks(lambda m: ~m["whole"]), "longer": ranks(lambda m: m["cut"]), "shorter": F.get(ranks(lambda m: m["whole"]), F.lit(0))}))
    found = groups.select(F.explode(F.transform("members", among)).alias("one")).select("one.*")
    return found.where("n > 0").groupBy("rank").agg(F.sum("n").alias("n_near"), F.min("nearest").alias("nearest"))


def last_forms(links: DataFrame) -> DataFrame:
    """Follow links (rank, form) to their ends: rank and root. Each round doubles how far all have come."""
    roots = stored(links.select("rank", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("rank").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left").select("rank", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("rank", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """For each word of a vocabulary (word, n): its usual form, and the root that forms lead to.

    Near words differ by one inserted, deleted or replaced code point. The form is the near word of largest
    n, and of equal ones the first in code-point order, if its n is at least ``times`` the word's own;
    otherwise null. ``times`` is above 1, so forms never lead back. Returns word, form, root (the word itself
    without a form), n, n_near (the number of near words) and form_n. Rows with a null word or n are left out,
    and the counts of repeated words are added up. Other columns take no part.
    """
    known = words.where("word is not null and n is not null").groupBy("word").agg(F.sum("n").alias("n"))
    known = ranked(known, [F.desc("n"), "word"])
    named = lambda name: known.select(F.col("rank").alias(name), F.col("word").alias(f"{name}_word"), F.col("n").alias(f"{name}_n"))
    near = known.join(neighbours(known), "rank", "left").join(named("nearest"), "nearest", "left")
    usual = F.col("nearest_n") >= times * F.col("n")
    forms = stored(near.select("rank", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("nearest")).alias("form"),
                               F.when(usual, F.col("nearest_word")).alias("form_word"), F.when(usual, F.col("nearest_n")).alias("form_n")), "word-forms")
    roots = last_forms(forms.where("form is not null").select("rank", "form")).join(named("root"), "root")
    return forms.join(roots.select("rank", "root_word"), "rank", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
