"""Remove every byte string of a given length that occurs more than once in a table of texts.

This is suffix sorting with a difference cover, as deep as the length asked for. A difference cover is a
set of remainders that holds two with every possible difference. So any two equal strings have a sampled
place at the same offset, wherever they start.

1. Sampled places are named by the bytes that follow them, and sorted by name.
2. Each place is named again by all bytes of the strings that hold it. Neighbours in the sorted order with
   equal second names repeat all those strings.
3. Where only the first names are equal, the remaining places are sorted by whole strings, and neighbours
   are compared once more.

Only equality counts, so names are hashes: strings are copies if two of 64 bits agree. Each distinct text is taken once. Spark sorts the places,
so a passage that sits in a third of all texts spreads over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkwire.llm.jaccard_join import store
from talkwire.llm.words import mix, powers, slices, text_bytes

SLICE = 1_000_000
# Places are sorted in so many rounds, each with its share of the names, to need less disk at once.
ROUNDS = 4
PLACES = "name long, whole long, text_id long, start long, size long"


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which ``hashes`` tells the hash of any stretch, and the powers it needs."""
    up, down = powers(len(data))
    values = mix(np.arange(1, 257, dtype=np.uint64))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * down[: len(data)], out=total[1:])
    return total, up


def hashes(sums: tuple[np.ndarray, np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total, up = sums
    return mix((total[end] - total[start]) * up[start] + (end - start).astype(np.uint64))


@lru_cache(maxsize=8)
def difference_cover(most: int) -> np.ndarray:
    """Which remainders belong to the cover, for the largest modulus q * q + q + 1 up to ``most``, q prime.

    Singer's construction: the powers of x, modulo a cubic polynomial over the integers modulo q, that have
    no square term. For a suitable polynomial each difference occurs exactly once among q + 1 remainders.
    """
    q = max(n for n in range(2, most) if n * n + n + 1 <= most and all(n % k for k in range(2, n)))
    modulus = q * q + q + 1
    for a, b, c in product(range(q), range(q), range(1, q)):
        power, members = (0, 0, 1), []
        for k in range(modulus):
            if power[0] == 0:
                members.append(k)
            high, middle, low = power
            power = ((middle + a * high) % q, (low + b * high) % q, c * high % q)
        if len({(i - j) % modulus for i in members for j in members}) == modulus and len(members) == q + 1:
            return np.isin(np.arange(modulus), members)
    raise ValueError(f"no difference cover up to {most}")


def sampled_places(data: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Both names of each sampled place, its text, and the first and the number of the strings that hold it."""
    cover = difference_cover(2 * length // 3)
    reach = length - len(cover) + 1
    sizes = np.diff(places)
    members, periods = np.flatnonzero(cover), np.where(sizes >= length, -(-sizes // len(cover)), 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods)
    at = (period[:, None] * len(cover) + members).ravel()
    text = np.repeat(text, len(members))
    inside = at + reach <= sizes[text]
    text, at = text[inside], at[inside]
    chosen = places[text] + at
    first, last = np.maximum(at - len(cover) + 1, 0), np.minimum(at, sizes[text] - length)
    sums = prefix_sums(data)
    whole = hashes(sums, places[text] + first, places[text] + last + length)
    # In a short text several places can be held by all strings. They must not pass for copies of each other.
    whole = np.where((first == 0) & (last == sizes[text] - length), mix(whole + at.astype(np.uint64)), whole)
    return hashes(sums, chosen, chosen + reach).view(np.int64), whole.view(np.int64), text, first, last - first + 1


def _flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted rows with their neighbours; keep those with an equal name and both ends of the input."""
    def compare(rows: np.ndarray, known: int, ended: bool) -> pa.RecordBatch:
        name = rows[0, 1:] == rows[0, :-1]
        whole = name & (rows[1, 1:] == rows[1, :-1])
        repeated, unsettled = (np.append(same, False) | np.append(False, same) for same in (whole, name & ~whole))
        edge = np.zeros(rows.shape[1], bool)
        edge[0], edge[-1] = known == 0, ended or known == 0 and len(edge) == 1
        keep = repeated | unsettled | edge
        keep[:known] = False
        keep[-1] &= ended
        # Only ends are compared again, so the others need no names any more.
        rows = np.concatenate([np.where(edge, rows[:2], 0), rows[2:]])
        return pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in (*rows, repeated, unsettled, edge)],
                                          ["name", "whole", "text_id", "start", "size", "repeated", "unsettled", "edge"])

    # The last row waits for its successor; the one before it stays to be compared with.
    held, known = np.zeros((5, 0), np.int64), 0
    for batch in batches:
        if batch.num_rows:
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], 1)
            yield compare(rows, known, False)
            held = rows[:, -2:]
            known = held.shape[1] - 1
    if held.shape[1]:
        yield compare(held, known, True)


def compare_neighbours(rows: DataFrame, name: str) -> DataFrame:
    """Sort places by their names and flag those that equal a neighbour.

    ``repeated``: both names are equal. ``unsettled``: only the first is, so ``whole`` differs next to it.
    """
    order, schema = ["name", "whole", "text_id", "start"], PLACES + ", repeated boolean, unsettled boolean, edge boolean"
    flagged = store(rows.orderBy(order).mapInArrow(_flag, schema), name)
    # Two rows at most of each sorted partition: neighbours across the borders.
    borders = flagged.where("edge").select(rows.columns).repartition(1).sortWithinPartitions(order).mapInArrow(_flag, schema)
    return flagged.unionByName(borders).where("repeated or unsettled").select("text_id", "start", "size", "repeated", "unsettled")


def repeated_places(texts: DataFrame, length: int) -> DataFrame:
    """Where repeated strings start in distinct texts (text_id, text): text_id, start, and size of each run of starts."""
    def rows(batch: pa.RecordBatch, share: int, name: np.ndarray, whole: np.ndarray, text: np.ndarray, *run: np.ndarray) -> pa.RecordBatch:
        """The places whose names belong to a round's share."""
        own = name % ROUNDS == share
        ids = batch.column("text_id").take(pa.array(text[own]))
        return pa.RecordBatch.from_arrays([pa.array(name[own]), pa.array(whole[own]), ids, *(pa.array(c[own]) for c in run)],
                                          ["name", "whole", "text_id", "start", "size"])

    def sampled_share(share: int) -> DataFrame:
        def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text", SLICE):
                yield rows(batch, share, *sampled_places(*text_bytes(batch.column("text")), length))

        return compare_neighbours(texts.select("text_id", "text").mapInArrow(sample, PLACES), "sampled-places")

    def remaining_share(share: int) -> DataFrame:
        def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text", SLICE):
                data, places = text_bytes(batch.column("text"))
                depth = np.zeros(len(data) + 1, np.int64)
                for begin, runs in zip(places, batch.column("runs")):
                    start, size = (runs.values.field(k).to_numpy() for k in (0, 1))
                    np.add.at(depth, begin + start, 1)
                    np.add.at(depth, begin + start + size, -1)
                at = np.flatnonzero(np.cumsum(depth) > 0)
                text = np.searchsorted(places, at, "right") - 1
                sums, middle = prefix_sums(data), at + length // 2
                name = hashes(sums, at, at + length).view(np.int64)
                # The halves tell strings apart that share a name by chance.
                halves = mix(hashes(sums, at, middle) + np.uint64(1)) + hashes(sums, middle, at + length)
                yield rows(batch, share, name, halves.view(np.int64), text, at - places[text], np.ones_like(at))

        return compare_neighbours(texts.join(runs, "text_id").select("text_id", "text", "runs").mapInArrow(spell, PLACES), "remaining-places")

    sampled = reduce(DataFrame.unionByName, map(sampled_share, range(ROUNDS)))
    runs = sampled.where("unsettled").groupBy("text_id").agg(F.collect_set(F.struct("start", "size")).alias("runs"))
    remaining = reduce(DataFrame.unionByName, map(remaining_share, range(ROUNDS)))
    return sampled.unionByName(remaining).where("repeated").select("text_id", "start", "size")


def remove_repeats(docs: DataFrame, text_col: str = "text", length: int = 200) -> DataFrame:
    """Add to each document what stays without bytes covered by a repeated ``length``-byte string.

    A string is repeated if it starts anywhere else in the table too, in the same text or another; matches
    never cross texts, and all are judged on the input. New columns: ``n_bytes``, ``n_removed``, ``n_spans``
    (longest runs of removed bytes) and ``kept`` (binary, as a cut can fall inside a character). Input columns
    of these names are replaced. Null texts count as empty. Repeated rows lose all their strings. ``length``
    is at least 11.
    """
    new_columns = [("n_bytes", T.LongType()), ("n_removed", T.LongType()), ("n_spans", T.LongType()), ("kept", T.BinaryType())]
    docs = docs.drop(*(name for name, _ in new_columns))
    schema = T.StructType([*docs.schema.fields, *(T.StructField(*c) for c in new_columns)])
    # Numbered names can't clash with those used here.
    columns = [f"c{i}" for i in range(len(docs.columns))]
    text = columns[docs.columns.index(text_col)]
    docs = docs.toDF(*columns).withColumns({"hash": F.xxhash64(text), "other_hash": F.xxhash64(F.lit(length), text)})
    long_ones = docs.where(F.octet_length(text) >= length).groupBy("hash", "other_hash").agg(F.first(text).alias("text"), F.count(F.lit(1)).alias("copies"))
    texts = store(long_ones.withColumn("text_id", F.monotonically_increasing_id()), "distinct-texts")
    runs = repeated_places(texts, length).groupBy("text_id").agg(F.collect_set(F.struct("start", "size")).alias("runs"))
    found = texts.drop("text").join(runs, "text_id", "left").where("copies > 1 or runs is not null")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            data, places = text_bytes(batch.column(text))
            runs, copies, out = batch.column("runs"), batch.column("copies").to_pylist(), []
            for i, (a, b) in enumerate(zip(places[:-1], places[1:])):
                depth = np.zeros(b - a + 1, np.int64)
                if (copies[i] or 0) > 1:
                    depth[0] = 1
                elif runs[i].is_valid:
                    start, size = (runs[i].values.field(k).to_numpy() for k in (0, 1))
                    np.add.at(depth, start, 1)
                    np.add.at(depth, start + size - 1 + length, -1)
                gone = np.cumsum(depth)[:-1] > 0
                out.append((b - a, gone.sum(), (np.diff(gone.astype(np.int8), prepend=0) == 1).sum(), data[a:b][~gone].tobytes()))
            new = [pa.array(c, kind) for c, kind in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *new], schema.names)

    return docs.join(found, ["hash", "other_hash"], "left").select(*columns, "runs", "copies").mapInArrow(cut, schema)
