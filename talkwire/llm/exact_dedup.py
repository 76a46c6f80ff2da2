"""Find texts that are equal but for white space, with counting quotient filters.

1. Each task fingerprints its texts and builds a counting quotient filter of them: the high bits of a fingerprint
   pick a block and a quotient, the low bits are kept as a sorted remainder with a count.
2. Filters of one block are merged by their sorted remainders. Nothing is lost: the merged filter is the one that
   all texts together would have given. Fingerprints with a count above one may be copies.
3. Only texts with such fingerprints are shuffled, and grouped by their bytes.

A text that a third of all rows hold is one remainder in each filter and one row of each task in the grouping.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkwire.llm.bit_table import may_contain, send_members
from talkwire.llm.repeat_dedup import hashes, prefix_sums
from talkwire.llm.words import byte_class, slices, text_bytes
from talkwire.storage import stored

INSIDE = byte_class(b" \t\n\x0b\f\r")
QUOTIENT_BITS = 32
# A merged filter holds about so many fingerprints.
BLOCK_ROWS = 1_000_000
LEAST_BLOCKS = 256
FILTER = "block long, quotients binary, runs binary, remainders binary, counts binary"


def squeeze(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without white space, and where each text starts, with the end of the last."""
    data, places = text_bytes(column)
    inside = INSIDE[data]
    return data[inside], np.concatenate([[0], np.cumsum(inside)])[places]


def fingerprints(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    return hashes(prefix_sums(data), places[:-1], places[1:])


def add_up(prints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints with the sums of their counts."""
    order = np.argsort(prints, kind="stable")
    prints = prints[order]
    first = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])[: len(prints)])
    return prints[first], np.add.reduceat(counts[order], first) if len(first) else counts


def to_filter(prints: np.ndarray, counts: np.ndarray) -> tuple[bytes, ...]:
    """A quotient filter: used quotients, how many remainders each has, the remainders in order, and their counts."""
    quotients, runs = np.unique((prints >> np.uint64(64 - QUOTIENT_BITS)).astype(np.uint32), return_counts=True)
    return quotients.tobytes(), runs.astype(np.uint32).tobytes(), prints.astype(np.uint32).tobytes(), counts.astype(np.int64).tobytes()


def from_filter(quotients: bytes, runs: bytes, remainders: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of a filter, in order, and their counts."""
    high = np.repeat(np.frombuffer(quotients, np.uint32).astype(np.uint64), np.frombuffer(runs, np.uint32))
    return high << np.uint64(64 - QUOTIENT_BITS) | np.frombuffer(remainders, np.uint32), np.frombuffer(counts, np.int64)


def repeated_fingerprints(prints: DataFrame, rows: int) -> DataFrame:
    """Fingerprints that occur more than once in a table of so many: fingerprint and n."""
    blocks = max(LEAST_BLOCKS, 1 << (rows // BLOCK_ROWS).bit_length())
    shift = np.uint64(64 - (blocks.bit_length() - 1))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [b.column(0).to_numpy().view(np.uint64) for b in batches]
        if not own:
            return
        found, counts = add_up(np.concatenate(own), np.ones(sum(map(len, own)), np.int64))
        block, first = np.unique(found >> shift, return_index=True)
        ends = np.append(first, len(found))
        filters = [to_filter(found[a:b], counts[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(block.astype(np.int64)), *(pa.array(c, pa.binary()) for c in zip(*filters))],
                                         ["block", "quotients", "runs", "remainders", "counts"])

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [from_filter(*row) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns[1:]))]
        found, counts = add_up(*(np.concatenate(c) for c in zip(*parts)))
        again = counts > 1
        yield pa.RecordBatch.from_arrays([pa.array(found[again].view(np.int64)), pa.array(counts[again])], ["fingerprint", "n"])

    return prints.mapInArrow(build, FILTER).groupBy("block").applyInArrow(merge, "fingerprint long, n long")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: which row of its group of equal texts stays.

    Texts are equal if they are once ASCII white space is deleted. Null counts as empty; all empty texts are
    equal. Of a group the row with the most code points stays, then the one with the smallest id (null before
    all others). Returns the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the digest of the
    text without white space. Rows that repeat an id are all counted; where such a row stays, all its repeats
    of the same length are marked as kept. Other columns of ``docs`` take no part, whatever their names.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    id_field = rows.schema["id"]
    size_field = T.StructField("size", T.LongType())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, places = squeeze(batch.column("text"))
            shas = [hashlib.sha256(data[a:b]).digest() for a, b in zip(places[:-1], places[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("size"), pa.array(fingerprints(data, places).view(np.int64)), pa.array(shas, pa.binary())],
                                             ["id", "size", "fingerprint", "sha"])

    sized = rows.withColumn("size", F.char_length("text").cast("long"))
    digests = stored(sized.mapInArrow(digest, T.StructType([id_field, size_field, T.StructField("fingerprint", T.LongType()), T.StructField("sha", T.BinaryType())])), "digests")
    total = digests.count()
    repeated = stored(repeated_fingerprints(digests.select("fingerprint"), total), "repeated-fingerprints")
    members = send_members(repeated, "fingerprint")

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, places = squeeze(batch.column("text"))
            found = np.flatnonzero(may_contain(members.value, fingerprints(data, places)))
            texts = pa.array([data[places[i] : places[i + 1]].tobytes() for i in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(found)), batch.column("size").take(pa.array(found)), texts], ["id", "size", "bytes"])

    # Equal keys are equal bytes: this is the verification. Each task sends one row for each different text.
    groups = sized.mapInArrow(suspects, T.StructType([id_field, size_field, T.StructField("bytes", T.BinaryType())])).groupBy("bytes").agg(
        F.count(F.lit(1)).alias("group_size"), F.min(F.struct((-F.col("size")).alias("shorter"), "id")).alias("first"))
    groups = stored(groups.where("group_size > 1").select(
        F.unhex(F.sha2("bytes", 256)).alias("sha"), "group_size", F.col("first.id").alias("keep_id"), (-F.col("first.shorter")).alias("keep_size")), "copied-texts")

    # Fewer than 1,000 groups can each hold over a thousandth of all rows. They are sent to all tasks, so no task gets all their rows.
    large = F.col("group_size") * 1000 > total
    few = F.broadcast(groups.where(large))
    joined = digests.join(few, "sha").unionByName(digests.join(few.select("sha"), "sha", "left_anti").join(groups.where(~large), "sha", "left"), allowMissingColumns=True)
    alone = F.col("group_size").isNull()
    return joined.select(
        F.col("id").alias(id_col), F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("size") == F.col("keep_size"))).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay; of rows that repeat both id and text, one does."""
    kept = find_copies(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("_kept_id"), "text_sha256").distinct()
    bare = F.translate(F.coalesce(docs[text_col], F.lit("")), " \t\n\x0b\f\r", "")
    return docs.join(kept, docs[id_col].eqNullSafe(kept["_kept_id"]) & (F.sha2(bare, 256) == kept["text_sha256"]), "left_semi").dropDuplicates([id_col, text_col])
