"""A table of bits that tells which 64-bit hashes may belong to a set, of one size however large the set is.

Members are always found. Others may be found too, and more often the more members there are, so whoever asks
checks again what was found. The table takes 16 MB on the driver and in each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS, BLOCKS = 27, 1024


def _place(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(64 - BITS)).astype(np.int64)


def send_members(rows: DataFrame, hash_col: str) -> Broadcast:
    """Send the bit table of a column of hashes to all tasks."""
    block_bits = 2**BITS // BLOCKS

    def pack(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(block_bits, bool)
        for batch in batches:
            bits[batch.column("place").to_numpy()] = True
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int64()), pa.array([np.packbits(bits).tobytes()])], ["block", "bits"])

    place = F.shiftrightunsigned(hash_col, 64 - BITS)
    places = rows.select((place / block_bits).cast("long").alias("block"), (place % block_bits).alias("place")).distinct()
    table = np.zeros(2**BITS // 8, np.uint8)
    # BLOCKS rows at most, 16 MB together.
    for row in places.groupBy("block").applyInArrow(pack, "block long, bits binary").toLocalIterator():
        table[row.block * block_bits // 8 :][: block_bits // 8] = np.frombuffer(row.bits, np.uint8)
    return rows.sparkSession.sparkContext.broadcast(table)


def may_contain(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash whether it may be a member."""
    place = _place(hashes)
    return (table[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)
