"""Running totals and ranks over a whole table, without ever sorting it in one task.

Spark sorts the rows into ranges. Each task adds up its own range, and the totals of the ranges before it, one
row per range, are added at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkwire.storage import stored


def running_totals(rows: DataFrame, order: list, totals: dict[str, str]) -> DataFrame:
    """Add columns with the sum of a column over all earlier rows.

    ``totals`` maps each new column to the column of whole numbers it sums; nulls count as 0. The row itself
    is not included. Rows that are equal in ``order`` come in any order, so it should be unique. The result
    is read from a stored table: its rows keep their places however often it is used.
    """
    columns, new = rows.columns, list(totals)
    schema = T.StructType([*rows.schema.fields, *(T.StructField(c, T.LongType()) for c in new), *(T.StructField(f"_end_{c}", T.LongType()) for c in new)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = dict.fromkeys(new, 0)
        for batch in batches:
            starts, ends = [], []
            for name, source in totals.items():
                values = batch.column(source).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                through = np.cumsum(values) + before[name]
                starts.append(pa.array(through - values))
                ends.append(pa.array(through))
                before[name] = int(through[-1]) if len(through) else before[name]
            yield pa.RecordBatch.from_arrays([*batch.columns, *starts, *ends], schema.names)

    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    sums = stored(ranges.mapInArrow(add, schema).withColumn("_range", F.spark_partition_id()), "running-totals")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    ends = sums.groupBy("_range").agg(*(F.max(f"_end_{c}").alias(f"_end_{c}") for c in new))
    offsets = ends.select("_range", *(F.coalesce(F.sum(f"_end_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in new))
    return sums.join(F.broadcast(offsets), "_range").select(*columns, *((F.col(c) + F.col(f"_before_{c}")).alias(c) for c in new))


def ranked(rows: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Add each row's place in the order, from 0."""
    return running_totals(rows.withColumn("_one", F.lit(1).cast("long")), order, {name: "_one"}).drop("_one")
