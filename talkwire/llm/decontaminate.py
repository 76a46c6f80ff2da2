"""Find benchmark passages in training documents and remove the documents or the passages.

The benchmark's word windows go to every task as a set of hashes whose size is checked; more windows
than the bound are searched in several passes. Documents are scanned once per pass, without a
shuffle, and each hit is verified word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkwire.llm.words import byte_class, find_words, runs, slices, text_bytes
from talkwire.session import work_path

WINDOW = 13
# Windows held in a task's memory at once: some 300 bytes each.
MAX_WINDOWS = 500_000
# Everything below 0x80 but digits and letters separates words.
INSIDE = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
TABLE_BITS = 22
FOUND = T.StructType([T.StructField("_hit", T.ArrayType(T.IntegerType())),
                      T.StructField("_items", T.ArrayType(T.StringType())), T.StructField("_words", T.LongType())])


def _plain(data: np.ndarray, start: int, end: int) -> bytes:
    """The words between two places as one line, with A-Z in lower case."""
    part = data[start:end]
    return np.where(INSIDE[part], part, 32).astype(np.uint8).tobytes().lower()


def _same_words(data: np.ndarray, start: int, end: int) -> bytes:
    return b" ".join(_plain(data, start, end).split())


def benchmark_windows(items: list[tuple[str, str | None]], window: int = WINDOW) -> dict[int, dict[int, dict[bytes, list[str]]]]:
    """Windows by length, hash and words, each with the ids of the items that hold it.

    An item with fewer words than ``window`` is one window of its own length; one without words has none.
    """
    found: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for item, text in items:
        data, places = text_bytes(pa.array([text], pa.string()))
        words = find_words(data, places, INSIDE)
        length = min(window, len(words.hash))
        if length:
            for i, h in enumerate(runs(words, length)[0].tolist()):
                found[length][h][_same_words(data, words.start[i], words.end[i + length - 1])].append(item)
    return {length: {h: dict(texts) for h, texts in by_hash.items()} for length, by_hash in found.items()}


def _scan(text_col: str, windows) -> callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {}
        for length, by_hash in windows.value.items():
            table = np.zeros(1 << TABLE_BITS, bool)
            table[np.fromiter(by_hash, np.uint64, len(by_hash)) >> np.uint64(64 - TABLE_BITS)] = True
            tables[length] = table
        for batch in slices(batches, text_col):
            data, places = text_bytes(batch.column(text_col))
            words = find_words(data, places, INSIDE)
            hits, items = defaultdict(set), defaultdict(set)
            for length, by_hash in windows.value.items():
                total, whole = runs(words, length)
                for i in np.flatnonzero(tables[length][total >> np.uint64(64 - TABLE_BITS)] & whole).tolist():
                    texts = by_hash.get(int(total[i]))
                    ids = texts and texts.get(_same_words(data, words.start[i], words.end[i + length - 1]))
                    if ids:
                        at = int(words.text[i])
                        hits[at].update(range(i - int(words.first[at]), i - int(words.first[at]) + length))
                        items[at].update(ids)
            found = [pa.array([sorted(hits.get(i, ())) for i in range(batch.num_rows)], pa.list_(pa.int32())),
                     pa.array([sorted(items.get(i, ())) for i in range(batch.num_rows)], pa.list_(pa.string())),
                     pa.array(np.diff(words.first), pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, *FOUND.names])

    return scan


def mark_benchmark_words(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                         item_text_col: str = "text", window: int = WINDOW, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """Add to each document which of its words lie in an occurrence of a benchmark window.

    New columns: ``n_words``, ``n_hit``, ``items`` (ids of the items with occurring windows, as sorted
    strings), ``hit_words`` (numbers of the hit words, from 0) and ``contaminated`` (a twentieth of the words
    or more are hit). Input columns of these names are replaced.

    Null and empty texts have no words and are clean. A null item id counts as an empty one. An empty
    benchmark marks nothing. Repeated rows are marked alike.
    """
    spark = docs.sparkSession
    new = ["n_words", "n_hit", "items", "hit_words", "contaminated"]
    docs = docs.drop(*new)
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.greatest(F.lit(1), F.regexp_count("text", F.lit("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"))))).head()[0] or 0
    passes = max(1, -(-size // max_windows))
    out = T.StructType([*docs.schema.fields, *FOUND.fields])
    marked, hit, named = docs, F.array().cast("array<int>"), F.array().cast("array<string>")
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()
        shared = spark.sparkContext.broadcast(benchmark_windows([tuple(r) for r in part], window))
        marked = marked.mapInArrow(_scan(text_col, shared), out)
        hit, named = F.array_union(hit, "_hit"), F.array_union(named, "_items")
        if passes > 1:  # one set of windows in memory at a time
            path = work_path(spark, "benchmark-hits")
            marked.withColumns({"_hit_before": hit, "_items_before": named}).write.parquet(path)
            marked = spark.read.parquet(path)
            hit, named = F.col("_hit_before"), F.col("_items_before")
            if k < passes - 1:
                marked = marked.drop(*FOUND.names)
                out = T.StructType([*marked.schema.fields, *FOUND.fields])
    return marked.withColumns({
        "n_words": F.col("_words"), "n_hit": F.size(hit).cast("long"), "items": F.sort_array(named), "hit_words": F.sort_array(hit),
    }).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).drop(
        *FOUND.names, "_hit_before", "_items_before")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Documents without those that are contaminated, texts unchanged."""
    return mark_benchmark_words(docs, benchmark, **options).where(~F.col("contaminated")).select(docs.columns)


def cut_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """All documents, without the words that lie in benchmark passages.

    Each run of hit words goes from its first byte to its last; what stands between runs stays.
    """
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            data, places = text_bytes(batch.column(text_col))
            words = find_words(data, places, INSIDE)
            texts = batch.column(text_col).to_pylist()
            for i, hit in enumerate(batch.column("hit_words").to_pylist()):
                if hit:
                    keep = np.ones(places[i + 1] - places[i], bool)
                    at = np.asarray(hit) + words.first[i]
                    joined = np.flatnonzero(np.diff(at) == 1)
                    for a, b in [*zip(words.start[at], words.end[at]), *zip(words.end[at[joined]], words.start[at[joined + 1]])]:
                        keep[a - places[i] : b - places[i]] = False
                    texts[i] = data[places[i] : places[i + 1]][keep].tobytes().decode()
            columns = [pa.array(texts, pa.string()) if name == text_col else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(columns, names)

    marked = mark_benchmark_words(docs, benchmark, text_col=text_col, **options)
    return marked.select(*names, "hit_words").mapInArrow(cut, docs.schema)
