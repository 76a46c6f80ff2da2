"""Encode and decode text with a SentencePiece model as a weighted finite-state transducer.

The model compiles to arcs: the normaliser's rewrites, one arc per piece, and byte arcs for characters
without a piece. Composing these with an input gives an acyclic graph over its characters, whose shortest
path in the tropical semiring (weights add along a path, the least path wins) is the encoding.

A unigram model's arcs weigh minus their piece's score. A merge model (BPE) has one right encoding: the
only path on which every two neighbouring pieces stay apart when merged on their own. Arcs weigh nothing
there, or infinity after a piece that they would merge with.

The input is first cut where no piece can reach across, so each distinct stretch is solved once per task.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
UNIGRAM, BPE = 1, 2
# What the library takes off the lowest score for a character without a piece.
UNKNOWN_PENALTY = 10.0
MEMO_STRETCHES, MEMO_PAIRS = 200_000, 200_000
BATCH_ROWS = 256
INFINITE = float("inf")
# Sizes that are tried where no longer piece starts.
SHORT = (3, 2, 1)


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceTransducer:
    """A compiled model. ``encode`` and ``decode`` work on one text."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, self.kind = proto.normalizer_spec, proto.trainer_spec.model_type
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models that keep all characters and white space are supported")
        self.prefix = " " if rules.add_dummy_prefix else ""
        shown = [(p.piece.replace(SPACE, " "), p.score, p.type) for p in proto.pieces]
        self.arcs = {p: (i, score) for i, (p, score, kind) in enumerate(shown) if kind in (NORMAL, USER_DEFINED)}
        self.bytes = {int(p[1:-1], 16): i for i, (p, _, kind) in enumerate(shown) if kind == BYTE}
        self.unknown = next(i for i, (_, _, kind) in enumerate(shown) if kind == UNKNOWN)
        self.lowest = min((score for _, score in self.arcs.values()), default=0.0) - UNKNOWN_PENALTY
        self.longest = max(map(len, self.arcs), default=1)
        self.sizes = self._sizes()
        self.text_of = [self._bytes_of(p, kind) for p, _, kind in shown]
        self.stretch = self._cuts()
        self.memo: dict[str, bytes] = {}
        self.apart: dict[tuple[str, str], bool] = {}

    @staticmethod
    def _bytes_of(piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(piece[1:-1], 16)])
        return b"" if kind == CONTROL else " ⁇ ".encode() if kind == UNKNOWN else piece.encode()

    def _sizes(self) -> dict[str, tuple[int, ...]]:
        """The sizes, largest first, of all pieces that may start with given four characters or end within them."""
        found: dict[str, set[int]] = {}
        for piece in self.arcs:
            if len(piece) > SHORT[0]:
                found.setdefault(piece[: SHORT[0] + 1], set()).add(len(piece))
        return {start: (*sorted(sizes, reverse=True), *(n for n in SHORT if n == 1 or start[:n] in self.arcs)) for start, sizes in found.items()}

    def _cuts(self) -> re.Pattern:
        """A pattern for stretches that no piece reaches across: letters or other characters after spaces, if pieces
        allow it, else whatever follows spaces, else the whole text."""
        letter = re.compile(r"[^\W\d_]")
        mixed = {c for p in self.arcs for a, b in zip(p, p[1:]) if " " not in (a, b) and bool(letter.match(a)) != bool(letter.match(b))
                 for c in (a, b) if letter.match(c) and not c.isalpha()}
        odd = re.escape("".join(sorted(mixed)))
        letters = rf"[^\W\d_{odd}]"
        other = rf"(?:[^ \w]|[\d_{odd}])"
        for pattern in (rf" *(?:{letters}+|{other}+)| +", r" *[^ ]+| +"):
            found = re.compile(pattern)
            if all(found.fullmatch(p) and len(found.findall(p)) == 1 for p in self.arcs):
                return found
        return re.compile(r"(?s).+")

    def normalize(self, text: str) -> str:
        """The text as the model sees it, with spaces as spaces."""
        return self.prefix + text.replace(SPACE, " ") if text else ""

    def _merged(self, text: str) -> list[str]:
        """Join neighbours into the piece of the highest score, leftmost first, until none is left."""
        parts, arcs = list(text), self.arcs
        while True:
            best, at = -INFINITE, 0
            for i, pair in enumerate(map(add, parts, parts[1:])):
                if pair in arcs and arcs[pair][1] > best:
                    best, at = arcs[pair][1], i
            if best == -INFINITE:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _stay_apart(self, before: str, piece: str) -> bool:
        """Whether merging two pieces on their own gives just these two; an empty ``before`` is the start."""
        if len(self.apart) >= MEMO_PAIRS:
            self.apart.clear()
        apart = self.apart[before, piece] = self._merged(before + piece) == [p for p in (before, piece) if p]
        return apart

    def _free_path(self, text: str) -> list[str]:
        """The path of weight zero through a merge model's graph, found depth first with long pieces first.

        Only one free path leads to each place, so a place that led nowhere is never tried again.
        """
        n, arcs, sizes, apart, at, before = len(text), self.arcs, self.sizes, self.apart, 0, ""
        path: list[str] = []
        untried = [iter(sizes.get(text[: SHORT[0] + 1], SHORT))]
        while at < n:
            for size in untried[-1]:
                piece = text[at : at + size]
                if piece in arcs or size == 1:
                    free = apart.get((before, piece))
                    if free or free is None and self._stay_apart(before, piece):
                        path.append(piece)
                        before = piece
                        at += len(piece)
                        untried.append(iter(sizes.get(text[at : at + SHORT[0] + 1], SHORT)))
                        break
            else:
                untried.pop()
                at -= len(path.pop())
                before = path[-1] if path else ""
        return path

    def _least_path(self, text: str) -> list[str]:
        """The path of least weight through a unigram model's graph, place by place."""
        n, arcs = len(text), self.arcs
        cost, last = [0.0] + [INFINITE] * n, [""] * (n + 1)
        for end in range(1, n + 1):
            for start in range(max(0, end - self.longest), end):
                piece = text[start:end]
                if piece in arcs or start == end - 1:
                    total = cost[start] - (arcs[piece][1] if piece in arcs else self.lowest)
                    if total < cost[end]:
                        cost[end], last[end] = total, piece
        path = []
        while n:
            path.append(last[n])
            n -= len(last[n])
        return path[::-1]

    def _solve(self, text: str) -> bytes:
        """Ids of a stretch as 32-bit numbers."""
        ids: list[int] = []
        for piece in (self._free_path if self.kind == BPE else self._least_path)(text):
            if piece in self.arcs:
                ids.append(self.arcs[piece][0])
            else:
                ids += [self.bytes[b] for b in piece.encode()] if self.bytes else [self.unknown] * (ids[-1:] != [self.unknown])
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        memo, out = self.memo, []
        if len(memo) > MEMO_STRETCHES:
            memo.clear()
        for stretch in self.stretch.findall(self.normalize(text)):
            ids = memo.get(stretch)
            if ids is None:
                ids = self._solve(stretch)
                if len(stretch) < 100:
                    memo[stretch] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.text_of.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(self.prefix)


@lru_cache(maxsize=1)
def compiled(model: bytes) -> PieceTransducer:
    """The machine of a model file's content; a worker keeps it, with what it has solved, for its next tasks."""
    return PieceTransducer(model)


def _with_column(docs: DataFrame, model_path: str | None, source: str, name: str, kind: T.DataType, convert) -> DataFrame:
    with open(model_path or default_model(), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.drop(name)
    schema = T.StructType([*docs.schema.fields, T.StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = compiled(shared.value)
        for batch in (b.slice(i, BATCH_ROWS) for b in batches for i in range(0, b.num_rows, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays([*batch.columns, convert(machine, batch.column(source))], schema.names)

    return docs.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, model_path: str | None = None, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """Add the ids of each text's pieces. A null text has null ids, an empty one none. ``ids_col`` is replaced."""
    def convert(machine: PieceTransducer, texts: pa.Array) -> pa.Array:
        rows = [None if t is None else machine.encode(t) for t in texts.to_pylist()]
        places = np.cumsum([0, *(0 if r is None else len(r) for r in rows)]).astype(np.int32)
        values = np.concatenate([np.zeros(0, np.int32), *(r for r in rows if r is not None)])
        return pa.ListArray.from_arrays(pa.array(places), pa.array(values), mask=pa.array([r is None for r in rows], pa.bool_()))

    return _with_column(docs, model_path, text_col, ids_col, T.ArrayType(T.IntegerType()), convert)


def decode_texts(docs: DataFrame, model_path: str | None = None, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that each row's piece ids stand for. Null ids give null. ``text_col`` is replaced."""
    def convert(machine: PieceTransducer, ids: pa.Array) -> pa.Array:
        return pa.array([None if not r.is_valid else machine.decode(r.values.to_numpy(zero_copy_only=False)) for r in ids], pa.string())

    return _with_column(docs, model_path, ids_col, text_col, T.StringType(), convert)
