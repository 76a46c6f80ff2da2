"""Tag toxic words with a linear-chain conditional random field and score documents by them.

Document labels become word labels first: in toxic documents, the words count as toxic whose form occurs
in many different places there and hardly ever in clean documents. A two-state chain learns these from
word forms and their beginnings, so inflected forms it never saw are found too. Forward-backward
marginals give each word's probability; a document's score comes from their sum and their highest.

Fitting takes a bounded sample of labelled documents to one place. Scoring is one pass over all
documents, whole texts, without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkwire.llm.words import BASE, mix, slices

WORD = re.compile(r"\w+")
BEGINNINGS = (3, 4, 5, 6)
# Sample for fitting: so many documents of each label, none longer than so many characters.
SAMPLE_DOCS, SAMPLE_CHARS = 1_500, 10_000
# A form is toxic if it has so many different neighbours in toxic documents, and this share of all its neighbours.
LEAST_PLACES, LEAST_SHARE = 12, 0.93
CHUNK = 64
# Fitting goes through the sample in pieces of so many words, or of one text.
PIECE_WORDS = 100_000
MEMO_WORDS = 400_000


def forms(word: str) -> list[str]:
    """What the chain sees of a word: the lower-case form and its beginnings."""
    word = word.lower()
    return [f"={word}", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def _follow(m: np.ndarray) -> np.ndarray:
    """Row vectors v[t] = v[t-1] @ m[t], each scaled to sum 1, for 2 x 2 matrices of shape (4, n).

    Works on chunks side by side: first each chunk's product, then the vectors between chunks by the same
    function, then those inside. Starts from equal shares.
    """
    n = m.shape[1]
    if n <= CHUNK:
        out, a, b = np.empty((2, n)), 0.5, 0.5
        for t, (p, q, r, s) in enumerate(m.T.tolist()):
            a, b = a * p + b * r, a * q + b * s
            a, b = a / (a + b), b / (a + b)
            out[:, t] = a, b
        return out
    chunks = -(-n // CHUNK)
    padded = np.zeros((4, chunks * CHUNK))
    padded[:, :n] = m
    padded[[0, 3], n:] = 1
    steps = np.ascontiguousarray(padded.reshape(4, chunks, CHUNK).transpose(2, 0, 1))
    whole = steps[0]
    for p, q, r, s in steps[1:]:
        a, b, c, d = whole
        whole = np.stack([a * p + b * r, a * q + b * s, c * p + d * r, c * q + d * s])
        whole /= whole.sum(0)
    v = np.full((2, chunks), 0.5)
    v[:, 1:] = _follow(whole)[:, :-1]
    out = np.empty((CHUNK, 2, chunks))
    for t, (p, q, r, s) in enumerate(steps):
        v = np.stack([v[0] * p + v[1] * r, v[0] * q + v[1] * s])
        v /= v.sum(0)
        out[t] = v
    return out.transpose(1, 2, 0).reshape(2, -1)[:, :n]


def marginals(emission: np.ndarray, starts: np.ndarray, chain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of the toxic state, and the expected share of each of the four state pairs.

    ``emission`` is the toxic state's score over the clean one's, ``chain`` the scores of the pairs
    clean-clean, clean-toxic, toxic-clean and toxic-toxic. At ``starts`` a new text begins.
    """
    if not len(emission):
        return np.zeros(0), np.zeros((4, 0))
    toxic = np.exp(np.clip(emission, -30, 30))
    m = np.exp(chain)[:, None] * np.stack([np.ones_like(toxic), toxic, np.ones_like(toxic), toxic])
    m[0, starts] = m[2, starts] = 1
    m[1, starts] = m[3, starts] = toxic[starts] * np.exp(chain[1] - chain[0])
    before = _follow(m)
    after = np.full((2, len(toxic)), 0.5)
    after[:, :-1] = _follow(m[[0, 2, 1, 3], :0:-1])[:, ::-1]
    both = before * after
    pairs = np.stack([before[0, :-1] * m[0, 1:] * after[0, 1:], before[0, :-1] * m[1, 1:] * after[1, 1:],
                      before[1, :-1] * m[2, 1:] * after[0, 1:], before[1, :-1] * m[3, 1:] * after[1, 1:]])
    return both[1] / both.sum(0), pairs / pairs.sum(0)


def toxic_forms(table: np.ndarray, kind: np.ndarray, starts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which forms mark toxic texts: found between many different neighbours there, hardly ever in clean ones.

    ``table`` has the numbers of each distinct word's forms (0: none), ``kind`` each word's row in it.
    Counting different neighbours and not occurrences keeps words of often copied texts out.
    """
    before, after = np.full(len(kind), -1), np.full(len(kind), -1)
    before[1:], after[:-1] = kind[:-1], kind[1:]
    before[starts], after[starts[1:] - 1] = -1, -1
    place = mix((before + 1).astype(np.uint64) * BASE + (after + 1).astype(np.uint64)) >> np.uint64(24)
    seen = np.zeros((2, table.max() + 1), np.int64)
    for count, rows in zip(seen, (toxic, ~toxic)):
        for column in table.T:
            keys = np.unique((column[kind[rows]].astype(np.uint64) << np.uint64(40)) | place[rows])
            count += np.bincount((keys >> np.uint64(40)).astype(np.int64), minlength=len(count))
    clean = seen[1] * (toxic.sum() / max(1, (~toxic).sum()))
    marked = (seen[0] >= LEAST_PLACES) & (seen[0] >= LEAST_SHARE * (seen[0] + clean))
    marked[0] = False
    return marked


def _pieces(starts: np.ndarray, words: int) -> list[slice]:
    """Cut a row of words into pieces of whole texts, given where these start."""
    ends, cuts = np.append(starts[1:], words), [0]
    while cuts[-1] < words:
        at = np.searchsorted(ends, cuts[-1], "right")
        cuts.append(int(ends[max(at, np.searchsorted(ends, cuts[-1] + PIECE_WORDS, "right") - 1)]))
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def _fit_chain(texts: list[list[str]], labels: np.ndarray, rounds: int = 60) -> tuple[dict[str, float], np.ndarray, np.ndarray]:
    """Weights of forms, of state pairs, and each word's marginal, by gradient ascent on the likelihood."""
    kinds: dict[str, int] = {}
    kind = np.fromiter((kinds.setdefault(w, len(kinds)) for text in texts for w in text), np.int64)
    counts: Counter = Counter()
    for word, n in zip(kinds, np.bincount(kind).tolist()):
        counts.update(dict.fromkeys(forms(word), n))
    number = {f: i + 1 for i, f in enumerate(f for f, n in counts.items() if n >= 5)}
    table = np.array([([number.get(f, 0) for f in forms(w)] + [0] * len(BEGINNINGS))[: len(BEGINNINGS) + 1] for w in kinds])
    lengths = np.array([len(t) for t in texts])
    starts = (np.cumsum(lengths) - lengths)[lengths > 0]
    of_toxic = np.repeat(labels.astype(bool), lengths)
    truth = toxic_forms(table, kind, starts, of_toxic)[table].any(1)[kind] & of_toxic
    weights, chain, bias = np.zeros(len(number) + 1), np.zeros(4), -3.0
    inner = np.ones(len(kind) - 1, bool)
    inner[starts[1:] - 1] = False
    wanted = np.bincount((truth[:-1] * 2 + truth[1:])[inner], minlength=4)
    slow, fast = np.zeros(len(weights) + 5), np.zeros(len(weights) + 5)
    # Texts don't depend on each other, so only one piece's marginals are in memory at a time.
    pieces = [(piece, starts[(starts >= piece.start) & (starts < piece.stop)] - piece.start) for piece in _pieces(starts, len(kind))]
    for step in range(1, rounds + 1):
        emission = weights[table].sum(1) + bias
        missing, linked = np.zeros(len(kinds)), np.zeros(4)
        for piece, first in pieces:
            p, pairs = marginals(emission[kind[piece]], first, chain)
            missing += np.bincount(kind[piece], truth[piece] - p, len(kinds))
            linked += pairs @ inner[piece.start : piece.stop - 1]
        gradient = np.concatenate([np.bincount(table.ravel(), np.repeat(missing, table.shape[1]), len(weights)) - 0.05 * weights,
                                   wanted - linked - chain, [missing.sum()]])
        slow, fast = 0.8 * slow + 0.2 * gradient, 0.95 * fast + 0.05 * gradient**2
        change = 0.3 * slow / (1 - 0.8**step) / (np.sqrt(fast / (1 - 0.95**step)) + 1e-8)
        weights, chain, bias = weights + change[:-5], chain + change[-5:-1], bias + change[-1]
        weights[0] = 0
    emission = weights[table].sum(1) + bias
    p = np.concatenate([marginals(emission[kind[piece]], first, chain)[0] for piece, first in pieces])
    return {f: float(weights[i]) for f, i in number.items()} | {"": float(bias)}, chain, p


def _summary(p: np.ndarray, number: np.ndarray, texts: int) -> np.ndarray:
    """What a text's score is made of: one, log of one plus the expected toxic words, highest marginal."""
    highest = np.zeros(texts)
    np.maximum.at(highest, number, p)
    return np.stack([np.ones(texts), np.log1p(np.bincount(number, p, texts)), highest], 1)


@dataclass
class ToxicityModel:
    """Weights of forms and state pairs, and those that turn marginals into a document's score."""

    weights: dict[str, float] = field(default_factory=dict)
    chain: np.ndarray = field(default_factory=lambda: np.zeros(4))
    document: np.ndarray = field(default_factory=lambda: np.array([-30.0, 0.0, 0.0]))

    def emission(self, word: str) -> float:
        return self.weights.get("", 0.0) + sum(self.weights.get(f, 0.0) for f in forms(word))


def _fit_document(x: np.ndarray, y: np.ndarray, share: float) -> np.ndarray:
    """Logistic weights by Newton's method; rows count so that toxic ones have their real share."""
    weight = np.where(y == 1, share / max(y.mean(), 1e-9), (1 - share) / max(1 - y.mean(), 1e-9))
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.5 * beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(beta))
        beta = beta + np.linalg.solve(curve, slope)
    return beta


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> ToxicityModel:
    """Learn from labelled documents: at most ``sample_docs`` of each label, of ``sample_chars`` characters at most.

    The sample is drawn by a hash of the id. Rows with a null id, text or label teach nothing. Without
    documents of both labels, the model gives every text the share of toxic labels, 0 if there are none.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    counts = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    drawn = [known.where(F.col("_label") == y).orderBy(F.xxhash64("_id"), "_id").limit(sample_docs) for y in (0, 1)]
    drawn = drawn[0].unionByName(drawn[1]).dropDuplicates(["_id"])
    rows = (
        docs.where(F.char_length(text_col) <= sample_chars).select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .join(F.broadcast(drawn), "_id").orderBy(F.xxhash64("_id"), "_text").limit(2 * sample_docs).toArrow()
    )
    y = rows.column("_label").to_numpy().astype(int)
    if len(set(y.tolist())) < 2:
        return ToxicityModel(document=np.array([np.log(max(share, 1e-13) / max(1 - share, 1e-13)), 0, 0]))
    # One string object for all occurrences of a word.
    seen: dict[str, str] = {}
    texts = [[seen.setdefault(w, w) for w in map(str.lower, WORD.findall(t.as_py()))] for t in rows.column("_text")]
    if not any(texts):
        return ToxicityModel(document=np.array([np.log(max(share, 1e-13) / max(1 - share, 1e-13)), 0, 0]))
    weights, chain, p = _fit_chain(texts, y)
    number = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    return ToxicityModel({f: w for f, w in weights.items() if w}, chain, _fit_document(_summary(p, number, len(texts)), y, share))


class _Memo(dict):
    """Emissions of words already seen; starts anew when full."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = value = self.model.emission(word)
        return value


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans`` to each document.

    Spans list the words whose marginal is ``least`` or more: ``start`` and ``end`` in code points, from 0.
    Null and empty texts get the score of a text without toxic words and no spans. Input columns of the two
    names are replaced.
    """
    docs = docs.drop("toxicity", "toxic_spans")
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    schema = T.StructType([*docs.schema.fields, T.StructField("toxicity", T.DoubleType()), T.StructField("toxic_spans", T.ArrayType(span))])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        memo = _Memo(model)
        for batch in slices(batches, text_col):
            texts = [t or "" for t in batch.column(text_col).to_pylist()]
            words = [WORD.findall(t) for t in texts]
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            emission = np.fromiter((memo[w] for text in words for w in text), float, lengths.sum())
            first = np.cumsum(lengths) - lengths
            p = marginals(emission, first[lengths > 0], model.chain)[0]
            number = np.repeat(np.arange(len(texts)), lengths)
            scores = 1 / (1 + np.exp(-np.clip(_summary(p, number, len(texts)) @ model.document, -30, 30)))
            spans: list[list[dict]] = [[] for _ in texts]
            toxic = np.flatnonzero(p >= least)
            for i in np.unique(number[toxic]).tolist():
                marked = set((toxic[number[toxic] == i] - first[i]).tolist())
                spans[i] = [{"start": m.start(), "end": m.end()} for k, m in enumerate(WORD.finditer(texts[i])) if k in marked]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array(spans, kind)], schema.names)

    return docs.mapInArrow(tag, schema)
