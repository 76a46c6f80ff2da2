"""Word vectors on built texts: counts by hand, and words of like company close together."""
import random
from collections import Counter

import numpy as np

from talkwire.operators import embeddings


def test_pairs_within_the_window(spark):
    texts = [(["a", "b", "a", "c"], 1), (["b", "a"], 3), (["c"], 9), ([], 1)]
    want = Counter()
    for words, copies in texts:
        for i, w in enumerate(words):
            for j, c in enumerate(words):
                if i != j and abs(i - j) <= 2:
                    want[w, c] += copies
    got = embeddings.pair_counts(spark.createDataFrame(texts, "words array<string>, copies long"), 2).collect()
    assert {(r.word, r.context): r.n for r in got} == want


def test_words_of_like_company_lie_close(spark):
    """Invented drinks and tools never stand together, but share their neighbours."""
    rng = random.Random(5)
    groups = {"tea": "drink", "juice": "drink", "saw": "tool", "drill": "tool"}
    near = {"drink": ["cup", "sweet", "cold", "pour"], "tool": ["wood", "steel", "cut", "bench"]}
    rows = []
    for i in range(600):
        word = rng.choice(list(groups))
        rows.append((f"r{i:03d}", [rng.choice(near[groups[word]]), word, rng.choice(near[groups[word]]), rng.choice(["the", "of"])]))
    rows += [("same", rows[0][1]), ("blank", []), ("rare", ["unseen"])]
    docs = spark.createDataFrame(rows, "id string, words array<string>").repartition(5)
    got = {r.id: np.array(r.embedding) for r in embeddings.mean_vectors(docs, dim=8).collect()}
    assert got.keys() == {i for i, _ in rows} - {"blank", "rare"} and (got["same"] == got["r000"]).all()
    vectors = {r.word: np.array(r.vector) for r in embeddings.word_vectors(docs.selectExpr("words", "1L copies"), dim=8).collect()}
    like = lambda a, b: vectors[a] @ vectors[b] / np.linalg.norm(vectors[a]) / np.linalg.norm(vectors[b])
    assert min(like("tea", "juice"), like("saw", "drill")) > max(like("tea", "saw"), like("juice", "drill"))
    assert embeddings.mean_vectors(docs.where("false")).count() == 0


def test_vectors_are_the_largest_singular_vectors(spark, monkeypatch):
    """Products of word vectors equal those of a full decomposition, also when vectors are sent in slices."""
    rng = random.Random(3)
    # Words of either half meet only each other, which gives two strong axes.
    texts = [([f"w{half + int(rng.expovariate(0.4)) % 10:02d}" for _ in range(12)], 1) for half in (0, 10) for _ in range(40)]
    n = np.zeros((20, 20))
    for words, _ in texts:
        for i, w in enumerate(words):
            for c in words[max(0, i - 2) : i] + words[i + 1 : i + 3]:
                n[int(w[1:]), int(c[1:])] += 1
    sums = n.sum(0)
    left, strength, _ = np.linalg.svd(np.log(np.maximum(n * n.sum() / np.outer(sums, sums), 1.0)))
    want = left[:, :2] * strength[:2] @ left[:, :2].T
    monkeypatch.setattr(embeddings, "MOST_SENT_NUMBERS", 20)
    found = embeddings.word_vectors(spark.createDataFrame(texts, "words array<string>, copies long"), dim=2, window=2, min_count=1, rounds=12)
    vectors = np.array([r.vector for r in found.orderBy("word").collect()])
    assert np.allclose(vectors @ vectors.T, want, atol=0.05)
