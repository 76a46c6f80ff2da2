"""Vectors, chains and linear models on built rows and on the smallest tables."""
import math
import random

import pytest
from pyspark.sql import functions as F

from talkwire import LABELS
from talkwire.operators import vectorize as vz
from talkwire.plans import text_models as tm


def test_first_link_equals_binary_relevance(spark, small_dir):
    alone = {r.id: r for r in tm.pluggable_classifier(spark, small_dir).collect()}
    chain = {r.id: r for r in tm.pluggable_chain(spark, small_dir).collect()}
    assert alone.keys() == chain.keys() == {r.id for r in tm.test_rows(spark, small_dir).collect()}
    for i, r in chain.items():
        assert r.prob_toxic == pytest.approx(alone[i].prob_toxic, abs=1e-9)
        assert all(r[l] == int(r[f"prob_{l}"] > 0.2) and alone[i][l] == int(alone[i][f"prob_{l}"] > 0.5) for l in LABELS)


def test_margins_agree_with_predictions(spark, small_dir):
    got = tm.linear_svm(spark, small_dir)
    assert got.count() == len(LABELS) * tm.test_rows(spark, small_dir).count()
    assert got.where((F.col("margin") > 0).cast("int") != F.col("prediction")).count() == 0


def test_document_vectors_are_built_without_a_shuffle(spark):
    train = spark.createDataFrame([("a", "big dog big cat"), ("b", "dog"), ("c", "?")], "id string, comment_text string")
    test = spark.createDataFrame([("x", "cat dog cow"), ("y", "")], "id string, comment_text string")
    vocab = tm.numbered_vocabulary(train)
    build = vz.vectorizer(vocab, vz.word_terms, 3)
    assert "Exchange" not in build(test)._jdf.queryExecution().executedPlan().toString()

    weights = {(r.split, r.id, r.term): r.weight for r in tm.tfidf_of(train, test).collect()}
    terms = {r.idx: r.term for r in vocab.collect()}
    assert terms == {0: "big", 1: "cat", 2: "dog"}
    got = {(r.split, r.id): r.features for r in tm.tfidf_vectors(train, test).collect()}
    assert set(got) == {("train", "a"), ("train", "b"), ("train", "c"), ("test", "x"), ("test", "y")}
    entries = {(*key, terms[i]): v for key, f in got.items() for i, v in zip(f.indices.tolist(), f.values.tolist())}
    assert entries == pytest.approx(weights)
    counts = {r.id: r.features.toArray().tolist() for r in tm.count_vectors(train, test).collect()}
    assert counts == {"a": [2, 1, 1], "b": [0, 0, 1], "c": [0, 0, 0], "x": [0, 1, 1], "y": [0, 0, 0]}
