"""Terms counted and weighted within each document's row."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from talkwire import LABELS
from talkwire.operators import vectorize as vz
from talkwire.plans import text_models as tm

TEXTS = [("a", "To be or not\tto  be"), ("b", "é x"), ("c", " "), ("d", "to \U0001f600 be"), ("e", "")]


def _char_grams(text: str) -> Counter:
    padded = [f" {w} " for w in text.lower().split()]
    return Counter(w[i : i + n] for w in padded for n in (1, 2) for i in range(len(w) - n + 1))


def _exchanges(df) -> list[str]:
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]


def test_character_grams_have_the_lengths_asked_for(spark):
    docs = spark.createDataFrame(TEXTS, "id string, comment_text string")
    expected = {(i, term, n) for i, text in TEXTS for term, n in _char_grams(text).items()}
    for terms_of in (vz.char_wb_runs(), lambda c: vz.char_wb_ngrams(c, 1, 2)):
        assert {(r.id, r.term, r["count"]) for r in vz.count_terms(docs, "train", terms_of).collect()} == expected


def test_counting_and_weighting_send_no_terms_between_tasks(spark):
    docs = spark.createDataFrame(TEXTS, "id string, comment_text string")
    assert not _exchanges(vz.count_terms(docs, "train", vz.word_terms))
    assert not _exchanges(tm.tfidf_of(docs, docs))


def test_weights_are_the_same_with_a_vocabulary_too_large_to_send(spark, monkeypatch):
    docs = spark.createDataFrame(TEXTS, "id string, comment_text string")
    rows = lambda: {(r.split, r.id, r.term): r.weight for r in tm.tfidf_of(docs, docs.where("id != 'a'")).collect()}
    sent = rows()
    monkeypatch.setattr(vz, "MOST_SENT_TERMS", 1)
    joined = rows()
    assert sent.keys() == joined.keys() and all(math.isclose(sent[k], joined[k]) for k in sent)


def test_a_task_sends_each_term_once_for_all_its_documents(spark):
    docs = spark.createDataFrame([("a", "to be to", 1), ("b", "to go", 0), ("c", "be", None), ("d", None, 1)], "id string, comment_text string, toxic int").coalesce(1)
    totals = vz.term_totals(docs, vz.word_terms, ["toxic"])
    assert {tuple(r) for r in totals.collect()} == {("to", 3.0, 2.0), ("be", 2.0, 1.0), ("go", 1.0, 0.0)}


def test_probabilities_meet_true_labels_once_per_comment(spark, tmp_path, monkeypatch):
    docs, columns = spark.createDataFrame(TEXTS, "id string, comment_text string"), [F.lit(0).alias(l) for l in LABELS]
    docs.write.parquet(f"{tmp_path}/comments_test.parquet")
    docs.select("id", F.lit(1).cast("long").alias("row_index"), "comment_text", *columns).write.parquet(f"{tmp_path}/comments.parquet")
    docs.select("id", *columns).write.parquet(f"{tmp_path}/test_labels.parquet")
    monkeypatch.setattr(tm.ev, "auc_by_label", lambda scored, score_col: scored)
    scored = tm.roc_auc_by_label(spark, str(tmp_path))
    assert scored.columns == ["label", "probability", "truth"] and scored.count() == len(TEXTS) * len(LABELS)
    assert "HashAggregate" not in scored._jdf.queryExecution().executedPlan().toString()
