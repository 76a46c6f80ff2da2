"""TF-IDF of cleaned comments against plain Python, and the narrowed feature table."""
import math
import os
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from talkwire import storage
from talkwire.plans import feature_jobs as fj
from talkwire.plans import text_models as tm

TEXTS = ["café the crème  brûlée", "cafe creme brulee", "ab\tab ab", "", "the", "ﬁne 🎉🎉 fine", "a", " x "]


def _by_hand(train, test, stop, min_df, most):
    def phrases(text):
        plain = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))
        words = [w for w in plain.split() if w not in stop]
        return {t: 1 + math.log(n) for t, n in Counter(map(" ".join, zip(words, words[1:]))).items()}, Counter(map(" ".join, zip(words, words[1:])))

    def chars(text):
        text = re.sub(r"\s+", " ", text)
        found = set(text) | {a + b for a, b in zip(text, text[1:])}
        return dict.fromkeys(found, 1.0), dict.fromkeys(found, 1)

    rows = {}
    for run, terms in (("phrases", phrases), ("chars", chars)):
        df, total = Counter(), Counter()
        for text in train.values():
            df.update(terms(text)[0].keys())
            total.update(terms(text)[1])
        vocabulary = sorted((t for t in df if df[t] >= min_df), key=lambda t: (-total[t], t.encode()))[:most]
        for split, texts in (("train", train), ("test", test)):
            for i, text in texts.items():
                raw = {t: tf * (math.log((1 + len(train)) / (1 + df[t])) + 1) for t, tf in terms(text)[0].items() if t in vocabulary}
                size = math.sqrt(sum(x * x for x in raw.values()))
                rows |= {(run, split, i, t): x / size for t, x in raw.items()}
    return rows


@pytest.mark.parametrize("min_df, most", [(1, 1000), (2, 5)])
def test_phrases_and_character_pairs(spark, min_df, most):
    train = {f"r{i}": t for i, t in enumerate(TEXTS * 2)}
    test = {"t1": "crème brulee ab", "t2": "nothing", "t3": ""}
    frame = lambda texts: spark.createDataFrame(list(texts.items()), "id string, comment_text string")
    got = tm.clean_text_tfidf_of(frame(train), frame(test), ["the"], min_df, most).collect()
    want = _by_hand(train, test, {"the"}, min_df, most)
    assert {(r.run, r.split, r.id, r.term): pytest.approx(r.weight) for r in got} == want


def test_narrowed_table_keeps_its_values(spark, small_dir, tmp_path):
    path = os.path.join(tmp_path, "narrowed")
    report = {r.column_name: r for r in fj.narrowed_training_table(spark, small_dir, path).collect()}
    written = storage.read_latest(spark, path)
    assert len(report) == 61 and {c: k for c, k in written.dtypes if k != "string"} == {c: r.to_type for c, r in report.items()}
    assert report["toxic"].to_type == "tinyint" and report["toxic"].from_type == "int"
    rows = fj.raw_text_features(spark, small_dir).select("id", F.col("num_chars").alias("long_form"))
    both = written.join(rows, "id")
    assert both.count() == written.count() == rows.count() and both.where("num_chars <> long_form").count() == 0
    assert report["num_chars"].max_value == rows.agg(F.max("long_form")).first()[0]
