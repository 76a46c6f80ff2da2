"""Languages told by hashed character runs, against MLlib's own hashing and naive Bayes."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from talkwire.operators import languages
from talkwire.operators import vectorize as vz

# Invented texts, with characters of one to four bytes.
TEXTS = [("de", "Das \u00dcbel ist  gro\u00df"), ("de", "der Hund"), ("en", "the dog and\tthe cat"), ("ja", "\u6f22\u5b57 \U0001f600\U0001f600\U0001f600"), ("en", "")]


def test_tags_equal_those_of_mllib_without_a_vector_per_text(spark):
    docs = spark.createDataFrame(TEXTS, "lang string, text string")
    comments = spark.createDataFrame([(str(i), t) for i, (_, t) in enumerate([*TEXTS, ("", "the Hund \u6f22 zebra"), ("", " ")])], "id string, comment_text string")
    hashing = HashingTF(numFeatures=1 << 10, inputCol="_g", outputCol="features")
    grams = lambda df, text, *keep: hashing.transform(df.select(*keep, vz.char_wb_ngrams(F.col(text), 1, 3).alias("_g")))
    label = F.array_position(F.array(*map(F.lit, ("de", "en", "ja"))), F.col("lang")).cast("double") - 1
    model = NaiveBayes(modelType="multinomial").fit(grams(docs, "text", label.alias("label")))
    want = {r.id: (("de", "en", "ja")[int(r.prediction)], r.p) for r in
            model.transform(grams(comments, "comment_text", "id")).select("id", "prediction", F.array_max(vector_to_array("probability")).alias("p")).collect()}
    tagged = languages.tag(comments, languages.fit(docs, 1 << 10))
    got = {r.id: (r.language, r.confidence) for r in tagged.collect()}
    assert {i: lang for i, (lang, _) in got.items()} == {i: lang for i, (lang, _) in want.items()}
    assert [got[i][1] for i in want] == pytest.approx([p for _, p in want.values()])
    assert "MapInArrow" in tagged._jdf.queryExecution().executedPlan().toString()
