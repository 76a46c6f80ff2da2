"""Per-comment features on small hand-built comments, including odd ones."""

import pytest
from pyspark.sql import functions as F

from talkwire.functions import text as tx
from talkwire.functions.lexicons import Emoticon
from talkwire.operators import text_features as tf

STOP = ["i", "me", "my", "you", "your", "are", "is", "what", "that", "on", "the", "a"]


def features(spark, texts, stop=STOP, happy=(), sad=()):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, t string")
    out = tf.surface_features(df, list(stop), list(happy), list(sad)).orderBy(F.col("id").cast("int"))
    return [r.asDict() for r in out.collect()]


def test_reconstructed_comment_matches_recorded_counts(spark):
    (r,) = features(spark, ["You, sir, are my hero. Any chance you remember what page that's on?"])
    assert r["num_words"] == 13
    assert r["num_stopwords"] == 4
    assert r["percentage_non_stop"] == pytest.approx(0.692308, abs=1e-6)
    assert r["num_caps"] == 0
    assert r["num_unique_words"] == 13
    assert r["punctuation"] == 5
    assert r["num_words_title"] == 2
    assert r["num_chars"] == 67
    assert r["chars_per_word"] == pytest.approx(5.153846, abs=1e-6)
    assert r["num_sentence"] == 3


def test_token_shape_counts(spark):
    caps, sym, title = features(spark, ["I AM Ok A1 123", "a ! b!! # $$", "I I'm You, McCoy A-B"])
    assert caps["num_caps"] == 3
    assert sym["num_toxic_symbol"] == 2
    assert title["num_words_title"] == 3


def test_sentence_pieces_keep_empty_ends(spark):
    (r,) = features(spark, ["Hi. Hi. Hi."])
    assert r["num_sentence"] == 4
    assert r["sentence_mean"] == pytest.approx(2.0)
    assert r["sentence_max"] == 3 and r["sentence_min"] == 0
    assert r["sentence_std"] == pytest.approx(1.224745, abs=1e-6)
    assert r["num_repeated_sentences"] == 1


def test_flags_and_ip(spark):
    # Made-up dates, addresses and an e-mail shape for the test.
    rows = features(spark, [
        "age 42", "at 21:51, 11 January 2016", "11 May 2016", "on 11 May 2016",
        "1.2.3.4 or 999.0.0.1234", "1.2.3.4.5", "mail x@y.invalid now", "one 4 digit",
    ])
    assert [r["has_timestamp"] for r in rows] == [1, 1, 1, 1, 1, 0, 0, 0]
    assert rows[1]["has_date_long"] == 1
    assert [r["has_date_short"] for r in rows[2:4]] == [0, 1]
    assert rows[4]["ip"] == "1.2.3.4, 999.0.0.1234" and rows[4]["is_ip"] == 1
    assert rows[5]["ip"] == "1.2.3.4"
    assert rows[6]["has_email"] == 1 and rows[7]["has_email"] == 0
    assert rows[7]["ip"] == "" and rows[7]["is_ip"] == 0


def test_emoticons_count_each_row(spark):
    happy = [Emoticon(":d", 1), Emoticon(":dd", 1)]
    sad = [Emoticon(":(", 1), Emoticon(":(", 1), Emoticon(":/", 1)]
    a, b = features(spark, [":dd", ":( http://x"], happy=happy, sad=sad)
    assert a["num_happy"] == 2
    assert b["num_sad"] == 3


def test_newlines_count_escaped_ones(spark):
    (r,) = features(spark, ["a\nb\\nc\r\nd"])
    assert r["num_newlines"] == 3


def test_tokens_split_on_unicode_space(spark):
    df = spark.createDataFrame([("a b　c\td",), ("   ",), ("",)], "t string")
    got = [r[0] for r in df.select(F.size(tx.tokens(F.col("t")))).collect()]
    assert got == [4, 0, 0]
    assert [r[0] for r in df.select(tx.has_token(F.col("t"))).collect()] == [True, False, False]


def test_emoji_decode_longest_first(spark):
    # Made-up emoji table for the test: a heart with and without its variation selector.
    pairs = sorted({"❤️": ":red_heart:", "❤": ":heart:", "\U0001F600": ":grin:"}.items(),
                   key=lambda kv: (-len(kv[0]), kv[0]))
    df = spark.createDataFrame([("x❤️y❤\U0001F600",), ("plain",)], "t string")
    got = [r[0] for r in df.select(tf.emoji_decode_column(F.col("t"), pairs)).collect()]
    assert got == ["x:red_heart:y:heart::grin:", "plain"]


def test_sentiment_scores_words_and_hyphen_parts(spark):
    lex = spark.createDataFrame(
        [("good", 3), ("bad", -2), ("well-known", 2), ("not good", -3)], "word string, score int"
    )
    docs = spark.createDataFrame([("d", "Good bad-good well-known not good, x")], "id string, t string").withColumn(
        "_w", tx.tokens(F.col("t"))
    )
    scores = {r.pos: r.score for r in tf.token_scores(docs, lex).collect()}
    assert scores == {0: 3.0, 1: 1.0, 2: 2.0, 3: 0.0, 4: 3.0, 5: 0.0}
    stats = tf.sentiment_features(tf.token_scores(docs, lex)).collect()[0]
    assert stats.afinn_num == 4 and stats.afinn_num_pos == 4 and stats.afinn_num_neg == 0
    assert stats.afinn_neg_per_pos == pytest.approx(4 / 0.0001)


def test_long_texts_of_many_short_parts_do_not_overflow(spark):
    lex = spark.createDataFrame([("good", 3)], "word string, score int")
    names = spark.createDataFrame([("\U0001F600", "grin")], "emoji string, name string")
    # Made-up texts: one token of 50,000 hyphenated parts; letters alternating with an emoji of no known name.
    parts = spark.createDataFrame([("d", "-".join(["good"] * 50_000))], "id string, t string").withColumn("_w", tx.tokens(F.col("t")))
    assert tf.token_scores(parts, lex).head().score == 150_000
    mixed = "a\U0001F680" * 50_000
    texts = spark.createDataFrame([(mixed + "\U0001F600",)], "comment_text string")
    assert tf.emoji_decode(texts, names).head().comment_text == mixed + ":grin:"


def test_blank_texts_and_stop_words_are_found_without_slow_searches(spark):
    docs = spark.createDataFrame([("a", "ok 😀 then 🙄🤔 and 漢字"), ("b", " \n\t"), ("c", "😀"), ("d", None)], "id string, comment_text string")
    emoji = spark.createDataFrame([("😀", "grin"), ("🤔", "think")], "emoji string, name string")
    rows = tf.decoded_token_rows(docs, emoji)
    assert {r.id: r.t for r in rows.collect()} == {"a": "ok :grin: then 🙄:think: and 漢字", "c": ":grin:"}
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert all("😀" not in line for line in plan.splitlines() if "Filter" in line)

    counted = tf.surface_features(rows, [f"w{i}" for i in range(20)] + ["ok", "and"], [], []).select("id", "num_stopwords")
    assert {r.id: r.num_stopwords for r in counted.collect()} == {"a": 2, "c": 0}
    assert "INSET" in counted._jdf.queryExecution().optimizedPlan().toString()
