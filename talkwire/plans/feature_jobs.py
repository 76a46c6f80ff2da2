"""Feature jobs over a folder of comment tables: each takes (spark, data_dir) and returns a DataFrame.

These bind the operators to the stored tables: read with declared schemas, reduce to
one row per id, then compute. Jobs that publish a table take an output path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkwire import LABELS, storage
from talkwire.functions import text as tx
from talkwire.functions.lexicons import emoticon_rows, slang_pairs, stop_word_list
from talkwire.operators import cleaning as cl
from talkwire.operators import profile, rows
from talkwire.operators import text_features as tf
from talkwire.session import work_path
from talkwire.sources import tables as tb


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.distinct_comments(tb.read_comments(spark, data_dir))


def _lex(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tb.read_lexicon(spark, data_dir, name)


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, t, _w): emoji-decoded text of rows that hold a token, with its tokens."""
    return tf.decoded_token_rows(_docs(spark, data_dir), _lex(spark, data_dir, "emoji_names"))


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, t, _w) on the raw text of rows that hold a token."""
    d = _docs(spark, data_dir).where(tx.has_token(F.col("comment_text")))
    return d.select("id", F.col("comment_text").alias("t")).withColumn("_w", tx.tokens(F.col("t")))


def _surface(df: DataFrame, spark: SparkSession, data_dir: str, needs_lexicons: bool = True) -> DataFrame:
    if needs_lexicons:
        stop = stop_word_list(_lex(spark, data_dir, "stop_words"))
        emo = _lex(spark, data_dir, "emoticons")
        return tf.surface_features(df, stop, emoticon_rows(emo, "happy"), emoticon_rows(emo, "sad"))
    return tf.surface_features(df, [], [], [])


# ---------------------------------------------------------------- rows and profiles

def load_comments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    base = out_dir or work_path(spark, "load_comments")
    clean, _ = rows.load_comments(
        tb.read_comments(spark, data_dir), clean_path=f"{base}/comments_clean", quarantine_path=f"{base}/quarantine"
    )
    return clean


def first_n_rows(spark: SparkSession, data_dir: str, n: int = 3000) -> DataFrame:
    return rows.first_n_rows(tb.read_comments(spark, data_dir), n)


def select_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows.select_model_inputs(tb.read_comments(spark, data_dir))


def filter_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows.filter_nonempty(tb.read_comments(spark, data_dir))


def filter_valid_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows.filter_valid_text(tb.read_comments_test(spark, data_dir))


def filter_by_label(spark: SparkSession, data_dir: str, label: str = "toxic") -> DataFrame:
    return rows.filter_by_label(tb.read_comments(spark, data_dir), label)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_value_profile(tb.read_comments(spark, data_dir))


def narrow_numeric_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.narrow_numeric_types(tb.read_comments(spark, data_dir))


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.label_summary(tb.read_comments(spark, data_dir))


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.label_cooccurrence(tb.read_comments(spark, data_dir))


def duplicate_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_comments(tb.read_comments(spark, data_dir))


# ---------------------------------------------------------------- raw-text features

def emoji_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return tf.emoji_decode(_docs(spark, data_dir), _lex(spark, data_dir, "emoji_names")).select("id", "comment_text")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _docs(spark, data_dir).where(F.col("comment_text").isNotNull())
    return d.select("id", F.size(tx.tokens(F.col("comment_text"))).cast("int").alias("num_words"))


def _feature_select(df: DataFrame, cols) -> DataFrame:
    return df.select("id", *cols)


def stopword_share(spark, data_dir):
    return _feature_select(_surface(_decoded(spark, data_dir), spark, data_dir), ["num_stopwords", "percentage_non_stop"])


def caps_share(spark, data_dir):
    return _feature_select(_surface(_decoded(spark, data_dir), spark, data_dir, False), ["num_caps", "percentage_cap"])


def symbol_share(spark, data_dir):
    return _feature_select(_surface(_decoded(spark, data_dir), spark, data_dir, False), ["num_toxic_symbol", "percentage_symbol"])


def happy_emoticons(spark, data_dir):
    return _feature_select(_surface(_decoded(spark, data_dir), spark, data_dir), ["num_happy", "percentage_happy"])


def sad_emoticons(spark, data_dir):
    return _feature_select(_surface(_decoded(spark, data_dir), spark, data_dir), ["num_sad", "percentage_sad"])


def unique_words(spark, data_dir):
    return _feature_select(_surface(_decoded(spark, data_dir), spark, data_dir, False), ["num_unique_words", "percentage_unique"])


def punctuation_share(spark, data_dir):
    return _feature_select(_surface(_decoded(spark, data_dir), spark, data_dir, False), ["punctuation", "percentage_punctuation"])


def exclamations(spark, data_dir):
    return _feature_select(_surface(_raw(spark, data_dir), spark, data_dir, False), ["exclamation_marks", "exclamation_marks_vs_length"])


def newline_count(spark, data_dir):
    return _feature_select(_raw(spark, data_dir), [tx.count_matches(F.col("t"), tx.NEWLINE).alias("num_newlines")])


def title_words(spark, data_dir):
    return _feature_select(_surface(_decoded(spark, data_dir), spark, data_dir, False), ["num_words_title"])


def char_stats(spark, data_dir):
    return _feature_select(_surface(_decoded(spark, data_dir), spark, data_dir, False), ["num_chars", "chars_per_word"])


def sentence_count(spark, data_dir):
    return _feature_select(_surface(_decoded(spark, data_dir), spark, data_dir, False), ["num_sentence", "words_per_sentence"])


def sentence_lengths(spark, data_dir):
    return _feature_select(
        _surface(_decoded(spark, data_dir), spark, data_dir, False),
        ["sentence_mean", "sentence_max", "sentence_min", "sentence_std"],
    )


def repeated_sentences(spark, data_dir):
    t = F.col("t")
    return _feature_select(
        _raw(spark, data_dir),
        [(F.size(tx.sentence_pieces(t)) - F.size(F.array_distinct(tx.sentence_pieces(t)))).cast("int").alias("num_repeated_sentences")],
    )


def leading_colon_flag(spark, data_dir):
    return _feature_select(_raw(spark, data_dir), [F.col("t").startswith(":").cast("int").alias("start_with_columns")])


def timestamp_flag(spark, data_dir):
    return _feature_select(_raw(spark, data_dir), [tx.flag(F.col("t"), tx.TWO_DIGITS).alias("has_timestamp")])


def long_date_flag(spark, data_dir):
    return _feature_select(_raw(spark, data_dir), [tx.flag(F.col("t"), tx.DATE_LONG).alias("has_date_long")])


def short_date_flag(spark, data_dir):
    return _feature_select(_raw(spark, data_dir), [tx.flag(F.col("t"), tx.DATE_SHORT).alias("has_date_short")])


def email_flag(spark, data_dir):
    return _feature_select(_raw(spark, data_dir), [tx.flag(F.col("t"), tx.EMAIL).alias("has_email")])


def ip_extract(spark, data_dir):
    ip = F.array_join(F.regexp_extract_all(F.col("t"), F.lit(tx.QUAD), F.lit(0)), ", ")
    return _feature_select(_raw(spark, data_dir), [ip.alias("ip"), (ip != "").cast("int").alias("is_ip")])


def token_sentiment(spark, data_dir):
    return tf.token_scores(_decoded(spark, data_dir), _lex(spark, data_dir, "sentiment_words"))


def _sentiment(spark, data_dir):
    lookup = tf.sentiment_lookup(_lex(spark, data_dir, "sentiment_words"))
    return tf.sentiment_columns(tf.with_token_scores(_decoded(spark, data_dir), lookup))


def sentiment_stats(spark, data_dir):
    s = _sentiment(spark, data_dir)
    return s.select("id", "afinn_sum", "afinn_mean", "afinn_max", "afinn_min", "afinn_std")


def sentiment_polarity(spark, data_dir):
    s = _sentiment(spark, data_dir)
    return s.select(
        "id", "afinn_num", "afinn_num_pos", "afinn_num_neg",
        "afinn_per_word", "afinn_pos_per_word", "afinn_neg_per_word", "afinn_neg_per_pos",
    )


def raw_features_of(spark: SparkSession, data_dir: str, docs: DataFrame, passthrough) -> DataFrame:
    return tf.raw_text_features(
        docs,
        _lex(spark, data_dir, "emoji_names"),
        _lex(spark, data_dir, "stop_words"),
        _lex(spark, data_dir, "emoticons"),
        _lex(spark, data_dir, "sentiment_words"),
        passthrough,
    )


def raw_text_features(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The raw-text features of the training comments, written as a table."""
    table = raw_features_of(spark, data_dir, _docs(spark, data_dir), ["id", "comment_text", *LABELS])
    return storage.publish(table, out_path or work_path(spark, "raw_text_features"))


# ---------------------------------------------------------------- cleaning

def normalize_slang(spark, data_dir):
    pairs = slang_pairs(_lex(spark, data_dir, "slang"))
    return _decoded(spark, data_dir).select("id", cl.normalize_slang_tokens(F.col("_w"), pairs).alias("tokens"))


def remove_stopwords(spark, data_dir):
    stop = stop_word_list(_lex(spark, data_dir, "stop_words"))
    return _decoded(spark, data_dir).select("id", cl.remove_stopword_tokens(F.col("_w"), stop).alias("tokens"))


def remove_digit_tokens(spark, data_dir):
    return _raw(spark, data_dir).select("id", cl.remove_digit_tokens(F.col("_w")).alias("tokens"))


def lemmatize_verbs(spark, data_dir):
    return cl.lemmatize_tokens(_raw(spark, data_dir), _lex(spark, data_dir, "verb_forms"), tokens_col="_w")


def strip_punctuation(spark, data_dir):
    return _raw(spark, data_dir).select(
        "id", tx.strip_punctuation_text(F.array_join("_w", " ")).alias("text_out")
    )


def tag_social_text(spark, data_dir):
    d = _docs(spark, data_dir).where(F.col("comment_text").isNotNull())
    return d.select("id", cl.tag_social_text(F.col("comment_text")).alias("text_out"))


def scrub_identifiers(spark, data_dir):
    d = _docs(spark, data_dir).where(F.col("comment_text").isNotNull())
    return d.select("id", cl.scrub_identifiers(F.col("comment_text")).alias("text_out"))


def cleaned_docs(spark: SparkSession, data_dir: str, docs: DataFrame) -> DataFrame:
    """(id, comment_text_clean, num_words) for rows of ``docs`` whose decoded text has a token."""
    dec = tf.decoded_token_rows(docs, _lex(spark, data_dir, "emoji_names"))
    dec = dec.select("id", "t", F.size("_w").cast("int").alias("num_words"))
    return cl.clean_text(
        dec, _lex(spark, data_dir, "slang"), _lex(spark, data_dir, "stop_words"), _lex(spark, data_dir, "verb_forms"), keep=("num_words",)
    )


def clean_text(spark, data_dir):
    return cleaned_docs(spark, data_dir, _docs(spark, data_dir)).select("id", "comment_text_clean")


def clean_features_of(spark: SparkSession, data_dir: str, docs: DataFrame) -> DataFrame:
    return cl.clean_text_features(cleaned_docs(spark, data_dir, docs), _lex(spark, data_dir, "word_tags"))


def clean_text_features(spark, data_dir):
    return clean_features_of(spark, data_dir, _docs(spark, data_dir))


def website_count(spark, data_dir):
    return clean_text_features(spark, data_dir).select("id", "num_website")


def repeated_words(spark, data_dir):
    return clean_text_features(spark, data_dir).select("id", "num_rep_words", "percentage_repeated_word")


def pos_counts(spark, data_dir):
    return clean_text_features(spark, data_dir).select(
        "id", "num_nouns", "num_adjectives", "num_verbs", "percentage_nouns", "percentage_adjs", "percentage_verbs"
    )


def feature_table(spark: SparkSession, data_dir: str, docs: DataFrame, passthrough) -> DataFrame:
    """Raw features and clean-text features of ``docs`` in one row per id."""
    raw = raw_features_of(spark, data_dir, docs, passthrough)
    clean = clean_features_of(spark, data_dir, docs)
    return raw.join(clean, "id")


def test_feature_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The feature job on the comments to score, written as a table."""
    docs = tb.read_comments_test(spark, data_dir)
    table = feature_table(spark, data_dir, docs, ["id", "comment_text"])
    path = out_path or work_path(spark, "test_feature_table")
    return storage.publish(table, path)


def narrowed_training_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the training feature table with every numeric column in its narrowest type, and describe what was written."""
    table = storage.stored(feature_table(spark, data_dir, _docs(spark, data_dir), ["id", "comment_text", *LABELS]), "training-features")
    narrowed = storage.publish(profile.narrow(table), out_path or work_path(spark, "narrowed_training_table"))
    return profile.stored_types(narrowed, dict(table.dtypes))


# ---------------------------------------------------------------- spelling

def word_rank_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from talkwire.operators import spelling as sp

    return sp.word_rank_table(_docs(spark, data_dir).where(F.col("comment_text").isNotNull()))


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    from talkwire.operators import spelling as sp

    words = sp.corpus_words(_docs(spark, data_dir).where(F.col("comment_text").isNotNull()))
    return sp.spelling_suggestions(words, _lex(spark, data_dir, "spelling_ranks"))


def apply_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    from talkwire.operators import spelling as sp

    docs = _docs(spark, data_dir).where(tx.has_token(F.col("comment_text"))).select("id", "comment_text").cache()
    corrections = sp.spelling_suggestions(sp.corpus_words(docs), _lex(spark, data_dir, "spelling_ranks"))
    return sp.apply_spelling(docs, corrections)
