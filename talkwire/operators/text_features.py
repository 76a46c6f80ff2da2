"""Per-comment text features: emoji decoding, surface counts, flags and sentiment.

Every feature is a projection of the row itself, so the whole stage runs without a
shuffle. Lexicons with a checked size bound become literal arrays and maps; token
sentiment scores are computed per token inside the row from the word-score map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkwire.functions import text as tx
from talkwire.functions.lexicons import emoji_pairs, emoticon_rows, stop_word_list

RAW_FEATURE_COLUMNS = [
    "num_words", "num_stopwords", "percentage_non_stop", "num_caps", "percentage_cap",
    "num_toxic_symbol", "percentage_symbol", "num_happy", "percentage_happy",
    "num_sad", "percentage_sad", "num_unique_words", "percentage_unique",
    "punctuation", "percentage_punctuation", "exclamation_marks", "exclamation_marks_vs_length",
    "num_newlines", "num_words_title", "num_chars", "chars_per_word",
    "num_sentence", "sentence_mean", "sentence_max", "sentence_min", "sentence_std",
    "words_per_sentence", "num_repeated_sentences",
    "start_with_columns", "has_timestamp", "has_date_long", "has_date_short", "has_email",
    "ip", "is_ip",
    "afinn_sum", "afinn_mean", "afinn_max", "afinn_min", "afinn_std",
    "afinn_num", "afinn_num_pos", "afinn_num_neg",
    "afinn_per_word", "afinn_pos_per_word", "afinn_neg_per_word", "afinn_neg_per_pos",
]

# The 16 numeric features used as model inputs, in model-input order.
NUMERIC_MODEL_FEATURES = [
    "num_words", "num_stopwords", "percentage_non_stop", "num_caps", "num_toxic_symbol",
    "num_happy", "num_sad", "num_unique_words", "punctuation", "exclamation_marks",
    "exclamation_marks_vs_length", "num_newlines", "num_words_title", "num_chars",
    "chars_per_word", "num_sentence",
]


# ---------------------------------------------------------------- emoji decoding

def emoji_decode_column(text: Column, pairs: list[tuple[str, str]]) -> Column:
    """Replace each emoji by ':name:', scanning left to right, longest match first.

    The text is cut into segments that are either one known emoji or a run of other
    characters; each segment is looked up in a literal map and the pieces are glued
    back in order. Rows without any candidate emoji are returned untouched.
    """
    if not pairs:
        return text
    # Emojis are tried one by one only at characters from the range in which they start.
    starts = [ord(e[0]) for e, _ in pairs]
    first = f"\\x{{{min(starts):x}}}-\\x{{{max(starts):x}}}"
    emoji = f"(?=[{first}])(?:" + "|".join(r"\Q" + e + r"\E" for e, _ in pairs) + ")"
    # Possessive, so that long runs take no stack.
    segment = f"{emoji}|(?:[^{first}]|(?!{emoji})[\\s\\S])++"
    lookup = tx.map_literal(pairs)
    decoded = F.array_join(
        F.transform(
            F.regexp_extract_all(text, F.lit(segment), F.lit(0)),
            lambda s: F.coalesce(F.element_at(lookup, s), s),
        ),
        "",
    )
    return F.when(text.rlike(emoji), decoded).otherwise(text)


def emoji_decode(comments: DataFrame, emoji_names: DataFrame, text_col: str = "comment_text") -> DataFrame:
    """Rows with non-null text, the text column replaced by its emoji-decoded form."""
    pairs = emoji_pairs(emoji_names)
    return comments.where(F.col(text_col).isNotNull()).withColumn(
        text_col, emoji_decode_column(F.col(text_col), pairs)
    )


# ---------------------------------------------------------------- surface features

def emoticon_count(text: Column, rows) -> Column:
    total = F.lit(0)
    for r in rows:
        total = total + F.lit(r.weight) * tx.substring_count(text, r.pattern)
    return total.cast("int")


def surface_features(df: DataFrame, stop_words: list[str], happy, sad, text_col: str = "t") -> DataFrame:
    """Add the 34 non-sentiment raw-text features, computed on ``text_col``.

    Expects ``text_col`` to be the (emoji-decoded) text; adds helper arrays in one
    projection and derives the ratios in the next, so no array is built twice.
    """
    t = F.col(text_col)
    symbols = tx.str_array_literal(tx.TOXIC_SYMBOLS)
    staged = df.drop("_w", "_s").select(
        "*",
        tx.tokens(t).alias("_w"),
        tx.sentence_pieces(t).alias("_s"),
    ).select(
        "*",
        F.size("_w").cast("int").alias("num_words"),
        tx.count_where(F.col("_w"), lambda x: x.isin(stop_words)).alias("num_stopwords"),
        tx.count_where(F.col("_w"), tx.is_caps_token).alias("num_caps"),
        tx.count_where(F.col("_w"), lambda x: F.array_contains(symbols, x)).alias("num_toxic_symbol"),
        emoticon_count(t, happy).alias("num_happy"),
        emoticon_count(t, sad).alias("num_sad"),
        F.size(F.array_distinct("_w")).cast("int").alias("num_unique_words"),
        tx.count_matches(t, tx.PUNCT).alias("punctuation"),
        tx.count_matches(t, "!").alias("exclamation_marks"),
        tx.count_matches(t, tx.NEWLINE).alias("num_newlines"),
        tx.count_where(F.col("_w"), tx.is_title_token).alias("num_words_title"),
        F.length(t).cast("int").alias("num_chars"),
        F.size("_s").cast("int").alias("num_sentence"),
        F.transform("_s", lambda p: F.length(p)).alias("_sl"),
        (F.size("_s") - F.size(F.array_distinct("_s"))).cast("int").alias("num_repeated_sentences"),
        t.startswith(":").cast("int").alias("start_with_columns"),
        tx.flag(t, tx.TWO_DIGITS).alias("has_timestamp"),
        tx.flag(t, tx.DATE_LONG).alias("has_date_long"),
        tx.flag(t, tx.DATE_SHORT).alias("has_date_short"),
        tx.flag(t, tx.EMAIL).alias("has_email"),
        F.array_join(F.regexp_extract_all(t, F.lit(tx.QUAD), F.lit(0)), ", ").alias("ip"),
    ).select(
        "*",
        F.aggregate("_sl", F.lit(0).cast("long"), lambda acc, x: acc + x).alias("_slsum"),
    ).select(
        "*",
        tx.ratio(F.col("_slsum"), F.col("num_sentence")).alias("sentence_mean"),
    )
    n = F.col("num_words")
    return staged.select(
        *[c for c in staged.columns if not c.startswith("_")],
        (F.lit(1.0) - tx.ratio(F.col("num_stopwords"), n)).alias("percentage_non_stop"),
        tx.ratio(F.col("num_caps"), n).alias("percentage_cap"),
        tx.ratio(F.col("num_toxic_symbol"), n).alias("percentage_symbol"),
        tx.ratio(F.col("num_happy"), n).alias("percentage_happy"),
        tx.ratio(F.col("num_sad"), n).alias("percentage_sad"),
        tx.ratio(F.col("num_unique_words"), n).alias("percentage_unique"),
        tx.ratio(F.col("punctuation"), n).alias("percentage_punctuation"),
        tx.ratio(F.col("exclamation_marks"), n).alias("exclamation_marks_vs_length"),
        tx.ratio(F.col("num_chars"), n).alias("chars_per_word"),
        F.array_max("_sl").cast("int").alias("sentence_max"),
        F.array_min("_sl").cast("int").alias("sentence_min"),
        F.sqrt(
            tx.ratio(
                F.aggregate(
                    "_sl",
                    F.lit(0.0),
                    lambda acc, x: acc + (x.cast("double") - F.col("sentence_mean")) * (x.cast("double") - F.col("sentence_mean")),
                ),
                F.col("num_sentence"),
            )
        ).alias("sentence_std"),
        tx.ratio(n, F.col("num_sentence")).alias("words_per_sentence"),
        (F.col("ip") != "").cast("int").alias("is_ip"),
    )


# ---------------------------------------------------------------- sentiment

def sentiment_lookup(sentiment_words: DataFrame):
    """The word-score lexicon as hashed literal maps (size-checked). Entries holding a
    space can never equal a word and are left out."""
    from talkwire.functions.lexicons import HashedLookup

    table = sentiment_words.where(~F.col("word").contains(" ")).select("word", F.col("score").cast("double").alias("score"))
    return HashedLookup(table, "word", "score", "sentiment_words")


def token_score(tok: Column, lookup) -> Column:
    """Sum over the token's lower-cased words of their score; a hyphenated word that is
    not listed scores the sum of its parts; unlisted words score 0."""
    words = F.regexp_extract_all(F.lower(tok), F.lit(tx.SENTIMENT_WORD), F.lit(0))
    return F.aggregate(
        words,
        F.lit(0.0),
        lambda acc, w: acc + F.coalesce(
            lookup.get(w),
            F.when(
                w.contains("-"),
                F.aggregate(F.split(w, "-"), F.lit(0.0), lambda a, p: a + F.coalesce(lookup.get(p), F.lit(0.0))),
            ).otherwise(F.lit(0.0)),
        ),
    )


def with_token_scores(docs: DataFrame, lookup, tokens_col: str = "_w") -> DataFrame:
    """Add ``_sc``: one score per token, computed inside the row (no shuffle)."""
    return docs.withColumn("_sc", F.transform(tokens_col, lambda tok: token_score(tok, lookup)))


def token_scores(docs: DataFrame, sentiment_words: DataFrame, tokens_col: str = "_w") -> DataFrame:
    """One row per (id, pos, token) with its sentiment score."""
    scored = with_token_scores(docs, sentiment_lookup(sentiment_words), tokens_col)
    return scored.select("id", F.posexplode(F.arrays_zip(F.col(tokens_col).alias("token"), F.col("_sc").alias("score"))).alias("pos", "z")).select(
        "id", F.col("pos").cast("int").alias("pos"), F.col("z.token").alias("token"), F.col("z.score").alias("score")
    )


SENTIMENT_COLUMNS = [
    "afinn_sum", "afinn_mean", "afinn_max", "afinn_min", "afinn_std",
    "afinn_num", "afinn_num_pos", "afinn_num_neg",
    "afinn_per_word", "afinn_pos_per_word", "afinn_neg_per_word", "afinn_neg_per_pos",
]


def sentiment_columns(scored: DataFrame) -> DataFrame:
    """Add the twelve sentiment statistics from the per-token score array ``_sc``."""
    sc = F.col("_sc")
    staged = scored.withColumn("_n", F.size(sc)).withColumn(
        "afinn_sum", F.aggregate(sc, F.lit(0.0), lambda a, x: a + x)
    ).withColumn("afinn_mean", tx.ratio(F.col("afinn_sum"), F.col("_n")))
    n = F.col("_n").cast("double") + F.lit(0.0001)
    out = staged.select(
        "*",
        F.array_max(sc).alias("afinn_max"),
        F.array_min(sc).alias("afinn_min"),
        F.sqrt(tx.ratio(F.aggregate(sc, F.lit(0.0), lambda a, x: a + (x - F.col("afinn_mean")) * (x - F.col("afinn_mean"))), F.col("_n"))).alias("afinn_std"),
        tx.count_where(sc, lambda x: x != 0).alias("afinn_num"),
        tx.count_where(sc, lambda x: x > 0).alias("afinn_num_pos"),
        tx.count_where(sc, lambda x: x < 0).alias("afinn_num_neg"),
    )
    return out.select(
        "*",
        (F.col("afinn_num") / n).alias("afinn_per_word"),
        (F.col("afinn_num_pos") / n).alias("afinn_pos_per_word"),
        (F.col("afinn_num_neg") / n).alias("afinn_neg_per_word"),
        (F.col("afinn_num_pos") / (F.col("afinn_num_neg").cast("double") + F.lit(0.0001))).alias("afinn_neg_per_pos"),
    ).drop("_n")


def sentiment_features(scores: DataFrame) -> DataFrame:
    """Per-document sentiment statistics from long (id, pos, token, score) rows."""
    agg = scores.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("pos", "score"))).alias("_z"))
    return sentiment_columns(agg.select("id", F.transform("_z", lambda z: z["score"]).alias("_sc"))).select("id", *SENTIMENT_COLUMNS)


# ---------------------------------------------------------------- the first feature stage

def decoded_token_rows(comments: DataFrame, emoji_names: DataFrame, keep=("id",)) -> DataFrame:
    """Rows whose emoji-decoded text t has a token, with columns ``keep``, ``t`` and ``_w``."""
    pairs = emoji_pairs(emoji_names)
    text = F.col("comment_text")
    t = emoji_decode_column(text, pairs)
    # Emojis and their names are tokens alike, so texts need no decoding to be told from blank ones.
    some = tx.has_token(t if any(not emoji.strip() for emoji, _ in pairs) else text)
    return comments.where(some).select(*keep, t.alias("t")).withColumn("_w", tx.tokens(F.col("t")))


def raw_text_features(
    docs: DataFrame,
    emoji_names: DataFrame,
    stop_words: DataFrame,
    emoticons: DataFrame,
    sentiment_words: DataFrame,
    passthrough: list[str],
) -> DataFrame:
    """Decode emoji, drop token-less comments and add the 47 raw-text features.

    ``docs`` must hold one row per id (see ``distinct_comments``). ``passthrough`` names
    the columns returned before the features (id and, for training rows, labels);
    ``comment_text`` is returned decoded.
    """
    stop = stop_word_list(stop_words)
    happy = emoticon_rows(emoticons, "happy")
    sad = emoticon_rows(emoticons, "sad")
    keep = [c for c in passthrough if c != "comment_text"]
    base = decoded_token_rows(docs, emoji_names, keep=keep)
    scored = with_token_scores(base, sentiment_lookup(sentiment_words))
    joined = surface_features(sentiment_columns(scored), stop, happy, sad, text_col="t")
    out_cols = []
    for c in passthrough:
        out_cols.append(F.col("t").alias("comment_text") if c == "comment_text" else F.col(c))
    return joined.select(*out_cols, *RAW_FEATURE_COLUMNS)
