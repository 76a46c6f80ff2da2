"""Token and string cleaning: slang, stop words, digits, verb forms, punctuation and tags.

Each document is cleaned within its row. Large word lists (verb forms, part-of-speech
tags) are sent to all tasks and looked up by hash, a batch of tokens at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkwire.functions import text as tx
from talkwire.functions.lexicons import slang_pairs, stop_word_list

# Part-of-speech classes (Penn Treebank tags).
NOUN_TAGS = ["NN", "NNS", "NNP", "NNPS"]
ADJECTIVE_TAGS = ["JJ", "JJR", "JJS"]
VERB_TAGS = ["VB", "VBD", "VBG", "VBN", "VBP", "VBZ"]

# Whole things first (links, users), so that later rules can't cut them up; then symbols, then letters.
# Each tag takes the place of what it names and leaves the text around it alone.
SOCIAL_RULES = [
    (r"(?i)\b(?:https?://|www\.)[^\s<>\]|)]+", "<URL>"),
    (r"(?i)\[\[User(?: talk)?:[^\]\n]*\]\]", "<USER>"),
    (r"<3+(?!\d)", "<HEART>"),
    (r"(?<!\w)[:;=8]['-]?[)D\]](?!\w)", "<SMILE>"),
    (r"(?<!\w)[:;=8]['-]?[(\[](?!\w)", "<SADFACE>"),
    (r"(?i)(?<!\w)[:;=8]['-]?p(?!\w)", "<LOLFACE>"),
    (r"(?<!\w)[:;=8]['-]?[|/](?![\w/])", "<NEUTRALFACE>"),
    (r"(?<!\w)[+-]?\d[\d.,:]*(?<=\d)(?!\w)", "<NUMBER>"),
    (r"([!?.])\1+", "$1 <REPEAT>"),
    (r"(\p{L})\1{2,}", "$1 <ELONG>"),
]

# The rewrites that can still fire after punctuation is deleted, as the cleaning stage
# applies them: URL shapes, digit runs and elongation.
CLEAN_RULES = [
    (r"https?:* ", "<URL>"),
    (r"(?s)www.* ", "<URL>"),
    (r"\p{Nd}+", "<NUMBER>"),
    (r"(?s)(.)\1{2,}", "$1 <ELONG>"),
]


def apply_rules(text: Column, rules) -> Column:
    for pattern, replacement in rules:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def tag_social_text(text: Column) -> Column:
    """Tag URLs, users, hearts, numbers, faces, repeated marks and elongations in raw text."""
    return apply_rules(text, SOCIAL_RULES)


def scrub_identifiers(text: Column) -> Column:
    """Lower-case; delete IPv4 shapes; on each line delete from '[[' through its last ']'."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), tx.IPV4, ""), tx.WIKI_LINK, "")


# ---------------------------------------------------------------- token steps

def slang_lookup(pairs) -> callable:
    lookup = tx.map_literal(pairs)
    keys = [key for key, _ in pairs]
    # Most tokens are no slang. The list of keys is looked up by hash, but a literal map is read from its start.
    return lambda x: F.when(F.lower(x).isin(keys), F.coalesce(F.element_at(lookup, F.lower(x)), x)).otherwise(x)


def normalize_slang_tokens(tokens: Column, pairs) -> Column:
    return F.transform(tokens, slang_lookup(pairs))


def remove_stopword_tokens(tokens: Column, stop_words: list[str]) -> Column:
    return F.filter(tokens, lambda x: ~x.isin(stop_words))


def remove_digit_tokens(tokens: Column) -> Column:
    return F.filter(tokens, lambda x: ~x.rlike(tx.DIGITS))


def verb_lemmas(verb_forms: DataFrame) -> DataFrame:
    """One lemma per form: the shortest, ties broken by byte order."""
    return verb_forms.groupBy("form").agg(
        F.min_by("lemma", F.struct(F.length("lemma"), F.col("lemma"))).alias("lemma")
    )


def token_lookup(pairs: DataFrame, default: str | None = None) -> Callable[[Column], Column]:
    """Replaces each token of an array by its value in a lexicon of two columns, which is sent to all tasks.

    Tokens that the lexicon lacks become ``default``, or stay if there is none.
    """
    known, values = (column.combine_chunks() for column in pairs.toArrow().columns)
    shared = pairs.sparkSession.sparkContext.broadcast((known, values))

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def replace(tokens: pa.Array) -> pa.Array:
        known, values = shared.value
        flat = tokens.flatten()
        found = values.take(pc.index_in(flat, value_set=known))
        ends = np.cumsum(tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pc.coalesce(found, flat if default is None else pa.scalar(default)), mask=tokens.is_null())

    return replace


def lemmatize_tokens(docs: DataFrame, verb_forms: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """(id, tokens) with each exact verb form replaced by its lemma; documents without tokens have no row."""
    return docs.where(F.size(tokens_col) > 0).select("id", token_lookup(verb_lemmas(verb_forms))(F.col(tokens_col)).alias("tokens"))


def clean_tokens_to_text(tokens_text: Column) -> Column:
    """Join-ready text -> cleaned text: punctuation gone, tags applied, lower-cased."""
    return F.lower(apply_rules(tx.strip_punctuation_text(tokens_text), CLEAN_RULES))


def clean_text(
    docs: DataFrame,
    slang: DataFrame,
    stop_words: DataFrame,
    verb_forms: DataFrame,
    text_col: str = "t",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """(id, comment_text_clean) and the columns ``keep`` for rows of ``docs`` (one per id, text with a token).

    Tokens go through slang, stop words, digit tokens and verb forms in that order,
    are joined with single spaces, lose ASCII punctuation, get URL / number /
    elongation tags and are lower-cased.
    """
    pairs = slang_pairs(slang)
    stop = stop_word_list(stop_words)
    tokens = F.filter(normalize_slang_tokens(tx.tokens(F.col(text_col)), pairs), lambda x: ~x.isin(stop) & ~x.rlike(tx.DIGITS))
    cleaned = docs.where(tx.has_token(F.col(text_col))).select("id", *keep, token_lookup(verb_lemmas(verb_forms))(tokens).alias("_tokens"))
    return cleaned.select("id", *keep, clean_tokens_to_text(F.array_join("_tokens", " ")).alias("comment_text_clean"))


# ---------------------------------------------------------------- clean-text features

def repeated_word_count(tokens: Column, min_count: int = 10) -> Column:
    """Sum of occurrences of tokens seen more than ``min_count`` times, by one sorted pass where there can be any."""
    init = F.struct(F.lit(None).cast("string").alias("prev"), F.lit(0).alias("run"), F.lit(0).alias("total"))

    def close(run: Column) -> Column:
        return F.when(run > min_count, run).otherwise(F.lit(0))

    def step(acc, x):
        same = acc["prev"].isNotNull() & (x == acc["prev"])
        return F.when(
            same, F.struct(x.alias("prev"), (acc["run"] + 1).alias("run"), acc["total"].alias("total"))
        ).otherwise(F.struct(x.alias("prev"), F.lit(1).alias("run"), (acc["total"] + close(acc["run"])).alias("total")))

    total = F.aggregate(F.array_sort(tokens), init, step, lambda acc: acc["total"] + close(acc["run"]))
    repeats = F.size(tokens) - F.size(F.array_distinct(tokens))
    return F.when(repeats >= min_count, total).when(tokens.isNotNull(), 0).cast("int")


def clean_text_features(cleaned: DataFrame, word_tags: DataFrame) -> DataFrame:
    """Website, repeated-word and part-of-speech features of cleaned text.

    ``cleaned`` holds id, comment_text_clean and num_words (the raw token count, which
    every share divides by).
    """
    c = F.col("comment_text_clean")
    n = F.col("num_words")
    # Tags are looked up in a step of their own, before all else: Spark cleans the text again for each
    # column that stands beside the lookup and needs the clean text.
    tagged = cleaned.select("id", "comment_text_clean", "num_words", token_lookup(word_tags.select("word", "tag"), "NN")(tx.tokens(c)).alias("_tags"))
    counted = tagged.withColumn("_ct", tx.tokens(c)).withColumns({
        "num_website": tx.count_where(F.col("_ct"), lambda x: x.startswith("http") | x.startswith("www")),
        "num_rep_words": repeated_word_count(F.col("_ct")),
    })
    of_kind = lambda tags: tx.count_where(F.col("_tags"), lambda tag: tag.isin(tags))
    out = counted.withColumns({"num_nouns": of_kind(NOUN_TAGS), "num_adjectives": of_kind(ADJECTIVE_TAGS), "num_verbs": of_kind(VERB_TAGS)})
    return out.select(
        "id", "comment_text_clean", "num_website", "num_rep_words",
        tx.ratio(F.col("num_rep_words"), n).alias("percentage_repeated_word"),
        "num_nouns", "num_adjectives", "num_verbs",
        tx.ratio(F.col("num_nouns"), n).alias("percentage_nouns"),
        tx.ratio(F.col("num_adjectives"), n).alias("percentage_adjs"),
        tx.ratio(F.col("num_verbs"), n).alias("percentage_verbs"),
    )
