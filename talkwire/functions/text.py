"""Column expressions for comment text.

All patterns are Java regular expressions evaluated inside the JVM. Java's ``\\s``, ``\\w``
and ``\\d`` are ASCII-only, so Unicode-aware classes are spelled out explicitly where the
feature definitions call for Unicode behaviour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: a maximal run of characters that are not white space. The information
# separators U+001C..U+001F also split, as they do for Python's str.split(). Printable
# ASCII stands first, as one range is tested faster than a Unicode property.
TOKEN = r"[\x21-\x7e[^\p{IsWhite_Space}\x1c-\x1f]]+"
SPACES = r"[\p{IsWhite_Space}\x1c-\x1f]+"
# A vectoriser term: two or more Unicode letters, digits or underscores.
WORD = r"[\p{L}\p{N}_]{2,}"
# Letters a-z only (spelling words).
ALPHA_WORD = r"[a-z]+"
# Cased-character classes used by the upper-case and title-case token tests.
HAS_UPPER = r"\p{IsUppercase}"
NOT_UPPER = r"[\p{IsLowercase}\p{Lt}]"
HAS_CAP = r"[\p{IsUppercase}\p{Lt}]"
NOT_TITLE = (
    r"[\p{IsUppercase}\p{IsLowercase}\p{Lt}][\p{IsUppercase}\p{Lt}]"
    r"|(?:^|[^\p{IsUppercase}\p{IsLowercase}\p{Lt}])\p{IsLowercase}"
)
# Sentence terminators: runs of . ! ? and line feed.
SENTENCE = r"[.!?\n]+"
# The 32 ASCII punctuation marks.
PUNCT = r"\p{Punct}"
# A line feed, or a backslash followed by the letter n.
NEWLINE = r"\n|\\n"
# A token made only of digits: decimal digits of any script, superscript and subscript digits.
DIGITS = r"^[\p{Nd}²³¹⁰⁴-⁹₀-₉]+$"
TWO_DIGITS = r"\p{Nd}{2}"
DATE_LONG = r"\P{Nd}\p{Nd}{2}:\p{Nd}{2}, \p{Nd}{1,2} [\p{L}\p{N}_]+ \p{Nd}{4}"
DATE_SHORT = r"\P{Nd}\p{Nd}{1,2} [\p{L}\p{N}_]+ \p{Nd}{4}"
EMAIL = r"[A-Za-z0-9_.+-]@[A-Za-z0-9-]+\.[A-Za-z0-9.-]"
# Dotted quad of ASCII digits, any length per part (no range check).
QUAD = r"[0-9]+(?:\.[0-9]+){3}"
# IPv4 shape with 1 to 3 Unicode decimal digits per part.
IPV4 = r"\p{Nd}{1,3}(?:\.\p{Nd}{1,3}){3}"
# From '[[' through the last ']' of the same line.
WIKI_LINK = r"(?d)\[\[.*\]"
# A sentiment word: letters, digits and underscores with inner hyphens. The possessive repeat runs as a
# loop; a greedy one recurses and overflows the stack on tokens of many parts.
SENTIMENT_WORD = r"[\p{L}\p{N}_]+(?:-[\p{L}\p{N}_]+)*+"
# The symbols counted as aggressive single-character tokens.
TOXIC_SYMBOLS = ["@", "!", "#", "$", "%", "&"]


def lit_pattern(pattern: str) -> Column:
    return F.lit(pattern)


def tokens(text: Column) -> Column:
    """White-space separated tokens, in order; empty for blank text, null for null text."""
    return F.regexp_extract_all(text, lit_pattern(TOKEN), F.lit(0))


def has_token(text: Column) -> Column:
    """True when the text holds at least one non-white-space character (false for null)."""
    return F.coalesce(text.rlike(TOKEN), F.lit(False))


def flag(text: Column, pattern: str) -> Column:
    return text.rlike(pattern).cast("int")


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, lit_pattern(pattern)).cast("int")


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; null when den is 0 (never raises under ANSI mode)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def count_where(arr: Column, pred) -> Column:
    return F.size(F.filter(arr, pred)).cast("int")


def is_caps_token(x: Column) -> Column:
    return x.rlike(HAS_UPPER) & ~x.rlike(NOT_UPPER)


def is_title_token(x: Column) -> Column:
    return x.rlike(HAS_CAP) & ~x.rlike(NOT_TITLE)


def substring_count(text: Column, pattern: str) -> Column:
    """Non-overlapping, left-to-right occurrences of a literal substring."""
    count = F.try_divide(
        F.length(text) - F.length(F.replace(text, F.lit(pattern), F.lit(""))), F.lit(len(pattern))
    ).cast("int")
    # Most texts lack the pattern: they are searched once, neither copied nor measured.
    return F.when(~F.contains(text, F.lit(pattern)), F.lit(0)).otherwise(count)


def sentence_pieces(text: Column) -> Column:
    """Pieces between runs of terminators, empty pieces kept."""
    return F.split(text, SENTENCE, -1)


def vocab_terms(text: Column) -> Column:
    """Lower-cased vectoriser terms of a text."""
    return F.regexp_extract_all(F.lower(text), lit_pattern(WORD), F.lit(0))


def strip_punctuation_text(joined: Column) -> Column:
    """Delete ASCII punctuation and turn line feeds into spaces."""
    return F.translate(F.regexp_replace(joined, PUNCT, ""), "\n", " ")


def str_array_literal(values) -> Column:
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def map_literal(pairs, key_type: str = "string", value_type: str = "string") -> Column:
    """A literal map built from a small, size-checked lexicon."""
    if not pairs:
        return F.create_map().cast(f"map<{key_type},{value_type}>")
    args = []
    for k, v in pairs:
        args.append(F.lit(k))
        args.append(F.lit(v))
    return F.create_map(*args)
