"""Small lexicons turned into literal Column values.

Only lexicons with a proven size bound are brought to the driver: each collect is
guarded by ``MAX_LITERAL_ROWS``. Larger word lists (sentiment scores, part-of-speech
tags, verb forms) are joined as DataFrames instead, see ``talkwire.operators``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LITERAL_ROWS = 5000


def _bounded_collect(df: DataFrame, name: str, limit: int = MAX_LITERAL_ROWS):
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"lexicon {name} has more than {limit} rows; join it as a table instead")
    return rows


def stop_word_list(stop_words: DataFrame) -> list[str]:
    """Distinct stop words, matched exactly and case-sensitively."""
    rows = _bounded_collect(stop_words.select("word").where(F.col("word").isNotNull()).distinct(), "stop_words")
    return sorted(r.word for r in rows)


@dataclass(frozen=True)
class Emoticon:
    pattern: str
    weight: int


def emoticon_rows(emoticons: DataFrame, mood: str) -> list[Emoticon]:
    """Every emoticon row of one mood; rows listed twice count twice, so no dedupe."""
    rows = _bounded_collect(
        emoticons.where((F.col("mood") == mood) & (F.length("pattern") > 0)).select("pattern", "weight"),
        "emoticons",
    )
    return [Emoticon(r.pattern, int(r.weight)) for r in rows]


def slang_pairs(slang: DataFrame) -> list[tuple[str, str]]:
    """(key, replacement) with the highest entry_no winning for a repeated key."""
    winners = (
        slang.where(F.col("token").isNotNull())
        .groupBy("token")
        .agg(F.max_by("replacement", "entry_no").alias("replacement"))
    )
    rows = _bounded_collect(winners, "slang")
    return sorted((r.token, r.replacement) for r in rows)


def emoji_pairs(emoji_names: DataFrame) -> list[tuple[str, str]]:
    """(emoji, ':name:') pairs, longest emoji first."""
    rows = _bounded_collect(emoji_names.where(F.length("emoji") > 0), "emoji_names")
    pairs = {r.emoji: f":{r.name}:" for r in rows}
    return sorted(pairs.items(), key=lambda kv: (-len(kv[0]), kv[0]))


class HashedLookup:
    """A size-checked lexicon split into hash buckets of small literal maps.

    Spark looks keys up in a literal map by scanning it, so a single map costs one
    comparison per entry for every token. Here the key's hash picks one of ``buckets``
    small maps first; the bucket of each entry is computed by Spark itself (the same
    ``hash`` function evaluated on the tokens), so both sides always agree.
    """

    def __init__(self, table: DataFrame, key: str, value: str, name: str, buckets: int = 128):
        rows = _bounded_collect(
            table.where(F.col(key).isNotNull()).select(
                F.col(key).alias("k"), F.col(value).alias("v"), F.pmod(F.hash(F.col(key)), F.lit(buckets)).alias("b")
            ),
            name,
        )
        per = [dict() for _ in range(buckets)]
        for r in rows:
            per[int(r.b)][r.k] = r.v
        self.buckets = buckets
        self.size = len(rows)
        from talkwire.functions.text import map_literal

        value_type = "double" if rows and isinstance(rows[0].v, float) else "string"
        if rows and isinstance(rows[0].v, bool):
            value_type = "boolean"
        self._maps = F.array(*[map_literal(sorted(m.items()), value_type=value_type) for m in per])

    def get(self, key: Column) -> Column:
        """The value for ``key``, or null when absent."""
        bucket = F.pmod(F.hash(key), F.lit(self.buckets))
        return F.element_at(F.element_at(self._maps, bucket + 1), key)

    def contains(self, key: Column) -> Column:
        return self.get(key).isNotNull()
