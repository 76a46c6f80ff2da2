"""Exact copies against plain Python, on small invented rows with odd ones."""
import hashlib
from collections import defaultdict

import numpy as np

from talkwire.llm import exact_dedup

# Invented texts: copies apart from white space, blanks, nulls, a long text and letters outside ASCII.
TEXTS = ["a b c", "abc", "a  b\nc", "", None, " \t", "ABC", "été 漢字 🎉", "été\x0b漢字🎉", "one", " one", "x y " * 100_000, "xy " * 200_000]


def test_copies_equal_plain_python(spark):
    rows = [(i, t, "fr", 1) for i, t in enumerate(TEXTS)] + [(100 + i, "one two", "en", 2) for i in range(3000)]
    groups = defaultdict(list)
    for i, text, *_ in rows:
        bare = "".join(c for c in text or "" if c not in " \t\n\x0b\f\r")
        groups[bare].append((-len(text or ""), i))
    want = {}
    for bare, members in groups.items():
        stays = min(members)[1]
        want |= {i: (stays, len(members), i == stays, hashlib.sha256(bare.encode()).hexdigest()) for _, i in members}
    # Columns named like those of the result or of steps between take no part.
    docs = spark.createDataFrame(rows, "doc_id long, text string, sha string, keep_id long").repartition(9)
    got = {r.doc_id: tuple(r)[1:] for r in exact_dedup.find_copies(docs).collect()}
    assert got == want
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(docs).collect()) == sorted(i for i, r in want.items() if r[2])
    assert exact_dedup.find_copies(docs.where("false")).count() == 0


def test_rows_without_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a b"), (3, "ab"), (3, "ab"), (4, "z")], "doc_id long, text string")
    got = sorted(exact_dedup.find_copies(docs).drop("text_sha256").collect(), key=str)
    assert sorted(r.group_size for r in got) == [1, 1, 3, 3, 3] and [r.keep_id for r in got if r.group_size == 3] == [None] * 3
    assert sorted(r.text for r in exact_dedup.drop_copies(docs).collect()) == ["a", "a b", "z"]


def test_merged_filters_equal_one_filter_of_all():
    prints = np.random.default_rng(5).integers(0, 2**64, 5000, np.uint64)
    prints = np.concatenate([prints, prints[:700], prints[:10]])
    build = lambda part: exact_dedup.to_filter(*exact_dedup.add_up(part, np.ones(len(part), np.int64)))
    parts = [exact_dedup.from_filter(*build(part)) for part in np.array_split(prints, 6)]
    merged = exact_dedup.add_up(*(np.concatenate(c) for c in zip(*parts)))
    assert exact_dedup.to_filter(*merged) == build(prints)
