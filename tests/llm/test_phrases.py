"""Phrases against counting each of them in plain Python, on invented texts."""
import random
import re
from collections import Counter

import pytest

from talkwire.llm import phrases


def _by_hand(rows, longest, least, absorbed, most):
    f = Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = [w for w in re.split("[ \t]+", piece) if w]
            for i in range(len(words)):
                f[lang or "und", ()] += 1
                for n in range(1, longest + 1):
                    if i + n <= len(words):
                        f[lang or "und", tuple(words[i:i + n])] += 1
    common = {k: a for k, a in f.items() if len(k[1]) > 1 and a >= least}
    around = Counter()
    for (lang, p), a in common.items():
        for i in range(len(p)):
            for j in range(i + 2, len(p) + 1):
                if j - i < len(p):
                    around[lang, p[i:j]] = max(around[lang, p[i:j]], a)
    found = {}
    for (lang, p), a in common.items():
        if 100 * around[lang, p] < absorbed * a or (lang, p) not in around:
            score, k = min((10**6 * a * a // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p)))
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return {(lang, i + 1, p.decode(), -a, l, r, f[lang, ()], -s) for lang, rows in found.items() for i, (s, a, p, l, r) in enumerate(sorted(rows)[:most])}


@pytest.mark.parametrize("longest, most", [(2, 2000), (3, 2000), (4, 25)])
def test_phrases_equal_plain_counts(spark, longest, most):
    rng = random.Random(longest)
    words = ["New", "York", "of", "the", "THE", "été", "Été", "x y", "-", "漢字"] + [f"w{i}" for i in range(8)]
    passage = " ".join(rng.choice(words) for _ in range(90))
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", "  ", " \t", ". ", ",", "\n"]) for _ in range(rng.randrange(60))), rng.choice(["en", "de", None])) for _ in range(300)]
    rows += [(passage, "en")] * 12 + [(passage + " end", "de")] * 3 + [("an " * 20_000, "en"), (None, "fr"), ("", "fr"), ("one", "es"), (".", None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, phrase string").repartition(6)
    got = phrases.collocations(docs, longest=longest, most=most)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert set(map(tuple, got.collect())) == _by_hand(rows, longest, 10, 50, most)


def test_no_rows_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
