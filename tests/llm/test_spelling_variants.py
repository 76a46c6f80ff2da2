"""Spelling variants against comparing every pair of words, on invented words."""
import random
from collections import Counter

from talkwire.llm import spelling_variants


def _one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _by_pairs(counts, times=5):
    near = {w: [v for v in counts if v != w and _one_apart(v, w)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= times * counts[w] else None for w, v in form.items()}
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


def test_variants_equal_all_pairs(spark):
    rng = random.Random(4)
    words = {"aaaaaa", "aaaaaaa", "aaaaa", "abcabc", "bcabca", "a", "b", "", "été", "ete", "漢字", "漢"}
    while len(words) < 500:
        word = rng.choice(sorted(words)) if rng.random() < 0.7 else "".join(rng.choice("abé") for _ in range(rng.randrange(1, 9)))
        at = rng.randrange(len(word) + 1)
        words.add(word[:at] + rng.choice("abéü") * rng.randrange(2) + word[at + rng.randrange(2):])
    long = "".join(rng.choice("abc") for _ in range(3000))
    words |= {long, long[1:], long[:1500] + long[1501:], long[:1700] + "z" + long[1701:]}
    counts = {w: rng.choice([1, 1, 2, 6, 30, 200]) for w in words}
    rows = [(w, n, "x") for w, n in counts.items()] + [(None, 5, "x"), ("nothing", None, "x")]
    table = spark.createDataFrame(rows, "word string, n long, rank string").repartition(5)
    got = spelling_variants.group_variants(table)
    assert set(map(tuple, got.collect())) == _by_pairs(counts)
    assert spelling_variants.group_variants(table.where("false")).count() == 0


def test_words_are_runs_of_letters_in_lower_case(spark):
    texts = ["Straße STRASSE x1y Ünter, señor Ābc", "señor\nseñor", None, "", "señorseñor" * 5000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    got = {r.word: r.n for r in spelling_variants.count_words(docs, shortest=2, least=1).collect()}
    assert got == Counter(["straße", "strasse", "Ünter", "señor", "señor", "señor", "bc", "señorseñor" * 5000])
