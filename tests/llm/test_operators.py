"""Operators against brute force, exact round trips and held-out labels, on small invented rows with odd ones."""
import math
import os
import random
import re
import string
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from talkwire.llm import (chat_format, decontaminate, jaccard_join, line_dedup, lm_score, pii, repeat_dedup,
                          sentencepiece, topk_search, toxicity)

FILL = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
SHARED = "Licensed under terms that forty characters can hold."
# Invented texts: copies, near copies, a shared line, blanks, a null and a text without words.
TEXTS = [FILL, FILL, FILL + " end", f"a\n{SHARED}\nb", f"c\n  {SHARED.upper()}\t", f"{SHARED}\nd", None, "", " \n ", "x " * 300, "été 漢字 🎉"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1.0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_shared_lines_stay_in_the_largest_id_only(docs, empty):
    got = {r.doc_id: r for r in line_dedup.drop_shared_lines(docs, min_docs=3).collect()}
    assert [got[i].text for i in (3, 4, 5)] == ["a\nb", "c", TEXTS[5]]
    assert all(got[i].text == t and got[i].n_dropped == 0 for i, t in enumerate(TEXTS) if i not in (3, 4))
    assert line_dedup.drop_shared_lines(empty).count() == 0


def test_events_fold_and_formatting_can_be_undone(spark):
    events = spark.createDataFrame([
        (1, 0, 0, "message", "user", "say </turn> \\c\n<turn>"), (1, 1, 1, "message", "assistant", "wro"), (1, 1, 2, "delta", "assistant", "ng"),
        (1, 1, 3, "regenerate", "assistant", "ri"), (1, 1, 4, "delta", "assistant", "ght"), (2, None, None, None, None, None),
    ], "conv_id long, turn long, seq long, kind string, role string, text string")
    shown = chat_format.render(chat_format.fold_events(events))
    got = {r.conv_id: r for r in shown.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
                                              chat_format.read_learned(F.col("formatted"), F.col("loss_mask")).alias("learned")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "say </turn> \\c\n<turn>"), ("assistant", "right")]
    assert got[1].learned == "right" and [tuple(t) for t in got[2].turns] == [("", "")]


def test_benchmark_words_are_marked_and_cut(spark, docs, empty):
    items = spark.createDataFrame([(7, "TWO three, four"), (8, "not here at all"), (9, None)], "item_id long, text string")
    for most in (1000, 1):  # one pass, then several
        got = {r.doc_id: r for r in decontaminate.mark_benchmark_words(docs, items, max_windows=most).collect()}
        assert got[0]["items"] == ["7"] and got[0].hit_words == [1, 2, 3] and got[0].n_words == 15 and got[0].contaminated
        assert got[6].n_words == 0 and not got[6].contaminated
    cut = {r.doc_id: r.text for r in decontaminate.cut_passages(docs, items).collect()}
    assert cut[0].startswith("one  five") and cut[10] == TEXTS[10] and cut[6] is None
    assert decontaminate.drop_contaminated(empty, items).count() == 0


@pytest.mark.parametrize("words_in, percent", [(3, 90), (2, 80), (2, 30)])
def test_components_equal_brute_force(docs, words_in, percent):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + words_in]) for k in range(max(1, len(words) - words_in + 1))} if words else set()
    label = dict.fromkeys(sets)
    for i in sets:
        label[i] = min([i] + [label[j] for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs, words_in=words_in, percent=percent).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("together", [256, 8])
@pytest.mark.parametrize("words_in, percent", [(3, 90), (3, 70)])
def test_groups_of_near_copies_equal_brute_force(spark, monkeypatch, words_in, percent, together):
    """Edited copies of two similar texts, most of which don't link with each other, compared at once or split first."""
    monkeypatch.setattr(jaccard_join, "MOST_TOGETHER", together)
    rng = random.Random(3)
    first = [f"w{i}" for i in range(60)]
    second = [f"s{i}" if i % 11 == 5 else w for i, w in enumerate(first)]
    texts = []
    for n in range(200):
        words = list(rng.choice([first, second])) if n < 150 else rng.choice(texts).split()
        for _ in range(rng.choice([0, 1, 1, 2, 3, 4])):
            words[rng.randrange(len(words))] = f"x{rng.randrange(300)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[k:k + words_in]) for k in range(len(w) - words_in + 1)} for w in map(str.split, texts)]
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if label[i] != label[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(docs, words_in=words_in, percent=percent).collect()}
    assert got == dict(enumerate(label)) and len(set(label)) > 1


def test_rows_without_id_part_no_near_copies(spark):
    """Each row without id lies between two near copies; in some of the groups its set has the smallest number."""
    rows = []
    for group in range(12):
        words = [f"g{group}w{i}" for i in range(80)]
        rows += [(None, " ".join(words)), (2 * group, " ".join([*words, "x"])), (2 * group + 1, " ".join([*words, "y"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = jaccard_join.similar_documents(docs, words_in=3, percent=90).collect()
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == {i: i // 2 * 2 for i in range(24)}
    assert sum(r.doc_id is None and r.component_id is None for r in got) == 12


def _without_repeats(raw, length):
    """What stays of each byte string, by counting every string of the length."""
    seen = Counter(b[i:i + length] for b in raw for i in range(len(b) - length + 1))
    kept = []
    for b in raw:
        gone = {p + k for p in range(len(b) - length + 1) if seen[b[p:p + length]] > 1 for k in range(length)}
        kept.append(bytes(c for p, c in enumerate(b) if p not in gone))
    return kept


def test_repeated_strings_equal_brute_force(docs, empty):
    want = _without_repeats([(t or "").encode() for t in TEXTS], 20)
    assert {r.doc_id: bytes(r.kept) for r in repeat_dedup.remove_repeats(docs, length=20).collect()} == dict(enumerate(want))
    assert repeat_dedup.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("length", [11, 20, 57])
def test_shifted_and_overlapping_repeats_equal_brute_force(spark, length):
    """Passages at changing offsets, periodic texts and edited copies, with repeats just short of the length."""
    rng = random.Random(length)
    letters = lambda n: "".join(rng.choice("abcdé") for _ in range(n))
    passages = [letters(length + extra) for extra in (-2, -1, 0, 1, 40, 90)]
    texts = [letters(rng.randrange(60)) + rng.choice(passages) + letters(rng.randrange(60)) for _ in range(150)]
    texts += ["ab" * n for n in range(length // 2 - 1, length + 3)] + ["q" * length, "z" * (length + 1), "abc" * length, texts[0], texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: bytes(r.kept) for r in repeat_dedup.remove_repeats(docs, length=length).collect()}
    assert got == dict(enumerate(_without_repeats([t.encode() for t in texts], length)))


def test_top_k_equals_brute_force(spark):
    vectors = {i: [(i * 7) % 5 - 2, (i * 3) % 7 - 3] for i in range(60)}
    rows = [*vectors.items(), (100, None), (None, [1, 1]), (3, vectors[3])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = sorted(map(tuple, topk_search.top_k(table, F.col("vec_id") % 20 == 0, k=3, shard_rows=10).collect()))
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    want = [(q, n + 1, i, -s) for q in (0, 20, 40) for n, (s, i) in enumerate(sorted((-dot(vectors[q], v), i) for i, v in vectors.items() if i != q)[:3])]
    assert got == want


def test_pieces_equal_the_library_and_decode(docs):
    from sentencepiece import SentencePieceProcessor

    right = SentencePieceProcessor(model_file=sentencepiece.default_model())
    for r in sentencepiece.decode_texts(sentencepiece.encode_texts(docs)).collect():
        assert (r.piece_ids, r.decoded) == ((None, None) if r.text is None else (right.encode(r.text), r.text))


def test_sizes_tried_at_a_place_cover_its_pieces():
    """No piece is missed, and beyond three characters only sizes of pieces that start alike are tried."""
    with open(sentencepiece.default_model(), "rb") as file:
        machine = sentencepiece.PieceTransducer(file.read())
    for text in ["the", "then another", " international", "zqxj", " über", "ab"]:
        tried = machine.sizes.get(text[:4], sentencepiece.SHORT)
        assert {n for n in range(1, len(text) + 1) if text[:n] in machine.arcs} <= set(tried)
        assert all(n <= 3 or any(len(p) == n and p[:4] == text[:4] for p in machine.arcs) for n in tried)


def test_stand_ins_are_distinct_and_consistent(spark):
    # Invented people and numbers.
    text = "Mail anna.b@x.org, ANNA.B@X.ORG; call +1 (383) 555-6083 or 383-555-6083; 10.2.3.4; Frau Schmidt, Dr. Anna Schmidt"
    rows = spark.createDataFrame([(1, text), (2, "bob@x.org"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in pii.replace_entities(rows, b"key").collect()}
    new = [got[1].text[e.start:e.end] for e in got[1].entities]
    assert not any(x in got[1].text for x in ("anna.b", "555-6083", "10.2.3.4", "Schmidt", "Anna"))
    assert new[0] == new[1].lower() and new[2][-3:] == new[3][-3:] and new[5] == new[7] and got[2].text not in new
    assert got[3].text is None and got[3].entities == []


def test_names_keep_one_stand_in_without_and_with_any_title(spark):
    # Invented people.
    texts = ["Mr John Smith called. Smith said JOHN would come, not Smithson.", "Dr Anna Schmidt", "Frau Anna Schmidt", "Anna met Miss Anna Schmidt."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in pii.replace_entities(rows, b"key").collect()}
    first = got[0].replace(".", "").replace(",", "").split()
    assert first[4] == first[2] != "Smith" and first[6] == first[1].upper() != "JOHN" and first[-1] == "Smithson"
    anna = got[1].split()[1]
    assert anna != "Anna" and anna.endswith("a") and got[2].split()[1] == anna and got[3].split()[0] == got[3].split()[3] == anna


def test_stand_ins_suffice_for_many_given_names(spark):
    # Invented given names, more than two syllables can stand in for.
    names = [f"{a}{b}{c}a".capitalize() for a in "bdfgklmnpr" for b in ("ae", "io", "ou", "ei") for c in "bdfgklmnprstvwxz"]
    rows = spark.createDataFrame([(i, f"Frau {name} Schmidt") for i, name in enumerate(names)], "doc_id long, text string")
    got = [r.text.split()[1] for r in pii.replace_entities(rows, b"key").collect()]
    assert len(set(got)) == len(names) and not set(got) & set(names)


def test_held_out_toxic_texts_score_higher(spark, empty):
    # Invented insult in every third text; the surrounding words vary.
    rows = [(i, " ".join(f"w{(i * 31 + k * k) % 97}" for k in range(20)) + (" blorpish" if i % 3 == 0 else "") + f" w{i % 89}", int(i % 3 == 0)) for i in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.where("doc_id < 180").select("doc_id", "toxic"))
    got = toxicity.score(table.where("doc_id >= 180"), model).collect()
    assert min(r.toxicity for r in got if r.toxic) > max(r.toxicity for r in got if not r.toxic)
    assert all(r.text[s.start:s.end] == "blorpish" for r in got for s in r.toxic_spans)
    assert toxicity.score(empty, toxicity.fit(empty, table)).count() == 0


def test_training_raises_the_likelihood(docs):
    common = lm_score.common_words(docs)
    likely = [lm_score.score(docs, common, lm_score.train(docs, common, rounds=n)).agg(F.sum("log_likelihood")).head()[0] for n in (0, 2)]
    assert likely[0] < likely[1] < 0


def test_every_word_is_learned_as_a_target(spark):
    rows = spark.createDataFrame([(i, "red green blue grey " * 20_000) for i in range(4)], "doc_id long, text string")
    words = lm_score.common_words(rows)
    got = lm_score.score(rows, words, lm_score.train(rows, words)).head()
    assert got.log_likelihood / got.n_scored > -0.5


def test_rare_words_of_one_ending_score_by_their_counts(spark):
    # Invented words: 96 common ones, then some of one ending that occur 40, 3 and 1 times.
    common = " ".join(f"w{i}" for i in range(96))
    rows = [(i, common) for i in range(50)] + [(100 + i, "w1 walking w2") for i in range(40)] + [(200 + i, "w1 talking w2") for i in range(3)] + [(300, "w1 zorbing w2")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    every, few = lm_score.common_words(table), lm_score.common_words(table, most_sent=97)
    assert every.others is None and few.others is not None
    weights = lm_score.train(table, every)
    got, joined = ({r.doc_id: r.log_likelihood for r in lm_score.score(table, w, weights).collect()} for w in (every, few))
    assert got[100] - got[200] == pytest.approx(math.log(40 / 3)) and got[200] - got[300] == pytest.approx(math.log(3))
    assert joined == pytest.approx(got) and len(joined) == len(rows)


def test_counts_of_further_words_are_shuffled_by_word_once(spark):
    # Invented words; two texts are copies, one is null and one has no words.
    texts = [" ".join(f"w{i}" for i in range(200))] * 2 + ["w150 w150 rare w199", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    every, few = lm_score.common_words(table), lm_score.common_words(table, most_sent=1)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        weights = lm_score.Network().flat()
        joined = lm_score.score(table, few, weights)
        shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", joined._jdf.queryExecution().executedPlan().toString())
        assert sum("word#" in keys for keys in shuffles) == 2  # the texts' words and their counts
        got = {r.doc_id: r.log_likelihood for r in joined.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert got == pytest.approx({r.doc_id: r.log_likelihood for r in lm_score.score(table, every, weights).collect()})
    assert got[0] == got[1] < 0 and got[3] == got[4] == 0


@pytest.mark.parametrize("most_shared", [pii.MOST_SHARED, 0])
def test_all_short_addresses_get_stand_ins_of_their_own(spark, monkeypatch, most_shared):
    """Every invented address of the shape a@b.com is taken, so stand-ins have to be longer."""
    monkeypatch.setattr(pii, "MOST_SHARED", most_shared)
    real = [f"{a}@{b}.com" for a in string.ascii_lowercase for b in string.ascii_lowercase]
    rows = spark.createDataFrame([(i, f"Write to {x} now", i) for i, x in enumerate(real)], "doc_id long, text string, text_hash long")
    got = pii.replace_entities(rows, b"key").collect()
    new = {r.text.split()[2] for r in got}
    assert len(new) == len(real) and not new & set(real) and all(re.fullmatch(r"[a-z]+@[a-z]\.com", x) for x in new)
    assert all(r.text_hash == r.doc_id for r in got)


def test_distant_sizes_link_at_low_thresholds(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "a b c d e"), (3, "a x y z")], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(docs, words_in=1, percent=60).collect()}
    assert got == {1: 1, 2: 1, 3: 3}


def test_repeats_leave_other_columns_alone(spark):
    passage = "".join(chr(97 + i * i % 26) for i in range(40))
    rows = [(1, f"0123{passage}", "a", 5), (2, f"{passage}456", "b", 6), (3, None, None, None)]
    docs = spark.createDataFrame(rows, "hash long, text string, _text string, copies long")
    got = {r["hash"]: r for r in repeat_dedup.remove_repeats(docs, length=20).collect()}
    assert [(got[i]._text, got[i].copies) for i in (1, 2, 3)] == [("a", 5), ("b", 6), (None, None)]
    assert [bytes(got[i].kept) for i in (1, 2, 3)] == [b"0123", b"456", b""]


def test_fitting_holds_the_marginals_of_few_texts_at_a_time(monkeypatch):
    # Invented words; every other text counts as toxic.
    texts = [[f"w{(i * 31 + k * k) % 97}" for k in range(1000)] for i in range(400)]
    labels = np.arange(400) % 2
    tracemalloc.start()
    whole = toxicity._fit_chain(texts, labels, rounds=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6
    monkeypatch.setattr(toxicity, "PIECE_WORDS", 500)
    single = toxicity._fit_chain(texts[:40], labels[:40], rounds=2)
    monkeypatch.setattr(toxicity, "PIECE_WORDS", 10**9)
    assert np.allclose(single[2], toxicity._fit_chain(texts[:40], labels[:40], rounds=2)[2]) and len(whole[2]) == 400_000
