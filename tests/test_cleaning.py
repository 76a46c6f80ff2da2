"""Token and string cleaning on hand-built comments and lexicons."""

from pyspark.sql import functions as F

from talkwire.functions import text as tx
from talkwire.functions.lexicons import slang_pairs
from talkwire.operators import cleaning as cl

STOP = ["i", "me", "my", "you", "are", "is", "what", "that", "on", "not"]


def lexicons(spark):
    slang = spark.createDataFrame(
        [(1, "that's", "that is"), (2, "i'd", "i would"), (3, "i'd", "I had"), (4, "\\bthx\\b", "thanks"),
         (5, "Y'ALL", "you all"), (6, ":)", " happy ")],
        "entry_no long, token string, replacement string",
    )
    stop = spark.createDataFrame([(w,) for w in STOP + ["", "you"]], "word string")
    verbs = spark.createDataFrame(
        [("made", "make"), ("edits", "edit"), ("trying", "try"), ("saw", "see"), ("saw", "saw")],
        "form string, lemma string",
    )
    return slang, stop, verbs


def run_clean(spark, texts):
    slang, stop, verbs = lexicons(spark)
    docs = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, t string")
    out = cl.clean_text(docs, slang, stop, verbs).orderBy(F.col("id").cast("int"))
    return [r.comment_text_clean for r in out.collect()]


def test_reconstructed_comment_cleans_like_recorded(spark):
    got = run_clean(spark, ["You, sir, are my hero. Any chance you remember what page that's on?"])
    assert got == ["you sir hero any chance remember page that is on"]


def test_clean_steps_in_order(spark):
    got = run_clean(spark, [
        "I made 12 edits, 3.5 x",
        "trying not to",
        "my you",
        "coool www.a.com for more info",
        "a1 https: x",
        "Saw saw",
    ])
    assert got[0] == "i make edits <number> x"
    assert got[1] == "try to"
    assert got[2] == ""
    assert got[3] == "co <elong>l <url>info"
    assert got[4] == "a<number> <url>x"
    assert got[5] == "saw saw"


def test_slang_keys_are_literal_and_last_entry_wins(spark):
    slang, _, _ = lexicons(spark)
    pairs = slang_pairs(slang)
    df = spark.createDataFrame([("I'd thx Y'ALL :) u",)], "t string")
    got = df.select(cl.normalize_slang_tokens(tx.tokens(F.col("t")), pairs)).collect()[0][0]
    assert got == ["I had", "thx", "Y'ALL", " happy ", "u"]


def test_digit_tokens_and_stopwords(spark):
    df = spark.createDataFrame([("12 3.5 a1 -4 12, ２０ ² The the",)], "t string")
    w = tx.tokens(F.col("t"))
    got = df.select(cl.remove_digit_tokens(w), cl.remove_stopword_tokens(w, ["the"])).collect()[0]
    assert got[0] == ["3.5", "a1", "-4", "12,", "The", "the"]
    assert got[1] == ["12", "3.5", "a1", "-4", "12,", "２０", "²", "The"]


def test_scrub_identifiers(spark):
    df = spark.createDataFrame([("A[[x]] b [y]C",), ("IP 10.0.0.1 and [[User:X|x]]\nnext ] line",)], "t string")
    got = [r[0] for r in df.select(cl.scrub_identifiers(F.col("t"))).collect()]
    assert got == ["ac", "ip  and \nnext ] line"]


def test_social_tags(spark):
    df = spark.createDataFrame([("coool!!!",), ("see www.a.com for more info",), ("8) <3 :)",),
                                ("(http://a.b/c) 3.5, [[User:Al|al]] ok",)], "t string")
    got = [r[0] for r in df.select(cl.tag_social_text(F.col("t"))).collect()]
    assert got == ["co <ELONG>l! <REPEAT>", "see <URL> for more info", "<SMILE> <HEART> <SMILE>", "(<URL>) <NUMBER>, <USER> ok"]


def test_repeated_words(spark):
    df = spark.createDataFrame([(" ".join(["w"] * 10 + ["x"] * 11 + ["y"]),), ("x " * 11,), ("x " * 10,), ("a a b b c c " * 3,), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(cl.repeated_word_count(tx.tokens(F.col("t")))).collect()]
    assert got == [11, 11, 0, 0, 0, None]


def test_features_clean_each_text_twice_at_most(spark):
    docs = spark.createDataFrame([("a", "He went went home 2x http://b.c", 6), ("b", "the", 1), ("c", None, None)], "id string, t string, num_words int")
    slang = spark.createDataFrame([(1, "brb", "be right back")], "entry_no long, token string, replacement string")
    stop, verbs = spark.createDataFrame([("the",)], "word string"), spark.createDataFrame([("went", "go")], "form string, lemma string")
    tags = spark.createDataFrame([("go", "VB"), ("he", "PRP")], "word string, tag string")
    features = cl.clean_text_features(cl.clean_text(docs, slang, stop, verbs, keep=("num_words",)), tags)
    # Once for the lookup of tags, once for all other columns.
    assert features._jdf.queryExecution().optimizedPlan().toString().count(cl.CLEAN_RULES[0][0]) == 2
    got = {r.id: (r.comment_text_clean, r.num_website, r.num_rep_words, r.num_nouns, r.num_verbs, r.percentage_verbs) for r in features.collect()}
    assert got == {"a": ("he go go home <number>x httpbc", 1, 0, 3, 2, 2 / 6), "b": ("", 0, 0, 0, 0, 0.0)}


def test_documents_are_cleaned_without_regrouping_tokens(spark):
    docs = spark.createDataFrame([("a", "He went , 12 home"), ("b", "the")], "id string, t string")
    slang = spark.createDataFrame([(1, "brb", "be right back")], "entry_no long, token string, replacement string")
    stop, verbs = spark.createDataFrame([("the",)], "word string"), spark.createDataFrame([("went", "go")], "form string, lemma string")
    cleaned = cl.clean_text(docs, slang, stop, verbs)
    assert "Exchange" not in cleaned._jdf.queryExecution().executedPlan().toString().replace("BroadcastExchange", "")
    assert {r.id: r.comment_text_clean.split() for r in cleaned.collect()} == {"a": ["he", "go", "home"], "b": []}
