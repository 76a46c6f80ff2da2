"""Vectorising and text-model jobs: term statistics, TF-IDF, naive Bayes strategies and evaluation.

Each public function takes (spark, data_dir) and returns a DataFrame; helpers take
DataFrames so the same steps serve held-out splits and experiment grids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import UserDefinedType

from talkwire import LABELS, storage
from talkwire.functions import text as tx
from talkwire.functions.lexicons import stop_word_list
from talkwire.operators import evaluate as ev
from talkwire.operators import naive_bayes as nb
from talkwire.operators import vectorize as vz
from talkwire.operators.chain import fit_links, score_links
from talkwire.operators.order import ranked
from talkwire.operators.sparse import stored_vectors, to_fit, vectors
from talkwire.sources import tables as tb
from talkwire.operators.label_fits import fit_each


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training rows: one per id, text and all six labels set."""
    return tb.labelled_rows(tb.read_comments(spark, data_dir))


def stored_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``train_rows``, written once for jobs that read them several times."""
    return storage.stored(train_rows(spark, data_dir).select("id", "comment_text", *LABELS), "train-rows")


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.scoring_rows(tb.read_comments_test(spark, data_dir))


def count_rows(df: DataFrame) -> int:
    return int(df.count())


# ---------------------------------------------------------------- term statistics

def term_counts_of(train: DataFrame, test: DataFrame | None) -> DataFrame:
    return vz.term_counts(train, test, vz.word_terms)


def term_counts(spark, data_dir):
    return term_counts_of(train_rows(spark, data_dir), test_rows(spark, data_dir))


def tfidf_of(train: DataFrame, test: DataFrame | None) -> DataFrame:
    counts = vz.count_terms(train, "train", vz.word_terms)
    vocab = storage.stored(vz.document_frequencies(counts).select("term", "df"), "vocabulary")
    return vz.weigh_terms(train, test, vz.word_terms, count_rows(train), vocab)


def tfidf_weights(spark, data_dir):
    return tfidf_of(stored_train_rows(spark, data_dir), test_rows(spark, data_dir))


def _capped_tfidf(train: DataFrame, test: DataFrame, terms_of, min_df=5, max_features=20000, n_train=None, sublinear_tf=False) -> DataFrame:
    counts = vz.count_terms(train, "train", terms_of)
    vocab = storage.stored(vz.select_vocabulary(counts, min_df=min_df, max_features=max_features), "vocabulary")
    return vz.weigh_terms(train, test, terms_of, n_train if n_train is not None else count_rows(train), vocab, sublinear_tf)


def tfidf_word_ngrams(spark, data_dir, ngram_max: int = 2, min_df: int = 5, max_features: int = 20000):
    stop = stop_word_list(tb.read_lexicon(spark, data_dir, "stop_words"))

    def with_tokens(df: DataFrame) -> DataFrame:
        # Tokens are materialised once so the n-gram lambda reads a column, not an expression.
        return df.select("id", vz.content_tokens(F.col("comment_text"), stop).alias("comment_text"))

    train = stored_train_rows(spark, data_dir)
    return _capped_tfidf(
        with_tokens(train), with_tokens(test_rows(spark, data_dir)),
        lambda c: vz.word_ngrams(c, ngram_max), min_df, max_features, n_train=count_rows(train),
    )


def tfidf_char_ngrams(spark, data_dir, ngram_min: int = 1, ngram_max: int = 2, min_df: int = 5, max_features: int = 20000):
    return _capped_tfidf(
        stored_train_rows(spark, data_dir), test_rows(spark, data_dir),
        vz.char_wb_runs(ngram_min, ngram_max) if ngram_max <= 2 else lambda c: vz.char_wb_ngrams(c, ngram_min, ngram_max), min_df, max_features,
    )


def clean_text_tfidf_of(train: DataFrame, test: DataFrame, stop_words: list[str], min_df: int = 5, max_features: int = 20000) -> DataFrame:
    """(run, split, id, term, weight) of cleaned texts (id, comment_text), in two runs.

    ``phrases``: neighbouring pairs of tokens without accents and stop words, with tf = 1 + ln(count).
    ``chars``: single characters and pairs of neighbours, across words too, each counted once per text.
    """
    # Parts are materialised as a column, so that the pairs read it and don't split the text again.
    words = lambda df: df.select("id", F.filter(tx.tokens(vz.without_accents("comment_text")), lambda w: ~w.isin(stop_words)).alias("comment_text"))
    n_train = count_rows(train)
    phrases = _capped_tfidf(words(train), words(test), lambda c: vz.neighbour_pairs(c, " "), min_df, max_features, n_train, sublinear_tf=True)
    runs = vz.CharGrams(lambda text: F.regexp_replace(text, tx.SPACES, " "), once=True)
    chars = _capped_tfidf(train, test, runs, min_df, max_features, n_train)
    return phrases.select(F.lit("phrases").alias("run"), "*").unionByName(chars.select(F.lit("chars").alias("run"), "*"))


def clean_text_tfidf(spark, data_dir):
    """TF-IDF of cleaned comments, over phrases without accents and over character pairs."""
    from talkwire.plans.feature_jobs import cleaned_docs

    train, test = (
        storage.stored(cleaned_docs(spark, data_dir, docs).select("id", F.col("comment_text_clean").alias("comment_text")), "cleaned")
        for docs in (tb.distinct_comments(tb.read_comments(spark, data_dir)), tb.read_comments_test(spark, data_dir)))
    return clean_text_tfidf_of(train, test, stop_word_list(tb.read_lexicon(spark, data_dir, "stop_words")))


def _positive_clean_terms(spark: SparkSession, data_dir: str, labels) -> DataFrame:
    """(label, id, term) presence rows of cleaned text for the positives of each label."""
    from talkwire.plans.feature_jobs import cleaned_docs

    docs = tb.distinct_comments(tb.read_comments(spark, data_dir))
    positive = docs.where(F.array_contains(F.array(*[F.col(l) for l in labels]), 1))
    cleaned = cleaned_docs(spark, data_dir, positive).join(positive.select("id", *labels), "id")
    stop = stop_word_list(tb.read_lexicon(spark, data_dir, "stop_words"))
    terms = F.array_distinct(F.filter(tx.vocab_terms(F.col("comment_text_clean")), lambda x: ~x.isin(stop)))
    marked = F.filter(F.array(*[F.when(F.col(l) == 1, F.lit(l)) for l in labels]), lambda x: x.isNotNull())
    return cleaned.select("id", F.explode(marked).alias("label"), terms.alias("_t")).select(
        "label", "id", F.explode("_t").alias("term")
    )


def label_term_presence(spark, data_dir, label: str = "toxic"):
    return _positive_clean_terms(spark, data_dir, [label]).select("id", "term")


def top_terms_by_label(spark, data_dir, k: int = 50):
    """Top-k terms by document frequency for every label at once.

    The rank filter is planned as a window group limit, so each task keeps only its k
    best rows per label before the final shuffle.
    """
    freq = _positive_clean_terms(spark, data_dir, list(LABELS)).groupBy("label", "term").agg(
        F.count(F.lit(1)).alias("freq")
    )
    w = Window.partitionBy("label").orderBy(F.desc("freq"), F.asc("term"))
    return freq.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "label", F.col("rank").cast("int").alias("rank"), "term", "freq"
    )


# ---------------------------------------------------------------- naive Bayes strategies

def count_features(counts: DataFrame) -> DataFrame:
    return counts.select("split", "id", "term", F.col("count").cast("double").alias("value"))


def fit_nb(train: DataFrame, features: DataFrame) -> nb.ComplementNBModel:
    return nb.fit(features.where(F.col("split") == "train").drop("split"), train.select("id", *LABELS))


def nb_sums(model, features: DataFrame, rows: DataFrame, split: str) -> DataFrame:
    return nb.document_sums(model, features.where(F.col("split") == split).drop("split"), rows.select("id"))


def _wide_output(df: DataFrame, pred_prefix: str | None, t: float) -> DataFrame:
    probs = [F.col(f"prob_{l}") for l in LABELS]
    if pred_prefix is None:
        preds = [ev.threshold(F.col(f"prob_{l}"), t).alias(l) for l in LABELS]
    else:
        preds = [F.col(f"{pred_prefix}{l}").alias(l) for l in LABELS]
    return df.select("id", *probs, *preds)


def binary_relevance_of(model, sums: DataFrame, t: float = 0.5) -> DataFrame:
    return _wide_output(nb.binary_relevance_probs(model, sums), None, t)


def classifier_chain_of(model, sums: DataFrame) -> DataFrame:
    return _wide_output(nb.chain_probs(model, sums), "pred_", 0.5)


def fit_nb_counts(train: DataFrame) -> nb.ComplementNBModel:
    """Naive Bayes on the word counts of labelled rows, added up in the tasks that read them."""
    return nb.fit_totals(vz.term_totals(train, vz.word_terms, LABELS), train)


def _nb_setup(spark, data_dir):
    train = stored_train_rows(spark, data_dir)
    return train, test_rows(spark, data_dir), fit_nb_counts(train)


def _nb_probs(spark, data_dir) -> DataFrame:
    _, test, model = _nb_setup(spark, data_dir)
    return nb.binary_relevance_probs(model, nb.text_sums(model, test, vz.word_terms))


def complement_nb(spark, data_dir):
    return ev.wide_to_long(_nb_probs(spark, data_dir), LABELS)


def binary_relevance(spark, data_dir, t: float = 0.5):
    _, test, model = _nb_setup(spark, data_dir)
    return binary_relevance_of(model, nb.text_sums(model, test, vz.word_terms), t)


def classifier_chain(spark, data_dir):
    _, test, model = _nb_setup(spark, data_dir)
    return classifier_chain_of(model, nb.text_sums(model, test, vz.word_terms))


def threshold_predictions(spark, data_dir, t: float = 0.5):
    probs = complement_nb(spark, data_dir)
    return probs.select("id", "label", "probability", ev.threshold(F.col("probability"), t).alias("prediction"))


def scored_test_truth(spark, data_dir) -> DataFrame:
    """(id, label, truth) for scored test rows with non-null text; -1 rows are dropped."""
    truth = ev.truth_long(tb.read_test_labels(spark, data_dir), LABELS).where(F.col("truth").isin(0, 1))
    return truth.join(test_rows(spark, data_dir).select("id"), "id", "left_semi")


def roc_auc_by_label(spark, data_dir):
    # Joined once per comment, then split by label.
    both = _nb_probs(spark, data_dir).join(tb.read_test_labels(spark, data_dir), "id")
    cases = F.array(*(F.struct(F.lit(l).alias("label"), F.col(f"prob_{l}").alias("probability"), F.col(l).alias("truth")) for l in LABELS))
    return ev.auc_by_label(both.select(F.inline(cases)), score_col="probability")


def roc_auc_weighted(spark, data_dir):
    return ev.weighted_auc(roc_auc_by_label(spark, data_dir))


def strategy_metrics(train_out: DataFrame, test_out: DataFrame, train: DataFrame, test_truth: DataFrame, strategy: str) -> DataFrame:
    """(strategy, label, train_hard_auc, test_auc) plus a positive-weighted 'weighted' row."""
    train_hard = ev.wide_to_long(train_out, LABELS, value_prefix="", value_name="score").join(
        ev.truth_long(train.select("id", *LABELS), LABELS), ["id", "label"]
    )
    hard = ev.auc_by_label(train_hard).select("label", F.col("auc").alias("train_hard_auc"), F.col("positives").alias("_tp"))
    soft_scored = ev.wide_to_long(test_out, LABELS, value_name="score").join(test_truth, ["id", "label"])
    soft = ev.auc_by_label(soft_scored).select("label", F.col("auc").alias("test_auc"), F.col("positives").alias("_sp"))
    per = hard.join(soft, "label", "full")
    weighted = per.agg(
        F.try_divide(F.sum(F.col("train_hard_auc") * F.col("_tp")), F.sum(F.when(F.col("train_hard_auc").isNotNull(), F.col("_tp"))).cast("double")).alias("train_hard_auc"),
        F.try_divide(F.sum(F.col("test_auc") * F.col("_sp")), F.sum(F.when(F.col("test_auc").isNotNull(), F.col("_sp"))).cast("double")).alias("test_auc"),
    ).select(F.lit("weighted").alias("label"), "train_hard_auc", "test_auc")
    return per.select("label", "train_hard_auc", "test_auc").unionByName(weighted).select(
        F.lit(strategy).alias("strategy"), "label", "train_hard_auc", "test_auc"
    )


def compare_strategies(spark, data_dir, out_dir: str | None = None):
    """Binary relevance and classifier chain on one prepared feature table.

    Writes a metrics table and a predictions table keyed by (strategy, id).
    """
    from talkwire.session import work_path

    train, test, model = _nb_setup(spark, data_dir)
    train_sums = nb.text_sums(model, train, vz.word_terms).cache()
    test_sums = nb.text_sums(model, test, vz.word_terms).cache()
    truth = scored_test_truth(spark, data_dir).cache()
    outs = {
        "binary_relevance": (binary_relevance_of(model, train_sums), binary_relevance_of(model, test_sums)),
        "classifier_chain": (classifier_chain_of(model, train_sums), classifier_chain_of(model, test_sums)),
    }
    metrics = None
    preds = None
    for name, (tr, te) in outs.items():
        m = strategy_metrics(tr.select("id", *LABELS), te.select("id", *[F.col(f"prob_{l}") for l in LABELS]), train, truth, name)
        metrics = m if metrics is None else metrics.unionByName(m)
        p = te.select(F.lit(name).alias("strategy"), *te.columns)
        preds = p if preds is None else preds.unionByName(p)
    base = out_dir or work_path(spark, "compare_strategies")
    storage.publish(preds, f"{base}/predictions")
    return storage.publish(metrics, f"{base}/metrics")


def prediction_table(spark, data_dir, out_path: str | None = None):
    """The submission table (id and six 0/1 labels), published as the newest snapshot of ``out_path``."""
    from talkwire.session import work_path

    preds = binary_relevance(spark, data_dir).select("id", *LABELS)
    path = out_path or work_path(spark, "prediction_table")
    return storage.publish(preds, path)


def held_out_evaluation(spark, data_dir, parts: int = 5, seed: int = 17):
    """AUC per label on a held-out fifth chosen by a hash of the text (copies stay together)."""
    rows = train_rows(spark, data_dir).withColumn("_part", F.pmod(F.xxhash64(F.lit(seed), "comment_text"), F.lit(parts)))
    fit_rows = rows.where(F.col("_part") != 0).drop("_part")
    held = rows.where(F.col("_part") == 0).drop("_part")
    feats = count_features(term_counts_of(fit_rows, held)).cache()
    model = fit_nb(fit_rows, feats)
    probs = nb.binary_relevance_probs(model, nb_sums(model, feats, held, "test"))
    scored = ev.wide_to_long(probs, LABELS, value_name="score").join(ev.truth_long(held, LABELS), ["id", "label"])
    return ev.auc_by_label(scored)


# ---------------------------------------------------------------- linear models

def numbered_vocabulary(train: DataFrame) -> DataFrame:
    """(term, df, idx): the terms of training rows, numbered from 0 in byte order, in a stored table."""
    return ranked(vz.document_frequencies(vz.count_terms(train, "train", vz.word_terms)).select("term", "df"), ["term"], "idx")


def word_vectors(train: DataFrame, test: DataFrame, weighted: bool, keep: tuple[str, ...] = (), udt: UserDefinedType | None = None) -> tuple[DataFrame, DataFrame]:
    """(id, features) of training rows, with the columns ``keep``, and of test rows, over the words of training rows.

    Vectors hold TF-IDF weights, or word counts if not ``weighted``. ``udt`` is as in ``vectors``.
    """
    vocab = numbered_vocabulary(train)
    size = vocab.count()
    if size <= vz.MOST_SENT_TERMS:
        build = vz.vectorizer(vocab, vz.word_terms, count_rows(train) if weighted else None)
        return stored_vectors(build(train, *keep), udt), stored_vectors(build(test), udt)
    # Too many words to send to all tasks: join them.
    counts = vz.count_terms(train, "train", vz.word_terms), vz.count_terms(test, "test", vz.word_terms)
    values = vz.tfidf(counts[0].unionByName(counts[1]), count_rows(train), vocab.select("term", "df")).withColumnRenamed("weight", "value") if weighted else count_features(counts[0].unionByName(counts[1]))
    entries = values.join(vocab.select("term", "idx"), "term")
    return tuple(vectors(entries.where(F.col("split") == split), rows, ["id"], size, udt)
                 for split, rows in (("train", train.select("id", *keep)), ("test", test.select("id"))))


def both_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    return train.select(F.lit("train").alias("split"), "*").unionByName(test.select(F.lit("test").alias("split"), "*"))


def tfidf_vectors(train: DataFrame, test: DataFrame) -> DataFrame:
    """(split, id, features) for all rows, with the weights of ``tfidf_of``."""
    return both_splits(*word_vectors(train, test, weighted=True))


def count_vectors(train: DataFrame, test: DataFrame) -> DataFrame:
    """(split, id, features) for all rows, with word counts."""
    return both_splits(*word_vectors(train, test, weighted=False))


def _vectors_to_fit(spark, data_dir) -> tuple[DataFrame, DataFrame]:
    """TF-IDF vectors of training rows with their labels, and of test rows."""
    labelled, scoring = word_vectors(stored_train_rows(spark, data_dir), test_rows(spark, data_dir), weighted=True, keep=tuple(LABELS))
    return to_fit(labelled), scoring


def _logistic() -> LogisticRegression:
    return LogisticRegression(maxIter=20, regParam=0.001)


def pluggable_classifier(spark, data_dir, make_estimator=_logistic):
    """Binary relevance with any MLlib probabilistic classifier (logistic regression by default)."""
    labelled, scoring = _vectors_to_fit(spark, data_dir)
    models = fit_links(labelled, LABELS, make_estimator, chained=False)
    return _wide_output(score_links(models, scoring, chained=False), None, 0.5)


def pluggable_chain(spark, data_dir, make_estimator=_logistic, threshold: float = 0.2):
    """Classifier chain with any MLlib probabilistic classifier; labels are set above ``threshold``."""
    labelled, scoring = _vectors_to_fit(spark, data_dir)
    return _wide_output(score_links(fit_links(labelled, LABELS, make_estimator), scoring), None, threshold)


def linear_svm(spark, data_dir):
    """One linear SVM per label; margin is the raw score, prediction its sign."""
    labelled, scoring = _vectors_to_fit(spark, data_dir)

    def fit_one(l):
        return LinearSVC(maxIter=15, regParam=0.001, labelCol=l).fit(labelled.withColumn(l, F.col(l).cast("double")))

    margin = vector_to_array("rawPrediction")[1]
    parts = [model.transform(scoring).select("id", F.lit(l).alias("label"), margin.alias("margin"), (margin > 0).cast("int").alias("prediction"))
             for l, model in fit_each(fit_one, LABELS).items()]
    return reduce(DataFrame.unionByName, parts)
