"""Spark jobs against their reference SQL in DuckDB, over the small and the odd tables."""

import math
import os

import duckdb
import pytest

from talkwire import oracle
from talkwire.plans import feature_jobs as fj
from talkwire.plans import text_models as tm

JOBS = {
    "label_summary": fj.label_summary,
    "first_n_rows": fj.first_n_rows,
    "filter_by_label": fj.filter_by_label,
    "filter_valid_text": fj.filter_valid_text,
    "duplicate_comments": fj.duplicate_comments,
    "label_cooccurrence": fj.label_cooccurrence,
    "word_count": fj.word_count,
    "term_counts": tm.term_counts,
    "missing_value_profile": fj.missing_value_profile,
    "select_model_inputs": fj.select_model_inputs,
    "filter_nonempty": fj.filter_nonempty,
    "newline_count": fj.newline_count,
    "leading_colon_flag": fj.leading_colon_flag,
    "timestamp_flag": fj.timestamp_flag,
    "email_flag": fj.email_flag,
    "ip_extract": fj.ip_extract,
    "exclamations": fj.exclamations,
    "tfidf_weights": tm.tfidf_weights,
    "complement_nb": tm.complement_nb,
}

TABLES = ["comments", "comments_test", "test_labels", "stop_words"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{data_dir}/{t}.parquet')")
    df = JOBS[name](spark, data_dir)
    want = con.execute(oracle.ORACLE_SQL[name]).fetchall()
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(want)
    assert _rows(got) == _rows(want)
