"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each statement reads the tables as views named after them and returns the same
columns as the Spark job of the same name. Tests compare the two.
"""

LABEL_SUMMARY_SQL = """
with r as (
  select distinct on (id) * from comments
  where toxic is not null and severe_toxic is not null and obscene is not null
    and threat is not null and insult is not null and identity_hate is not null
), s as (
  select count(*) as n,
    sum(toxic) as toxic, sum(severe_toxic) as severe_toxic, sum(obscene) as obscene,
    sum(threat) as threat, sum(insult) as insult, sum(identity_hate) as identity_hate,
    sum(case when greatest(toxic, severe_toxic, obscene, threat, insult, identity_hate) = 0 then 1 else 0 end) as clean
  from r
)
select label, position::int as position, coalesce(p, 0)::bigint as positives, n::bigint as "rows",
  case when n = 0 then null else p::double / n end as rate
from s, (values
  ('toxic', 1), ('severe_toxic', 2), ('obscene', 3), ('threat', 4), ('insult', 5), ('identity_hate', 6), ('clean', 7)
) v(label, position),
lateral (select case label when 'toxic' then s.toxic when 'severe_toxic' then s.severe_toxic
  when 'obscene' then s.obscene when 'threat' then s.threat when 'insult' then s.insult
  when 'identity_hate' then s.identity_hate else s.clean end as p)
"""

FIRST_N_ROWS_SQL = """
select * from (select distinct * from comments) order by row_index limit 3000
"""

FILTER_BY_LABEL_SQL = """
select distinct id, comment_text from comments where toxic = 1 and comment_text is not null
"""

FILTER_VALID_TEXT_SQL = """
select id, comment_text from comments_test where comment_text is not null
"""

DUPLICATE_COMMENTS_SQL = """
with r as (select distinct on (id) * from comments where comment_text is not null)
select comment_text, count(*)::bigint as copies, min(id) as first_id,
  sum(case when toxic = 1 then 1 else 0 end)::double / nullif(count(toxic), 0) as toxic_share
from r group by comment_text having count(*) >= 2
"""

LABEL_COOCCURRENCE_SQL = """
with r as (
  select distinct on (id) * from comments
  where toxic is not null and severe_toxic is not null and obscene is not null
    and threat is not null and insult is not null and identity_hate is not null
), l as (
  select id, unnest(['toxic','severe_toxic','obscene','threat','insult','identity_hate']) as label,
         unnest([toxic, severe_toxic, obscene, threat, insult, identity_hate]) as v
  from r
)
select a.label as label_a, b.label as label_b,
  count(*) filter (where a.v = 1 and b.v = 1)::bigint as both,
  count(*) filter (where a.v = 1)::bigint as a_count,
  (count(*) filter (where a.v = 1 and b.v = 1))::double / nullif(count(*) filter (where a.v = 1), 0) as share
from l a join l b on a.id = b.id
group by a.label, b.label
"""

WORD_COUNT_SQL = """
select id, len(regexp_extract_all(comment_text, '[^\\s\\x{0b}\\x{85}\\p{Z}\\x{1c}-\\x{1f}]+'))::int as num_words
from (select distinct on (id) id, comment_text from comments) where comment_text is not null
"""

TERM_COUNTS_SQL = """
with train as (
  select distinct on (id) id, comment_text from comments
  where comment_text is not null and toxic is not null and severe_toxic is not null and obscene is not null
    and threat is not null and insult is not null and identity_hate is not null
), test as (select id, comment_text from comments_test where comment_text is not null),
tr as (select 'train' as split, id, unnest(regexp_extract_all(lower(comment_text), '[\\p{L}\\p{N}_]{2,}')) as term from train),
te as (select 'test' as split, id, unnest(regexp_extract_all(lower(comment_text), '[\\p{L}\\p{N}_]{2,}')) as term from test),
vocab as (select distinct term from tr)
select split, id, term, count(*)::bigint as count from tr group by all
union all
select split, id, term, count(*)::bigint from te where term in (select term from vocab) group by all
"""

MISSING_VALUE_PROFILE_SQL = """
select column_name, position::int as position, missing_pct from (
  select 'id' as column_name, 1 as position, 100.0 * count(*) filter (where id is null) / count(*) as missing_pct from comments
  union all select 'row_index', 2, 100.0 * count(*) filter (where row_index is null) / count(*) from comments
  union all select 'comment_text', 3, 100.0 * count(*) filter (where comment_text is null) / count(*) from comments
  union all select 'toxic', 4, 100.0 * count(*) filter (where toxic is null) / count(*) from comments
  union all select 'severe_toxic', 5, 100.0 * count(*) filter (where severe_toxic is null) / count(*) from comments
  union all select 'obscene', 6, 100.0 * count(*) filter (where obscene is null) / count(*) from comments
  union all select 'threat', 7, 100.0 * count(*) filter (where threat is null) / count(*) from comments
  union all select 'insult', 8, 100.0 * count(*) filter (where insult is null) / count(*) from comments
  union all select 'identity_hate', 9, 100.0 * count(*) filter (where identity_hate is null) / count(*) from comments
)
"""


# A token is a run of characters that are not white space (RE2 spelling of Unicode White_Space).
_TOKEN = r"[^\s\x{0b}\x{85}\p{Z}\x{1c}-\x{1f}]"

_DISTINCT_WITH_TOKEN = f"""
  select distinct on (id) id, comment_text as t from comments
  where comment_text is not null and regexp_matches(comment_text, '{_TOKEN}')
"""

SELECT_MODEL_INPUTS_SQL = """
select distinct on (id) id, comment_text, toxic, severe_toxic, obscene, threat, insult, identity_hate
from comments
where toxic is not null and severe_toxic is not null and obscene is not null
  and threat is not null and insult is not null and identity_hate is not null
"""

FILTER_NONEMPTY_SQL = f"select id, t as comment_text from ({_DISTINCT_WITH_TOKEN})"

NEWLINE_COUNT_SQL = f"""
select id, len(regexp_extract_all(t, '\\n|\\\\n'))::int as num_newlines from ({_DISTINCT_WITH_TOKEN})
"""

LEADING_COLON_FLAG_SQL = f"""
select id, (case when starts_with(t, ':') then 1 else 0 end)::int as start_with_columns from ({_DISTINCT_WITH_TOKEN})
"""

TIMESTAMP_FLAG_SQL = f"""
select id, (case when regexp_matches(t, '\\p{{Nd}}\\p{{Nd}}') then 1 else 0 end)::int as has_timestamp
from ({_DISTINCT_WITH_TOKEN})
"""

EMAIL_FLAG_SQL = f"""
select id, (case when regexp_matches(t, '[A-Za-z0-9_.+-]@[A-Za-z0-9-]+\\.[A-Za-z0-9.-]') then 1 else 0 end)::int as has_email
from ({_DISTINCT_WITH_TOKEN})
"""

IP_EXTRACT_SQL = f"""
select id, ip, (case when ip = '' then 0 else 1 end)::int as is_ip from (
  select id, array_to_string(regexp_extract_all(t, '[0-9]+(?:\\.[0-9]+){{3}}'), ', ') as ip
  from ({_DISTINCT_WITH_TOKEN})
)
"""

EXCLAMATIONS_SQL = f"""
select id, e::int as exclamation_marks, e::double / n as exclamation_marks_vs_length from (
  select id, length(t) - length(replace(t, '!', '')) as e, len(regexp_extract_all(t, '{_TOKEN}+')) as n
  from ({_DISTINCT_WITH_TOKEN})
)
"""

_TRAIN_TEST = """
train as (
  select distinct on (id) * from comments
  where comment_text is not null and toxic is not null and severe_toxic is not null and obscene is not null
    and threat is not null and insult is not null and identity_hate is not null
),
test as (select id, comment_text from comments_test where comment_text is not null),
trc as (
  select id, term, count(*) as c from (
    select id, unnest(regexp_extract_all(lower(comment_text), '[\\p{L}\\p{N}_]{2,}')) as term from train
  ) group by all
),
tec as (
  select id, term, count(*) as c from (
    select id, unnest(regexp_extract_all(lower(comment_text), '[\\p{L}\\p{N}_]{2,}')) as term from test
  ) where term in (select term from trc) group by all
)
"""

TFIDF_WEIGHTS_SQL = f"""
with {_TRAIN_TEST},
df as (select term, count(*) as df from trc group by term),
n as (select count(*)::double as n from train),
raw as (
  select 'train' as split, id, term, c * (ln((1 + n.n) / (1 + df.df)) + 1) as r from trc join df using (term), n
  union all
  select 'test', id, term, c * (ln((1 + n.n) / (1 + df.df)) + 1) from tec join df using (term), n
)
select split, id, term, r / sqrt(sum(r * r) over (partition by split, id)) as weight from raw
"""

COMPLEMENT_NB_SQL = f"""
with {_TRAIN_TEST},
lab as (
  select id, label, v from train
  unpivot (v for label in (toxic, severe_toxic, obscene, threat, insult, identity_hate))
),
pt as (
  select l.label, t.term, sum(case when l.v = 1 then t.c else 0 end)::double as pos, sum(t.c)::double as tot
  from trc t join lab l using (id) group by all
),
norm as (
  select label, count(*) + sum(pos) as s0, count(*) + sum(tot - pos) as s1 from pt group by label
),
w as (
  select label, term, ln(1 + pos) - ln(s0) as w0, ln(1 + tot - pos) - ln(s1) as w1 from pt join norm using (label)
),
sc as (
  select e.id, w.label, -sum(e.c * w.w0) as s0, -sum(e.c * w.w1) as s1 from tec e join w using (term) group by all
),
labels as (select unnest(['toxic', 'severe_toxic', 'obscene', 'threat', 'insult', 'identity_hate']) as label)
select test.id, labels.label,
  case when sc.id is null then 0.5 when sc.s0 - sc.s1 > 700 then 0.0 else 1.0 / (1.0 + exp(sc.s0 - sc.s1)) end as probability
from test cross join labels left join sc on sc.id = test.id and sc.label = labels.label
"""

ORACLE_SQL = {
    "word_count": WORD_COUNT_SQL,
    "term_counts": TERM_COUNTS_SQL,
    "missing_value_profile": MISSING_VALUE_PROFILE_SQL,
    "select_model_inputs": SELECT_MODEL_INPUTS_SQL,
    "filter_nonempty": FILTER_NONEMPTY_SQL,
    "newline_count": NEWLINE_COUNT_SQL,
    "leading_colon_flag": LEADING_COLON_FLAG_SQL,
    "timestamp_flag": TIMESTAMP_FLAG_SQL,
    "email_flag": EMAIL_FLAG_SQL,
    "ip_extract": IP_EXTRACT_SQL,
    "exclamations": EXCLAMATIONS_SQL,
    "tfidf_weights": TFIDF_WEIGHTS_SQL,
    "complement_nb": COMPLEMENT_NB_SQL,
    "label_summary": LABEL_SUMMARY_SQL,
    "first_n_rows": FIRST_N_ROWS_SQL,
    "filter_by_label": FILTER_BY_LABEL_SQL,
    "filter_valid_text": FILTER_VALID_TEXT_SQL,
    "duplicate_comments": DUPLICATE_COMMENTS_SQL,
    "label_cooccurrence": LABEL_COOCCURRENCE_SQL,
}
