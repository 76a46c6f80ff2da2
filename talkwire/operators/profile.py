"""Table profiling: missing values, numeric ranges, label statistics and duplicate texts.

Each profile is one aggregate pass over the table (partial aggregation in every task,
a tiny final merge), followed by an unpivot of the single result row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkwire import LABELS
from talkwire.sources.tables import distinct_comments

_INT_TYPES = [
    ("tinyint", -(2**7), 2**7 - 1),
    ("smallint", -(2**15), 2**15 - 1),
    ("int", -(2**31), 2**31 - 1),
    ("bigint", -(2**63), 2**63 - 1),
]
_FLOAT_MAX = 3.4028234663852886e38


def _is_float(dt) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def missing_value_profile(df: DataFrame) -> DataFrame:
    """Per column: the percentage of rows whose value is null (or NaN for floats)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        missing = c.isNull() | F.isnan(c) if _is_float(field.dataType) else c.isNull()
        aggs.append(F.count_if(missing).alias(f"_m{i}"))
    row = df.agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"_m{i}").alias("m"))
                for i, f in enumerate(df.schema.fields)
            ]
        )
    ).alias("s")
    return row.select("_rows", stack).select(
        F.col("s.column_name").alias("column_name"),
        F.col("s.position").cast("int").alias("position"),
        (F.lit(100.0) * F.try_divide(F.col("s.m").cast("double"), F.col("_rows").cast("double"))).alias("missing_pct"),
    )


def narrow_numeric_types(df: DataFrame) -> DataFrame:
    """Per numeric column: min, max and the narrowest type that strictly contains them."""
    numeric = [f for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and not isinstance(f.dataType, T.DecimalType)]
    if not numeric:
        return df.sparkSession.createDataFrame(
            [], "column_name string, from_type string, min_value double, max_value double, to_type string"
        )
    aggs = []
    for i, f in enumerate(numeric):
        c = F.col(f"`{f.name}`")
        if _is_float(f.dataType):
            finite = F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c.cast("double"))
            aggs += [F.min(finite).alias(f"_lo{i}"), F.max(finite).alias(f"_hi{i}"),
                     F.count_if(F.isnan(c) | (F.abs(c) == F.lit(float("inf")))).alias(f"_bad{i}")]
        else:
            aggs += [F.min(c).cast("double").alias(f"_lo{i}"), F.max(c).cast("double").alias(f"_hi{i}"),
                     F.lit(0).alias(f"_bad{i}")]
    row = df.agg(*aggs)
    structs = []
    for i, f in enumerate(numeric):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        from_type = f.dataType.simpleString()
        if _is_float(f.dataType):
            to_type = (
                F.when(lo.isNull() | (F.col(f"_bad{i}") > 0), F.lit("double"))
                .when((lo > -_FLOAT_MAX) & (hi < _FLOAT_MAX), F.lit("float"))
                .otherwise(F.lit("double"))
            )
        else:
            # Integer bounds are compared on exact min/max cast to double; values that
            # reach a bound need the next wider type.
            to_type = F.lit(None).cast("string")
            for name, tlo, thi in reversed(_INT_TYPES):
                to_type = F.when((lo > F.lit(float(tlo))) & (hi < F.lit(float(thi))), F.lit(name)).otherwise(to_type)
            to_type = F.when(lo.isNull(), F.lit(from_type)).otherwise(F.coalesce(to_type, F.lit("bigint")))
        structs.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(from_type).alias("from_type"),
                lo.alias("min_value"),
                hi.alias("max_value"),
                to_type.alias("to_type"),
            )
        )
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def narrow(df: DataFrame) -> DataFrame:
    """``df`` with each numeric column cast to the type that ``narrow_numeric_types`` gives for its values."""
    types = {r.column_name: r.to_type for r in narrow_numeric_types(df).collect()}
    return df.select(*(F.col(f"`{c}`").cast(types.get(c, kind)).alias(c) for c, kind in df.dtypes))


def stored_types(df: DataFrame, before: dict[str, str]) -> DataFrame:
    """Per numeric column of a table: its type before and now, how many values it holds, and their range."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    found = df.agg(*(F.struct(F.lit(c).alias("column_name"), F.lit(before[c]).alias("from_type"), F.lit(dict(df.dtypes)[c]).alias("to_type"), F.count(f"`{c}`").alias("non_null"),
                              F.min(f"`{c}`").cast("double").alias("min_value"), F.max(f"`{c}`").cast("double").alias("max_value")).alias(f"_{i}") for i, c in enumerate(numeric)))
    return found.select(F.explode(F.array(*found.columns)).alias("one")).select("one.*")


def label_summary(comments: DataFrame) -> DataFrame:
    """Positives and rate per label and for the clean class (no label set)."""
    rows = distinct_comments(comments)
    cond = F.lit(True)
    for label in LABELS:
        cond = cond & F.col(label).isNotNull()
    rows = rows.where(cond)
    clean = (F.greatest(*[F.col(label) for label in LABELS]) == 0).cast("int")
    names = [*LABELS, "clean"]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.sum(F.col(label)).alias(f"_p_{label}") for label in LABELS]
    aggs.append(F.sum(clean).alias("_p_clean"))
    row = rows.agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(n).alias("label"), F.lit(i + 1).alias("position"), F.col(f"_p_{n}").alias("p"))
                for i, n in enumerate(names)
            ]
        )
    ).alias("s")
    return row.select("_rows", stack).select(
        F.col("s.label").alias("label"),
        F.col("s.position").cast("int").alias("position"),
        F.coalesce(F.col("s.p"), F.lit(0)).cast("long").alias("positives"),
        F.col("_rows").cast("long").alias("rows"),
        F.try_divide(F.col("s.p").cast("double"), F.col("_rows").cast("double")).alias("rate"),
    )


def label_cooccurrence(comments: DataFrame) -> DataFrame:
    """Counts of rows with both labels set, for every ordered pair of labels."""
    rows = distinct_comments(comments)
    cond = F.lit(True)
    for label in LABELS:
        cond = cond & F.col(label).isNotNull()
    rows = rows.where(cond)
    aggs = []
    for a in LABELS:
        aggs.append(F.count_if(F.col(a) == 1).alias(f"_c_{a}"))
        for b in LABELS:
            aggs.append(F.count_if((F.col(a) == 1) & (F.col(b) == 1)).alias(f"_b_{a}__{b}"))
    row = rows.agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(a).alias("label_a"), F.lit(b).alias("label_b"),
                    F.col(f"_b_{a}__{b}").alias("both"), F.col(f"_c_{a}").alias("a_count"),
                )
                for a in LABELS
                for b in LABELS
            ]
        )
    ).alias("s")
    return row.select(stack).select(
        "s.label_a", "s.label_b",
        F.col("s.both").cast("long").alias("both"),
        F.col("s.a_count").cast("long").alias("a_count"),
        F.try_divide(F.col("s.both").cast("double"), F.col("s.a_count").cast("double")).alias("share"),
    )


def duplicate_comments(comments: DataFrame) -> DataFrame:
    """Texts held by two or more distinct ids, with copy count, first id and toxic share.

    Grouping by the full text is a hash aggregate with map-side partial counts, so a
    template held by a third of all rows is combined inside each task before the
    shuffle and never gathered as rows.
    """
    rows = distinct_comments(comments).where(F.col("comment_text").isNotNull())
    return (
        rows.groupBy("comment_text")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("id").alias("first_id"),
            F.try_divide(
                F.sum(F.when(F.col("toxic") == 1, 1).otherwise(0)).cast("double"),
                F.count("toxic").cast("double"),
            ).alias("toxic_share"),
        )
        .where(F.col("copies") >= 2)
    )


def feature_drift(train: DataFrame, test: DataFrame, features: list[str]) -> DataFrame:
    """Mean, population deviation and null count of each feature on both sides."""
    def side(df: DataFrame, prefix: str) -> DataFrame:
        aggs = []
        for i, f in enumerate(features):
            aggs += [
                F.avg(f).alias(f"_mean{i}"),
                F.stddev_pop(f).alias(f"_std{i}"),
                F.count_if(F.col(f).isNull()).alias(f"_nulls{i}"),
            ]
        row = df.agg(*aggs)
        return row.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(f).alias("feature"),
                            F.col(f"_mean{i}").alias(f"{prefix}_mean"),
                            F.col(f"_std{i}").alias(f"{prefix}_std"),
                            F.col(f"_nulls{i}").cast("long").alias(f"{prefix}_nulls"),
                        )
                        for i, f in enumerate(features)
                    ]
                )
            ).alias("s")
        ).select("s.*")

    return side(train, "train").join(side(test, "test"), "feature").select(
        "feature", "train_mean", "test_mean", "train_std", "test_std", "train_nulls", "test_nulls"
    )
