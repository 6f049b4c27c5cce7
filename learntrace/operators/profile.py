"""Profiling of the log: health summary, column statistics and value domains.

Exact quartiles are order statistics. A quantile sketch of each column leaves few
values to be put in order, so no task holds a whole column and no column is shuffled.
Moments are one partial + final aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learntrace.operators.bundles import BUNDLE_KEY
from learntrace.operators.cleaning import nan_to_null
from learntrace.operators.ordering import SKETCH_ACCURACY
from learntrace.session import materialize

NUMERIC_COLUMNS = [
    "row_id", "timestamp", "user_id", "content_id", "content_type_id",
    "task_container_id", "user_answer", "answered_correctly", "prior_question_elapsed_time",
]
QUARTILES = [(0.25, "25%"), (0.5, "50%"), (0.75, "75%")]
DOMAIN_COLUMNS = ["content_type_id", "user_answer", "answered_correctly",
                  "prior_question_had_explanation"]


def long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value)`` for every non-NULL value of the given columns."""
    return _numbers(df, columns).unpivot([], columns, "column_name", "value").where("value is not null")


def _numbers(df: DataFrame, columns: list[str]) -> DataFrame:
    """The columns as doubles, NaN as NULL."""
    return df.select(*[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c)
                       for c in columns])


def for_every_column(found: DataFrame, columns: list[str], count: str) -> DataFrame:
    """One row per column; those without a value have ``count`` 0 and NULL for the rest."""
    names = found.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found, "column_name", "left").fillna(0, [count])


def numeric_moments(long: DataFrame) -> DataFrame:
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))


def exact_quantiles(df: DataFrame, counts: dict[str, int],
                    probs: list[tuple[float, str]] = QUARTILES) -> DataFrame:
    """Linearly interpolated quantiles at position ``p (n - 1)`` per column.

    ``counts`` holds each column's number of values ``n``. A quantile sketch gives two values
    around each position. Values below them are only counted; the few between them are numbered.
    """
    columns = [c for c, n in counts.items() if n]
    if not columns:
        return df.sparkSession.createDataFrame(
            [], "column_name string, " + ", ".join(f"`{name}` double" for _, name in probs))
    wide = _numbers(df, columns)
    wanted = [(c, name, p * (counts[c] - 1)) for c in columns for p, name in probs]

    def shares(column: str) -> list[float]:
        slack = 2 / SKETCH_ACCURACY + 2 / counts[column]
        return [min(max(p + side * slack, 0.0), 1.0) for p, _ in probs for side in (-1, 1)]

    sketch = wide.agg(*[F.percentile_approx(c, shares(c), SKETCH_ACCURACY) for c in columns]).first()
    bounds = [(low, high) for marks in sketch for low, high in zip(marks[::2], marks[1::2])]
    passed = wide.agg(*[F.count_if(test) for (c, _, _), (low, high) in zip(wanted, bounds)
                        for test in (F.col(c) < low, F.col(c) <= high)]).first()
    marks = []
    for (c, name, at), (low, high), below, reached in zip(wanted, bounds, passed[::2], passed[1::2]):
        if not below <= math.floor(at) <= math.ceil(at) < reached:  # outside what the sketch promises
            low, high, below = -math.inf, math.inf, 0
        marks.append((c, name, at, low, high, below))
    marks = F.broadcast(df.sparkSession.createDataFrame(
        marks, "column_name string, name string, at double, low double, high double, below long"))
    near = long_values(df, columns).join(marks, "column_name").where("value between low and high")
    upto = Window.partitionBy("column_name", "name").orderBy("value")
    runs = near.groupBy(*marks.columns, "value").agg(F.count(F.lit(1)).alias("c")).withColumn(
        "upto", F.col("below") + F.sum("c").over(upto))

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("upto") > position, F.col("value")))

    low, high = value_at(F.floor("at")), value_at(F.ceil("at"))
    found = runs.groupBy("column_name", "name", "at").agg(
        (low + (high - low) * (F.col("at") - F.floor("at"))).alias("quantile"))
    return found.groupBy("column_name").pivot("name", [name for _, name in probs]).agg(F.first("quantile"))


def boolean_summary(df: DataFrame, column: str) -> DataFrame:
    """count, unique, top (1 true / 0 false, ties to false) and freq of a boolean."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("v")).agg(
        F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct(F.col("n"), (~F.col("v")).alias("is_false"), F.col("v")))
    agg = counts.agg(F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"),
                     best.alias("b"))
    return agg.select(
        F.lit(column).alias("column_name"),
        F.coalesce(F.col("count"), F.lit(0)).cast("double").alias("count"),
        F.col("unique").cast("double").alias("unique"),
        F.col("b.v").cast("double").alias("top"),
        F.col("b.n").cast("double").alias("freq"))


def describe_columns(q: DataFrame) -> DataFrame:
    """``(column_name, statistic, value)`` for the nine numeric columns and the flag."""
    q = materialize(q, "profiled")  # every statistic reads these rows
    moments = materialize(numeric_moments(long_values(q, NUMERIC_COLUMNS)), "moments")
    quantiles = exact_quantiles(q, {r["column_name"]: r["count"] for r in moments.collect()})
    numeric = for_every_column(moments.join(quantiles, "column_name"), NUMERIC_COLUMNS, "count").select(
        "column_name", *[F.col(c).cast("double").alias(c) for c in
                         ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]])
    numeric_long = numeric.unpivot(["column_name"], ["count", "mean", "std", "min", "`25%`",
                                                      "`50%`", "`75%`", "max"],
                                   "statistic", "value")
    flag = boolean_summary(q, "prior_question_had_explanation")
    flag_long = flag.unpivot(["column_name"], ["count", "unique", "top", "freq"],
                             "statistic", "value")
    return numeric_long.unionByName(flag_long)


def approx_quartiles(q: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact non-NULL count and sketch-based quartiles of each numeric column."""
    long = long_values(q, NUMERIC_COLUMNS)
    agg = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("qs"))
    return for_every_column(agg, NUMERIC_COLUMNS, "n").select(
        "column_name", "n", F.col("qs")[0].alias("q25"), F.col("qs")[1].alias("q50"),
        F.col("qs")[2].alias("q75"))


def value_domains(q: DataFrame, columns: list[str] = DOMAIN_COLUMNS) -> DataFrame:
    """Distinct values (NULL included) per column and their row counts."""
    texts = q.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long = texts.unpivot([], columns, "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def log_overview(raw: DataFrame, questions: DataFrame) -> DataFrame:
    """One-row health summary, built by stacked aggregates (row -> bundle -> user -> all).

    ``raw`` is the typed log as delivered, repeats included.
    """
    per_row = raw.groupBy("row_id").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in raw.columns if c != "row_id"])
    per_row = per_row.withColumn("prior_question_elapsed_time",
                                 nan_to_null("prior_question_elapsed_time"))
    known = questions.select(F.col("question_id").alias("_qid"), F.lit(True).alias("_known"))
    rows = per_row.join(known, F.col("content_id").cast("int") == F.col("_qid"), "left")
    is_q = F.col("content_type_id") == 0
    bundles = rows.groupBy(*BUNDLE_KEY).agg(
        F.sum("copies").alias("delivered"), F.count(F.lit(1)).alias("rows"),
        F.sum(is_q.cast("long")).alias("q"),
        F.sum(F.when(is_q, F.col("answered_correctly").cast("long"))).alias("correct"),
        F.sum((is_q & (F.col("prior_question_elapsed_time") > 300000)).cast("long")).alias("slow"),
        F.sum((is_q & F.col("_known").isNull()).cast("long")).alias("unknown"))
    users = bundles.groupBy("user_id").agg(
        F.sum("delivered").alias("delivered"), F.sum("rows").alias("rows"),
        F.sum("q").alias("q"), F.sum("correct").alias("correct"),
        F.sum("slow").alias("slow"), F.sum("unknown").alias("unknown"),
        F.sum((F.col("q") >= 2).cast("long")).alias("multi"))
    total = users.agg(
        F.sum("delivered").alias("delivered_rows"), F.sum("rows").alias("log_rows"),
        F.sum("q").alias("question_rows"), F.count(F.lit(1)).alias("users"),
        F.min(F.when(F.col("q") > 0, F.col("q"))).alias("min_questions_per_user"),
        F.max(F.when(F.col("q") > 0, F.col("q"))).alias("max_questions_per_user"),
        F.sum("correct").alias("correct"), F.sum("multi").alias("multi_question_bundles"),
        F.sum("slow").alias("slow_rows"), F.sum("unknown").alias("unknown_question_rows"))
    z = F.lit(0).cast("long")
    return total.select(
        F.coalesce("delivered_rows", z).alias("delivered_rows"),
        (F.coalesce("delivered_rows", z) - F.coalesce("log_rows", z)).alias("repeated_rows"),
        F.coalesce("log_rows", z).alias("log_rows"),
        F.coalesce("question_rows", z).alias("question_rows"),
        (F.coalesce("log_rows", z) - F.coalesce("question_rows", z)).alias("lecture_rows"),
        F.col("users"),
        F.col("min_questions_per_user"), F.col("max_questions_per_user"),
        (F.col("correct") / F.col("question_rows")).alias("share_correct"),
        F.coalesce("multi_question_bundles", z).alias("multi_question_bundles"),
        F.coalesce("slow_rows", z).alias("slow_rows"),
        F.coalesce("unknown_question_rows", z).alias("unknown_question_rows"))
