"""Profiles keep columns that hold no value at all."""

from __future__ import annotations

from pyspark.sql import functions as F

from learntrace.operators import profile as pf


def test_column_of_nulls_keeps_its_rows(spark, golden_log):
    log = golden_log.withColumn("prior_question_elapsed_time", F.lit(None).cast("float"))
    rows = {(r["column_name"], r["statistic"]): r["value"] for r in pf.describe_columns(log).collect()}
    assert len(rows) == 9 * 8 + 4
    assert rows["prior_question_elapsed_time", "count"] == 0
    assert rows["prior_question_elapsed_time", "50%"] is None
    approx = {r["column_name"]: r["n"] for r in pf.approx_quartiles(log).collect()}
    assert len(approx) == 9 and approx["prior_question_elapsed_time"] == 0


def test_quartiles_put_only_few_values_in_order(spark):
    """Exact quartiles of many distinct values, of one value and of a few, without a sort of any column."""
    n = 50_000
    log = spark.range(n).select(
        (F.col("id") * 7919 % n).alias("a"), F.when(F.col("id") < 3, F.col("id") * 10).alias("b"),
        F.lit(5).alias("c"), (F.col("id") % 2).alias("d"), F.lit(None).cast("int").alias("e"))
    assert pf.exact_quantiles(log, {"e": 0}).columns == ["column_name", "25%", "50%", "75%"]
    found = pf.exact_quantiles(log, {"a": n, "b": 3, "c": n, "d": n, "e": 0})
    assert {r[0]: r[1:] for r in found.collect()} == {
        "a": (12499.75, 24999.5, 37499.25), "b": (5.0, 10.0, 15.0), "c": (5.0, 5.0, 5.0), "d": (0.0, 0.5, 1.0)}
    assert "rangepartitioning" not in found._jdf.queryExecution().executedPlan().toString()
