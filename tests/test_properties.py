"""Invariants: partition-independence, exact order statistics, split shape,
window coverage, leakage safety and JVM-only plans."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from learntrace.operators import sequences as sq
from learntrace.operators import split as sp
from learntrace.operators.cleaning import questions_only
from learntrace.operators.history import point_in_time_features
from learntrace.operators.ordering import kth_largest, number_within
from learntrace.plans import feature_jobs as fj
from learntrace.plans import question_jobs as qj
from learntrace.plans import split_jobs as sj
from learntrace.plans.tables import Tables
from tests.compare import data_dir


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: group 0 holds a third of them, ties in the order column.
    rng = random.Random(7)
    rows = [(0 if i % 3 == 0 else rng.randrange(1, 50), rng.randrange(0, 200), i)
            for i in range(3000)]
    return spark.createDataFrame(rows, "g int, t int, id int")


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_numbering_matches_window_under_any_partitioning(skewed, parts):
    got = number_within(skewed.repartition(parts), "g", ["t", "id"], num_partitions=parts)
    ref = skewed.withColumn("ref", F.row_number().over(
        Window.partitionBy("g").orderBy("t", "id")) - 1)
    joined = got.join(ref, ["g", "t", "id"])
    assert joined.count() == 3000
    assert joined.filter(F.col("seq") != F.col("ref")).count() == 0


def test_kth_largest_matches_sorting(skewed):
    values = sorted((r["t"] for r in skewed.collect()), reverse=True)
    ks = [1, 2, 999, 1000, 3000, 3001]
    got = kth_largest(skewed, "t", ks, num_partitions=7)
    assert got == {k: (float(values[k - 1]) if k <= len(values) else None) for k in ks}


@pytest.fixture(scope="module")
def split_rows(spark):
    split, params, cuts = sj.split_questions(Tables(spark, data_dir("sf0.01")))
    return split.select("row_id", "user_id", "timestamp", "split", "is_epoch_valid").toPandas()


def test_split_is_a_suffix_and_never_divides_a_time(split_rows):
    df = split_rows.sort_values(["user_id", "timestamp", "row_id"])
    for _, g in df.groupby("user_id"):
        flags = (g["split"] == "valid").tolist()
        assert flags == sorted(flags)  # train rows first, then hold-out rows
    sides = df.groupby(["user_id", "timestamp"])["split"].nunique()
    assert (sides == 1).all()
    assert not ((df["split"] == "train") & df["is_epoch_valid"]).any()


def test_split_sizes_respect_parameters(split_rows):
    n = len(split_rows)
    assert 0 < (split_rows["split"] == "valid").sum() <= n // 10
    assert split_rows["is_epoch_valid"].sum() <= n // 25 + 1


def test_windows_cover_every_training_row(spark):
    t = Tables(spark, data_dir("sf0.001"))
    q = questions_only(t.log())
    for width, stride in [(16, 16), (16, 8), (64, 64)]:
        ex = sq.training_windows(q, t.questions(), width, stride)
        covered = ex.select("user_id", F.explode(F.arrays_zip(
            "timestamp", "input_ids", "attention_mask")).alias("s")).filter("s.attention_mask = 1")
        assert ex.filter(F.size("input_ids") != width).count() == 0
        per_user = covered.groupBy("user_id").agg(F.countDistinct("s.timestamp").alias("c"))
        truth = q.groupBy("user_id").agg(F.countDistinct("timestamp").alias("c"))
        assert per_user.join(truth, ["user_id", "c"]).count() == truth.count()


def _flip(log, cond):
    return log.withColumn("answered_correctly", F.when(
        cond & (F.col("content_type_id") == 0),
        (F.lit(1) - F.col("answered_correctly")).cast("tinyint")).otherwise(
        F.col("answered_correctly")))


def test_contexts_and_features_do_not_leak(spark):
    t = Tables(spark, data_dir("sf0.001"))
    log = t.log()
    split, params, cuts = sp.virtual_time_split(questions_only(log))
    target = split.filter("split = 'valid'").orderBy("user_id", "timestamp").first()
    later = (F.col("user_id") == target["user_id"]) & (F.col("timestamp") >= target["timestamp"])
    flipped_log = _flip(log, later)
    flipped = sp.apply_cuts(sp.virtual_time(questions_only(flipped_log), params.seed), cuts)
    a = sq.evaluation_contexts(split, t.questions(), 100).filter(
        F.col("row_id") == target["row_id"]).drop("label").first()
    b = sq.evaluation_contexts(flipped, t.questions(), 100).filter(
        F.col("row_id") == target["row_id"]).drop("label").first()
    assert a == b
    fa = point_in_time_features(log).filter(F.col("row_id") == target["row_id"]).first()
    fb = point_in_time_features(flipped_log).filter(F.col("row_id") == target["row_id"]).first()
    assert fa == fb


@pytest.mark.parametrize("job", [qj.question_stats_job, fj.time_lag_job,
                                 fj.realigned_prior_features_job, fj.user_sequences_job])
def test_core_plans_stay_in_the_jvm(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
