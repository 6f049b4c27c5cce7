"""Small and very large histories take different ways to the same rows, and a history's rows move once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from learntrace.functions import time_features as tf
from learntrace.operators import bundles as bd
from learntrace.operators import ordering
from learntrace.operators import sequences as sq
from learntrace.operators.history import point_in_time_features
from learntrace.plans.split_jobs import split_questions
from learntrace.plans.tables import Tables
from tests.compare import assert_same, data_dir


def _tables(spark):
    t = Tables(spark, data_dir("sf0.001"))
    split, _, cuts = split_questions(t)
    train = split.where("split = 'train'")
    return {"split": split.select("row_id", "vt", "split", "is_epoch_valid"),
            "windows": sq.training_windows(train, t.questions(), 20, 20),
            "contexts": sq.evaluation_contexts(split, t.questions(), 20),
            "features": point_in_time_features(split),
            "bundles": bd.with_bundle_features(t.raw_log())}


def test_large_histories_give_the_same_rows(spark, monkeypatch):
    usual = {name: table.toPandas() for name, table in _tables(spark).items()}
    monkeypatch.setattr(ordering, "GROUP_ROWS", 60)
    for name, table in _tables(spark).items():
        keys = {"windows": ["user_id", "window_start"]}.get(name, ["row_id"])
        assert len(usual[name])
        assert_same(table, usual[name], key=keys)


@pytest.mark.parametrize("build", [sq.training_windows, sq.evaluation_contexts])
def test_rows_move_once(spark, build):
    t = Tables(spark, data_dir("sf0.001"))
    split, _, _ = split_questions(t)
    plan = build(split, t.questions())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_bundle_features_move_rows_once(spark):
    features = bd.with_bundle_features(Tables(spark, data_dir("sf0.001")).raw_log())
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_positions_of_a_long_example(spark):
    """Values shared by all slots are worked out once; once per slot would take minutes here."""
    n = 6000
    row = spark.range(1).select(F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                                            lambda i: F.floor(i / 2).cast("long")).alias("ts"),
                                F.array_repeat(F.lit(1.0), n).alias("mask"))
    got = row.select(tf.position_ids(F.col("ts"), F.col("mask")).alias("p")).first()["p"]
    assert got == [i // 2 for i in range(n)]


@pytest.mark.parametrize("build", [sq.training_windows, sq.evaluation_contexts])
def test_the_catalog_never_makes_rows_move_again(spark, monkeypatch, build):
    """Neither a catalog above the broadcast threshold nor many rows add a shuffle to the one on the user."""
    monkeypatch.setattr(ordering, "TASK_ROWS", 100)
    t = Tables(spark, data_dir("sf0.001"))
    split, _, _ = split_questions(t)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = build(split, t.questions())._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert plan.count("Exchange hashpartitioning") == 1
    assert f", {split.count() // 100})" in plan
