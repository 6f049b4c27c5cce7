"""Edge cases: column order in CSV, invalid rows, empty input, bad parameters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from learntrace.operators import bundles as bd
from learntrace.operators import questions as qs
from learntrace.operators import sequences as sq
from learntrace.operators import split as sp
from learntrace.sources.readers import read_interactions
from tests.conftest import LOG_SCHEMA


def test_csv_columns_are_read_by_name(spark, golden_log, tmp_path):
    cols = list(reversed(golden_log.columns))
    path = str(tmp_path / "log.csv")
    golden_log.select(*cols).coalesce(1).write.option("header", True).csv(path)
    got = read_interactions(spark, path)
    assert got.columns == golden_log.columns
    assert sorted(got.collect()) == sorted(golden_log.collect())


def test_empty_log(spark):
    empty = spark.createDataFrame([], LOG_SCHEMA)
    assert qs.question_stats(empty).count() == 0
    assert bd.time_lag(empty).count() == 0


def test_split_parameters_are_checked(golden_log):
    q = golden_log.filter("content_type_id = 0")
    with_vt = sp.virtual_time(q, 1029)
    with pytest.raises(ValueError):
        sp.exact_cuts(with_vt, 8, sp.SplitParams(1029, 8, 0))
    with pytest.raises(ValueError):
        sp.exact_cuts(with_vt, 8, sp.SplitParams(1029, 3, 4))


def test_bundle_longer_than_window_and_one_row_user(spark, golden_questions):
    rows = [(i, 1000, 5, i % 3, 0, 0, 0, i % 2, 1000.0, True) for i in range(7)] + \
        [(50, 0, 6, 1, 0, 0, 0, 1, None, None)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    ex = sq.training_windows(log, golden_questions, 4, 4).collect()
    starts = sorted((r["user_id"], r["window_start"]) for r in ex)
    assert starts == [(5, 0), (5, 3), (6, 0)]
    assert all(len(r["input_ids"]) == 4 for r in ex)
    one = [r for r in ex if r["user_id"] == 6][0]
    assert one["attention_mask"] == [1, 0, 0, 0] and one["response_ids"] == [1, 0, 0, 0]
    lags = bd.time_lag(log).filter(F.col("row_id") < 7).collect()
    assert {r["time_lag"] for r in lags} == {0}
