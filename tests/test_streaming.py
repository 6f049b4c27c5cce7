"""Streams over several arriving files, with a stop and restart in between,
end with the same tables as the batch jobs."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from learntrace.operators import bundles as bd
from learntrace.operators import questions as qs
from learntrace.operators.history import point_in_time_features
from learntrace.plans.split_jobs import split_questions
from learntrace.plans.tables import Tables
from learntrace.session import new_output_dir
from learntrace.streaming.question_stats import run_question_stats
from learntrace.streaming.time_lag import run_time_lag, update_user
from tests.compare import assert_same, data_dir


def _arrivals(spark, tmp_path):
    """The smallest log cut into six files in delivery order, written in two
    rounds; the second round repeats some rows of the first."""
    log = Tables(spark, data_dir("sf0.001")).raw_log()
    tagged = log.withColumn("_part", F.abs(F.hash("row_id")) % 6)
    parts = [tagged.filter(F.col("_part") == i).drop("_part") for i in range(6)]
    src = str(tmp_path / "incoming")
    os.makedirs(src)
    first, second = parts[:3], parts[3:]
    for i, p in enumerate(first):
        p.coalesce(1).write.parquet(f"{src}/round1_{i}")
    repeats = parts[0].limit(50)
    return log, src, second + [repeats]


def _write_round2(src, frames):
    for i, p in enumerate(frames):
        p.coalesce(1).write.parquet(f"{src}/round2_{i}")


def _files(src):
    return f"{src}/*"


def test_question_stats_restart(spark, tmp_path):
    log, src, later = _arrivals(spark, tmp_path)
    root = new_output_dir(spark, "test_stream_stats")
    run_question_stats(spark, _files(src), root, max_files_per_trigger=1)
    _write_round2(src, later)
    got = run_question_stats(spark, _files(src), root, max_files_per_trigger=1)
    expected = qs.question_stats(Tables(spark, data_dir("sf0.001")).log())
    assert_same(got, expected.toPandas(), key=["content_id"])


def test_time_lag_with_late_rows(spark, tmp_path):
    log, src, later = _arrivals(spark, tmp_path)
    root = new_output_dir(spark, "test_stream_lag")
    run_time_lag(spark, _files(src), root, max_files_per_trigger=1)
    _write_round2(src, later)
    got = run_time_lag(spark, _files(src), root, max_files_per_trigger=1)
    expected = bd.time_lag(Tables(spark, data_dir("sf0.001")).log())
    assert_same(got, expected.toPandas(), key=["row_id"])


class _State:
    """Keeps one user's bundles between calls, as a stream does."""
    exists = False

    def update(self, values):
        self.get, self.exists = values, True


def test_a_late_row_changes_only_the_lags_next_to_it():
    def lags(*rows):
        batch = pd.DataFrame(rows, columns=["timestamp", "task_container_id", "row_id"])
        found = pd.concat(update_user((7,), iter([batch]), state))
        return {(r.timestamp, r.task_container_id): r.time_lag for r in found.itertuples()}

    state = _State()
    assert lags((0, 0, 1), (100, 1, 2), (100, 1, 3), (300, 2, 9)) == {(0, 0): 0, (100, 1): 100, (300, 2): 200}
    assert lags((250, 5, 4), (0, 0, 1)) == {(250, 5): 150, (300, 2): 50}
    # Of two bundles at one time the one with the smaller row id comes first.
    assert lags((300, 8, 5)) == {(300, 8): 50, (300, 2): 0}
    assert lags((300, 8, 5)) == {}
