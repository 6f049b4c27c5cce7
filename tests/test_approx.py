"""Sketch-based and randomized jobs against brute-force versions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from learntrace.plans import example_jobs as ej
from learntrace.plans import report_jobs as rj
from learntrace.plans import split_jobs as sj
from learntrace.plans.tables import Tables
from tests.compare import data_dir


def _rank_ok(values_desc: np.ndarray, cut: float, exact_rank: int, tol: float) -> bool:
    """Some position of ``cut`` in the descending values lies within ``tol`` of the rank."""
    hits = np.nonzero(values_desc == cut)[0] + 1
    return hits.size > 0 and np.min(np.abs(hits - exact_rank)) <= tol


def test_approx_split_cuts(spark):
    folder = data_dir("sf0.01")
    got = sj.approx_split_cuts_job(spark, folder).first()
    split, params, cuts = sj.split_questions(Tables(spark, folder))
    vt = np.sort(np.array([r["vt"] for r in split.select("vt").collect()]))[::-1]
    n = len(vt)
    assert _rank_ok(vt, got["valid_cut"], params.valid_size + 1, 0.001 * n)
    assert _rank_ok(vt, got["epoch_cut"], max(params.valid_size - params.epoch_valid_size, 1),
                    0.001 * n)
    assert got["valid_rows"] == int((vt > got["valid_cut"]).sum())
    assert got["epoch_valid_rows"] == int(((vt > got["valid_cut"]) & (vt < got["epoch_cut"])).sum())


def test_approx_profile_quartiles(spark):
    folder = data_dir("sf0.01")
    got = {r["column_name"]: r for r in rj.approx_profile_quartiles_job(spark, folder).collect()}
    q = Tables(spark, folder).question_log().toPandas()
    for name, row in got.items():
        vals = np.sort(q[name].dropna().astype(float).to_numpy())
        assert row["n"] == len(vals)
        for p, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            ranks = np.nonzero(vals == row[col])[0] + 1
            assert ranks.size and np.min(np.abs(ranks - p * len(vals))) <= 0.001 * len(vals) + 1


def test_binned_auc_close_to_exact(spark):
    folder = data_dir("sf0.01")
    exact = {(r["run_name"], r["epoch"]): r for r in rj.holdout_auc_job(spark, folder).collect()}
    for r in rj.binned_auc_job(spark, folder).collect():
        e = exact[(r["run_name"], r["epoch"])]
        assert r["n_rows"] == e["n_rows"] and r["n_positive"] == e["n_positive"]
        assert abs(r["auc"] - e["auc"]) <= 0.01 * e["auc"]


def test_epoch_batches(spark):
    folder = data_dir("sf0.01")
    batches = ej.epoch_batch_assignment_job(spark, folder).toPandas()
    n_examples = ej.build_training_examples(Tables(spark, folder)).count()
    orders = []
    for epoch, g in batches.groupby("epoch"):
        assert len(g) == n_examples
        assert not g.duplicated(["user_id", "window_start"]).any()
        sizes = g.groupby("batch").size().sort_index().to_numpy()
        assert (sizes[:-1] == 128).all() and 0 < sizes[-1] <= 128
        orders.append(tuple(g.sort_values(["user_id", "window_start"])["batch"]))
    assert len(set(orders)) > 1


def test_prepend_start_views(spark):
    views = ej.prepend_start_views_job(spark, data_dir("sf0.001"))
    row = views.first()
    assert len(row["input_ids_with_start"]) == 101 and row["input_ids_with_start"][0] == 1
    assert row["timestamp_with_start"][0] == -1
    assert row["previous_input_ids"] == row["input_ids_with_start"][:100]
    bad = views.filter(F.size("previous_timestamp") != 100).count()
    assert bad == 0
