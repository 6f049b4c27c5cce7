"""Hand-derived expected values on the nine-row golden log."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from learntrace.functions import time_features as tf
from learntrace.operators import bundles as bd
from learntrace.operators import catalog as cat
from learntrace.operators import pairs as pr
from learntrace.operators import questions as qs
from learntrace.operators import sequences as sq
from learntrace.operators import split as sp
from learntrace.operators.cleaning import questions_only


def by_row(df, col):
    return {r["row_id"]: r[col] for r in df.collect()}


def test_time_lag(golden_log):
    lags = by_row(bd.time_lag(golden_log), "time_lag")
    assert [lags[i] for i in range(9)] == [0, 30000, 30000, 60000, 360000, 90000000,
                                           90000000, 0, 660000]


def test_realigned_prior_features(golden_log):
    out = bd.realigned_prior_features(golden_log).collect()
    el = {r["row_id"]: r["question_elapsed_time"] for r in out}
    ex = {r["row_id"]: r["question_had_explanation"] for r in out}
    assert [el[i] for i in range(9)] == [20000, 15500, 15500, None, 400000, None, None, 9000,
                                         None]
    assert [ex[i] for i in range(9)] == [False, True, True, None, True, None, None, True, None]


def test_question_stats(golden_log):
    stats = {r["content_id"]: r for r in qs.question_stats(golden_log).collect()}
    assert stats[0]["difficulty"] == pytest.approx(0.577350, abs=1e-6)
    assert stats[1]["popularity"] == pytest.approx(1.0)
    assert stats[2]["difficulty"] == pytest.approx(0.707107, abs=1e-6)
    assert stats[2]["popularity"] == pytest.approx(0.903602, abs=1e-6)
    assert 7 not in stats  # lectures are not questions


def _split(golden_log, valid, epoch):
    q = questions_only(golden_log)
    with_vt = sp.virtual_time(q, 1029, uniform=F.lit(0.5))
    params = sp.SplitParams(1029, valid, epoch)
    cuts = sp.exact_cuts(with_vt, q.count(), params)
    return sp.apply_cuts(with_vt, cuts), cuts


def test_split_cuts(golden_log):
    split, cuts = _split(golden_log, 3, 1)
    # Cuts are order statistics: x(V + 1) and x(max(V - E, 1)) of the virtual times.
    assert cuts.valid_cut == pytest.approx(44895000)
    assert cuts.epoch_cut == pytest.approx(90450000)
    rows = split.collect()
    assert {r["row_id"] for r in rows if r["split"] == "valid"} == {5, 6, 8}
    assert {r["row_id"] for r in rows if r["is_epoch_valid"]} == {8}


def test_split_ties_stay_in_train(golden_log):
    split, cuts = _split(golden_log, 1, 0)
    assert cuts.valid_cut == pytest.approx(90450000)
    assert split.filter("split = 'valid'").count() == 0


def _train_windows(golden_log, golden_questions, width=4, stride=4):
    ex = sq.training_windows(questions_only(golden_log), golden_questions, width, stride)
    return {(r["user_id"], r["window_start"]): r for r in ex.collect()}


def test_training_windows(golden_log, golden_questions):
    ex = _train_windows(golden_log, golden_questions)
    assert sorted(ex) == [(1, 0), (1, 2), (2, 0)]
    a, b, c = ex[(1, 0)], ex[(1, 2)], ex[(2, 0)]
    assert a["input_ids"] == [2, 3, 4, 2] and a["category_ids"] == [2, 4, 4, 2]
    assert a["timestamp"] == [0, 30000, 30000, 450000]
    assert a["elapsed_time"] == [0, 20, 20, 15.5]
    assert a["response_ids"] == [1, 3, 2, 3] and a["target"] == [1, 0, 1, 1]
    assert b["input_ids"] == [4, 2, 3, 4] and b["response_ids"] == [1, 3, 3, 3]
    assert b["timestamp"] == [30000, 450000, 90450000, 90450000]
    assert b["elapsed_time"] == [20, 15.5, 400, 400] and b["target"] == [1, 1, 1, 0]
    assert c["input_ids"] == [2, 3, 0, 0] and c["timestamp"] == [0, 660000, 0, 0]
    assert c["response_ids"] == [1, 2, 0, 0] and c["attention_mask"] == [1, 1, 0, 0]
    assert c["decoder_attention_mask"] == [1, 1, 0, 0]


def test_window_dedupe_modes(golden_log, golden_questions):
    q = questions_only(golden_log)
    starts = {(r["user_id"], r["window_start"])
              for r in sq.training_windows(q, golden_questions, 3, 3).collect()}
    assert (1, 0) in starts and (1, 3) in starts
    ref = sq.content_dedupe_window_candidates(q, golden_questions, 3, 3).collect()
    assert sorted((r["user_id"], r["window_start"]) for r in ref if r["user_id"] == 1) == [(1, 0)]
    ref = sq.content_dedupe_window_candidates(q, golden_questions, 4, 1).collect()
    assert sorted((r["candidate"], r["window_start"]) for r in ref if r["user_id"] == 2) == \
        [(0, 0), (1, 0)]
    once = sq.training_windows(q, golden_questions, 4, 1).filter("user_id = 2").count()
    assert once == 1


def test_evaluation_contexts(golden_log, golden_questions):
    split, _ = _split(golden_log, 3, 1)
    ctx = {r["row_id"]: r for r in sq.evaluation_contexts(split, golden_questions, 4).collect()}
    assert sorted(ctx) == [5, 6, 8]
    assert ctx[5]["input_ids"] == [3, 4, 2, 3]
    assert ctx[5]["timestamp"] == [30000, 30000, 450000, 90450000]
    assert ctx[5]["elapsed_time"] == [20, 20, 15.5, 400] and ctx[5]["response_ids"] == [1, 2, 3, 3]
    assert ctx[6]["input_ids"] == [4, 2, 4, 0] and ctx[6]["timestamp"][-1] == -1
    assert ctx[6]["response_ids"] == [1, 3, 3, 0] and ctx[6]["label"] == 0
    assert ctx[8]["input_ids"] == [2, 3, 0, 0] and ctx[8]["timestamp"] == [0, 660000, -1, -1]
    assert ctx[8]["elapsed_time"] == [0, 9, 0, 0] and ctx[8]["label"] == 1
    assert ctx[8]["is_epoch_valid"] and not ctx[5]["is_epoch_valid"]


def _slot_features(df):
    lag = tf.window_lag_minutes(F.col("timestamp"), F.col("attention_mask"))
    return df.select(
        "*", lag.alias("lag"), F.transform(lag, tf.lag_bucket).alias("lag_bucket"),
        F.transform("elapsed_time", lambda e: tf.elapsed_bucket(e)).alias("el_bucket"),
        tf.position_ids(F.col("timestamp"), F.col("attention_mask")).alias("position"))


def test_slot_features(spark, golden_log, golden_questions):
    ex = sq.training_windows(questions_only(golden_log), golden_questions, 4, 4)
    got = {(r["user_id"], r["window_start"]): r for r in _slot_features(ex).collect()}
    a, b, c = got[(1, 0)], got[(1, 2)], got[(2, 0)]
    assert a["lag"] == [0, 0.5, 0.5, 7] and a["lag_bucket"] == [0, 0, 0, 6]
    assert a["el_bucket"] == [1, 21, 21, 16] and a["position"] == [0, 1, 1, 2]
    assert b["lag"] == [0, 7, 1440, 1440] and b["lag_bucket"] == [0, 6, 149, 149]
    assert b["el_bucket"] == [21, 16, 300, 300] and b["position"] == [0, 1, 2, 2]
    assert c["lag"] == [0, 11, 0, 0] and c["lag_bucket"] == [0, 7, 0, 0]
    assert c["el_bucket"] == [1, 10, 1, 1] and c["position"] == [0, 1, 1, 1]
    split, _ = _split(golden_log, 3, 1)
    ctx = _slot_features(sq.evaluation_contexts(split, golden_questions, 4)).filter(
        "row_id = 8").first()
    assert ctx["lag"] == [0, 11, 0, 0] and ctx["position"] == [1, 2, 2, 2]


def test_pairs_and_scales(spark, golden_log, golden_questions):
    ex = sq.training_windows(questions_only(golden_log), golden_questions, 4, 4).filter(
        "user_id = 1 and window_start = 0")
    pairs = pr.simultaneous_flags(pr.causal_pairs(ex, ["user_id", "window_start"]))
    rows = pairs.collect()
    assert len(rows) == 10
    assert sum(r["keep_self"] for r in rows) == 9
    assert sum(r["keep_cross"] for r in rows) == 9
    scales = spark.createDataFrame([(0.0,), (0.5,), (7.0,)], "lag double").select(
        tf.time_decay_scale(F.col("lag")).alias("s")).collect()
    assert [round(r["s"], 6) for r in scales] == [5.656854, 6.490188, 7.844354]
    rel = spark.createDataFrame([(-d,) for d in (16, 17, 18, 39, 99, 500, 40)], "rel int")
    buckets = [r["b"] for r in rel.select(
        tf.relative_position_bucket(F.col("rel"), 32, 100).alias("b")).collect()]
    assert buckets == [16, 16, 17, 23, 31, 31, 24]


def test_attention_pool_constant_similarity(spark, golden_log, golden_questions):
    # Made-up vectors whose pairwise dot product is always 8.
    vectors = spark.createDataFrame([(q, [2.0, 2.0] + [0.0] * 30) for q in range(3)],
                                    "question_id int, vector array<float>")
    ex = sq.training_windows(questions_only(golden_log), golden_questions, 4, 4).filter(
        "user_id = 1 and window_start = 0")
    pairs = pr.causal_pairs(ex, ["user_id", "window_start"], strict=True,
                            extra=["input_ids", "target"])
    pooled = {r["q_slot"]: r["pooled"] for r in
              pr.pooled_history(pairs, vectors, ["user_id", "window_start"]).collect()}
    assert sorted(pooled) == [1, 2, 3]
    # Slots 1 and 2 were answered at the same time, so both only see slot 0.
    assert pooled[1] == pooled[2] == pytest.approx(1.0)
    assert pooled[3] == pytest.approx(0.666402, abs=1e-6)


def test_tags_and_label_encoding(spark, golden_questions):
    padded = {r["question_id"]: r["padded_tags"]
              for r in qs.pad_tags(qs.parse_tags(golden_questions)).collect()}
    assert padded == {0: [52, 132, 163], 1: [0, 0, 1], 2: [0, 0, 0]}
    lectures = spark.createDataFrame(
        [(1, 10, 1, "concept"), (2, 2, 1, "concept"), (3, 10, 2, " concept"), (4, 33, 3, "x")],
        "lecture_id int, tag int, part int, type_of string")
    codes = {r["lecture_id"]: r["encoded_tag"] for r in cat.encode_lectures(lectures).collect()}
    assert [codes[i] for i in (1, 2, 3, 4)] == [1, 0, 1, 2]


def test_uniform_is_in_unit_interval(spark):
    from learntrace.functions.hashing import uniform_from_key
    vals = [r["u"] for r in spark.range(1000).select(
        uniform_from_key(F.col("id"), 1029).alias("u")).collect()]
    assert all(0 <= v < 1 for v in vals)
    assert abs(sum(vals) / len(vals) - 0.5) < 0.05
    assert not math.isnan(sum(vals))
