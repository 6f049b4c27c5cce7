"""Rows that are easily lost: folders as logs, unknown groups, wide vectors, large ids."""

from __future__ import annotations

import pytest
from learntrace.operators import pairs as pr


def test_pooling_uses_whole_vectors_and_does_not_overflow(spark):
    width = 40
    vectors = spark.createDataFrame(
        [(0, [15.0] * width), (1, [15.0] * 32 + [-15.0] * 8)],
        "question_id int, vector array<float>")
    slots = spark.createDataFrame(
        [(7, [2, 3, 2], [0, 60000, 120000], [1, 0, 1], [1, 1, 1])],
        "user_id int, input_ids array<int>, timestamp array<long>, target array<int>, "
        "attention_mask array<int>")
    rows = {r["q_slot"]: r["pooled"]
            for r in pr.pooled_history_kernel(slots, vectors, ["user_id"]).collect()}
    assert rows[1] == pytest.approx(1.0)
    assert rows[2] == pytest.approx(1.0)  # the first question is by far the more similar one


def test_target_pool_counts_keys_without_a_vector(spark):
    contexts = spark.createDataFrame(
        [(1, [2, 3, 4], [0, 0, 0], [0, 3, 2], [1, 1, 1], [1.0, 1.0, 1.0])],
        "row_id long, input_ids array<int>, timestamp array<long>, response_ids array<int>, "
        "attention_mask array<int>, decoder_attention_mask array<double>")
    vectors = spark.createDataFrame([(q, [0.0] * 33) for q in (0, 2)],
                                    "question_id int, vector array<float>")
    assert pr.target_pool(contexts, vectors).collect() == [(1, 2, 0.5)]
