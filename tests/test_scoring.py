"""Comparison of runs, supplied scorers, kept statistics and hidden same-time answers."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from learntrace.operators.pairs import (causal_pairs, pooled_history, pooled_history_kernel,
                                        target_pool)
from learntrace.plans.scoring import (EXAMPLE_COLUMNS, answer_balance_scorer, cut_batches,
                                      target_probabilities)


@pytest.mark.parametrize("size", [1, 7, 128])
def test_batches_have_the_size_asked_for(size):
    arriving = [pa.record_batch({"x": list(range(a, b))}) for a, b in [(0, 5), (5, 5), (5, 290), (290, 300)]]
    cut = [t.column("x").to_pylist() for t in cut_batches(iter(arriving), size)]
    assert [x for part in cut for x in part] == list(range(300))
    assert all(len(part) == size for part in cut[:-1]) and 0 < len(cut[-1]) <= size


def test_batch_size_never_changes_probabilities(spark):
    """Made-up examples of four slots: start token, then wrong (2) and right (3) answers."""
    responses = [[1, 3, 3, 0], [1, 2, 0, 0], [1, 0, 0, 0], [1, 3, 2, 2]] * 5
    rows = [(i, i % 2, *[[float(x > 0) for x in r] if "mask" in c else r for c in EXAMPLE_COLUMNS])
            for i, r in enumerate(responses)]
    types = ", ".join(f"{c} array<{'float' if 'mask' in c else 'long'}>" for c in EXAMPLE_COLUMNS)
    examples = spark.createDataFrame(rows, "row_id long, label int, " + types)
    expected = [1 / (1 + math.exp(-z)) for z in (2 / 3, -1 / 2, 0.0, -1 / 4)] * 5
    for size in (1, 7, 128):
        got = target_probabilities(examples, answer_balance_scorer, size).orderBy("row_id").collect()
        assert [r["probability"] for r in got] == pytest.approx(expected)
        assert [r["label"] for r in got] == [0, 1] * 10


def test_pooled_history_hides_answers_of_the_same_time(spark):
    """Slots 1 and 2 share a time: neither sees the other, slot 3 sees all three."""
    window = [(1, 0, [2, 3, 4, 5, 0], [10, 20, 20, 30, 0], [1.0, 0.0, 1.0, 1.0, 0.0],
               [1.0, 1.0, 1.0, 1.0, 0.0])]
    examples = spark.createDataFrame(window, "user_id int, window_start int, input_ids array<long>, "
                                     "timestamp array<long>, target array<float>, attention_mask array<float>")
    vectors = spark.createDataFrame([(0, [0.0] * 32)], "question_id int, vector array<float>")
    keys = ["user_id", "window_start"]
    pairs = causal_pairs(examples, keys, extra=["input_ids", "target"])
    for found in (pooled_history_kernel(examples, vectors, keys), pooled_history(pairs, vectors, keys)):
        rows = {r["q_slot"]: (r["n_keys"], r["pooled"]) for r in found.collect()}
        assert {q: n for q, (n, _) in rows.items()} == {1: 1, 2: 1, 3: 3}
        assert rows[1][1] == rows[2][1] == 1.0 and 0 < rows[3][1] < 1


def test_target_pool_moves_no_keys(spark):
    """A context is weighed where it is: nothing is shuffled by row or question."""
    contexts = spark.range(2).selectExpr(
        "id as row_id", "array(2, 3, 0) as input_ids", "array(0L, 60000L, -1L) as timestamp",
        "array(1, 3, 0) as response_ids", "array(1, 1, 0) as attention_mask",
        "array(1, 1, 0) as decoder_attention_mask")
    vectors = spark.createDataFrame([(0, [1.0, None])], "question_id int, vector array<float>")
    pooled = target_pool(contexts, vectors)
    assert "Exchange" not in pooled._jdf.queryExecution().executedPlan().toString()
    assert pooled.collect() == [(0, 1, 1.0), (1, 1, 1.0)]
