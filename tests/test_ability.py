"""Ability and difficulty against Newton's method on a small dense system."""

from __future__ import annotations

import numpy as np
import pytest

from learntrace.operators import ability as ab


def exact(rows: list[tuple[int, int, int]]) -> dict[tuple[str, int], float]:
    """Chance at ability and difficulty 0, per user and question, by full Newton steps."""
    users, questions = sorted({u for u, _, _ in rows}), sorted({q for _, q, _ in rows})
    design = np.zeros((len(rows), len(users) + len(questions)))
    for i, (u, q, _) in enumerate(rows):
        design[i, users.index(u)] = 1
        design[i, len(users) + questions.index(q)] = -1
    right = np.array([y for _, _, y in rows])
    x = np.zeros(design.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-design @ x))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + np.eye(len(x))
        x -= np.linalg.solve(hessian, design.T @ (p - right) + x)
    signs = np.r_[np.ones(len(users)), -np.ones(len(questions))]
    keys = [("user", u) for u in users] + [("question", q) for q in questions]
    return dict(zip(keys, 1 / (1 + np.exp(-signs * x))))


@pytest.mark.parametrize("groups", [1, 2])
def test_equals_exact_solution(spark, groups):
    """Made-up answers; with two groups, each has questions that the other never sees."""
    rng = np.random.default_rng(groups)
    users, questions = rng.integers(0, 40, 900), rng.integers(0, 30, 900)
    questions += 100 * (users % groups)
    rows = [(int(u), int(q), int(rng.random() < (0.9 if u % 3 else 0.2))) for u, q in zip(users, questions)]
    rows += [(77, 1, 1)] * 200 + [(78, 299, 0)]  # one busy user, and a question answered once
    log = spark.createDataFrame([*rows, (5, 1, -1), (5, 1, None)],
                                "user_id int, content_id smallint, answered_correctly tinyint")
    got = ab.ability_and_difficulty(log).collect()
    expected = exact(rows)
    assert {(r["kind"], r["id"]) for r in got} == set(expected)
    for r in got:
        assert r["chance_right"] == pytest.approx(expected[r["kind"], r["id"]], rel=1e-3)
    assert sum(r["n_rows"] for r in got) == 2 * len(rows)


def test_empty_log(spark):
    log = spark.createDataFrame([], "user_id int, content_id smallint, answered_correctly tinyint")
    assert ab.ability_and_difficulty(log).count() == 0
