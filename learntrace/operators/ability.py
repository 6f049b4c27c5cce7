"""Ability of users and difficulty of questions, estimated together.

A right answer of user ``u`` to question ``q`` has the chance ``1 / (1 + exp(d(q) - a(u)))``. The
abilities ``a`` and difficulties ``d`` minimise the log loss over all answers plus half the sum of
their squares, which has exactly one minimum.

Answers are first counted per user and question, so a user is one row with at most one entry per
question, however often they answered. For given difficulties each ability is the root of a
function of one variable, found inside the tasks. What is left is a smooth function of the
difficulties alone: each round reads the users once, brings one gradient number per question
back (question ids are 16-bit numbers, which bounds them), and takes a quasi-Newton step (L-BFGS).
No table of all users ever leaves the executors.

The distance to the minimum is never more than the length of the gradient, since the penalty
alone has curvature 1. The solver stops when that proves every value right to ``tolerance``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learntrace.operators.lbfgs import minimise
from learntrace.session import materialize

NEWTON_STEPS = 60


def answer_counts(questions: DataFrame) -> DataFrame:
    """One row per user: parallel arrays of question ids, answers and right answers."""
    pairs = questions.where(F.col("answered_correctly").isin(0, 1)).groupBy(
        "user_id", F.col("content_id").cast("int").alias("question")).agg(
        F.count("*").alias("n"), F.sum(F.col("answered_correctly").cast("long")).alias("right"))
    users = pairs.groupBy("user_id").agg(F.collect_list(F.struct("question", "n", "right")).alias("h"))
    return users.select("user_id", F.col("h.question").alias("question"), F.col("h.n").alias("n"),
                        F.col("h.right").alias("right"))


def chance(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def solve_abilities(user: np.ndarray, d: np.ndarray, n: np.ndarray, right: np.ndarray,
                    users: int) -> np.ndarray:
    """The ability of each user, given the difficulty ``d`` of each of their questions.

    Newton's method inside a bracket: the root lies between wrong and right answers' counts.
    """
    correct = np.bincount(user, right, users)
    low = correct - np.bincount(user, n, users)
    high = correct
    a = np.zeros(users)
    for _ in range(NEWTON_STEPS):
        p = chance(a[user] - d)
        slope = np.bincount(user, n * p * (1 - p), users) + 1
        value = np.bincount(user, n * p, users) + a - correct
        low, high = np.where(value < 0, a, low), np.where(value > 0, a, high)
        step = a - value / slope
        inside = (step >= low) & (step <= high)
        step = np.where(inside, step, (low + high) / 2)
        if np.abs(step - a).max(initial=0) < 1e-13 * (1 + np.abs(a).max(initial=0)):
            break
        a = step
    return a


def read_users(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Position of the user, question, answers and right answers of every entry of a batch."""
    lists = batch.column("question")
    user = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
    return (user, lists.flatten().to_numpy(), batch.column("n").flatten().to_numpy(),
            batch.column("right").flatten().to_numpy())


def loss_and_gradient(users: DataFrame, ids: np.ndarray, d: np.ndarray) -> tuple[float, np.ndarray]:
    """Least loss over all abilities for difficulties ``d`` of the questions ``ids`` (sorted)."""
    shared = users.sparkSession.sparkContext.broadcast((ids, d))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = shared.value
        total, sums = 0.0, np.zeros(len(known))
        for batch in batches:
            user, question, n, right = read_users(batch)
            place = np.searchsorted(known, question)
            a = solve_abilities(user, values[place], n, right, batch.num_rows)
            x = a[user] - values[place]
            total += (n * np.logaddexp(0, x) - right * x).sum() + 0.5 * (a @ a)
            sums += np.bincount(place, right - n * chance(x), len(known))
        # The loss travels as an id below all others.
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(known, -1 << 20), pa.int32()), pa.array(np.append(sums, total))],
            names=["question", "x"])

    rows = users.mapInArrow(run, "question int, x double").groupBy("question").agg(
        F.sum("x").alias("x")).orderBy("question").toPandas()["x"].to_numpy()
    shared.unpersist()
    return float(rows[0]) + 0.5 * float(d @ d), rows[1:] + d


def ability_and_difficulty(questions: DataFrame, tolerance: float = 2e-4,
                           rounds: int = 500) -> DataFrame:
    """``kind, id, n_rows, chance_right`` for every user and question with answers.

    ``questions`` holds question rows, each delivery once. ``chance_right`` is a user's chance at a
    question of difficulty 0, or that of a user of ability 0 at the question.
    """
    users = materialize(answer_counts(questions), "answer-counts")
    counts = users.select(F.explode(F.arrays_zip("question", "n", "right")).alias("e")).groupBy(
        F.col("e.question").alias("question")).agg(
        F.sum("e.n").alias("n"), F.sum("e.right").alias("right")).orderBy("question").toPandas()
    ids, n = counts["question"].to_numpy(), counts["n"].to_numpy(dtype=float)
    share = (counts["right"].to_numpy() + 1) / (n + 2)
    d = minimise(lambda x: loss_and_gradient(users, ids, x), -np.log(share / (1 - share)),
                 n * share * (1 - share) + 1, tolerance, rounds) if len(ids) else np.zeros(0)
    shared = users.sparkSession.sparkContext.broadcast((ids, d))

    def abilities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = shared.value
        for batch in batches:
            user, question, n, right = read_users(batch)
            a = solve_abilities(user, values[np.searchsorted(known, question)], n, right, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("user_id").cast(pa.int64()),
                 pa.array(np.bincount(user, n, batch.num_rows).astype(np.int64)), pa.array(chance(a))],
                names=["id", "n_rows", "chance_right"])

    found = users.mapInArrow(abilities, "id long, n_rows long, chance_right double")
    of_questions = users.sparkSession.createDataFrame(
        list(zip(ids.tolist(), n.astype(int).tolist(), chance(-d).tolist())),
        "id long, n_rows long, chance_right double")
    return found.select(F.lit("user").alias("kind"), "*").unionByName(
        of_questions.select(F.lit("question").alias("kind"), "*"))
