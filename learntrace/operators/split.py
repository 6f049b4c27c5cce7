"""Leakage-safe temporal hold-out on a virtual clock.

Users are placed on one clock: each user's history is shifted forward by a
random share of the gap between the user's last time and the overall last
time.  The latest rows on that clock form the hold-out, and its earliest part
the per-epoch subset.  Cuts are exact order statistics found with the
``kth_largest`` helper, so no task ever holds all values.
Since the virtual time of a user is their timestamp plus a constant, the
hold-out is a suffix of each history and rows sharing a timestamp always
fall on the same side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learntrace.functions.hashing import uniform_from_key
from learntrace.operators.cleaning import distinct_deliveries
from learntrace.operators.ordering import group_sizes, kth_largest, separate
from learntrace.session import materialize


@dataclass(frozen=True)
class SplitParams:
    seed: int
    valid_size: int
    epoch_valid_size: int


@dataclass(frozen=True)
class SplitCuts:
    valid_cut: float
    epoch_cut: float


def default_params(n_rows: int, seed: int = 1029) -> SplitParams:
    """Hold-out of a tenth of the rows and per-epoch subset of a 25th."""
    return SplitParams(seed, n_rows // 10, n_rows // 25)


def check_params(n_rows: int, p: SplitParams) -> None:
    if not 0 < p.valid_size < n_rows:
        raise ValueError(f"valid_size must be in (0, {n_rows}), got {p.valid_size}")
    if not 0 <= p.epoch_valid_size <= p.valid_size:
        raise ValueError("epoch_valid_size must be in [0, valid_size]")


def virtual_time(questions: DataFrame, seed: int, overall_max: int | None = None,
                 uniform: Column | None = None) -> DataFrame:
    """Adds ``vt = timestamp + u * (overall max timestamp - user's max timestamp)``.

    ``u`` is ``uniform_from_key(user_id, seed)`` unless ``uniform`` gives
    another expression of ``user_id``.  The overall maximum is a single
    scalar read from an aggregate.
    """
    if overall_max is None:
        overall_max = questions.agg(F.max("timestamp")).first()[0]
    user_max = questions.groupBy("user_id").agg(F.max("timestamp").alias("_user_max"))
    offsets = user_max.select(
        "user_id",
        ((uniform if uniform is not None else uniform_from_key(F.col("user_id"), seed))
         * (F.lit(int(overall_max)) - F.col("_user_max"))).alias("_offset"))
    return questions.join(offsets, "user_id").withColumn(
        "vt", F.col("timestamp").cast("double") + F.col("_offset")).drop("_offset")


def exact_cuts(with_vt: DataFrame, n_rows: int, p: SplitParams) -> SplitCuts:
    """``x(V + 1)`` and ``x(max(V - E, 1))``, x(i) being the i-th largest vt."""
    check_params(n_rows, p)
    k_valid = p.valid_size + 1
    k_epoch = max(p.valid_size - p.epoch_valid_size, 1)
    found = kth_largest(with_vt, "vt", [k_valid, k_epoch])
    return SplitCuts(found[k_valid], found[k_epoch])


def approx_cuts(with_vt: DataFrame, n_rows: int, p: SplitParams,
                accuracy: int = 100000) -> SplitCuts:
    """The same cuts from one mergeable quantile sketch (rank error ~ N / accuracy)."""
    check_params(n_rows, p)
    k_valid = p.valid_size + 1
    k_epoch = max(p.valid_size - p.epoch_valid_size, 1)
    # k-th largest is ascending rank n - k + 1 (1-based); aim at its middle.
    probs = [(n_rows - k + 0.5) / n_rows for k in (k_valid, k_epoch)]
    row = with_vt.agg(F.percentile_approx("vt", probs, accuracy).alias("q")).first()
    return SplitCuts(float(row["q"][0]), float(row["q"][1]))


def apply_cuts(with_vt: DataFrame, cuts: SplitCuts) -> DataFrame:
    """Adds ``split`` ('valid' above the cut, else 'train') and ``is_epoch_valid``."""
    valid = F.col("vt") > F.lit(cuts.valid_cut)
    return with_vt.withColumns({
        "split": F.when(valid, F.lit("valid")).otherwise(F.lit("train")),
        "is_epoch_valid": valid & (F.col("vt") < F.lit(cuts.epoch_cut)),
    })


def question_histories(questions: DataFrame) -> DataFrame:
    """Question rows, each delivery once, with ``_latest``: the user's largest timestamp.

    Copies of a delivery lie side by side in their user's history, so one shuffle on the user
    serves both steps. Very large histories are spread over many tasks instead.
    """
    small, large = separate(questions, "user_id", group_sizes(questions, "user_id"))
    history = Window.partitionBy("user_id")
    repeated = F.col("row_id") == F.lag("row_id").over(history.orderBy("timestamp", "row_id"))
    once = small.withColumn("_repeated", F.coalesce(repeated, F.lit(False))).where("not _repeated") \
        .drop("_repeated").withColumn("_latest", F.max("timestamp").over(history))
    if large is None:
        return once
    rest = distinct_deliveries(large)
    latest = rest.groupBy("user_id").agg(F.max("timestamp").alias("_latest"))
    return once.unionByName(rest.join(F.broadcast(latest), "user_id"))


def virtual_time_split(questions: DataFrame, params: SplitParams | None = None,
                       seed: int = 1029) -> tuple[DataFrame, SplitParams, SplitCuts]:
    """Question rows, each delivery once, with ``vt``, ``split`` and ``is_epoch_valid``.

    Without ``params`` the hold-out is a tenth of the rows and the subset a 25th.
    """
    # Written once: the sizes, the cut search and every later step read these rows.
    share = uniform_from_key(F.col("user_id"), params.seed if params else seed)
    rows = materialize(question_histories(questions).withColumn("_share", share), "question_histories")
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("m")).first()
    n_rows = int(stats["n"])
    params = params or default_params(n_rows, seed)
    offset = F.col("_share") * (F.lit(stats["m"]) - F.col("_latest"))
    with_vt = rows.withColumn("vt", F.col("timestamp").cast("double") + offset).drop("_share", "_latest")
    cuts = exact_cuts(with_vt, n_rows, params)
    return apply_cuts(with_vt, cuts), params, cuts
