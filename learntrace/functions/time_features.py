"""Column helpers for the time inputs of sequence models.

All functions work on one example's arrays (slot ``i`` is element ``i``), so
they run inside the row without any shuffle.  Timestamps inside an example
never decrease over its real slots, which the lag and position helpers use.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60000.0
DAY_MINUTES = 1440.0


def _once(values: dict[str, Column], result: Callable[[Column], Column]) -> Column:
    """``result`` of a struct of ``values``, which are worked out once and not again for each slot."""
    struct = F.struct(*[v.alias(k) for k, v in values.items()])
    return F.get(F.transform(F.array(struct), result), F.lit(0))


def _real(mask: Column) -> Column:
    """Number of real slots; they form a prefix."""
    return F.aggregate(mask, F.lit(0), lambda n, m: n + (m == 1.0).cast("int"))


def window_lag_minutes(ts: Column, mask: Column, cap: float = DAY_MINUTES) -> Column:
    """Per slot: minutes since the previous *distinct* real timestamp, capped.

    For a real slot with time ``t``, the previous distinct time is the element
    just before the first occurrence of ``t`` (real slots form a prefix and
    never decrease).  The first run of equal times and padding give 0.
    """
    def lags(x):
        def lag(t, i):
            first = F.array_position(x["ts"], t)
            prev = F.get(x["ts"], (first - F.lit(2)).cast("int"))
            value = F.least((t - prev).cast("double") / F.lit(MS_PER_MINUTE), F.lit(cap))
            return F.when((i < x["real"]) & (first > 1), value).otherwise(F.lit(0.0))
        return F.transform(x["ts"], lag)
    return _once({"ts": ts, "real": _real(mask)}, lags)


def position_ids(ts: Column, mask: Column) -> Column:
    """Counter that advances when time moves forward on a real slot.

    It starts at 1 when the first slot's time exceeds the last slot's (a
    padded context, or a padded window that does not start at 0) and at 0
    otherwise; padding repeats the last real position.
    """
    offset = F.when(F.get(ts, 0) > F.element_at(ts, -1), F.lit(1)).otherwise(F.lit(0))
    real = _real(mask)
    # Times never fall over real slots, so a slot's position is the rank of its time.
    times = F.array_distinct(F.slice(ts, F.lit(1), real))

    def positions(x):
        last = x["offset"] + F.greatest(F.size(x["times"]) - 1, F.lit(0))
        return F.transform(x["ts"], lambda t, i: F.when(
            i < x["real"], x["offset"] + F.array_position(x["times"], t).cast("int") - 1).otherwise(last))
    return _once({"ts": ts, "offset": offset, "real": real, "times": times}, positions)


def lag_bucket(lag_minutes: Column) -> Column:
    """One bucket per minute below 6, then one per ten minutes (1440 -> 149)."""
    return F.when(lag_minutes < 6, F.floor(lag_minutes)).otherwise(
        F.floor((lag_minutes - F.lit(1)) / F.lit(10)) + F.lit(6)).cast("long")


def elapsed_bucket(elapsed_s: Column, cap: int = 300) -> Column:
    """Whole seconds plus one, clamped to [0, cap]; zero gives 1."""
    return F.least(F.greatest(elapsed_s.cast("long") + F.lit(1), F.lit(0)),
                   F.lit(cap)).cast("long")


def log_lag(lag_minutes: Column) -> Column:
    return F.log1p(lag_minutes)


def clamp_elapsed(elapsed_s: Column, cap: float = 300.0) -> Column:
    return F.least(F.greatest(F.coalesce(elapsed_s.cast("double"), F.lit(0.0)), F.lit(0.0)),
                   F.lit(cap))


def relative_position_bucket(rel: Column, num_buckets: int = 32, max_distance: int = 100,
                             bidirectional: bool = False) -> Column:
    """Log-spaced bucket of a relative position ``rel = key - query``.

    One-directional: ``d = max(-rel, 0)``; ``d`` itself below ``B / 2``,
    otherwise ``min(B - 1, B/2 + trunc(ln(d / (B/2)) / ln(max_distance / (B/2))
    * (B - B/2)))``.  Bidirectional halves ``B``, uses ``|rel|`` and adds the
    halved ``B`` when ``rel > 0``.
    """
    b = num_buckets // 2 if bidirectional else num_buckets
    half = b // 2
    if max_distance <= half:
        raise ValueError("max_distance must exceed half the number of buckets")
    d = F.abs(rel) if bidirectional else F.greatest(-rel, F.lit(0))
    large = F.lit(half) + (F.log(d.cast("double") / F.lit(float(half)))
                           / F.log(F.lit(max_distance / half)) * F.lit(b - half)).cast("long")
    bucket = F.when(d < half, d.cast("long")).otherwise(F.least(large, F.lit(b - 1)))
    if bidirectional:
        bucket = bucket + F.when(rel > 0, F.lit(b)).otherwise(F.lit(0))
    return bucket.cast("int")


def time_decay_scale(lag_minutes: Column, dim: int = 32, alpha: float = 2.5) -> Column:
    """``sqrt(dim) + alpha - alpha / (lag + 1)``: grows with the key's age."""
    return F.lit(math.sqrt(dim)) + F.lit(alpha) - F.lit(alpha) / (lag_minutes + F.lit(1.0))
