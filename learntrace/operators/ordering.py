"""Order-dependent building blocks that stay balanced under skew.

A window ``partitionBy(user_id)`` puts a user's whole history in one task; a
user holding a large share of the log would then serialize the job.  These
helpers number rows within a group with a range partitioning on the group
*and* the order columns, so a hot group is spread over many tasks:

1. ``repartitionByRange`` on ``(group, order...)`` and sort inside each task;
2. the task-local position comes from ``monotonically_increasing_id``;
3. a small table of per-(task, group) run lengths gives, by a prefix sum, the
   number of rows of the same group in earlier tasks.

Task ids and record numbers are not stable across recomputation, so the
range-partitioned rows are written once as Parquet into the session's shared
folder before both branches read them; this also cuts the lineage, so a lost
executor never recomputes the sort.
Neighbors (previous / next row) are then plain equi-joins on ``(group, seq)``,
which hash-partition evenly.

Most groups are small. ``number_groups`` numbers those with a window, after one
shuffle on the group that later steps on the same group share, and only groups
above ``GROUP_ROWS`` take the way above. That shuffle makes a task for every
``TASK_ROWS`` rows at least, so that tasks sort in memory however long the table is.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learntrace.session import materialize


# A group of this many rows is still a small part of what one task handles.
GROUP_ROWS = 500_000
# So many rows, with what is worked out for them, fit the memory of one task.
TASK_ROWS = 1_000_000
# Ranks are first looked up in a quantile sketch that is off by at most this share of the rows.
SKETCH_ACCURACY = 10_000


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _names(group: str | list[str]) -> list[str]:
    return [group] if isinstance(group, str) else list(group)


def join_groups(left: DataFrame, right: DataFrame, groups: list[str], others: list[str],
                how: str = "inner") -> DataFrame:
    """Equi-join on ``groups`` and ``others`` in which NULL groups match each other."""
    keys = [*groups, *others]
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [F.col(g).eqNullSafe(F.col(f"_right_{g}")) for g in groups]
    same += [F.col(o) == F.col(f"_right_{o}") for o in others]
    return left.join(renamed, reduce(and_, same), how).drop(*[f"_right_{k}" for k in keys])


def number_within(df: DataFrame, group: str | list[str], order: list[str | Column],
                  out: str = "seq", num_partitions: int | None = None,
                  size: str | None = None) -> DataFrame:
    """Add ``out``: 0-based position of each row within ``group`` in ``order``.

    With ``size``, a column of that name holds the number of rows in the group.
    """
    n = _partitions(df, num_partitions)
    group = _names(group)
    keys = [F.col(g) for g in group] + [F.col(o) if isinstance(o, str) else o for o in order]
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged, "numbered")
    runs = ranged.groupBy("_task", *group).agg(
        F.count(F.lit(1)).alias("_run"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy(*group).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_run").over(earlier), F.lit(0)))
    if size:
        runs = runs.withColumn(size, F.sum("_run").over(Window.partitionBy(*group)))
    numbered = join_groups(ranged, runs.drop("_run"), group, ["_task"])
    return numbered.withColumn(
        out, (F.col("_before") + F.col("_mid") - F.col("_first")).cast("long")
    ).drop("_task", "_mid", "_before", "_first")


class GroupSizes(NamedTuple):
    """Number of rows, and the groups of more than ``GROUP_ROWS`` rows."""
    rows: int
    large: list


def group_sizes(df: DataFrame, group: str) -> GroupSizes:
    """What ``separate`` needs to know; there is at most one large group for ``GROUP_ROWS`` rows."""
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("_rows"))
    large = F.when(F.col("_rows") > GROUP_ROWS, F.col(group))
    return GroupSizes(*counts.agg(F.coalesce(F.sum("_rows"), F.lit(0)), F.collect_list(large)).first())


def separate(df: DataFrame, group: str, sizes: GroupSizes) -> tuple[DataFrame, DataFrame | None]:
    """Rows outside the large groups, each group in one task, and rows inside; None if there is no such group."""
    tasks = sizes.rows // TASK_ROWS
    number = [tasks] if tasks > _partitions(df, None) else []
    if not sizes.large:
        return df.repartition(*number, group), None
    inside = F.coalesce(F.col(group).isin(sizes.large), F.lit(False))
    return df.where(~inside).repartition(*number, group), df.where(inside)


def number_groups(df: DataFrame, group: str, order: list[str], out: str, size: str,
                  sizes: GroupSizes) -> DataFrame:
    """``number_within`` with one shuffle on ``group`` for all but the large groups."""
    small, large = separate(df, group, sizes)
    whole = Window.partitionBy(group)
    numbered = small.withColumns({
        out: (F.row_number().over(whole.orderBy(*order)) - 1).cast("long"),
        size: F.count(F.lit(1)).over(whole)})
    if large is None:
        return numbered
    return numbered.unionByName(number_within(large, group, order, out, size=size))


def with_neighbor(numbered: DataFrame, group: str | list[str], cols: list[str], step: int,
                  prefix: str, seq: str = "seq") -> DataFrame:
    """Attach ``cols`` of the row ``step`` places later (``step = -1``: earlier).

    Rows without such a neighbor get NULLs.  The join key ``(group, seq)`` is
    unique, so it partitions evenly whatever the group sizes.
    """
    group = _names(group)
    other = numbered.select(
        *group, (F.col(seq) - F.lit(step)).alias(seq),
        *[F.col(c).alias(prefix + c) for c in cols])
    return join_groups(numbered, other, group, [seq], "left")


def kth_largest(df: DataFrame, col: str, ks: list[int],
                num_partitions: int | None = None) -> dict[int, float | None]:
    """Exact k-th largest values of ``col`` (1-based ranks), without one big task.

    A quantile sketch gives two values around each wanted rank. Values above them are only
    counted, and the few between them are sorted. Ranks beyond the number of non-NULL values
    give ``None``.
    """
    values = df.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    ks = [int(k) for k in ks]
    n = values.count()
    inner = [k for k in dict.fromkeys(ks) if 1 <= k <= n]
    found: dict[int, float] = {}
    if inner:
        slack = 2 * n // SKETCH_ACCURACY + 2
        shares = [min(max((n - k + side * slack) / n, 0.0), 1.0) for k in inner for side in (-1, 1)]
        marks = values.agg(F.percentile_approx("v", shares, SKETCH_ACCURACY)).first()[0]
        bounds = list(zip(inner, marks[::2], marks[1::2]))
        counts = values.agg(*[F.count_if(c) for _, low, high in bounds
                              for c in (F.col("v") > high, F.col("v") >= low)]).first()
        for (k, low, high), above, reached in zip(bounds, counts[::2], counts[1::2]):
            near = values.where(F.col("v").between(low, high))
            if not above < k <= reached:  # outside what the sketch promises: sort all values
                near, above = values, 0
            found[k] = _kth_by_sorting(near, k - above, num_partitions)
    return {k: found.get(k) for k in ks}


def _kth_by_sorting(values: DataFrame, k: int, num_partitions: int | None) -> float:
    """The k-th largest ``v``: per-task counts of the values in descending order lead to its task."""
    repeats = values.groupBy("v").agg(F.count(F.lit(1)).alias("_times"))
    ranged = materialize(
        repeats.repartitionByRange(_partitions(values, num_partitions), F.desc("v"))
        .withColumn("_task", F.spark_partition_id()), "ranked")
    counts = ranged.groupBy("_task").agg(F.sum("_times").alias("_run")).orderBy("_task").collect()
    for task, run in counts:
        if k <= run:
            break
        k -= run
    upto = F.sum("_times").over(Window.partitionBy("_task").orderBy(F.desc("v")))
    reached = ranged.where(F.col("_task") == task).withColumn("_upto", upto).where(F.col("_upto") >= k)
    return float(reached.agg(F.max("v")).first()[0])


def cumulative_within(numbered: DataFrame, group: str | list[str], cols: list[str],
                      prefix: str = "before_", seq: str = "seq",
                      block: int = 4096, levels: int = 2) -> DataFrame:
    """Exclusive running sums of ``cols`` within ``group`` in ``seq`` order.

    Rows are cut into blocks of ``block`` consecutive positions.  Sums inside a
    block use a window over ``(group, block)``, which is bounded by the block
    size; the block totals are summed in the same way, in blocks of blocks.  So a
    task holds one block of a group at a time, and only a table with one row per
    ``block ** levels`` positions is summed per group.
    """
    group = _names(group)
    blocked = numbered.withColumn(
        "_block", F.floor(F.col(seq) / F.lit(block)) if levels else F.lit(0).cast("long"))
    earlier = Window.partitionBy(*group, "_block").orderBy(seq).rowsBetween(
        Window.unboundedPreceding, -1)
    inside = blocked.select("*", *[
        F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(prefix + c) for c in cols])
    if not levels:
        return inside.drop("_block")
    totals = blocked.groupBy(*group, "_block").agg(*[F.sum(c).alias(c) for c in cols])
    offsets = cumulative_within(totals.withColumnRenamed("_block", "_at"), group, cols, "_before_",
                                "_at", block, levels - 1)
    joined = join_groups(inside, offsets.select(*group, F.col("_at").alias("_block"),
                                                *[F.col(f"_before_{c}").alias(f"_offset_{c}") for c in cols]),
                         group, ["_block"])
    return joined.select(*numbered.columns, *[
        (F.col(f"_offset_{c}") + F.col(prefix + c)).alias(prefix + c) for c in cols])
