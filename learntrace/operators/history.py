"""Per-user history features and whole-history sequences.

``point_in_time_features`` only ever looks at strictly earlier timestamps, so
rows of one bundle (or sharing a time) never see each other.  One shuffle on the
user serves all histories but very large ones, which take running sums over
their times with the helpers of ``ordering``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learntrace.operators.cleaning import elapsed_seconds, questions_only
from learntrace.operators.ordering import (GroupSizes, cumulative_within, group_sizes, number_within,
                                           separate, with_neighbor)
from learntrace.operators.questions import answerable


def point_in_time_features(log: DataFrame, keep: list[str] | None = None,
                           sizes: GroupSizes | None = None) -> DataFrame:
    """Per question row: earlier attempts, right answers, accuracy, minutes since.

    Returns ``row_id``, the columns ``keep`` of the log and the features.

    ``prior_accuracy`` is NULL without earlier attempts and
    ``minutes_since_previous`` is NULL without an earlier time; neither is capped.
    ``sizes`` are the group sizes of users, if they are known.
    """
    q = questions_only(log)
    keep = ["row_id", *(keep or [])]
    small, spread = separate(q, "user_id", sizes or group_sizes(q, "user_id"))
    earlier = Window.partitionBy("user_id").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    feats = small.select(
        *dict.fromkeys([*keep, "user_id", "timestamp"]),
        F.count(F.lit(1)).over(earlier).alias("before_n"),
        F.coalesce(F.sum(F.col("answered_correctly").cast("long")).over(earlier), F.lit(0)).alias("before_c"),
        F.max("timestamp").over(earlier).alias("prev_timestamp"))
    if spread is not None:
        feats = feats.unionByName(_spread_sums(spread, keep))
    return feats.select(
        *keep, F.col("before_n").cast("long").alias("prior_attempts"),
        F.col("before_c").cast("long").alias("prior_correct"),
        F.when(F.col("before_n") > 0, F.col("before_c") / F.col("before_n")).alias("prior_accuracy"),
        ((F.col("timestamp") - F.col("prev_timestamp")) / F.lit(60000.0)).alias("minutes_since_previous"))


def _spread_sums(q: DataFrame, keep: list[str]) -> DataFrame:
    """Earlier rows, right answers and time of every row, with a user's times spread over many tasks."""
    moments = q.groupBy("user_id", "timestamp").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("answered_correctly").cast("long")).alias("c"))
    numbered = number_within(moments, "user_id", ["timestamp"])
    summed = cumulative_within(numbered, "user_id", ["n", "c"])
    with_prev = with_neighbor(summed, "user_id", ["timestamp"], -1, "prev_").select(
        "user_id", "timestamp", "before_n", "before_c", "prev_timestamp")
    return q.select(*dict.fromkeys([*keep, "user_id", "timestamp"])).join(with_prev, ["user_id", "timestamp"])


def with_part_token(q: DataFrame, questions: DataFrame) -> DataFrame:
    """Adds ``part_token`` = the question's part + 1, 0 when not in the catalog."""
    parts = answerable(questions).select(F.col("question_id").alias("_qid"),
                                         (F.col("part") + F.lit(1)).cast("long").alias("part_token"))
    joined = q.join(F.broadcast(parts), F.col("content_id").cast("int") == F.col("_qid"), "left")
    return joined.withColumn("part_token", F.coalesce("part_token", F.lit(0).cast("long"))) \
        .drop("_qid")


def user_sequences(log: DataFrame, questions: DataFrame) -> DataFrame:
    """Each user's whole question history as ordered parallel arrays.

    The arrays are sorted by ``(timestamp, row_id)``.  One row holds one
    user's history, so the row's size is that user's history length.
    """
    q = with_part_token(questions_only(log), questions)
    item = F.struct(
        F.col("timestamp").alias("t"), F.col("row_id").alias("r"),
        (F.col("content_id").cast("long") + F.lit(2)).alias("content_id"),
        F.col("part_token").alias("part"),
        elapsed_seconds("prior_question_elapsed_time").alias("elapsed_time"),
        F.col("answered_correctly").cast("long").alias("answered_correctly"))
    grouped = q.groupBy("user_id").agg(F.array_sort(F.collect_list(item)).alias("h"))
    return grouped.select(
        "user_id",
        F.col("h.content_id").alias("content_id"),
        F.col("h.part").alias("part"),
        F.col("h.t").alias("timestamp"),
        F.col("h.elapsed_time").alias("elapsed_time"),
        F.col("h.answered_correctly").alias("answered_correctly"))
