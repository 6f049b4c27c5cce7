"""Bundle-level features: rows answered or viewed together share one bundle.

A bundle is the set of rows sharing ``(user_id, timestamp, task_container_id)``.
A user's bundles are ordered by ``(timestamp, smallest row_id)``.  The log's rows
move once, to their user, where window functions find each bundle's neighbors.
Very large histories are spread over many tasks instead: their features are
computed once per bundle and joined back to the rows on the bundle key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learntrace.operators.cleaning import distinct_deliveries, nan_to_null, questions_only
from learntrace.operators.ordering import group_sizes, number_within, separate, with_neighbor
from learntrace.session import materialize

BUNDLE_KEY = ["user_id", "timestamp", "task_container_id"]


def distinct_bundles(log: DataFrame) -> DataFrame:
    """One row per bundle with the values of its smallest-row_id row.

    Columns: the key, ``first_row_id``, ``n_rows``, ``n_questions`` and the
    first row's ``content_type_id`` and two ``prior_*`` values, whatever the file order.
    """
    first = [F.min_by(c, "row_id").alias(c) for c in (
        "content_type_id", "prior_question_elapsed_time", "prior_question_had_explanation")]
    return log.groupBy(*BUNDLE_KEY).agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("content_type_id") == 0).alias("n_questions"), *first,
    ).select(
        "user_id", "timestamp", F.col("task_container_id").cast("int").alias("task_container_id"),
        "first_row_id", "n_rows", "n_questions",
        F.col("content_type_id").cast("int").alias("content_type_id"),
        "prior_question_elapsed_time", "prior_question_had_explanation")


def bundle_time_lag(bundles: DataFrame) -> DataFrame:
    """``time_lag`` per bundle: ms since the user's previous bundle, 0 for the first.

    Negative gaps cannot occur in history order but are clamped to 0 anyway.
    """
    numbered = number_within(bundles, "user_id", ["timestamp", "first_row_id"])
    lagged = with_neighbor(numbered.select(*BUNDLE_KEY, "seq"), "user_id",
                           ["timestamp"], -1, "prev_")
    return lagged.select(
        *BUNDLE_KEY,
        F.greatest(F.coalesce(F.col("timestamp") - F.col("prev_timestamp"), F.lit(0)),
                   F.lit(0)).cast("long").alias("time_lag"))


def question_bundle_realignment(log: DataFrame) -> DataFrame:
    """Per question bundle: the next question bundle's ``prior_*`` values.

    ``prior_question_elapsed_time`` and ``prior_question_had_explanation``
    describe the previous bundle, so moving them back one question bundle
    gives ``question_elapsed_time`` and ``question_had_explanation`` of the
    bundle they describe.  A user's last question bundle gets NULLs.
    """
    qb = distinct_bundles(questions_only(log))
    numbered = number_within(qb, "user_id", ["timestamp", "first_row_id"])
    nxt = with_neighbor(
        numbered.select(*BUNDLE_KEY, "seq", "prior_question_elapsed_time",
                        "prior_question_had_explanation"),
        "user_id", ["prior_question_elapsed_time", "prior_question_had_explanation"],
        1, "next_")
    return nxt.select(
        *BUNDLE_KEY,
        F.col("next_prior_question_elapsed_time").alias("question_elapsed_time"),
        F.col("next_prior_question_had_explanation").alias("question_had_explanation"))


def attach_bundle_features(log: DataFrame, bundle_features: DataFrame) -> DataFrame:
    """Left-join bundle-level columns onto each row by the bundle key."""
    rows = log.withColumn("task_container_id", F.col("task_container_id").cast("int"))
    return rows.join(bundle_features, BUNDLE_KEY, "left")


def with_bundle_features(log: DataFrame) -> DataFrame:
    """The log, each delivery once, with ``time_lag``, ``question_elapsed_time`` and
    ``question_had_explanation`` of every row's bundle.

    Rows whose bundle has no question rows (lectures viewed alone) get NULL for the last two.
    """
    log = log.withColumns({
        "prior_question_elapsed_time": nan_to_null("prior_question_elapsed_time"),
        "task_container_id": F.col("task_container_id").cast("int")})
    small, large = separate(log, "user_id", group_sizes(log, "user_id"))
    featured = _features_by_user(small)
    return featured if large is None else featured.unionByName(_spread_features(large))


def _features_by_user(log: DataFrame) -> DataFrame:
    user, moment, bundle = (Window.partitionBy(*BUNDLE_KEY[:n]) for n in (1, 2, 3))
    repeated = F.col("row_id") == F.lag("row_id").over(bundle.orderBy("row_id"))
    rows = log.withColumn("_repeated", F.coalesce(repeated, F.lit(False))) \
        .where("not _repeated")
    asked = F.when(F.col("content_type_id") == 0, F.col("row_id"))
    rows = rows.withColumns({
        "_previous": F.max("timestamp").over(
            user.orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)),
        "_opens": F.min("row_id").over(bundle) == F.min("row_id").over(moment),
        "_asked": F.min(asked).over(bundle)})
    # Only the first of several bundles at one time has a lag.
    lag = F.when(F.col("_opens"), F.col("timestamp") - F.col("_previous"))
    # Going back in time, the last first row seen before a bundle is that of the next question bundle.
    first = F.col("row_id") == F.col("_asked")
    rows = rows.withColumn("_first", F.when(first, F.struct(
        "prior_question_elapsed_time", "prior_question_had_explanation")))
    later = user.orderBy(F.desc("timestamp"), F.desc("_asked"), F.col("_first").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_next", F.last("_first", ignorenulls=True).over(later))
    following = F.when(F.col("_asked").isNotNull(), F.col("_next"))
    return rows.select(
        *log.columns, F.coalesce(lag, F.lit(0)).cast("long").alias("time_lag"),
        following["prior_question_elapsed_time"].alias("question_elapsed_time"),
        following["prior_question_had_explanation"].alias("question_had_explanation"))


def _spread_features(log: DataFrame) -> DataFrame:
    """``with_bundle_features`` of very large histories."""
    log = materialize(distinct_deliveries(log), "log")
    rows = attach_bundle_features(log, bundle_time_lag(distinct_bundles(log)))
    return attach_bundle_features(rows, question_bundle_realignment(log))


def time_lag(log: DataFrame) -> DataFrame:
    """``(row_id, time_lag)`` for every log row, lectures included."""
    return with_bundle_features(log).select("row_id", "time_lag")


def realigned_prior_features(log: DataFrame) -> DataFrame:
    """``(row_id, question_elapsed_time, question_had_explanation)`` per log row."""
    return with_bundle_features(log).select(
        "row_id", "question_elapsed_time", "question_had_explanation")
