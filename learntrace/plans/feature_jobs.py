"""Jobs for bundle features, realigned prior features, histories and the
feature table, with their reference SQL (DuckDB, views named like the tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learntrace.operators import bundles as bd
from learntrace.operators import history as hs
from learntrace.operators.cleaning import questions_only
from learntrace.operators.ordering import group_sizes
from learntrace.plans.tables import CLEAN_LOG_CTE, Tables
from learntrace.session import new_output_dir


def bundle_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per bundle with its first row's values."""
    return bd.distinct_bundles(Tables(spark, data_dir).log())


BUNDLE_TABLE_SQL = CLEAN_LOG_CTE + """,
firsts AS (
  SELECT * FROM log
  QUALIFY row_number() OVER (PARTITION BY user_id, "timestamp", task_container_id
                             ORDER BY row_id) = 1),
counts AS (
  SELECT user_id, "timestamp", task_container_id, COUNT(*) AS n_rows,
         CAST(SUM(CASE WHEN content_type_id = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_questions
  FROM log GROUP BY user_id, "timestamp", task_container_id)
SELECT f.user_id, f."timestamp", CAST(f.task_container_id AS INTEGER) AS task_container_id,
       f.row_id AS first_row_id, c.n_rows, c.n_questions,
       CAST(f.content_type_id AS INTEGER) AS content_type_id,
       f.prior_question_elapsed_time, f.prior_question_had_explanation
FROM firsts f JOIN counts c USING (user_id, "timestamp", task_container_id)"""


def time_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Milliseconds since the user's previous bundle, for every log row."""
    return bd.time_lag(Tables(spark, data_dir).raw_log())


# Reference SQL: bundle lag over all rows of a user, ordered by (timestamp, first row).
BUNDLE_LAG_CTE = """,
bundles AS (
  SELECT user_id, "timestamp", task_container_id, MIN(row_id) AS first_row_id
  FROM log GROUP BY user_id, "timestamp", task_container_id),
lagged AS (
  SELECT user_id, "timestamp", task_container_id,
         CAST(GREATEST(COALESCE("timestamp" - LAG("timestamp") OVER (
           PARTITION BY user_id ORDER BY "timestamp", first_row_id), 0), 0) AS BIGINT) AS time_lag
  FROM bundles)"""

TIME_LAG_SQL = CLEAN_LOG_CTE + BUNDLE_LAG_CTE + """
SELECT l.row_id, b.time_lag
FROM log l JOIN lagged b USING (user_id, "timestamp", task_container_id)"""


def realigned_prior_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior-bundle elapsed time and explanation moved onto the bundle they describe."""
    return bd.realigned_prior_features(Tables(spark, data_dir).raw_log())


# Reference SQL: the next question bundle's prior_* values, from its first row.
REALIGNED_CTE = """,
qb AS (
  SELECT user_id, "timestamp", task_container_id, row_id AS first_row_id,
         prior_question_elapsed_time AS pe, prior_question_had_explanation AS px
  FROM log WHERE content_type_id = 0
  QUALIFY row_number() OVER (PARTITION BY user_id, "timestamp", task_container_id
                             ORDER BY row_id) = 1),
nxt AS (
  SELECT user_id, "timestamp", task_container_id,
         LEAD(pe) OVER w AS question_elapsed_time,
         LEAD(px) OVER w AS question_had_explanation
  FROM qb WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", first_row_id))"""

REALIGNED_PRIOR_FEATURES_SQL = CLEAN_LOG_CTE + REALIGNED_CTE + """
SELECT l.row_id, n.question_elapsed_time, n.question_had_explanation
FROM log l LEFT JOIN nxt n USING (user_id, "timestamp", task_container_id)"""


def interaction_features(log: DataFrame, questions: DataFrame) -> DataFrame:
    """Question rows with bundle lag, realigned prior values, shifted ids and part."""
    q = questions_only(bd.with_bundle_features(log))
    parts = questions.select(F.col("question_id").alias("_qid"),
                             (F.col("part") + F.lit(1)).alias("part"))
    q = q.join(parts, F.col("content_id").cast("int") == F.col("_qid"), "left")
    return q.select(
        "row_id", "user_id", "timestamp", "task_container_id",
        (F.col("content_id").cast("int") + F.lit(2)).alias("content_id"),
        F.col("answered_correctly").cast("int").alias("answered_correctly"),
        "time_lag", "question_elapsed_time", "question_had_explanation",
        F.col("part").cast("int").alias("part"))


def interaction_feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table of question rows, written under the shared output folder."""
    t = Tables(spark, data_dir)
    path = new_output_dir(spark, "interaction_features")
    interaction_features(t.raw_log(), t.questions()).write.parquet(path)
    return spark.read.parquet(path)


INTERACTION_FEATURE_TABLE_SQL = CLEAN_LOG_CTE + BUNDLE_LAG_CTE + REALIGNED_CTE + """
SELECT l.row_id, l.user_id, l."timestamp", CAST(l.task_container_id AS INTEGER) AS task_container_id,
       CAST(l.content_id AS INTEGER) + 2 AS content_id,
       CAST(l.answered_correctly AS INTEGER) AS answered_correctly,
       b.time_lag, n.question_elapsed_time, n.question_had_explanation,
       CAST(q.part + 1 AS INTEGER) AS part
FROM log l
JOIN lagged b USING (user_id, "timestamp", task_container_id)
LEFT JOIN nxt n USING (user_id, "timestamp", task_container_id)
LEFT JOIN questions q ON q.question_id = l.content_id
WHERE l.content_type_id = 0"""


def point_in_time_user_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """History features of every question row from strictly earlier times only."""
    t = Tables(spark, data_dir)
    return hs.point_in_time_features(t.question_log(), sizes=group_sizes(t.raw_log(), "user_id"))


POINT_IN_TIME_USER_FEATURES_SQL = CLEAN_LOG_CTE + """,
q AS (SELECT * FROM log WHERE content_type_id = 0),
m AS (SELECT user_id, "timestamp", COUNT(*) AS n, SUM(answered_correctly) AS c
      FROM q GROUP BY user_id, "timestamp"),
s AS (
  SELECT user_id, "timestamp",
         COALESCE(SUM(n) OVER w, 0) AS pa, COALESCE(SUM(c) OVER w, 0) AS pc,
         LAG("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") AS pt
  FROM m
  WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp"
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT q.row_id, CAST(pa AS BIGINT) AS prior_attempts, CAST(pc AS BIGINT) AS prior_correct,
       CASE WHEN pa > 0 THEN CAST(pc AS DOUBLE) / pa END AS prior_accuracy,
       (q."timestamp" - pt) / 60000.0 AS minutes_since_previous
FROM q JOIN s USING (user_id, "timestamp")"""


def user_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's whole question history as ordered parallel arrays."""
    t = Tables(spark, data_dir)
    return hs.user_sequences(t.question_log(), t.questions())


USER_SEQUENCES_SQL = CLEAN_LOG_CTE + """
SELECT l.user_id,
       list(CAST(l.content_id AS BIGINT) + 2 ORDER BY l."timestamp", l.row_id) AS content_id,
       list(CAST(COALESCE(q.part + 1, 0) AS BIGINT) ORDER BY l."timestamp", l.row_id) AS part,
       list(l."timestamp" ORDER BY l."timestamp", l.row_id) AS "timestamp",
       list(COALESCE(CAST(l.prior_question_elapsed_time AS DOUBLE), 0) / 1000
            ORDER BY l."timestamp", l.row_id) AS elapsed_time,
       list(CAST(l.answered_correctly AS BIGINT) ORDER BY l."timestamp", l.row_id)
         AS answered_correctly
FROM log l LEFT JOIN questions q ON q.question_id = l.content_id
WHERE l.content_type_id = 0
GROUP BY l.user_id"""
