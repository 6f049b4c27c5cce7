"""Profiling and metric jobs, with their reference SQL (DuckDB).

Predictions from outside models are cleaned the same way everywhere: repeated
rows once, NULL probabilities dropped, and each kept prediction labelled with
``answered_correctly`` of the question row with the same ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learntrace.operators import metrics as mt
from learntrace.operators import profile as pf
from learntrace.plans.tables import CLEAN_LOG_CTE, Tables


def log_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row health summary of the raw log."""
    t = Tables(spark, data_dir)
    return pf.log_overview(t.raw_log(), t.questions())


LOG_OVERVIEW_SQL = CLEAN_LOG_CTE + """,
q AS (SELECT * FROM log WHERE content_type_id = 0),
per_user AS (SELECT user_id, COUNT(*) AS n FROM q GROUP BY user_id)
SELECT (SELECT COUNT(*) FROM interactions) AS delivered_rows,
       (SELECT COUNT(*) FROM interactions) - (SELECT COUNT(*) FROM log) AS repeated_rows,
       (SELECT COUNT(*) FROM log) AS log_rows,
       (SELECT COUNT(*) FROM q) AS question_rows,
       (SELECT COUNT(*) FROM log WHERE content_type_id <> 0) AS lecture_rows,
       (SELECT COUNT(DISTINCT user_id) FROM log) AS users,
       (SELECT MIN(n) FROM per_user) AS min_questions_per_user,
       (SELECT MAX(n) FROM per_user) AS max_questions_per_user,
       (SELECT AVG(answered_correctly) FROM q) AS share_correct,
       (SELECT COUNT(*) FROM (SELECT 1 FROM q GROUP BY user_id, "timestamp", task_container_id
                              HAVING COUNT(*) >= 2)) AS multi_question_bundles,
       (SELECT COUNT(*) FROM q WHERE prior_question_elapsed_time > 300000) AS slow_rows,
       (SELECT COUNT(*) FROM q WHERE content_id NOT IN (SELECT question_id FROM questions))
         AS unknown_question_rows"""


def profile_interaction_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every column of the question rows."""
    return pf.describe_columns(Tables(spark, data_dir).question_log())


PROFILE_INTERACTION_LOG_SQL = CLEAN_LOG_CTE + """,
q AS (SELECT * FROM log WHERE content_type_id = 0),
long AS (
  SELECT column_name, value FROM (SELECT CAST(row_id AS DOUBLE) AS row_id, CAST("timestamp" AS DOUBLE) AS "timestamp",
                  CAST(user_id AS DOUBLE) AS user_id, CAST(content_id AS DOUBLE) AS content_id,
                  CAST(content_type_id AS DOUBLE) AS content_type_id,
                  CAST(task_container_id AS DOUBLE) AS task_container_id,
                  CAST(user_answer AS DOUBLE) AS user_answer,
                  CAST(answered_correctly AS DOUBLE) AS answered_correctly,
                  CAST(prior_question_elapsed_time AS DOUBLE) AS prior_question_elapsed_time
           FROM q) w
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (row_id, "timestamp", user_id, content_id, content_type_id,
                                     task_container_id, user_answer, answered_correctly,
                                     prior_question_elapsed_time))),
num AS (
  SELECT column_name, CAST(COUNT(value) AS DOUBLE) AS "count", AVG(value) AS mean,
         STDDEV_SAMP(value) AS std, MIN(value) AS "min", quantile_cont(value, 0.25) AS "25%",
         quantile_cont(value, 0.5) AS "50%", quantile_cont(value, 0.75) AS "75%",
         MAX(value) AS "max"
  FROM long GROUP BY column_name),
fc AS (SELECT prior_question_had_explanation AS v, COUNT(*) AS n FROM q
       WHERE prior_question_had_explanation IS NOT NULL GROUP BY 1),
flag AS (
  SELECT 'prior_question_had_explanation' AS column_name,
         CAST(COALESCE((SELECT SUM(n) FROM fc), 0) AS DOUBLE) AS "count",
         CAST((SELECT COUNT(*) FROM fc) AS DOUBLE) AS "unique",
         (SELECT CAST(CAST(v AS INTEGER) AS DOUBLE) FROM fc ORDER BY n DESC, v ASC LIMIT 1) AS top,
         (SELECT CAST(MAX(n) AS DOUBLE) FROM fc) AS freq)
SELECT column_name, statistic, value FROM num
  UNPIVOT INCLUDE NULLS (value FOR statistic IN ("count", mean, std, "min", "25%", "50%", "75%",
                                                 "max"))
UNION ALL
SELECT column_name, statistic, value FROM flag
  UNPIVOT INCLUDE NULLS (value FOR statistic IN ("count", "unique", top, freq))"""


def approx_profile_quartiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of every numeric column of the question rows."""
    return pf.approx_quartiles(Tables(spark, data_dir).question_log())


def interaction_value_domains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, NULL included, of the categorical columns on question rows."""
    return pf.value_domains(Tables(spark, data_dir).question_log())


INTERACTION_VALUE_DOMAINS_SQL = CLEAN_LOG_CTE + """,
q AS (SELECT * FROM log WHERE content_type_id = 0),
long AS (
  SELECT column_name, value FROM (
    SELECT CAST(content_type_id AS VARCHAR) AS content_type_id,
           CAST(user_answer AS VARCHAR) AS user_answer,
           CAST(answered_correctly AS VARCHAR) AS answered_correctly,
           CAST(prior_question_had_explanation AS VARCHAR) AS prior_question_had_explanation
    FROM q) w
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (content_type_id, user_answer,
                                                   answered_correctly,
                                                   prior_question_had_explanation)))
SELECT column_name, value, COUNT(*) AS n_rows FROM long GROUP BY column_name, value"""


def labelled_predictions(t: Tables) -> DataFrame:
    """Predictions once per (run, epoch, row), non-NULL, with the row's answer as label."""
    preds = t.predictions().dropDuplicates(["run_name", "epoch", "row_id"]).filter(
        F.col("probability").isNotNull())
    labels = t.question_log().select(
        "row_id", "content_id", F.col("answered_correctly").cast("int").alias("label"))
    return preds.join(labels, "row_id")


# Reference SQL: labelled predictions and the exact rank-sum AUC.
LABELLED_PREDICTIONS_CTE = CLEAN_LOG_CTE + """,
preds AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY run_name, epoch, row_id) = 1),
lab AS (
  SELECT p.run_name, p.epoch, p.row_id, p.probability, l.content_id,
         CAST(l.answered_correctly AS INTEGER) AS label
  FROM preds p JOIN log l ON l.row_id = p.row_id AND l.content_type_id = 0
  WHERE p.probability IS NOT NULL)"""


def _auc_sql(by: str, source: str) -> str:
    return f""",
per AS (
  SELECT {by}, probability, SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
         SUM(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
  FROM {source} GROUP BY {by}, probability),
cum AS (
  SELECT *, COALESCE(SUM(neg) OVER (PARTITION BY {by} ORDER BY probability
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
              AS neg_below
  FROM per)
SELECT {by}, CAST(SUM(pos + neg) AS BIGINT) AS n_rows, CAST(SUM(pos) AS BIGINT) AS n_positive,
       CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
            THEN SUM(pos * (neg_below + 0.5 * neg)) / (SUM(pos) * SUM(neg)) END AS auc
FROM cum GROUP BY {by}"""


def holdout_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of given model probabilities per run and epoch."""
    return mt.roc_auc(labelled_predictions(Tables(spark, data_dir)), by=["run_name", "epoch"])


HOLDOUT_AUC_SQL = LABELLED_PREDICTIONS_CTE + _auc_sql("run_name, epoch", "lab")


def auc_by_part_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per run, epoch and test section (NULL part for unknown questions)."""
    t = Tables(spark, data_dir)
    parts = t.questions().select(F.col("question_id").alias("_qid"), "part")
    lab = labelled_predictions(t).join(
        parts, F.col("content_id").cast("int") == F.col("_qid"), "left")
    return mt.roc_auc(lab, by=["run_name", "epoch", "part"])


AUC_BY_PART_SQL = LABELLED_PREDICTIONS_CTE + """,
lp AS (SELECT lab.*, q.part FROM lab LEFT JOIN questions q ON q.question_id = lab.content_id)""" \
    + _auc_sql("run_name, epoch, part", "lp")


def binned_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC per run and epoch from probabilities grouped into 1,000 bins."""
    return mt.binned_auc(labelled_predictions(Tables(spark, data_dir)), by=["run_name", "epoch"])
