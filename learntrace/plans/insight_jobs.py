"""Further reports on the log and on outside model scores, with reference SQL.

* ``user_history_summary``: per user, history size and span, to spot users
  whose histories dominate windows or skew training.
* ``calibration_by_decile``: observed share right against mean predicted
  probability per probability decile, per run and epoch.
* ``per_question_auc``: exact AUC per run, epoch and question, to find the
  questions a model ranks worst.
* ``cold_start_auc``: exact AUC per run and epoch by how many earlier answers
  the user had, to see how models do on new users.
* ``compare_runs``: both AUCs of two runs on the same rows and the standard
  error of their difference, to tell a better model from a luckier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learntrace.operators import metrics as mt
from learntrace.operators.bundles import BUNDLE_KEY
from learntrace.operators.history import point_in_time_features
from learntrace.plans.report_jobs import LABELLED_PREDICTIONS_CTE, _auc_sql, labelled_predictions
from learntrace.plans.tables import CLEAN_LOG_CTE, Tables


def user_history_summary(log: DataFrame) -> DataFrame:
    """Rows, questions, lectures, bundles, time span, mean gap and share right per user.

    Bundles are counted per user after a bundle-level aggregate, so the user
    level only sums partial results.
    """
    is_q = F.col("content_type_id") == 0
    bundles = log.groupBy(*BUNDLE_KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(is_q.cast("long")).alias("q"),
        F.sum(F.when(is_q, F.col("answered_correctly").cast("long"))).alias("c"))
    users = bundles.groupBy("user_id").agg(
        F.sum("rows").alias("n_rows"), F.sum("q").alias("n_questions"),
        F.count(F.lit(1)).alias("n_bundles"), F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"), F.sum("c").alias("_c"))
    return users.select(
        "user_id", "n_rows", "n_questions",
        (F.col("n_rows") - F.col("n_questions")).alias("n_lectures"), "n_bundles",
        "first_timestamp", "last_timestamp",
        F.when(F.col("n_bundles") > 1, (F.col("last_timestamp") - F.col("first_timestamp"))
               / (F.col("n_bundles") - 1)).alias("mean_bundle_gap"),
        F.when(F.col("n_questions") > 0, F.col("_c") / F.col("n_questions"))
        .alias("share_correct"))


def user_history_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """History size and span of every user."""
    return user_history_summary(Tables(spark, data_dir).log())


USER_HISTORY_SUMMARY_SQL = CLEAN_LOG_CTE + """,
b AS (SELECT user_id, "timestamp", task_container_id FROM log
      GROUP BY user_id, "timestamp", task_container_id),
nb AS (SELECT user_id, COUNT(*) AS n_bundles FROM b GROUP BY user_id)
SELECT l.user_id, COUNT(*) AS n_rows,
       CAST(SUM(CASE WHEN content_type_id = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_questions,
       CAST(SUM(CASE WHEN content_type_id = 0 THEN 0 ELSE 1 END) AS BIGINT) AS n_lectures,
       nb.n_bundles, MIN("timestamp") AS first_timestamp, MAX("timestamp") AS last_timestamp,
       CASE WHEN nb.n_bundles > 1
            THEN (MAX("timestamp") - MIN("timestamp")) / (nb.n_bundles - 1) END AS mean_bundle_gap,
       CASE WHEN SUM(CASE WHEN content_type_id = 0 THEN 1 ELSE 0 END) > 0
            THEN SUM(CASE WHEN content_type_id = 0 THEN answered_correctly ELSE 0 END)
                 / SUM(CASE WHEN content_type_id = 0 THEN 1 ELSE 0 END) END AS share_correct
FROM log l JOIN nb USING (user_id)
GROUP BY l.user_id, nb.n_bundles"""


def calibration_by_decile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted probability and observed share right per probability decile."""
    lab = labelled_predictions(Tables(spark, data_dir))
    decile = F.least(F.floor(F.col("probability") * F.lit(10)), F.lit(9)).cast("int")
    return lab.groupBy("run_name", "epoch", decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("label").cast("double")).alias("share_correct"))


CALIBRATION_BY_DECILE_SQL = LABELLED_PREDICTIONS_CTE + """
SELECT run_name, epoch, CAST(LEAST(floor(probability * 10), 9) AS INTEGER) AS decile,
       COUNT(*) AS n_rows, AVG(probability) AS mean_probability,
       AVG(CAST(label AS DOUBLE)) AS share_correct
FROM lab GROUP BY run_name, epoch, CAST(LEAST(floor(probability * 10), 9) AS INTEGER)"""


def per_question_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per run, epoch and question."""
    lab = labelled_predictions(Tables(spark, data_dir)).withColumn(
        "question_id", F.col("content_id").cast("int"))
    return mt.roc_auc(lab, by=["run_name", "epoch", "question_id"])


PER_QUESTION_AUC_SQL = LABELLED_PREDICTIONS_CTE + """,
lq AS (SELECT lab.*, CAST(content_id AS INTEGER) AS question_id FROM lab)""" + \
    _auc_sql("run_name, epoch, question_id", "lq")


def cold_start_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per run and epoch by the user's number of earlier answers:
    '0', '1-9', '10-99' or '100+'."""
    t = Tables(spark, data_dir)
    history = point_in_time_features(t.question_log()).select("row_id", "prior_attempts")
    a = F.col("prior_attempts")
    band = F.when(a == 0, "0").when(a < 10, "1-9").when(a < 100, "10-99").otherwise("100+")
    lab = labelled_predictions(t).join(history, "row_id").withColumn("history_band", band)
    return mt.roc_auc(lab, by=["run_name", "epoch", "history_band"])


COLD_START_AUC_SQL = LABELLED_PREDICTIONS_CTE + """,
q AS (SELECT * FROM log WHERE content_type_id = 0),
prior AS (
  SELECT a.row_id, (SELECT COUNT(*) FROM q b WHERE b.user_id = a.user_id
                     AND b."timestamp" < a."timestamp") AS n
  FROM q a WHERE a.row_id IN (SELECT row_id FROM lab)),
lb AS (
  SELECT lab.*, CASE WHEN n = 0 THEN '0' WHEN n < 10 THEN '1-9' WHEN n < 100 THEN '10-99'
                     ELSE '100+' END AS history_band
  FROM lab JOIN prior USING (row_id))""" + _auc_sql("run_name, epoch, history_band", "lb")


def compare_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUCs of every two runs on the rows both scored, per epoch, and the error of their difference."""
    return mt.compare_runs(labelled_predictions(Tables(spark, data_dir)))


COMPARE_RUNS_SQL = LABELLED_PREDICTIONS_CTE + """,
pairs AS (
  SELECT a.epoch, a.run_name AS run_a, b.run_name AS run_b, a.row_id, a.label = 1 AS pos,
         a.probability AS pa, b.probability AS pb
  FROM lab a JOIN lab b ON a.epoch = b.epoch AND a.row_id = b.row_id AND a.run_name < b.run_name),
ranks AS (
  SELECT *, COUNT(*) FILTER (pos) OVER g AS m, COUNT(*) FILTER (NOT pos) OVER g AS n,
         (COUNT(*) FILTER (NOT pos) OVER a + COUNT(*) FILTER (NOT pos) OVER a0) / 2 AS neg_a,
         (COUNT(*) FILTER (NOT pos) OVER b + COUNT(*) FILTER (NOT pos) OVER b0) / 2 AS neg_b,
         (COUNT(*) FILTER (pos) OVER a + COUNT(*) FILTER (pos) OVER a0) / 2 AS pos_a,
         (COUNT(*) FILTER (pos) OVER b + COUNT(*) FILTER (pos) OVER b0) / 2 AS pos_b
  FROM pairs
  WINDOW g AS (PARTITION BY epoch, run_a, run_b),
    a AS (PARTITION BY epoch, run_a, run_b ORDER BY pa RANGE UNBOUNDED PRECEDING),
    a0 AS (PARTITION BY epoch, run_a, run_b ORDER BY pa
           RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
    b AS (PARTITION BY epoch, run_a, run_b ORDER BY pb RANGE UNBOUNDED PRECEDING),
    b0 AS (PARTITION BY epoch, run_a, run_b ORDER BY pb
           RANGE UNBOUNDED PRECEDING EXCLUDE GROUP))
SELECT epoch, run_a, run_b, COUNT(*) AS n_rows,
       CASE WHEN any_value(m) > 0 AND any_value(n) > 0 THEN AVG(neg_a / n) FILTER (pos) END AS auc_a,
       CASE WHEN any_value(m) > 0 AND any_value(n) > 0 THEN AVG(neg_b / n) FILTER (pos) END AS auc_b,
       CASE WHEN any_value(m) > 1 AND any_value(n) > 1
            THEN sqrt(var_samp((neg_a - neg_b) / n) FILTER (pos) / any_value(m)
                      + var_samp((pos_b - pos_a) / m) FILTER (NOT pos) / any_value(n)) END
         AS standard_error
FROM ranks GROUP BY epoch, run_a, run_b"""
