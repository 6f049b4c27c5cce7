"""Per-slot time features of training windows and evaluation contexts, and
per-window losses, with their reference SQL (DuckDB).

An example becomes one row per slot, with what its slots share worked out
before, so none of these jobs shuffles the examples again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learntrace.functions import time_features as tf
from learntrace.operators import metrics as mt
from learntrace.operators import pairs as pr
from learntrace.operators import sequences as sq
from learntrace.operators.scaling import Scaling
from learntrace.plans.example_jobs import (
    EVALUATION_EXAMPLE_EXPORT_SQL,
    STRIDE,
    TRAINING_EXAMPLE_EXPORT_SQL,
    WINDOW,
    build_evaluation_examples,
    build_training_examples,
)
from learntrace.plans.split_jobs import split_questions
from learntrace.plans.tables import Tables
from learntrace.session import new_output_dir

TRAIN_KEYS = ["user_id", "window_start"]
TIME_INPUTS = ["log_lag", "elapsed"]


def explode_slots(examples: DataFrame, keys: list[str], arrays: dict[str, Column]) -> DataFrame:
    """One row per slot: ``keys``, ``slot`` and one column per named array."""
    zipped = F.arrays_zip(*[c.alias(n) for n, c in arrays.items()])
    out = examples.select(*keys, F.posexplode(zipped).alias("slot", "_z"))
    return out.select(*keys, F.col("slot").cast("int").alias("slot"),
                      *[F.col(f"_z.{n}").alias(n) for n in arrays])


def timed_slots(ex: DataFrame, keys: list[str]) -> DataFrame:
    """One row per slot: ``keys``, ``slot``, ``real``, ``elapsed_time``, ``lag_minutes`` and ``position``.

    The same lags and positions as the array functions of ``time_features``, but looked up slot by
    slot in the example's distinct times, which are found once per example.
    """
    n = pr.real_slots()
    last = F.element_at("timestamp", -1)
    examples = ex.select(
        *keys, n.alias("_n"), F.array_distinct(F.slice("timestamp", F.lit(1), n)).alias("_times"),
        (F.get("timestamp", F.lit(0)) > last).cast("int").alias("_offset"),
        F.arrays_zip("timestamp", "elapsed_time").alias("_slots"))
    slots = examples.select(*keys, "_n", "_times", "_offset", F.posexplode("_slots").alias("slot", "_slot"))
    ranked = slots.withColumns({
        "real": F.col("slot") < F.col("_n"),
        "_rank": F.array_position("_times", F.col("_slot.timestamp")).cast("int")})
    gap = F.col("_slot.timestamp") - F.get("_times", F.col("_rank") - 2)
    lag = F.least(gap.cast("double") / F.lit(tf.MS_PER_MINUTE), F.lit(tf.DAY_MINUTES))
    position = F.when(F.col("real"), F.col("_rank") - 1).otherwise(F.greatest(F.size("_times") - 1, F.lit(0)))
    return ranked.select(
        *keys, "slot", "real", F.col("_slot.elapsed_time").alias("elapsed_time"),
        F.when(F.col("real") & (F.col("_rank") > 1), lag).otherwise(F.lit(0.0)).alias("lag_minutes"),
        (F.col("_offset") + position).alias("position"))


def training_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return timed_slots(build_training_examples(Tables(spark, data_dir)), TRAIN_KEYS)


def window_lag_minutes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes since the previous distinct time in each training window, per slot."""
    return training_slots(spark, data_dir).select(*TRAIN_KEYS, "slot", "lag_minutes")


def window_position_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position counter per slot that advances only when time moves forward."""
    return training_slots(spark, data_dir).select(*TRAIN_KEYS, "slot", "position")


def continuous_inputs() -> list[Column]:
    return [tf.log_lag(F.col("lag_minutes")).alias("log_lag"),
            tf.clamp_elapsed(F.col("elapsed_time")).alias("elapsed")]


def numeric_time_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """log(1 + lag minutes) and elapsed seconds clamped to [0, 300], per slot."""
    return training_slots(spark, data_dir).select(*TRAIN_KEYS, "slot", *continuous_inputs())


def lag_time_buckets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrete lag bucket per slot of the training windows."""
    return training_slots(spark, data_dir).select(
        *TRAIN_KEYS, "slot", tf.lag_bucket(F.col("lag_minutes")).alias("lag_bucket"))


def elapsed_time_buckets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrete elapsed-time bucket per slot of the training windows."""
    ex = build_training_examples(Tables(spark, data_dir))
    return explode_slots(ex, TRAIN_KEYS, {"e": F.col("elapsed_time")}).select(
        *TRAIN_KEYS, "slot", tf.elapsed_bucket(F.col("e")).alias("elapsed_bucket"))


def time_inputs(ex: DataFrame, keys: list[str]) -> DataFrame:
    """``log_lag`` and ``elapsed``, the two continuous time inputs, of every real slot."""
    return timed_slots(ex, keys).where("real").select(*keys, "slot", *continuous_inputs())


def scaled_inputs(slots: DataFrame, keys: list[str], scaling: Scaling) -> DataFrame:
    return slots.select(*keys, "slot", scaling.z_score("log_lag").alias("z_lag"),
                        scaling.z_score("elapsed").alias("z_elapsed"))


def standardized_time_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of log lag and clamped elapsed time over real training slots."""
    slots = time_inputs(build_training_examples(Tables(spark, data_dir)), TRAIN_KEYS)
    return scaled_inputs(slots, TRAIN_KEYS, Scaling.fit(slots, TIME_INPUTS))


def standardized_evaluation_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same z-scores for evaluation contexts, from the statistics saved in training."""
    t = Tables(spark, data_dir)
    split, _, _ = split_questions(t)
    windows = sq.training_windows(split.where("split = 'train'"), t.questions(), WINDOW, STRIDE)
    path = new_output_dir(spark, "time_input_scaling")
    Scaling.fit(time_inputs(windows, TRAIN_KEYS), TIME_INPUTS).save(spark, path)
    contexts = sq.evaluation_contexts(split, t.questions(), WINDOW)
    return scaled_inputs(time_inputs(contexts, ["row_id"]), ["row_id"], Scaling.load(spark, path))


def evaluation_slot_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag, lag bucket, elapsed bucket and position for every evaluation slot."""
    slots = timed_slots(build_evaluation_examples(Tables(spark, data_dir)), ["row_id"])
    return slots.select("row_id", "slot", "lag_minutes", tf.lag_bucket(F.col("lag_minutes")).alias("lag_bucket"),
                        tf.elapsed_bucket(F.col("elapsed_time")).alias("elapsed_bucket"), "position")


def previous_view_lag_minutes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window lag of the start-prefixed previous view; slot 1 is measured from -1."""
    ex = sq.prepend_start(build_training_examples(Tables(spark, data_dir)), TRAIN_KEYS)
    mask = F.slice("attention_mask_with_start", 1, WINDOW)
    return explode_slots(ex, TRAIN_KEYS, {
        "lag_minutes": tf.window_lag_minutes(F.col("previous_timestamp"), mask)})


def masked_log_loss_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-window loss of fixed stand-in logits, over all slots and over real slots."""
    ex = build_training_examples(Tables(spark, data_dir))
    return mt.masked_log_loss(ex, mt.stand_in_logits(F.col("input_ids")), WINDOW, TRAIN_KEYS)


def last_step_probability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability from the stand-in logit in the last real slot of each context."""
    ex = build_evaluation_examples(Tables(spark, data_dir))
    return mt.last_step_probability(ex, mt.stand_in_logits(F.col("input_ids")))


# Reference SQL: one row per training slot, with real-slot frames.
TRAIN_SLOTS_CTE = "WITH ex AS (" + TRAINING_EXAMPLE_EXPORT_SQL + """),
sl AS (
  SELECT user_id, window_start, CAST(i - 1 AS INTEGER) AS slot, "timestamp"[i] AS t,
         "timestamp"[1] AS t_first, "timestamp"[100] AS t_last, attention_mask[i] AS m,
         elapsed_time[i] AS el, input_ids[i] AS id, target[i] AS y,
         decoder_attention_mask[i] AS w
  FROM ex, LATERAL (SELECT unnest(range(1, 101)) AS i)),
lagged AS (
  SELECT *, CASE WHEN m = 1 THEN LEAST(COALESCE((t - MAX(t) OVER (
              PARTITION BY user_id, window_start, m ORDER BY t
              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / 60000.0, 0), 1440)
            ELSE 0 END AS lag_minutes
  FROM sl)"""

WINDOW_LAG_MINUTES_SQL = TRAIN_SLOTS_CTE + """
SELECT user_id, window_start, slot, CAST(lag_minutes AS DOUBLE) AS lag_minutes FROM lagged"""

WINDOW_POSITION_IDS_SQL = TRAIN_SLOTS_CTE + """,
steps AS (
  SELECT *, CASE WHEN slot > 0 AND m = 1
                  AND t > LAG(t) OVER (PARTITION BY user_id, window_start ORDER BY slot)
                 THEN 1 ELSE 0 END AS inc
  FROM sl)
SELECT user_id, window_start, slot,
       CAST((CASE WHEN t_first > t_last THEN 1 ELSE 0 END)
            + SUM(inc) OVER (PARTITION BY user_id, window_start ORDER BY slot
                             ROWS UNBOUNDED PRECEDING) AS INTEGER) AS position
FROM steps"""

NUMERIC_TIME_FEATURES_SQL = TRAIN_SLOTS_CTE + """
SELECT user_id, window_start, slot, ln(1 + lag_minutes) AS log_lag,
       LEAST(GREATEST(CAST(el AS DOUBLE), 0), 300) AS elapsed
FROM lagged"""

LAG_TIME_BUCKETS_SQL = TRAIN_SLOTS_CTE + """
SELECT user_id, window_start, slot,
       CAST(CASE WHEN lag_minutes < 6 THEN floor(lag_minutes)
                 ELSE floor((lag_minutes - 1) / 10) + 6 END AS BIGINT) AS lag_bucket
FROM lagged"""

ELAPSED_TIME_BUCKETS_SQL = TRAIN_SLOTS_CTE + """
SELECT user_id, window_start, slot,
       CAST(LEAST(GREATEST(trunc(el) + 1, 0), 300) AS BIGINT) AS elapsed_bucket
FROM sl"""

STANDARDIZED_TIME_FEATURES_SQL = TRAIN_SLOTS_CTE + """,
f AS (SELECT user_id, window_start, slot, ln(1 + lag_minutes) AS lg,
             LEAST(GREATEST(CAST(el AS DOUBLE), 0), 300) AS e
      FROM lagged WHERE m = 1)
SELECT user_id, window_start, slot,
       (lg - AVG(lg) OVER ()) / sqrt(VAR_POP(lg) OVER () + 0.00001) AS z_lag,
       (e - AVG(e) OVER ()) / sqrt(VAR_POP(e) OVER () + 0.00001) AS z_elapsed
FROM f"""

MASKED_LOG_LOSS_SQL = TRAIN_SLOTS_CTE + """,
z AS (SELECT user_id, window_start, ((id % 7) - 3) / 2.0 AS z, CAST(y AS DOUBLE) AS y,
             CAST(w AS DOUBLE) AS w FROM sl)
SELECT user_id, window_start,
       SUM(w * (GREATEST(z, 0) - z * y + ln(1 + exp(-abs(z))))) / 100 AS loss,
       SUM(w * (GREATEST(z, 0) - z * y + ln(1 + exp(-abs(z))))) / SUM(w) AS loss_real
FROM z GROUP BY user_id, window_start"""

EVAL_SLOTS_CTE = "WITH ex AS (" + EVALUATION_EXAMPLE_EXPORT_SQL + """),
sl AS (
  SELECT row_id, CAST(i - 1 AS INTEGER) AS slot, "timestamp"[i] AS t,
         "timestamp"[1] AS t_first, "timestamp"[100] AS t_last, attention_mask[i] AS m,
         elapsed_time[i] AS el
  FROM ex, LATERAL (SELECT unnest(range(1, 101)) AS i)),
lagged AS (
  SELECT *, CASE WHEN m = 1 THEN LEAST(COALESCE((t - MAX(t) OVER (
              PARTITION BY row_id, m ORDER BY t
              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / 60000.0, 0), 1440)
            ELSE 0 END AS lag_minutes,
         CASE WHEN slot > 0 AND m = 1 AND t > LAG(t) OVER (PARTITION BY row_id ORDER BY slot)
              THEN 1 ELSE 0 END AS inc
  FROM sl)"""

EVALUATION_SLOT_FEATURES_SQL = EVAL_SLOTS_CTE + """
SELECT row_id, slot, CAST(lag_minutes AS DOUBLE) AS lag_minutes,
       CAST(CASE WHEN lag_minutes < 6 THEN floor(lag_minutes)
                 ELSE floor((lag_minutes - 1) / 10) + 6 END AS BIGINT) AS lag_bucket,
       CAST(LEAST(GREATEST(trunc(el) + 1, 0), 300) AS BIGINT) AS elapsed_bucket,
       CAST((CASE WHEN t_first > t_last THEN 1 ELSE 0 END)
            + SUM(inc) OVER (PARTITION BY row_id ORDER BY slot ROWS UNBOUNDED PRECEDING)
            AS INTEGER) AS position
FROM lagged"""

PREVIOUS_VIEW_LAG_MINUTES_SQL = "WITH ex AS (" + TRAINING_EXAMPLE_EXPORT_SQL + """),
pv AS (
  SELECT user_id, window_start, list_concat([-1], "timestamp") AS p,
         list_concat([1.0], attention_mask) AS m FROM ex),
sl AS (
  SELECT user_id, window_start, CAST(i - 1 AS INTEGER) AS slot, p[i] AS t, m[i] AS real
  FROM pv, LATERAL (SELECT unnest(range(1, 101)) AS i)),
lagged AS (
  SELECT *, CASE WHEN real = 1 AND slot > 0 THEN LEAST(COALESCE((t - MAX(t) OVER (
              PARTITION BY user_id, window_start, real ORDER BY t
              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / 60000.0, 0), 1440)
            ELSE 0 END AS lag_minutes
  FROM sl)
SELECT user_id, window_start, slot, CAST(lag_minutes AS DOUBLE) AS lag_minutes FROM lagged"""

LAST_STEP_PROBABILITY_SQL = "WITH ex AS (" + EVALUATION_EXAMPLE_EXPORT_SQL + """),
ls AS (SELECT row_id, label, CAST(list_sum(decoder_attention_mask) - 1 AS INTEGER) AS last_slot,
              input_ids FROM ex)
SELECT row_id, label, last_slot,
       1 / (1 + exp(-(((input_ids[last_slot + 1] % 7) - 3) / 2.0))) AS probability
FROM ls"""

STANDARDIZED_EVALUATION_FEATURES_SQL = TRAIN_SLOTS_CTE + """,
stats AS (
  SELECT AVG(lg) AS lg_mean, VAR_POP(lg) AS lg_var, AVG(e) AS e_mean, VAR_POP(e) AS e_var
  FROM (SELECT ln(1 + lag_minutes) AS lg, LEAST(GREATEST(CAST(el AS DOUBLE), 0), 300) AS e
        FROM lagged WHERE m = 1))
SELECT row_id, slot, (ln(1 + lag_minutes) - lg_mean) / sqrt(lg_var + 0.00001) AS z_lag,
       (LEAST(GREATEST(CAST(el AS DOUBLE), 0), 300) - e_mean) / sqrt(e_var + 0.00001) AS z_elapsed
FROM (""" + EVAL_SLOTS_CTE + """
  SELECT * FROM lagged WHERE m = 1), stats"""
