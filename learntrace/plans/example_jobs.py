"""Jobs that build, write and reshape training and evaluation examples.

Window size and stride default to 100; the split
is the virtual-time split of ``split_jobs``.  Reference SQL (DuckDB) states
the same examples with window functions and list aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learntrace.operators import sequences as sq
from learntrace.plans.split_jobs import SPLIT_CTE, split_questions
from learntrace.plans.tables import Tables
from learntrace.session import new_output_dir

WINDOW = 100
STRIDE = 100
EPOCHS = 10
SEED = 1029


def build_training_examples(t: Tables, width: int = WINDOW, stride: int = STRIDE) -> DataFrame:
    split, _, _ = split_questions(t)
    return sq.training_windows(split.filter(F.col("split") == "train"), t.questions(),
                               width, stride)


def build_evaluation_examples(t: Tables, width: int = WINDOW) -> DataFrame:
    split, _, _ = split_questions(t)
    return sq.evaluation_contexts(split, t.questions(), width)


def write_examples(spark: SparkSession, examples: DataFrame, name: str) -> DataFrame:
    """Write examples once for reuse across epochs and read them back."""
    path = new_output_dir(spark, name)
    examples.write.parquet(path)
    return spark.read.parquet(path)


def training_example_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded training windows with response tokens and masks, written to storage."""
    t = Tables(spark, data_dir)
    return write_examples(spark, build_training_examples(t), "training_examples")


def evaluation_example_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time evaluation contexts, one per hold-out row, written to storage."""
    t = Tables(spark, data_dir)
    return write_examples(spark, build_evaluation_examples(t), "evaluation_examples")


def train_windows_content_dedupe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window candidates under the content-based tail dedupe rule."""
    t = Tables(spark, data_dir)
    split, _, _ = split_questions(t)
    return sq.content_dedupe_window_candidates(split.filter(F.col("split") == "train"),
                                          t.questions(), WINDOW, STRIDE)


def response_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoder input token of every real slot of the training windows."""
    ex = build_training_examples(Tables(spark, data_dir))
    slots = ex.select("user_id", "window_start", F.posexplode(F.arrays_zip(
        F.col("response_ids").alias("r"), F.col("attention_mask").alias("m"))))
    return slots.filter(F.col("col.m") == 1).select(
        "user_id", "window_start", F.col("pos").cast("int").alias("slot"),
        F.col("col.r").alias("response_id"))


def prepend_start_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start-prefixed training arrays and their previous (shifted) view."""
    ex = build_training_examples(Tables(spark, data_dir))
    return sq.prepend_start(ex, ["user_id", "window_start"])


def epoch_batch_assignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches of 128 training windows in a seeded random order per epoch."""
    ex = build_training_examples(Tables(spark, data_dir))
    return sq.epoch_batches(ex, ["user_id", "window_start"], EPOCHS, SEED)


# Reference SQL: question rows with tokens, numbered per user in history order.
TOKENS_CTE = SPLIT_CTE + """,
tok AS (
  SELECT s.user_id, s.row_id, s."timestamp", s.split, s.is_epoch_valid,
         CAST(s.content_id AS BIGINT) + 2 AS tok, CAST(COALESCE(q.part + 1, 0) AS BIGINT) AS pt,
         COALESCE(CAST(s.prior_question_elapsed_time AS DOUBLE), 0) / 1000 AS el,
         CAST(s.answered_correctly AS BIGINT) AS y
  FROM split s LEFT JOIN questions q ON q.question_id = s.content_id)"""

TRAINING_WINDOWS_CTE = TOKENS_CTE + """,
tr AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp", row_id) - 1 AS p,
         COUNT(*) OVER (PARTITION BY user_id) AS n
  FROM tok WHERE split = 'train'),
users AS (SELECT DISTINCT user_id, n FROM tr),
starts AS (
  SELECT DISTINCT user_id, n, LEAST(k, GREATEST(0, n - 100)) AS ws
  FROM users, LATERAL (SELECT unnest(range(0, n, 100)) AS k)),
slots AS (
  SELECT st.user_id, st.ws, tr.p - st.ws AS slot, tr.tok, tr.pt, tr."timestamp", tr.el, tr.y
  FROM starts st JOIN tr ON tr.user_id = st.user_id AND tr.p >= st.ws AND tr.p < st.ws + 100),
win AS (
  SELECT user_id, CAST(ws AS INTEGER) AS window_start,
         list(tok ORDER BY slot) AS ids, list(pt ORDER BY slot) AS cats,
         list("timestamp" ORDER BY slot) AS ts, list(el ORDER BY slot) AS els,
         list(y ORDER BY slot) AS ys
  FROM slots GROUP BY user_id, ws)"""


def _pad_sql(expr: str, value: str, cast: str) -> str:
    return (f"CAST(list_concat({expr}, list_transform(range(100 - len({expr})), "
            f"lambda i: {value})) AS {cast})")


TRAINING_EXAMPLE_EXPORT_SQL = TRAINING_WINDOWS_CTE + """,
full_win AS (
  SELECT *, list_concat([1], list_transform(list_slice(ys, 1, len(ys) - 1), lambda v: v + 2))
              AS resp FROM win)
SELECT user_id, window_start,
       """ + _pad_sql("ids", "0", "BIGINT[]") + """ AS input_ids,
       """ + _pad_sql("cats", "0", "BIGINT[]") + """ AS category_ids,
       """ + _pad_sql('ts', "0", "BIGINT[]") + """ AS "timestamp",
       """ + _pad_sql("els", "0", "FLOAT[]") + """ AS elapsed_time,
       """ + _pad_sql("resp", "0", "BIGINT[]") + """ AS response_ids,
       """ + _pad_sql("ys", "0", "FLOAT[]") + """ AS target,
       """ + _pad_sql("list_transform(ids, lambda v: 1)", "0", "FLOAT[]") + """ AS attention_mask,
       """ + _pad_sql("list_transform(resp, lambda v: 1)", "0", "FLOAT[]") + """
         AS decoder_attention_mask
FROM full_win"""

TRAIN_WINDOWS_CONTENT_DEDUPE_SQL = TRAINING_WINDOWS_CTE + """,
cands AS (
  SELECT user_id, n, CAST(k // 100 AS INTEGER) AS candidate,
         LEAST(k, GREATEST(0, n - 100)) AS ws,
         LEAST(k - 100, GREATEST(0, n - 100)) AS prev_ws, k
  FROM users, LATERAL (SELECT unnest(range(0, n, 100)) AS k)),
joined AS (
  SELECT c.*, w.ids, pw.ids AS prev_ids
  FROM cands c JOIN win w ON w.user_id = c.user_id AND w.window_start = c.ws
  LEFT JOIN win pw ON pw.user_id = c.user_id AND pw.window_start = c.prev_ws)
SELECT user_id, candidate, CAST(ws AS INTEGER) AS window_start,
       """ + _pad_sql("ids", "0", "BIGINT[]") + """ AS input_ids
FROM joined
WHERE NOT (n >= 100 AND k > 0 AND k + 100 >= n AND prev_ids IS NOT NULL AND ids = prev_ids)"""

EVALUATION_EXAMPLE_EXPORT_SQL = TOKENS_CTE + """,
allq AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp", row_id) - 1 AS p
  FROM tok),
tg AS (SELECT * FROM allq WHERE split = 'valid'),
fr AS (
  SELECT t.row_id AS tid, t.p AS tp, t."timestamp" AS tts, CAST(t.y AS INTEGER) AS label,
         t.is_epoch_valid, f.p, f."timestamp", f.tok, f.pt, f.el, f.y
  FROM tg t JOIN allq f ON f.user_id = t.user_id AND f.p BETWEEN t.p - 99 AND t.p),
fe AS (SELECT tid, arg_min(el, p) AS first_el FROM fr WHERE "timestamp" = tts GROUP BY tid),
kept AS (
  SELECT fr.*, fe.first_el FROM fr JOIN fe USING (tid) WHERE "timestamp" <> tts OR p = tp),
ctx AS (
  SELECT tid, label, is_epoch_valid,
         list(tok ORDER BY p) AS ids, list(pt ORDER BY p) AS cats,
         list("timestamp" ORDER BY p) AS ts,
         list(CASE WHEN p = tp THEN first_el ELSE el END ORDER BY p) AS els,
         list(y ORDER BY p) AS ys
  FROM kept GROUP BY tid, label, is_epoch_valid),
full_ctx AS (
  SELECT *, list_concat([1], list_transform(list_slice(ys, 1, len(ys) - 1), lambda v: v + 2))
              AS resp FROM ctx)
SELECT tid AS row_id, label, is_epoch_valid,
       """ + _pad_sql("ids", "0", "BIGINT[]") + """ AS input_ids,
       """ + _pad_sql("cats", "0", "BIGINT[]") + """ AS category_ids,
       """ + _pad_sql("ts", "-1", "BIGINT[]") + """ AS "timestamp",
       """ + _pad_sql("els", "0", "FLOAT[]") + """ AS elapsed_time,
       """ + _pad_sql("resp", "0", "BIGINT[]") + """ AS response_ids,
       """ + _pad_sql("list_transform(ids, lambda v: 1)", "0", "FLOAT[]") + """ AS attention_mask,
       """ + _pad_sql("list_transform(resp, lambda v: 1)", "0", "FLOAT[]") + """
         AS decoder_attention_mask
FROM full_ctx"""

RESPONSE_TOKENS_SQL = TRAINING_WINDOWS_CTE + """,
resp AS (
  SELECT user_id, window_start,
         list_concat([1], list_transform(list_slice(ys, 1, len(ys) - 1), lambda v: v + 2)) AS r
  FROM win)
SELECT user_id, window_start, CAST(i - 1 AS INTEGER) AS slot, CAST(r[i] AS BIGINT) AS response_id
FROM resp, LATERAL (SELECT unnest(range(1, len(r) + 1)) AS i)"""
