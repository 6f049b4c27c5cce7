"""Jobs on the temporal hold-out split, with their reference SQL (DuckDB).

The split uses seed 1029, a hold-out of a tenth of the question rows and a
per-epoch subset of a 25th of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learntrace.operators import questions as qs
from learntrace.operators import split as sp
from learntrace.operators.cleaning import nan_to_null, questions_only
from learntrace.operators.ordering import number_within
from learntrace.plans.tables import CLEAN_LOG_CTE, Tables
from learntrace.session import new_output_dir

SEED = 1029


def split_questions(t: Tables, seed: int = SEED) -> tuple[DataFrame, sp.SplitParams, sp.SplitCuts]:
    """Question rows (each delivery once) with ``vt``, ``split`` and ``is_epoch_valid``.

    Of the log's columns only those that examples and models are made of go along.
    """
    rows = questions_only(t.raw_log()).select(
        "row_id", "timestamp", "user_id", "content_id", "content_type_id", "answered_correctly",
        nan_to_null("prior_question_elapsed_time").alias("prior_question_elapsed_time"))
    return sp.virtual_time_split(rows, seed=seed)


def written_split(spark: SparkSession, t: Tables, seed: int = SEED) -> DataFrame:
    """The split table, written under the shared output folder and read back."""
    split, _, _ = split_questions(t, seed)
    path = new_output_dir(spark, "split")
    split.write.parquet(path)
    return spark.read.parquet(path)


def virtual_time_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question row: virtual time, train/valid split and per-epoch flag."""
    return written_split(spark, Tables(spark, data_dir)).select(
        "row_id", "user_id", "vt", "split", "is_epoch_valid")


# Reference SQL for the split: the virtual clock and the two exact cuts.
SPLIT_CTE = CLEAN_LOG_CTE + """,
q AS (SELECT * FROM log WHERE content_type_id = 0),
um AS (SELECT user_id, MAX("timestamp") AS user_max FROM q GROUP BY user_id),
vq AS (
  SELECT q.*, q."timestamp" + (CAST(('0x' || substr(md5('1029:' || CAST(q.user_id AS VARCHAR)), 1, 8))
                               AS UBIGINT) / 4294967296.0)
                              * ((SELECT MAX("timestamp") FROM q) - um.user_max) AS vt
  FROM q JOIN um USING (user_id)),
params AS (SELECT COUNT(*) // 10 AS v, COUNT(*) // 25 AS e FROM q),
ranked AS (SELECT vt, row_number() OVER (ORDER BY vt DESC) AS rk FROM vq),
cuts AS (
  SELECT (SELECT vt FROM ranked, params WHERE rk = v + 1) AS valid_cut,
         (SELECT vt FROM ranked, params WHERE rk = GREATEST(v - e, 1)) AS epoch_cut),
split AS (
  SELECT vq.*, CASE WHEN vt > valid_cut THEN 'valid' ELSE 'train' END AS split,
         (vt > valid_cut AND vt < epoch_cut) AS is_epoch_valid
  FROM vq, cuts)"""

VIRTUAL_TIME_SPLIT_SQL = SPLIT_CTE + """
SELECT row_id, user_id, vt, split, is_epoch_valid FROM split"""


def split_sizes(split: DataFrame) -> DataFrame:
    """Rows, users and right answers of 'train', 'valid' and 'epoch_valid'."""
    sets = split.select(
        "user_id", "answered_correctly",
        F.explode(F.array_compact(F.array(
            F.col("split"),
            F.when(F.col("is_epoch_valid"), F.lit("epoch_valid"))))).alias("split"))
    agg = sets.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("user_id").alias("n_users"),
        F.sum((F.col("answered_correctly") == 1).cast("long")).alias("n_correct"))
    names = split.sparkSession.createDataFrame(
        [("train",), ("valid",), ("epoch_valid",)], "split string")
    out = names.join(agg, "split", "left").fillna(0, ["n_rows", "n_users", "n_correct"])
    return out.withColumn(
        "share_correct",
        F.when(F.col("n_rows") > 0, F.col("n_correct") / F.col("n_rows")))


def split_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, user and label counts of training set, hold-out and per-epoch subset."""
    split, _, _ = split_questions(Tables(spark, data_dir))
    return split_sizes(split)


SPLIT_SIZES_SQL = SPLIT_CTE + """,
sets AS (
  SELECT split AS s, user_id, answered_correctly FROM split
  UNION ALL
  SELECT 'epoch_valid' AS s, user_id, answered_correctly FROM split WHERE is_epoch_valid),
names AS (SELECT * FROM (VALUES ('train'), ('valid'), ('epoch_valid')) v(s)),
agg AS (
  SELECT s, COUNT(*) AS n_rows, COUNT(DISTINCT user_id) AS n_users,
         CAST(SUM(CASE WHEN answered_correctly = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_correct
  FROM sets GROUP BY s)
SELECT n.s AS split, COALESCE(a.n_rows, 0) AS n_rows, COALESCE(a.n_users, 0) AS n_users,
       COALESCE(a.n_correct, 0) AS n_correct,
       CASE WHEN COALESCE(a.n_rows, 0) > 0 THEN a.n_correct / a.n_rows END AS share_correct
FROM names n LEFT JOIN agg a USING (s)"""


def accuracy_by_part_and_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of right answers per test section in training and hold-out."""
    t = Tables(spark, data_dir)
    split, _, _ = split_questions(t)
    parts = t.questions().select(F.col("question_id").alias("_qid"), "part")
    joined = split.join(parts, F.col("content_id").cast("int") == F.col("_qid"), "left")
    return joined.groupBy("split", "part").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((F.col("answered_correctly") == 1).cast("long")).alias("n_correct"),
    ).withColumn("share_correct", F.col("n_correct") / F.col("n_rows"))


ACCURACY_BY_PART_AND_SPLIT_SQL = SPLIT_CTE + """
SELECT s.split, q.part, COUNT(*) AS n_rows,
       CAST(SUM(CASE WHEN s.answered_correctly = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_correct,
       SUM(CASE WHEN s.answered_correctly = 1 THEN 1 ELSE 0 END) / COUNT(*) AS share_correct
FROM split s LEFT JOIN questions q ON q.question_id = s.content_id
GROUP BY s.split, q.part"""


def holdout_sequence_index(split: DataFrame) -> DataFrame:
    """1-based position of each hold-out row among the user's hold-out rows.

    Only hold-out rows are numbered; ``train_rows`` is a per-user count.
    """
    valid = split.filter(F.col("split") == "valid").select("row_id", "user_id", "timestamp")
    numbered = number_within(valid, "user_id", ["timestamp", "row_id"])
    train_rows = split.filter(F.col("split") == "train").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("train_rows"))
    return numbered.join(train_rows, "user_id", "left").select(
        "row_id", "user_id", (F.col("seq") + F.lit(1)).alias("seq_index"),
        F.coalesce(F.col("train_rows"), F.lit(0)).cast("long").alias("train_rows"))


def holdout_sequence_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each hold-out row among its user's hold-out rows."""
    split, _, _ = split_questions(Tables(spark, data_dir))
    return holdout_sequence_index(split)


HOLDOUT_SEQUENCE_INDEX_SQL = SPLIT_CTE + """
SELECT v.row_id, v.user_id,
       row_number() OVER (PARTITION BY v.user_id ORDER BY v."timestamp", v.row_id) AS seq_index,
       COALESCE((SELECT COUNT(*) FROM split t WHERE t.split = 'train' AND t.user_id = v.user_id), 0)
         AS train_rows
FROM split v WHERE v.split = 'valid'"""


def train_only_question_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question statistics from training rows alone."""
    t = Tables(spark, data_dir)
    split, _, _ = split_questions(t)
    stats = qs.question_stats(split.filter(F.col("split") == "train"))
    return qs.attach_question_stats(t.questions(), stats).select(
        "question_id", "attempts", "difficulty", "popularity")


TRAIN_ONLY_QUESTION_STATS_SQL = SPLIT_CTE + """,
counts AS (
  SELECT CAST(content_id AS INTEGER) AS content_id, COUNT(*) AS attempts,
         SUM(answered_correctly) AS correct
  FROM split WHERE split = 'train' GROUP BY content_id),
stats AS (
  SELECT content_id, attempts, sqrt(1 - correct / attempts) AS difficulty,
         pow(attempts / MAX(attempts) OVER (), 0.25) AS popularity FROM counts)
SELECT q.question_id, COALESCE(s.attempts, 0) AS attempts, COALESCE(s.difficulty, 0) AS difficulty,
       COALESCE(s.popularity, 0) AS popularity
FROM questions q LEFT JOIN stats s ON s.content_id = q.question_id"""


def approx_split_cuts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split cuts from a quantile sketch, with exact row counts for those cuts."""
    q = Tables(spark, data_dir).question_log()
    stats = q.agg(F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("m")).first()
    n_rows = int(stats["n"])
    params = sp.default_params(n_rows, SEED)
    with_vt = sp.virtual_time(q, params.seed, stats["m"])
    cuts = sp.approx_cuts(with_vt, n_rows, params)
    vc, ec = F.lit(cuts.valid_cut), F.lit(cuts.epoch_cut)
    return with_vt.agg(
        F.sum((F.col("vt") > vc).cast("long")).alias("valid_rows"),
        F.sum(((F.col("vt") > vc) & (F.col("vt") < ec)).cast("long")).alias("epoch_valid_rows"),
    ).select(vc.alias("valid_cut"), ec.alias("epoch_cut"),
             F.coalesce("valid_rows", F.lit(0)).alias("valid_rows"),
             F.coalesce("epoch_valid_rows", F.lit(0)).alias("epoch_valid_rows"))
