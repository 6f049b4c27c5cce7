"""Ingest jobs: read by column name, validate, dedupe and write typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learntrace.sources import ingest
from learntrace.sources.readers import table_path
from learntrace.session import new_output_dir


def ingest_interaction_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean log table: valid rows once per row_id; invalid rows quarantined."""
    out = new_output_dir(spark, "ingest_interactions")
    return ingest.ingest_interactions(spark, table_path(data_dir, "interactions"), out).clean


INGEST_INTERACTION_LOG_SQL = """
SELECT row_id, "timestamp", user_id, content_id, content_type_id, task_container_id,
       user_answer, answered_correctly,
       CASE WHEN isnan(prior_question_elapsed_time) THEN NULL
            ELSE prior_question_elapsed_time END AS prior_question_elapsed_time,
       prior_question_had_explanation
FROM interactions
WHERE row_id IS NOT NULL AND "timestamp" IS NOT NULL AND user_id IS NOT NULL
  AND content_id IS NOT NULL AND task_container_id IS NOT NULL
  AND content_type_id IN (0, 1) AND "timestamp" >= 0
  AND ((content_type_id = 0 AND answered_correctly IN (0, 1) AND user_answer BETWEEN 0 AND 3)
       OR (content_type_id = 1 AND answered_correctly = -1 AND user_answer = -1))
QUALIFY row_number() OVER (PARTITION BY row_id) = 1"""


def ingest_question_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed question catalog; rows failing the checks are quarantined."""
    out = new_output_dir(spark, "ingest_questions")
    return ingest.ingest_questions(spark, table_path(data_dir, "questions"), out).clean


INGEST_QUESTION_CATALOG_SQL = """
SELECT CAST(question_id AS INTEGER) AS question_id, CAST(bundle_id AS INTEGER) AS bundle_id,
       CAST(correct_answer AS INTEGER) AS correct_answer, CAST(part AS INTEGER) AS part, tags
FROM questions
WHERE question_id IS NOT NULL AND bundle_id IS NOT NULL AND correct_answer BETWEEN 0 AND 3
  AND part BETWEEN 1 AND 7
  AND question_id IN (SELECT question_id FROM questions GROUP BY question_id HAVING COUNT(*) = 1)"""


def ingest_lecture_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lecture catalog; rows failing the checks are quarantined."""
    out = new_output_dir(spark, "ingest_lectures")
    return ingest.ingest_lectures(spark, table_path(data_dir, "lectures"), out).clean


INGEST_LECTURE_CATALOG_SQL = """
SELECT CAST(lecture_id AS INTEGER) AS lecture_id, CAST(tag AS INTEGER) AS tag,
       CAST(part AS INTEGER) AS part, type_of
FROM lectures
WHERE lecture_id IS NOT NULL AND tag IS NOT NULL AND type_of IS NOT NULL AND part BETWEEN 1 AND 7
  AND lecture_id IN (SELECT lecture_id FROM lectures GROUP BY lecture_id HAVING COUNT(*) = 1)"""
