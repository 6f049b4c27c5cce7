"""Loading the input tables of a data folder, and the shared SQL preamble.

A data folder holds one Parquet table per name: ``interactions``,
``questions``, ``lectures``, ``question_vectors`` and ``predictions``.
Every reader selects columns by name with typed casts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learntrace.operators.cleaning import clean_log, questions_only
from learntrace.sources.readers import (
    read_interactions,
    read_lectures,
    read_predictions,
    read_question_vectors,
    read_questions,
    table_path,
)


class Tables:
    """Typed access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def raw_log(self) -> DataFrame:
        return read_interactions(self.spark, self.path("interactions"))

    def log(self) -> DataFrame:
        """The log with NaN elapsed times as NULL and repeated deliveries once."""
        return clean_log(self.raw_log())

    def question_log(self) -> DataFrame:
        """Question rows of the cleaned log.

        The filter runs before the dedupe, so it reaches the Parquet scan and
        lecture rows never enter the shuffle; copies of a delivery are
        identical, so filtering first gives the same rows.
        """
        return clean_log(questions_only(self.raw_log()))

    def questions(self) -> DataFrame:
        return read_questions(self.spark, self.path("questions"))

    def lectures(self) -> DataFrame:
        return read_lectures(self.spark, self.path("lectures"))

    def question_vectors(self) -> DataFrame:
        return read_question_vectors(self.spark, self.path("question_vectors"))

    def predictions(self) -> DataFrame:
        return read_predictions(self.spark, self.path("predictions"))


# Reference SQL (DuckDB) for the cleaned log: NaN elapsed time as NULL and one
# row per row_id.  Query SQL below builds on this common table expression.
CLEAN_LOG_CTE = """
WITH log AS (
  SELECT row_id, "timestamp", user_id, content_id, content_type_id, task_container_id,
         user_answer, answered_correctly,
         CASE WHEN isnan(prior_question_elapsed_time) THEN NULL
              ELSE prior_question_elapsed_time END AS prior_question_elapsed_time,
         prior_question_had_explanation
  FROM interactions
  QUALIFY row_number() OVER (PARTITION BY row_id) = 1
)"""
