"""Jobs over the question and lecture catalogs, with their reference SQL.

Each ``*_job(spark, data_dir)`` reads the tables of ``data_dir`` and returns
the result as a DataFrame.  The ``*_SQL`` constants state the same results
in DuckDB SQL over views named like the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learntrace.operators import catalog as cat
from learntrace.operators import questions as qs
from learntrace.plans.tables import CLEAN_LOG_CTE, Tables


def question_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difficulty and popularity of every answered question over the whole log."""
    return qs.question_stats(Tables(spark, data_dir).question_log())


QUESTION_STATS_SQL = CLEAN_LOG_CTE + """,
counts AS (
  SELECT CAST(content_id AS INTEGER) AS content_id, COUNT(*) AS attempts,
         CAST(SUM(answered_correctly) AS BIGINT) AS correct
  FROM log WHERE content_type_id = 0 GROUP BY content_id)
SELECT content_id, attempts, correct,
       sqrt(1 - correct / attempts) AS difficulty,
       pow(attempts / MAX(attempts) OVER (), 0.25) AS popularity
FROM counts"""


def questions_with_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question catalog with difficulty and popularity; never-answered questions get 0."""
    t = Tables(spark, data_dir)
    return qs.attach_question_stats(t.questions(), qs.question_stats(t.question_log())).select(
        "question_id", "part", "attempts", "difficulty", "popularity")


QUESTIONS_WITH_STATS_SQL = "WITH stats AS (" + QUESTION_STATS_SQL + """)
SELECT q.question_id, q.part, COALESCE(s.attempts, 0) AS attempts,
       COALESCE(s.difficulty, 0) AS difficulty, COALESCE(s.popularity, 0) AS popularity
FROM questions q LEFT JOIN stats s ON s.content_id = q.question_id"""


def parse_question_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's tag string as an ordered list of tag + 1 tokens."""
    return qs.parse_tags(Tables(spark, data_dir).questions())


PARSE_QUESTION_TAGS_SQL = """
SELECT question_id,
       COALESCE(list_transform(
         list_filter(regexp_split_to_array(COALESCE(tags, ''), '\\s+'), lambda x: x <> ''),
         lambda x: CAST(x AS INTEGER) + 1), []::INTEGER[]) AS tags
FROM questions"""


def pad_question_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag lists left-padded with zeros to the catalog's longest list."""
    return qs.pad_tags(qs.parse_tags(Tables(spark, data_dir).questions()))


PAD_QUESTION_TAGS_SQL = "WITH parsed AS (" + PARSE_QUESTION_TAGS_SQL + """)
SELECT question_id,
       list_concat(list_transform(range(CAST(MAX(len(tags)) OVER () - len(tags) AS BIGINT)),
                                  lambda x: 0), tags) AS padded_tags
FROM parsed"""


def tag_difficulty_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, right answers and difficulty per question tag."""
    t = Tables(spark, data_dir)
    return qs.tag_difficulty(t.question_log(), t.questions())


TAG_DIFFICULTY_SQL = CLEAN_LOG_CTE + """,
tagged AS (
  SELECT l.content_id, l.answered_correctly, u.tag
  FROM log l JOIN questions q ON q.question_id = l.content_id
  CROSS JOIN LATERAL (
    SELECT DISTINCT CAST(x AS INTEGER) AS tag
    FROM unnest(regexp_split_to_array(COALESCE(q.tags, ''), '\\s+')) t(x) WHERE x <> '') u
  WHERE l.content_type_id = 0)
SELECT tag, COUNT(DISTINCT content_id) AS n_questions, COUNT(*) AS attempts,
       CAST(SUM(answered_correctly) AS BIGINT) AS correct,
       sqrt(1 - CAST(SUM(answered_correctly) AS BIGINT) / COUNT(*)) AS difficulty
FROM tagged GROUP BY tag"""


def question_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question dimension: dense codes, answer key, part, padded tags, statistics."""
    t = Tables(spark, data_dir)
    return qs.question_dimension(t.questions(), qs.question_stats(t.question_log()))


QUESTION_DIMENSION_SQL = "WITH padded AS (" + PAD_QUESTION_TAGS_SQL + \
    "), stats AS (" + QUESTIONS_WITH_STATS_SQL + """)
SELECT q.question_id,
       CAST(dense_rank() OVER (ORDER BY q.question_id) - 1 AS INTEGER) AS encoded_question_id,
       CAST(dense_rank() OVER (ORDER BY q.bundle_id) - 1 AS INTEGER) AS encoded_bundle_id,
       q.correct_answer, q.part, p.padded_tags AS tags, s.difficulty, s.popularity
FROM questions q JOIN padded p USING (question_id) JOIN stats s USING (question_id)"""


def label_encode_lecture_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense codes of lecture ids, tags and kinds in sorted order of their values."""
    return cat.encode_lectures(Tables(spark, data_dir).lectures())


LABEL_ENCODE_LECTURE_FIELDS_SQL = """
SELECT lecture_id,
       CAST(dense_rank() OVER (ORDER BY lecture_id) - 1 AS INTEGER) AS encoded_lecture_id,
       CAST(dense_rank() OVER (ORDER BY tag) - 1 AS INTEGER) AS encoded_tag,
       CAST(dense_rank() OVER (ORDER BY type_of) - 1 AS INTEGER) AS encoded_type_of,
       part
FROM lectures"""


def content_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One numbering for questions, then lectures."""
    t = Tables(spark, data_dir)
    return cat.content_catalog(t.questions(), t.lectures())


CONTENT_CATALOG_SQL = """
WITH both_kinds AS (
  SELECT question_id AS content_id, 0 AS content_type_id FROM questions
  UNION ALL
  SELECT lecture_id AS content_id, 1 AS content_type_id FROM lectures)
SELECT CAST(content_id AS INTEGER) AS content_id, CAST(content_type_id AS INTEGER) AS content_type_id,
       CAST(row_number() OVER (ORDER BY content_type_id, content_id) - 1 AS INTEGER)
         AS encoded_content_id
FROM both_kinds"""


def attach_encoded_content_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with the shared content number in place of content id and type."""
    t = Tables(spark, data_dir)
    return cat.attach_encoded_content_id(t.log(), cat.content_catalog(t.questions(),
                                                                      t.lectures()))


ATTACH_ENCODED_CONTENT_ID_SQL = CLEAN_LOG_CTE + ", catalog AS (" + CONTENT_CATALOG_SQL + """)
SELECT l.row_id, l.user_id, l."timestamp", CAST(l.answered_correctly AS INTEGER) AS answered_correctly,
       c.encoded_content_id
FROM log l LEFT JOIN catalog c
  ON c.content_id = l.content_id AND c.content_type_id = l.content_type_id"""

