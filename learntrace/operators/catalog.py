"""Content catalogs: dense codes for lectures and one numbering for all content.

Catalogs are bounded dimension tables, so numbering them with a window
without partitioning is cheap; the log is only ever joined to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learntrace.operators.questions import dense_code


def label_encode(df: DataFrame, col: str, out: str) -> DataFrame:
    """Map the sorted distinct values of ``col`` to ``0..k-1`` (numbers by value,
    strings by code point, case and white space significant)."""
    return df.withColumn(out, dense_code(col))


def encode_lectures(lectures: DataFrame) -> DataFrame:
    """Lecture dimension with dense codes for id, tag and kind; part unchanged."""
    out = lectures
    for col, name in [("lecture_id", "encoded_lecture_id"), ("tag", "encoded_tag"),
                      ("type_of", "encoded_type_of")]:
        out = label_encode(out, col, name)
    return out.select("lecture_id", "encoded_lecture_id", "encoded_tag",
                      "encoded_type_of", "part")


def content_catalog(questions: DataFrame, lectures: DataFrame) -> DataFrame:
    """Questions then lectures, numbered 0.. in ``(content_type_id, content_id)`` order."""
    both = questions.select(F.col("question_id").cast("int").alias("content_id"),
                            F.lit(0).alias("content_type_id")).unionByName(
        lectures.select(F.col("lecture_id").cast("int").alias("content_id"),
                        F.lit(1).alias("content_type_id")))
    order = Window.orderBy("content_type_id", "content_id")
    return both.select("content_id", "content_type_id",
                       (F.row_number().over(order) - 1).cast("int").alias("encoded_content_id"))


def attach_encoded_content_id(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace ``(content_id, content_type_id)`` with the shared content number.

    Content missing from the catalog gets NULL.  The container id is dropped too.
    """
    keyed = log.select(
        "row_id", "user_id", "timestamp",
        F.col("answered_correctly").cast("int").alias("answered_correctly"),
        F.col("content_id").cast("int").alias("content_id"),
        F.col("content_type_id").cast("int").alias("content_type_id"))
    return keyed.join(catalog, ["content_id", "content_type_id"], "left").select(
        "row_id", "user_id", "timestamp", "answered_correctly", "encoded_content_id")
