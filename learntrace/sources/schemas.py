"""Typed schemas of the input tables.

Columns are always matched by name and cast to these types, never applied by
position: a CSV schema given to Spark is applied positionally, which silently
reads the wrong column when the file's column order differs.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The interaction log: one row per answer to a question or per lecture view.
INTERACTION_COLUMNS: list[tuple[str, T.DataType]] = [
    ("row_id", T.LongType()),
    ("timestamp", T.LongType()),
    ("user_id", T.IntegerType()),
    ("content_id", T.ShortType()),
    ("content_type_id", T.ByteType()),
    ("task_container_id", T.ShortType()),
    ("user_answer", T.ByteType()),
    ("answered_correctly", T.ByteType()),
    ("prior_question_elapsed_time", T.FloatType()),
    ("prior_question_had_explanation", T.BooleanType()),
]

QUESTION_COLUMNS: list[tuple[str, T.DataType]] = [
    ("question_id", T.IntegerType()),
    ("bundle_id", T.IntegerType()),
    ("correct_answer", T.IntegerType()),
    ("part", T.IntegerType()),
    ("tags", T.StringType()),
]

LECTURE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("lecture_id", T.IntegerType()),
    ("tag", T.IntegerType()),
    ("part", T.IntegerType()),
    ("type_of", T.StringType()),
]

QUESTION_VECTOR_COLUMNS: list[tuple[str, T.DataType]] = [
    ("question_id", T.IntegerType()),
    ("vector", T.ArrayType(T.FloatType())),
]

PREDICTION_COLUMNS: list[tuple[str, T.DataType]] = [
    ("row_id", T.LongType()),
    ("run_name", T.StringType()),
    ("epoch", T.IntegerType()),
    ("probability", T.DoubleType()),
]


def struct_of(columns: list[tuple[str, T.DataType]], nullable: bool = True) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t in columns])


INTERACTION_SCHEMA = struct_of(INTERACTION_COLUMNS)
QUESTION_SCHEMA = struct_of(QUESTION_COLUMNS)
LECTURE_SCHEMA = struct_of(LECTURE_COLUMNS)

# Columns of the interaction log that a valid row never leaves empty.
INTERACTION_REQUIRED = [
    "row_id", "timestamp", "user_id", "content_id", "content_type_id",
    "task_container_id", "user_answer", "answered_correctly",
]
