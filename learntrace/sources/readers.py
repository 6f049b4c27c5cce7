"""Readers for the log and the catalogs, by column name, with typed casts.

Parquet and CSV (with a header row) are accepted.  Columns are selected by
name and cast with ``try_cast`` so a malformed value becomes NULL and is then
caught by validation instead of failing the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learntrace.sources.schemas import (
    INTERACTION_COLUMNS,
    LECTURE_COLUMNS,
    PREDICTION_COLUMNS,
    QUESTION_COLUMNS,
    QUESTION_VECTOR_COLUMNS,
)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a table file or folder; CSV when the path ends in .csv, else Parquet.

    CSV values may be quoted and then hold commas, line breaks and doubled quotes, so one task
    reads a whole file: deliver a large table as many files.  All files of a folder need the same
    header; another one is an error.
    """
    if path.lower().endswith(".csv"):
        return spark.read.csv(path, header=True, multiLine=True, escape='"', enforceSchema=False)
    return spark.read.parquet(path)


def select_typed(df: DataFrame, columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """Pick columns by name (case-insensitive) and cast them to the given types."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [n for n, _ in columns if n.lower() not in by_lower]
    if missing:
        raise ValueError(f"input lacks columns {missing}; has {df.columns}")
    out = []
    for name, dtype in columns:
        src = F.col(f"`{by_lower[name.lower()]}`")
        if df.schema[by_lower[name.lower()]].dataType == dtype:
            out.append(src.alias(name))
        else:
            out.append(src.try_cast(dtype).alias(name))
    return df.select(*out)


def read_interactions(spark: SparkSession, path: str) -> DataFrame:
    """The ten typed log columns, read by name."""
    return select_typed(read_raw(spark, path), INTERACTION_COLUMNS)


def read_questions(spark: SparkSession, path: str, full: bool = True) -> DataFrame:
    """The question catalog; ``full=False`` keeps only ``question_id, part``."""
    df = select_typed(read_raw(spark, path), QUESTION_COLUMNS)
    return df if full else df.select("question_id", "part")


def read_lectures(spark: SparkSession, path: str) -> DataFrame:
    return select_typed(read_raw(spark, path), LECTURE_COLUMNS)


def read_question_vectors(spark: SparkSession, path: str) -> DataFrame:
    return select_typed(read_raw(spark, path), QUESTION_VECTOR_COLUMNS)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return select_typed(read_raw(spark, path), PREDICTION_COLUMNS)


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
