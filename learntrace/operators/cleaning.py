"""Row-level cleaning and projection of the interaction log.

Every log-based job starts from ``clean_log``: NaN elapsed times become NULL
and repeated deliveries of one ``row_id`` (identical copies) are kept once.
The dedupe is a hash aggregate on ``row_id`` with a map-side partial step, so
it never concentrates rows of one user or one question in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NULL where the float value is NaN, otherwise the value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None).cast("float")).otherwise(col)


def distinct_deliveries(log: DataFrame) -> DataFrame:
    """One row per ``row_id``; copies of a delivery are identical in every column."""
    return log.dropDuplicates(["row_id"])


def clean_log(log: DataFrame) -> DataFrame:
    """NaN elapsed time as NULL, repeated deliveries once."""
    return distinct_deliveries(log.withColumn(
        "prior_question_elapsed_time", nan_to_null("prior_question_elapsed_time")))


def questions_only(log: DataFrame) -> DataFrame:
    """Question rows (``content_type_id = 0``)."""
    return log.filter(F.col("content_type_id") == 0)


def reserve_ids(df: DataFrame, offsets: dict[str, int]) -> DataFrame:
    """Shift id columns to free low tokens: 0 is padding and 1 is start.

    ``{"content_id": 2, "part": 1}`` gives question tokens ``id + 2`` and
    part tokens ``part + 1``.  Values are widened to int first so a
    ``smallint`` id never overflows.
    """
    return df.withColumns({
        name: (F.col(name).cast("int") + F.lit(shift)) for name, shift in offsets.items()
    })


def elapsed_seconds(c: Column | str) -> Column:
    """Prior elapsed milliseconds as seconds (double); missing or NaN gives 0."""
    col = F.col(c) if isinstance(c, str) else c
    col = col.cast("double")
    return F.coalesce(F.nanvl(col, F.lit(0.0)), F.lit(0.0)) / F.lit(1000.0)
