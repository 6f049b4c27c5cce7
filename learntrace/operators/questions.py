"""Question statistics and the question dimension.

Statistics are a hash aggregate per ``content_id`` (map-side partial counts
first, so a question holding a large share of the log costs one partial row
per task).  The catalogs are bounded dimension tables, which joins with
the log broadcast (``answerable``).  Catalog-wide values
(largest attempts, longest tag list, dense codes) use a window without
partitioning only over those bounded tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learntrace.operators.cleaning import questions_only


def _whole_table() -> Window:
    """Window over a whole bounded table (catalog or per-question counts)."""
    return Window.partitionBy()


def answerable(catalog: DataFrame, key: str = "question_id") -> DataFrame:
    """Rows that the log can refer to: its content ids have 16 bits, so every task can hold them all."""
    return catalog.where(F.col(key).between(-(1 << 15), (1 << 15) - 1))


def answer_counts(log: DataFrame) -> DataFrame:
    """``(content_id, attempts, correct)`` over question rows; repeats count."""
    return (
        questions_only(log)
        .groupBy(F.col("content_id").cast("int").alias("content_id"))
        .agg(F.count(F.lit(1)).alias("attempts"),
             F.sum(F.col("answered_correctly").cast("long")).alias("correct"))
    )


def difficulty(correct: Column, attempts: Column) -> Column:
    """``sqrt(1 - correct / attempts)``: 0 when always right, 1 when never."""
    return F.sqrt(F.lit(1.0) - correct.cast("double") / attempts.cast("double"))


def popularity(attempts: Column, max_attempts: Column) -> Column:
    """``(attempts / largest attempts) ^ 0.25``; the most answered question has 1."""
    return F.pow(attempts.cast("double") / max_attempts.cast("double"), F.lit(0.25))


def question_stats(log: DataFrame) -> DataFrame:
    """Difficulty and popularity of every answered ``content_id`` (unshifted ids).

    The per-question table is bounded by the id domain, so the largest
    attempts is a window over it.
    """
    counts = answer_counts(log)
    return counts.select(
        "content_id", "attempts", "correct",
        difficulty(F.col("correct"), F.col("attempts")).alias("difficulty"),
        popularity(F.col("attempts"), F.max("attempts").over(_whole_table())).alias("popularity"),
    )


def attach_question_stats(questions: DataFrame, stats: DataFrame) -> DataFrame:
    """Catalog rows with attempts, difficulty and popularity; 0 when never answered."""
    joined = questions.join(
        stats.select(F.col("content_id").alias("question_id"), "attempts", "correct",
                     "difficulty", "popularity"),
        "question_id", "left")
    return joined.fillna({"attempts": 0, "correct": 0, "difficulty": 0.0, "popularity": 0.0})


def split_tags(tags: Column) -> Column:
    """Tag strings as a list of integers, split on runs of white space.

    NULL, empty and all-blank strings give an empty list; order is kept.
    """
    parts = F.filter(F.split(F.coalesce(tags, F.lit("")), r"\s+"), lambda x: x != F.lit(""))
    return F.transform(parts, lambda x: x.cast("int"))


def parse_tags(questions: DataFrame) -> DataFrame:
    """``(question_id, tags)`` with each tag shifted by one (0 stays padding)."""
    return questions.select(
        "question_id",
        F.transform(split_tags(F.col("tags")), lambda x: x + F.lit(1)).alias("tags"))


def pad_tags(parsed: DataFrame, tags_col: str = "tags", out: str = "padded_tags") -> DataFrame:
    """Left-pad every tag list with zeros to the catalog's longest list."""
    longest = F.max(F.size(tags_col)).over(_whole_table())
    padded = F.concat(F.array_repeat(F.lit(0), (longest - F.size(tags_col)).cast("int")),
                      F.col(tags_col))
    result = parsed.withColumn(out, padded)
    return result if out == tags_col else result.drop(tags_col)


def dense_code(col: str) -> Column:
    """0-based rank of a value among the distinct values of a bounded table."""
    return (F.dense_rank().over(Window.orderBy(F.col(col))) - 1).cast("int")


def tag_difficulty(log: DataFrame, questions: DataFrame) -> DataFrame:
    """Attempts, right answers and difficulty per (unshifted) question tag.

    Counts are aggregated per question first and only then spread over the
    question's distinct tags, so the log is never multiplied by tag counts.
    Rows of questions missing from the catalog are dropped.
    """
    per_question = answer_counts(log)
    tagged = per_question.join(
        questions.select(F.col("question_id").alias("content_id"),
                         F.array_distinct(split_tags(F.col("tags"))).alias("tag_list")),
        "content_id", "inner")
    exploded = tagged.select("content_id", "attempts", "correct",
                             F.explode("tag_list").alias("tag"))
    agg = exploded.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_questions"),
        F.sum("attempts").alias("attempts"),
        F.sum("correct").alias("correct"))
    return agg.select(
        F.col("tag").cast("int").alias("tag"), "n_questions", "attempts", "correct",
        difficulty(F.col("correct"), F.col("attempts")).alias("difficulty"))


def question_dimension(questions: DataFrame, stats: DataFrame) -> DataFrame:
    """Encoded question and bundle ids, answer key, part, padded tags, statistics."""
    padded = pad_tags(parse_tags(questions)).select(
        "question_id", F.col("padded_tags").alias("tags"))
    with_stats = attach_question_stats(questions.select(
        "question_id", "bundle_id", "correct_answer", "part"), stats)
    return with_stats.join(padded, "question_id", "left").select(
        "question_id",
        dense_code("question_id").alias("encoded_question_id"),
        dense_code("bundle_id").alias("encoded_bundle_id"),
        "correct_answer", "part", "tags", "difficulty", "popularity")
