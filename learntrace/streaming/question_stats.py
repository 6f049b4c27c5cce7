"""Question difficulty and popularity kept current as answers arrive.

Question rows are deduplicated on ``row_id`` with streaming state, then
counted per ``content_id`` in a stateful aggregate (bounded by the id
domain).  Each micro-batch appends the changed counts, tagged with its batch
id, to an update table; replaying a batch after a failure appends identical
rows, which readers collapse.  Difficulty and popularity are derived when
reading, since popularity depends on the largest count at that moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from learntrace.operators import questions as qs
from learntrace.streaming.sources import read_log_stream, use_rocksdb_state


def start_question_stats(spark: SparkSession, source: str, root: str,
                         file_glob: str | None = None,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    use_rocksdb_state(spark)
    stream = read_log_stream(spark, source, file_glob, max_files_per_trigger)
    rows = stream.filter(F.col("content_type_id") == 0).select(
        "row_id", "content_id", "answered_correctly").dropDuplicates(["row_id"])
    counts = rows.groupBy(F.col("content_id").cast("int").alias("content_id")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.col("answered_correctly").cast("long")).alias("correct"))

    def append_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append") \
            .parquet(f"{root}/updates")

    writer = (counts.writeStream.outputMode("update").foreachBatch(append_updates)
              .option("checkpointLocation", f"{root}/_checkpoints/question_stats"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_question_stats(spark: SparkSession, root: str) -> DataFrame:
    """Latest counts per question with difficulty and popularity."""
    updates = spark.read.schema(
        "content_id int, attempts bigint, correct bigint, batch_id bigint"
    ).parquet(f"{root}/updates")
    latest = updates.groupBy("content_id").agg(
        F.max(F.struct("batch_id", "attempts", "correct")).alias("u"))
    everything = Window.partitionBy()
    return latest.select(
        "content_id", F.col("u.attempts").alias("attempts"), F.col("u.correct").alias("correct"),
        qs.difficulty(F.col("u.correct"), F.col("u.attempts")).alias("difficulty"),
        qs.popularity(F.col("u.attempts"), F.max("u.attempts").over(everything))
        .alias("popularity"))


def run_question_stats(spark: SparkSession, source: str, root: str,
                       file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    start_question_stats(spark, source, root, file_glob, max_files_per_trigger).awaitTermination()
    return current_question_stats(spark, root)
