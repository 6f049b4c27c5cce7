"""Streaming ingest of the answer log with exactly-once output.

Two queries read the same source, each with its own checkpoint:

* clean rows: valid rows, deduplicated on ``row_id`` with streaming state
  (kept for every id seen, so copies are dropped however far apart they
  arrive), appended to a Parquet file sink;
* quarantine: invalid rows, appended to a second file sink.

File sinks commit each micro-batch through their metadata log, and sources
and state are checkpointed, so a query stopped at any point and restarted
with the same checkpoint neither loses nor repeats rows.  Readers must read
the sink folders with Spark, which honours the metadata log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from learntrace.sources.schemas import INTERACTION_COLUMNS, INTERACTION_SCHEMA
from learntrace.streaming.sources import read_log_stream, use_rocksdb_state

LOG_COLUMNS = [n for n, _ in INTERACTION_COLUMNS]


@dataclass
class IngestPaths:
    """Where a streaming ingest keeps its outputs and checkpoints."""
    root: str

    @property
    def clean(self) -> str:
        return f"{self.root}/clean"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def start_ingest(spark: SparkSession, source: str, paths: IngestPaths,
                 file_glob: str | None = None, max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> list[StreamingQuery]:
    """Start the clean and quarantine queries; ``available_now`` stops them once
    every file present at start has been processed."""
    use_rocksdb_state(spark)
    stream = read_log_stream(spark, source, file_glob, max_files_per_trigger)
    clean = stream.filter(F.col("reason").isNull()).select(*LOG_COLUMNS) \
        .dropDuplicates(["row_id"])
    bad = stream.filter(F.col("reason").isNotNull())
    queries = []
    for df, path, name in [(clean, paths.clean, "clean"), (bad, paths.quarantine, "quarantine")]:
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("path", path).option("checkpointLocation", paths.checkpoint(name)))
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.queryName(f"ingest_{name}_{abs(hash(paths.root))}").start())
    return queries


def run_ingest(spark: SparkSession, source: str, paths: IngestPaths,
               file_glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available now and return the clean table."""
    for q in start_ingest(spark, source, paths, file_glob, max_files_per_trigger):
        q.awaitTermination()
    return spark.read.schema(INTERACTION_SCHEMA).parquet(paths.clean)
