"""Time since the user's previous bundle, maintained while rows arrive.

Per user, streaming state holds the user's bundles (timestamp, container,
smallest row id) and their current lags.  A late row can create a bundle
between two known ones or lower a bundle's smallest row id, so each
micro-batch recomputes the user's lags and emits the bundles whose lag is
new or changed; the updates are appended with their batch id.  Repeated
deliveries cannot change a bundle, so they need no extra state.  A second
query appends each row's bundle key.  The current lag of a row is its
bundle's latest update.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from learntrace.streaming.sources import read_log_stream, use_rocksdb_state

STATE_SCHEMA = ("ts array<bigint>, tc array<int>, first_row array<bigint>, "
                "lag array<bigint>")
OUTPUT_SCHEMA = "user_id int, timestamp bigint, task_container_id int, time_lag bigint"


def update_user(key: tuple, batches: Iterator[pd.DataFrame],
                state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge this batch's rows into the user's bundles and emit changed lags."""
    parts = [tuple(b[c].to_numpy() for c in ("timestamp", "task_container_id", "row_id")) for b in batches]
    arrived = sum(len(p[0]) for p in parts)
    *known, known_lag = map(np.array, state.get) if state.exists else ([],) * 4
    ts, tc, first_row = (np.concatenate([*some]).astype(np.int64) for some in zip(known, *parts))
    lag = np.concatenate([known_lag, np.full(arrived, -1)]).astype(np.int64)
    # Rows of a bundle side by side, the smallest row id first.
    order = np.lexsort((first_row, tc, ts))
    ts, tc, first_row = ts[order], tc[order], first_row[order]
    starts = np.flatnonzero(np.append(True, (np.diff(ts) != 0) | (np.diff(tc) != 0)))
    before = np.maximum.reduceat(lag[order], starts)  # -1: the bundle is new
    ts, tc, first_row = ts[starts], tc[starts], first_row[starts]
    order = np.lexsort((first_row, ts))
    ts, tc, first_row, before = ts[order], tc[order], first_row[order], before[order]
    lag = np.diff(ts, prepend=ts[0])
    state.update((ts.tolist(), tc.tolist(), first_row.tolist(), lag.tolist()))
    changed = lag != before
    yield pd.DataFrame({
        "user_id": np.full(changed.sum(), key[0], dtype=np.int32), "timestamp": ts[changed],
        "task_container_id": tc[changed].astype(np.int32), "time_lag": lag[changed]})


def start_time_lag(spark: SparkSession, source: str, root: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None,
                   available_now: bool = True) -> list[StreamingQuery]:
    use_rocksdb_state(spark)
    stream = read_log_stream(spark, source, file_glob, max_files_per_trigger).select(
        "row_id", "user_id", "timestamp",
        F.col("task_container_id").cast("int").alias("task_container_id"))
    lags = stream.dropna().groupBy("user_id").applyInPandasWithState(
        update_user, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)

    def append_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append") \
            .parquet(f"{root}/bundle_lags")

    queries = []
    w1 = (lags.writeStream.outputMode("update").foreachBatch(append_updates)
          .option("checkpointLocation", f"{root}/_checkpoints/bundle_lags"))
    w2 = (stream.writeStream.format("parquet").outputMode("append")
          .option("path", f"{root}/rows").option("checkpointLocation", f"{root}/_checkpoints/rows"))
    for w in (w1, w2):
        queries.append((w.trigger(availableNow=True) if available_now else w).start())
    return queries


def current_time_lag(spark: SparkSession, root: str) -> DataFrame:
    """``(row_id, time_lag)`` from each row's bundle's latest update."""
    rows = spark.read.schema(
        "row_id bigint, user_id int, timestamp bigint, task_container_id int"
    ).parquet(f"{root}/rows").dropDuplicates(["row_id"])
    updates = spark.read.schema(OUTPUT_SCHEMA + ", batch_id bigint").parquet(
        f"{root}/bundle_lags")
    key = ["user_id", "timestamp", "task_container_id"]
    latest = updates.groupBy(*key).agg(F.max(F.struct("batch_id", "time_lag")).alias("u"))
    return rows.join(latest, key).select("row_id", F.col("u.time_lag").alias("time_lag"))


def run_time_lag(spark: SparkSession, source: str, root: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    for q in start_time_lag(spark, source, root, file_glob, max_files_per_trigger):
        q.awaitTermination()
    return current_time_lag(spark, root)
