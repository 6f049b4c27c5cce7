"""Batch scoring of sequence examples with a scorer supplied by the caller.

The scorer sees batches of ``B x W`` NumPy arrays (one per example column) and
returns ``B x W`` logits, so a sequence model trained elsewhere can run on every
executor.  ``B`` is the batch size asked for, whatever the size of the Arrow
batches that the examples arrive in; only a task's last batch may be smaller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Scorer = Callable[[dict[str, np.ndarray]], np.ndarray]

EXAMPLE_COLUMNS = ["input_ids", "category_ids", "timestamp", "elapsed_time", "response_ids",
                   "attention_mask", "decoder_attention_mask"]


def stand_in_scorer(arrays: dict[str, np.ndarray]) -> np.ndarray:
    """A fixed linear scorer for checking the scoring path: ((id mod 7) - 3) / 2."""
    return ((arrays["input_ids"] % 7) - 3) / 2.0


def _matrix(column: pa.Array) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    width = len(lists[0]) if len(lists) else 0
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def cut_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The same rows in tables of ``size`` rows, the last one smaller."""
    waiting: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        start = 0
        while count + batch.num_rows - start >= size:
            waiting.append(batch.slice(start, size - count))
            start += size - count
            yield pa.Table.from_batches(waiting)
            waiting, count = [], 0
        if start < batch.num_rows:
            waiting.append(batch.slice(start))
            count += batch.num_rows - start
    if waiting:
        yield pa.Table.from_batches(waiting)


def slot_logits(scorer: Scorer, batch: pa.Table, columns: list[str]) -> np.ndarray:
    """The scorer's logits for one batch, one row per example."""
    return np.asarray(scorer({c: _matrix(batch.column(c)) for c in columns}), dtype=np.float64)


def score_examples(examples: DataFrame, scorer: Scorer, key: str = "row_id",
                   columns: list[str] | None = None, batch_size: int = 128) -> DataFrame:
    """``(key, slot, logit)`` for every slot of every example."""
    cols = columns or EXAMPLE_COLUMNS
    key_type = examples.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_batches(batches, batch_size):
            logits = slot_logits(scorer, batch, cols)
            width = logits.shape[1]
            keys = batch.column(key).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(keys, width)),
                 pa.array(np.tile(np.arange(width, dtype=np.int32), batch.num_rows)),
                 pa.array(logits.reshape(-1))],
                names=[key, "slot", "logit"])

    schema = f"{key} {key_type}, slot int, logit double"
    return examples.select(key, *cols).mapInArrow(run, schema)


def target_probabilities(examples: DataFrame, scorer: Scorer, batch_size: int = 128) -> DataFrame:
    """``row_id, label, probability``: the chance of a right answer in each example's last real slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_batches(batches, batch_size):
            logits = slot_logits(scorer, batch, EXAMPLE_COLUMNS)
            last = _matrix(batch.column("decoder_attention_mask")).sum(axis=1).astype(int) - 1
            z = logits[np.arange(len(logits)), last]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id").combine_chunks(), batch.column("label").combine_chunks(),
                 pa.array(0.5 * (1 + np.tanh(0.5 * z)))], names=["row_id", "label", "probability"])

    return examples.select("row_id", "label", *EXAMPLE_COLUMNS).mapInArrow(
        run, "row_id long, label int, probability double")


def answer_balance_scorer(arrays: dict[str, np.ndarray]) -> np.ndarray:
    """A fixed scorer without a model: right less wrong answers so far, over their number plus 1."""
    right = np.cumsum(arrays["response_ids"] == 3, axis=1)
    wrong = np.cumsum(arrays["response_ids"] == 2, axis=1)
    return (right - wrong) / (right + wrong + 1)
