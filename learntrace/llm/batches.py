"""Run functions on whole texts in Arrow batches, with bounded memory.

``map_texts`` hands a function slices of at most ``SLICE_CHARS`` characters (or
a single longer text), so that memory does not depend on how many rows an Arrow
batch holds.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_CHARS = 1_000_000


def text_slices(batch: pa.RecordBatch, text: str = "text",
                limit: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Split a batch into pieces of at most ``limit`` characters, at least one row each."""
    column = pc.fill_null(batch.column(text), "")
    lengths = pc.utf8_length(column).to_pylist()
    start, total = 0, 0
    for row, length in enumerate(lengths):
        if row > start and total + length > limit:
            yield batch.slice(start, row - start), column.slice(start, row - start).to_pylist()
            start, total = row, 0
        total += length
    if start < len(lengths):
        yield batch.slice(start), column.slice(start).to_pylist()


def free_name(name: str, taken: list[str]) -> str:
    """``name``, with as many underscores as it takes to differ from the names taken."""
    while name.lower() in map(str.lower, taken):
        name += "_"
    return name


def keep_rows(docs: DataFrame, kept: DataFrame, text_key: Column) -> DataFrame:
    """The rows of ``docs`` listed in ``kept`` by id and text key, once each.

    ``kept`` has two columns, ids and keys; ``text_key`` computes the key of a row of ``docs``.
    """
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                       docs["doc_id"].alias("id"), text_key.alias("key"))
    kept = kept.toDF("kept_id", "kept_key")
    same = rows["id"].eqNullSafe(kept["kept_id"]) & rows["key"].eqNullSafe(kept["kept_key"])
    copies = Window.partitionBy("id", "key").orderBy(F.lit(0))
    return (rows.join(kept, same, "left_semi").withColumn("copy", F.row_number().over(copies))
            .where("copy = 1").select("row.*"))


def map_texts(docs: DataFrame, function: Callable[[list[str]], dict[str, pa.Array]],
              new_columns: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the columns that ``function`` returns for a list of texts.

    The result holds the columns ``keep`` of ``docs``, followed by ``new_columns``
    (a DDL string), whose names must differ from the kept ones.
    """
    keep = keep or []
    name = free_name("text", keep)
    source = docs.select(*[docs[f"`{c}`"] for c in keep],
                         docs[f"`{text}`"].cast("string").alias(name))
    kept = source.select(*[source[f"`{c}`"] for c in keep]).schema
    added = docs.sparkSession.createDataFrame([], new_columns).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, name):
                new = function(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(keep))] + [new[f.name] for f in added],
                    names=keep + [f.name for f in added])

    out = type(kept)(list(kept.fields) + list(added.fields))
    return source.mapInArrow(run, out)
