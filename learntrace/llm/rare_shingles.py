"""Exact search for similar sets that share one of their rarest elements.

All sets are sorted by one order, rare elements first.  Two sets whose similarity reaches the
threshold must share many elements, so the first one that they share stands near the start of
both.  How near depends on both sizes: of two sets of nearly the same size only the first ninth
can hold it at 0.8.  The smaller set is listed under its first elements; the larger one looks
each of its elements up, for just those sizes whose sets could still share enough from there on.
Members of a crowded group differ in rare elements, so they don't meet at the common ones.

The order is by counts in a table of fixed size, where elements that fall together count as
one.  That only makes the order less sharp; no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learntrace.session import materialize

COUNT_BITS = 20
LEVEL = np.log(1.02)  # sizes within 2% share a level


def count_slots(elements: np.ndarray) -> np.ndarray:
    """The place of each hashed element in the table of counts."""
    return (elements >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def element_counts(sets: DataFrame) -> np.ndarray:
    """How many sets hold the elements of each slot, for the column ``elements``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for part in batch.column(0):
                np.add.at(total, count_slots(np.frombuffer(part.as_py(), np.uint64)), 1)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "n"])

    found = sets.select("elements").mapInArrow(count, "slot long, n long").groupBy("slot").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def level(sizes: np.ndarray) -> np.ndarray:
    return np.floor(np.log(sizes) / LEVEL).astype(np.int64)


def entries(elements: np.ndarray, counts: np.ndarray,
            threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``element, level, place, looks_up`` of all entries of one set."""
    size = len(elements)
    ordered = elements[np.lexsort((elements, counts[count_slots(elements)]))]
    share = threshold / (1 + threshold)  # of both sizes together, needed in common
    listed = np.arange(int(size - 2 * share * size + 1e-6) + 1)
    places = np.arange(int(size - threshold * size + 1e-6) + 1)
    largest = np.minimum((size - places) / share - size + 1e-6, size)
    low = level(np.array([max(threshold * size - 1e-6, 1)]))[0]
    levels = np.maximum(level(np.maximum(largest, 1)) - low + 1, 0)
    looking = np.repeat(places, levels)
    at = low + np.arange(len(looking)) - np.repeat(np.cumsum(levels) - levels, levels)
    own = np.full(len(listed), level(np.array([size]))[0])
    return (np.concatenate([ordered[listed], ordered[looking]]), np.concatenate([own, at]),
            np.concatenate([listed, looking]), np.arange(len(listed) + len(looking)) >= len(listed))


def rare_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a, b`` of sets in different classes that may reach the threshold.

    ``sets`` has ``set_id, class, elements``: sorted 64-bit hashes, at least one.  Every pair
    that reaches the threshold is among the result.
    """
    shared = sets.sparkSession.sparkContext.broadcast(element_counts(sets))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                elements = np.frombuffer(batch.column(2)[row].as_py(), np.uint64)
                element, at, place, looks_up = entries(elements, shared.value, threshold)
                same = pa.array(np.zeros(len(element), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(row, 1).take(same) for i in (0, 1)]
                    + [pa.array(np.full(len(element), len(elements))),
                       pa.array(element.view(np.int64)), pa.array(at), pa.array(place),
                       pa.array(looks_up)],
                    ["set_id", "class", "size", "element", "level", "place", "looks_up"])

    rows = materialize(sets.select("set_id", "class", "elements").mapInArrow(
        spread, "set_id binary, class binary, size long, element long, level long, place long, "
                "looks_up boolean"), "rare-elements")
    # Most sets at one element are often of one class already.  They only need to meet the others.
    key = ["element", "level"]
    sizes = rows.groupBy(*key, "class").agg(F.count("*").alias("n"), F.max("looks_up").alias("up"),
                                            F.min("looks_up").alias("down"))
    mixed = sizes.groupBy(*key).agg(F.max(F.struct("n", "class")).alias("main"),
                                    F.count("*").alias("classes"), F.max("up").alias("up"),
                                    F.min("down").alias("down")).where("classes > 1 and up and not down")
    placed = materialize(rows.join(mixed.select(*key, F.col("main.class").alias("main")), key)
                         .withColumn("in_main", F.col("class") == F.col("main")), "mixed-elements")
    larger, smaller = placed.where("looks_up").alias("a"), placed.where("not looks_up").alias("b")
    needed = F.ceil((F.col("a.size") + F.col("b.size")) * (threshold / (1 + threshold)) - 1e-6)
    fits = ((F.col("a.class") != F.col("b.class")) & (F.col("a.size") >= F.col("b.size"))
            & (F.col("a.size") - F.col("a.place") >= needed)
            & (F.col("b.size") - F.col("b.place") >= needed))
    meet = (F.col("a.element") == F.col("b.element")) & (F.col("a.level") == F.col("b.level")) & fits
    pairs = larger.where("not in_main").join(smaller, meet).select("a.set_id", "b.set_id").union(
        larger.where("in_main").join(smaller.where("not in_main"), meet)
        .select("a.set_id", "b.set_id")).toDF("a", "b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
