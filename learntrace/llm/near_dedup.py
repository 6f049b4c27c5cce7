"""Find groups of near copies with DartMinHash signatures.

A text is the set of its five-word shingles.  Hashed darts are thrown into the regions
of its elements (one region per element, unit of weight and rank), each lands on one of
the signature's coordinates, and the earliest dart of every coordinate is kept.  Large sets
fill all coordinates in one round of darts, small ones in a few.  Two sets agree on a
coordinate with a probability equal to their (weighted) Jaccard similarity.

Sets that agree on a whole band of coordinates are candidates, and the exact similarity of
their shingles decides.  Equal sets count as one from the start.  In a band, candidates are
compared with a few central pivots rather than with each other.  Once the links found have
joined sets into classes, members of different classes are compared if they share one of their
rarest shingles early enough to reach the threshold, so no link between candidates is lost.

Defined results: texts with fewer than five words match when their words are the same,
texts without words when they are the same but for outer white space; a null text counts
as empty, and all empty texts are one class.  The smallest id of a class stays, and of
repeated rows one.  An empty table gives no rows, and other columns may have any name.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from learntrace.llm.batches import keep_rows, map_texts
from learntrace.llm.rare_shingles import rare_pairs
from learntrace.llm.word_hashes import mix, shingles
from learntrace.session import materialize

BANDS, ROWS = 20, 5  # at similarity 0.8, all but 4 in 10,000 pairs share a band


def dart_signatures(elements: np.ndarray, owners: np.ndarray, sets: int, size: int,
                    weights: np.ndarray | None = None) -> np.ndarray:
    """Signatures of ``sets`` weighted sets, one row of ``size`` darts each.

    ``elements`` holds the hashed elements of all sets and ``owners`` the numbers of their
    sets, in rising order.  Without ``weights`` every element weighs 1.  A set without
    elements keeps the largest value everywhere.
    """
    if weights is not None:  # one region per started unit of weight
        units = np.ceil(weights).astype(np.int64)
        part = np.arange(units.sum()) - np.repeat(np.cumsum(units) - units, units)
        left = np.repeat(weights, units) - part
        elements = mix(np.repeat(elements, units) + mix(part.astype(np.uint64)))
        owners = np.repeat(owners, units)
    empty = np.uint64(2**64 - 1)
    signatures = np.full(sets * size, empty)
    rank = 0
    while len(elements):
        darts = mix(elements, rank + 1)
        targets = owners * size + (mix(darts) % np.uint64(size)).astype(np.int64)
        hits = signatures[targets] == empty  # earlier rounds hold earlier darts
        if weights is not None:
            hits &= (mix(darts, 1) >> np.uint64(11)) / 2.0**53 < left
        np.minimum.at(signatures, targets[hits], darts[hits])
        open_sets = (signatures.reshape(sets, size) == empty).any(axis=1)
        keep = open_sets[owners]
        elements, owners = elements[keep], owners[keep]
        left = left[keep] if weights is not None else None
        rank += 1
    return signatures.reshape(sets, size)


def set_signatures(texts: list[str]) -> dict[str, pa.Array]:
    """The identity of each text's shingle set, its size, and its band hashes."""
    elements, owners = shingles(texts)
    counts = np.bincount(owners, minlength=len(texts))
    starts = np.cumsum(counts) - counts
    sums = [np.add.reduceat(mix(elements, seed), starts) if len(elements) else []
            for seed in (101, 102)]
    names = np.stack(sums, axis=1).tobytes() if len(elements) else b""
    bands = dart_signatures(elements, owners, len(texts), BANDS * ROWS)
    bands = bands.reshape(len(texts), BANDS, ROWS)
    hashed = np.zeros((len(texts), BANDS), np.uint64)
    for row in range(ROWS):
        hashed = mix(hashed ^ bands[:, :, row], row)
    offsets = pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32())
    return {"set_id": pa.array([names[16 * i:16 * i + 16] for i in range(len(texts))], pa.binary()),
            "set_size": pa.array(counts, pa.int64()),
            "bands": pa.ListArray.from_arrays(offsets, pa.array(hashed.ravel().view(np.int64)))}


def set_elements(texts: list[str]) -> dict[str, pa.Array]:
    """The shingles of each text as sorted 64-bit hashes."""
    elements, owners = shingles(texts)
    ends = np.cumsum(np.bincount(owners, minlength=len(texts)))
    return {"elements": pa.array([part.tobytes() for part in np.split(elements, ends[:-1])],
                                 pa.binary())}


@F.pandas_udf(DoubleType())
def jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
    """Exact similarity of two sets of sorted 64-bit hashes."""
    found = []
    for a, b in zip(left, right):
        a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        both = np.concatenate([a, b])
        both.sort(kind="stable")
        shared = int((both[1:] == both[:-1]).sum())
        found.append(shared / (len(both) - shared))
    return pd.Series(found, dtype=float)


def join_classes(links: DataFrame, classes: DataFrame | None = None) -> DataFrame:
    """Connected classes of linked sets, as ``set_id, class``: the smallest id in each.

    ``links`` holds pairs ``a, b``.  Every set takes the smallest class among its neighbours'
    and then the class of that class, until nothing changes; the number of rounds grows with
    the logarithm of the longest chain.
    """
    edges = links.select("a", "b").union(links.select("b", "a"))
    if classes is not None:
        known = classes.where("set_id <> class")
        edges = edges.union(known.select("set_id", "class")).union(known.select("class", "set_id"))
    edges = materialize(edges.distinct(), "links")
    labels = materialize(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("class"))
                         .withColumnRenamed("a", "set_id"), "classes")
    while True:
        near = edges.join(labels, edges["b"] == labels["set_id"]).groupBy("a").agg(
            F.min("class").alias("near"))
        lower = labels.join(near, labels["set_id"] == near["a"]).select(
            "set_id", F.col("class").alias("old"), F.least("class", "near").alias("to"))
        further = labels.select(F.col("set_id").alias("at"), F.col("class").alias("next"))
        moved = materialize(lower.join(further, lower["to"] == further["at"], "left").select(
            "set_id", "old", F.least("to", "next").alias("class")), "classes")
        labels = moved.select("set_id", "class")
        if moved.where("old <> class").isEmpty():
            return labels


def shingle_sets(needed: DataFrame, docs: DataFrame, sets: DataFrame, text: str) -> DataFrame:
    """``set_id, elements`` of the sets in ``needed``, read from one text of each."""
    texts = sets.join(needed.select("set_id"), "set_id", "left_semi")
    source = docs.join(texts.select(F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"),
                                    "set_id"),
                       docs["doc_id"].eqNullSafe(F.col("_doc"))
                       & (F.xxhash64(docs[f"`{text}`"]) == F.col("_text"))).select(
        "set_id", docs[f"`{text}`"].alias("text"))
    return materialize(map_texts(source, set_elements, "elements binary", "text", ["set_id"])
                       .dropDuplicates(["set_id"]), "shingles")


def similar(pairs: DataFrame, elements: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a, b`` of sets whose exact similarity reaches the threshold."""
    left = elements.select(F.col("set_id").alias("a"), F.col("elements").alias("left"))
    right = elements.select(F.col("set_id").alias("b"), F.col("elements").alias("right"))
    return materialize(pairs.join(left, "a").join(right, "b").where(
        jaccard("left", "right") >= threshold).select("a", "b"), "similar")


def near_copy_classes(docs: DataFrame, threshold: float = 0.8, text: str = "text") -> DataFrame:
    """For every row of ``docs``: ``doc_id, text_id, class_id, class_size, kept``.

    ``class_id`` is the smallest id of the class; one row of each class is kept.
    """
    docs = docs.select("doc_id", F.col(f"`{text}`").alias("text"))
    text = "text"
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    rows = materialize(map_texts(keyed, set_signatures,
                                 "set_id binary, set_size long, bands array<long>",
                                 text, ["doc_id", "text_id"]), "signatures")
    sets = materialize(rows.groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_id")).alias("first"), F.first("set_size").alias("set_size"),
        F.first("bands").alias("bands")).select("set_id", "first.*", "set_size", "bands"), "sets")
    banded = sets.select("set_id", "set_size", F.posexplode("bands").alias("band", "bucket"))
    buckets = banded.groupBy("band", "bucket").agg(F.count("*").alias("members")).where("members > 1")
    crowded = materialize(banded.join(buckets, ["band", "bucket"]), "shared-bands")
    # The set that shares most bands with others is the most central one, so it is the pivot;
    # some bands take a random one.
    company = crowded.groupBy("set_id").agg(F.sum("members").alias("company"))
    order = F.when(F.col("band") % 4 == 0, F.xxhash64("set_id")).otherwise(-F.col("company"))
    pivots = crowded.join(company, "set_id").groupBy("band", "bucket").agg(
        F.min(F.struct(order.alias("order"), "set_id")).alias("pivot")).select(
        "band", "bucket", F.col("pivot.set_id").alias("pivot"))
    shared = materialize(crowded.join(pivots, ["band", "bucket"]), "pivots")
    elements = shingle_sets(shared.select("set_id").distinct(), docs, sets, text)
    links = similar(shared.where("set_id <> pivot").select(
        F.col("set_id").alias("a"), F.col("pivot").alias("b")).distinct(), elements, threshold)
    classes = join_classes(links)

    # What the pivots missed: members of one bucket that are still in different classes.
    placed = shared.join(classes, "set_id", "left").withColumn(
        "class", F.coalesce("class", "set_id"))
    mixed = placed.groupBy("band", "bucket").agg(
        F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high")
    apart = placed.join(mixed, ["band", "bucket"]).select("set_id", "class").distinct()
    rest = materialize(rare_pairs(apart.join(elements, "set_id"), threshold), "candidates")
    more = similar(rest, elements, threshold)
    if not more.isEmpty():
        classes = join_classes(more, classes)

    labelled = materialize(rows.select("doc_id", "text_id", "set_id").join(classes, "set_id", "left")
                           .withColumn("class", F.coalesce("class", "set_id")), "labelled")
    firsts = labelled.groupBy("class").agg(
        F.min(F.struct("doc_id", "text_id")).alias("first"), F.count("*").alias("class_size"))
    same = Window.partitionBy("doc_id", "text_id").orderBy("class_size")
    joined = labelled.join(firsts, "class").withColumn("copy", F.row_number().over(same))
    first = F.struct("doc_id", "text_id").eqNullSafe(F.col("first"))
    return joined.select("doc_id", "text_id", F.col("first.doc_id").alias("class_id"),
                         "class_size", (first & (F.col("copy") == 1)).alias("kept"))


def drop_near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of each class of near copies, with the columns of ``docs``."""
    kept = near_copy_classes(docs, threshold).where("kept").select("doc_id", "text_id")
    return keep_rows(docs, kept, F.xxhash64("text"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classes of near copies: ``doc_id, class_id, class_size, kept`` per document."""
    return near_copy_classes(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "class_id", "class_size", "kept")
