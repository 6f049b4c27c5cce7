"""Hard negatives: for an anchor and a text it should match, rows of other labels that score nearly as high.

The score of two rows is the inner product of their vectors, whose components are first scaled
and rounded down to whole numbers. All rows are searched for each anchor, in blocks that one
task can hold, and most of them by codes alone. A code has one bit per direction of a random
rotation into a larger space: the sign. Beside it stand the part of the vector that lies along
the code and the length of the rest. Counting the bits that a code shares with the rotated
anchor gives the anchor's part along the code, and so an estimate of the score; what is missing
is the product of the two rests, which by Cauchy-Schwarz is at most the product of their
lengths. Rows whose interval can't reach the result are passed over, all others are scored in
whole numbers, so the result is exact.

Defined results for odd rows: rows without id or label, and those whose vector is null or holds
a null, NaN or infinite component, take no part; of rows that share an id the smallest by label
and vector counts; a shorter vector counts as filled up with zeros; components beyond 2^24 after
scaling are cut to it; of equal scores the smaller id comes first; an anchor without other rows
of its label, and an empty table, give no rows. Further columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learntrace.session import materialize

SCALE = 256
LARGEST = 1 << 24
BITS_PER_COMPONENT = 16
PLANES = 6  # bits per direction of a rotated anchor
ROWS_PER_BLOCK = 8192
ANCHORS_PER_BLOCK = 4096
SHARE_FROM, SHARE_TO = 50, 95  # a negative's score in hundredths of the positive's

CODED = ("vec_id long, label long, vector array<long>, code array<long>, along double, "
         "rest double, code_length double")


def whole_vectors(table: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of the rows that take part, with whole numbers as components."""
    scaled = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))))
    usable = F.forall("embedding", lambda x: F.coalesce(
        F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    rows = table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
    row = F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector"))
    return (rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row"))
            .select("vec_id", "row.*"))


@lru_cache(maxsize=4)
def rotation(width: int) -> np.ndarray:
    """Orthonormal columns that take vectors of ``width`` into the space of the codes."""
    directions = -(-width * BITS_PER_COMPONENT // 64) * 64
    drawn = np.random.default_rng(7).standard_normal((directions, width))
    return np.linalg.qr(drawn)[0]


def pack(bits: np.ndarray) -> np.ndarray:
    """Bits along the last axis as 64-bit words."""
    return np.packbits(bits, axis=-1).view(np.uint64)


def matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def encode(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Code, part along the code, length of the rest and length of the code, for each vector."""
    turn = rotation(vectors.shape[1])
    positive = vectors @ turn.T > 0
    codes = np.where(positive, 1.0, -1.0) @ turn / np.sqrt(len(turn))
    length = np.linalg.norm(codes, axis=1)
    along = (vectors * codes).sum(axis=1) / length
    rest = np.sqrt(np.maximum((vectors.astype(float) ** 2).sum(axis=1) - along ** 2, 0))
    return {"code": pack(positive), "along": along, "rest": rest, "code_length": length}


def score_bounds(anchor: np.ndarray, coded: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bound of the anchor's score with each coded row."""
    turned = rotation(len(anchor)) @ anchor
    low, step = turned.min(), max(np.ptp(turned) / (2 ** PLANES - 1), 1e-12)
    levels = np.rint((turned - low) / step).astype(np.int64)
    planes = pack(levels >> np.arange(PLANES)[:, None] & 1 == 1)
    shared = np.bitwise_count(coded["code"][:, None, :] & planes).sum(axis=2, dtype=np.int64)
    ones = np.bitwise_count(coded["code"]).sum(axis=1, dtype=np.int64)
    rounded = low + step * levels
    sums = 2 * (low * ones + step * (shared @ (1 << np.arange(PLANES)))) - rounded.sum()
    part = sums / np.sqrt(len(turned)) / coded["code_length"]
    error = np.linalg.norm(turned - rounded) / coded["code_length"]
    other = np.sqrt(np.maximum(anchor @ anchor - np.maximum(np.abs(part) - error, 0) ** 2, 0))
    middle = coded["along"] * part
    width = np.abs(coded["along"]) * error + coded["rest"] * other
    width += 1e-9 * (np.abs(middle) + width) + 1e-3  # floating-point error
    return middle - width, middle + width


def ranked(anchor: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact scores, best first."""
    scores = vectors @ anchor
    order = np.lexsort((ids, -scores))
    return ids[order], scores[order]


def best_matches(anchor: dict, rows: dict[str, np.ndarray], count: int) -> list[tuple[int, int, int]]:
    """The anchor's ``count`` best rows of its own label in a block, as (0, id, score)."""
    own = np.flatnonzero((rows["label"] == anchor["label"]) & (rows["vec_id"] != anchor["vec_id"]))
    if len(own) > count:
        low, high = score_bounds(anchor["vector"], {k: rows[k][own] for k in (
            "code", "along", "rest", "code_length")})
        own = own[high >= np.partition(low, -count)[-count]]
    ids, scores = ranked(anchor["vector"], rows["vec_id"][own], rows["vector"][own])
    return [(0, i, s) for i, s in zip(ids[:count].tolist(), scores[:count].tolist())]


def near_misses(anchor: dict, rows: dict[str, np.ndarray], count: int) -> list[tuple[int, int, int]]:
    """Per positive of the anchor its ``count`` best negatives in a block, as (positive, id, score)."""
    goals = np.array([p["score"] for p in anchor["positives"]])
    low, high = score_bounds(anchor["vector"], rows)
    kept = np.flatnonzero((rows["label"] != anchor["label"])
                          & (high * 100 >= SHARE_FROM * goals.min())
                          & (low * 100 <= SHARE_TO * goals.max()))
    ids, scores = ranked(anchor["vector"], rows["vec_id"][kept], rows["vector"][kept])
    found = []
    for positive in anchor["positives"]:
        hard = np.flatnonzero((SHARE_FROM * positive["score"] <= 100 * scores)
                              & (100 * scores <= SHARE_TO * positive["score"]))[:count]
        found += [(positive["vec_id"], i, s) for i, s in zip(ids[hard].tolist(), scores[hard].tolist())]
    return found


def search(anchors: DataFrame, coded: DataFrame, blocks: tuple[int, int],
           pick: Callable[[dict, dict[str, np.ndarray], int], list], count: int) -> DataFrame:
    """Hold every anchor against every row, block by block.

    Returns ``anchor_id, positive_id, vec_id, score`` as ``pick`` found them in each block.
    """
    row_blocks, anchor_blocks = blocks
    # New names tell the anchors' columns from those of the rows they come from.
    left = anchors.toDF(*[f"{c}_" for c in anchors.columns]).toDF(*anchors.columns).withColumns({
        "a": F.pmod(F.xxhash64("vec_id"), F.lit(anchor_blocks)),
        "r": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(row_blocks - 1).cast("long")))})
    right = coded.withColumns({
        "r": F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks)),
        "a": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(anchor_blocks - 1).cast("long")))})

    def run(some: pa.Table, block: pa.Table) -> pa.Table:
        n = block.num_rows
        found = []
        if n:
            rows = {c: block[c].to_numpy() for c in ("vec_id", "label", "along", "rest", "code_length")}
            rows["vector"] = matrix(block["vector"], n)
            rows["code"] = matrix(block["code"], n).view(np.uint64)
            for anchor in some.to_pylist():
                anchor["vector"] = np.array(anchor["vector"], dtype=np.int64)
                found += [(anchor["vec_id"], *f) for f in pick(anchor, rows, count)]
        columns = list(zip(*found)) or [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns],
                        names=["anchor_id", "positive_id", "vec_id", "score"])

    return left.groupBy("a", "r").cogroup(right.groupBy("a", "r")).applyInArrow(
        run, "anchor_id long, positive_id long, vec_id long, score long")


def first_by_score(found: DataFrame, count: int) -> DataFrame:
    """The best ``count`` rows of each anchor and positive over all blocks, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3) -> DataFrame:
    """Mine ``vec_id, label, embedding`` for the anchors that ``is_anchor`` picks by ``vec_id``.

    An anchor's positives are its best ``positives`` rows of the same label. For each, the best
    ``negatives`` rows of other labels are returned that score 50 to 95% of the positive:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    rows = materialize(whole_vectors(table), "whole-vectors")
    sizes = rows.agg(F.max(F.size("vector")).alias("width"), F.count("*").alias("rows"),
                     F.count_if(is_anchor).alias("anchors")).first()
    width = max(sizes["width"] or 0, 1)
    blocks = (sizes["rows"] // ROWS_PER_BLOCK + 1, sizes["anchors"] // ANCHORS_PER_BLOCK + 1)
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
    rows = rows.withColumn("vector", F.concat("vector", missing))

    def add_codes(batches):
        for batch in batches:
            if batch.num_rows:
                new = encode(matrix(batch.column("vector"), batch.num_rows))
                code = pa.array(new.pop("code").view(np.int64).tolist(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, code, *map(pa.array, new.values())],
                    names=[*batch.schema.names, "code", *new])

    coded = materialize(rows.mapInArrow(add_codes, CODED), "vector-codes")
    anchors = coded.where(is_anchor).select("vec_id", "label", "vector")
    matches = first_by_score(search(anchors, coded, blocks, best_matches, positives), positives)
    matches = materialize(matches.select("anchor_id", "vec_id", "score"), "positives")
    with_goals = anchors.join(matches.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("vec_id", "score")).alias("positives")), "vec_id")
    found = first_by_score(search(with_goals, coded, blocks, near_misses, negatives), negatives)
    return found.join(matches.select("anchor_id", F.col("vec_id").alias("positive_id"),
                                     F.col("score").alias("positive_score")),
                      ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
