"""Find texts that are equal up to white space, through a minimal perfect hash.

The digests that the corpus holds more than once form the index.  It is cut into shards,
and in each one a minimal perfect hash gives every digest a slot of its own, holding the
full digest, the id that stays and the number of copies.  Looking up any other digest
leads to some slot too, where the byte comparison rejects it; such texts are groups of
their own.

The few digests that make up a large share of all rows are indexed by themselves and sent
to every task, so that their rows need not meet in one place.

Defined results: null counts as the empty text; of equal texts the smallest id stays, a
null id only if there is no other; of rows that share id and text one is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learntrace.llm.batches import keep_rows
from learntrace.session import materialize

HOT_SHARE = 10_000  # a digest with more than one in so many rows is hot, so at most that many are
SHARD_ROWS = 50_000
EXACT_COPIES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS digest
    FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, digest AS text_sha256
FROM digests WINDOW same AS (PARTITION BY digest)
"""
FOUND = "doc_id long, digest binary, keep_id long, group_size long"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text whose runs of white space are single spaces."""
    spaced = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(spaced, 256))


def digest_words(digests: pa.Array) -> np.ndarray:
    """32-byte digests as rows of four integers."""
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)


@dataclass(frozen=True)
class PerfectHash:
    """Slots for ``n`` digests, and one number per bucket that sends its digests there.

    A bucket of one digest stores its slot, as ``-slot - 1``.
    """

    pilots: np.ndarray
    digests: np.ndarray

    @staticmethod
    def spread(words: np.ndarray, pilot: np.ndarray, size: int) -> np.ndarray:
        mixed = (words[:, 2] ^ (pilot.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) \
            * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, words: np.ndarray) -> tuple[PerfectHash, np.ndarray]:
        """The hash of distinct digests, and the slot of each of them."""
        size = len(words)
        pilots = np.zeros(size // 3 + 1, np.int64)
        buckets = (words[:, 1] % np.uint64(len(pilots))).astype(np.int64)
        slots, free = np.full(size, -1), np.ones(size, bool)
        order = np.argsort(buckets, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1) if size else []
        for members in sorted(groups, key=len, reverse=True):
            if len(members) == 1:
                break
            pilot = 0
            while True:
                found = cls.spread(words[members], np.full(len(members), pilot), size)
                if free[found].all() and len(set(found.tolist())) == len(members):
                    break
                pilot += 1
            pilots[buckets[members[0]]], slots[members], free[found] = pilot, found, False
        single = np.flatnonzero(slots < 0)
        slots[single] = np.flatnonzero(free)
        pilots[buckets[single]] = -slots[single] - 1
        ordered = np.empty_like(words)
        ordered[slots] = words
        return cls(pilots, ordered), slots

    def find(self, words: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1 where the slot holds another one."""
        if not len(self.digests):
            return np.full(len(words), -1)
        pilots = self.pilots[(words[:, 1] % np.uint64(len(self.pilots))).astype(np.int64)]
        slots = np.where(pilots < 0, -pilots - 1, self.spread(words, pilots, len(self.digests)))
        return np.where((self.digests[slots] == words).all(axis=1), slots, -1)


def build_shard(rows: pa.Table) -> dict[str, object]:
    """The index of some distinct digests: the hash, and what each slot holds."""
    hashed, slots = PerfectHash.build(digest_words(rows["digest"].combine_chunks()))
    order = pa.array(np.argsort(slots))
    return {"pilots": hashed.pilots.tobytes(), "digests": hashed.digests.tobytes(),
            "keep_ids": rows["keep_id"].take(order).to_pylist(),
            "sizes": rows["group_size"].take(order).to_pylist()}


def look_up(digests: pa.Array, shard: dict) -> tuple[pa.Array, pa.Array]:
    """Ids that stay and group sizes of digests, null for those not in the shard."""
    hashed = PerfectHash(np.frombuffer(shard["pilots"], np.int64),
                         np.frombuffer(shard["digests"], np.uint64).reshape(-1, 4))
    slots = hashed.find(digest_words(digests))
    at = pa.array(slots, mask=slots < 0)
    return (pa.array(shard["keep_ids"], pa.int64()).take(at),
            pa.array(shard["sizes"], pa.int64()).take(at))


def copy_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row of ``docs``: ``doc_id, digest, keep_id, group_size, kept``."""
    spark = docs.sparkSession
    rows = materialize(docs.select(docs[f"`{key}`"].cast("long").alias("doc_id"),
                                   text_digest(docs[f"`{text}`"]).alias("digest")), "digests")
    total = rows.count()
    repeated = materialize(rows.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1"), "repeated-digests")
    hot = repeated.where(F.col("group_size") * HOT_SHARE > total).toArrow()
    hot_shard = spark.sparkContext.broadcast(build_shard(hot))

    def find_hot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep_ids, sizes = look_up(batch.column("digest"), hot_shard.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), keep_ids, sizes],
                names=["doc_id", "digest", "keep_id", "group_size"])

    shards = max(total // SHARD_ROWS, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    by_digest = F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")
    cold = repeated.where(F.col("group_size") * HOT_SHARE <= total)

    def build(key: tuple, table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([{"shard": key[0].as_py(), **build_shard(table)}], pa.schema([
            ("shard", pa.int64()), ("pilots", pa.binary()), ("digests", pa.binary()),
            ("keep_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64()))]))

    index = materialize(cold.select("*", by_digest).groupBy("shard").applyInArrow(
        build, "shard long, pilots binary, digests binary, keep_ids array<long>, "
               "sizes array<long>"), "digest-index")

    def find(table: pa.Table, shard: pa.Table) -> pa.Table:
        keep_ids, sizes = table["keep_id"].combine_chunks(), table["group_size"].combine_chunks()
        if shard.num_rows and table.num_rows:
            more = look_up(table["digest"].combine_chunks(), shard.to_pylist()[0])
            keep_ids, sizes = (pc.coalesce(a, b) for a, b in zip((keep_ids, sizes), more))
        return pa.table({"doc_id": table["doc_id"], "digest": table["digest"],
                         "keep_id": keep_ids, "group_size": sizes})

    # Rows of hot digests already know their group and are spread by their ids.
    cells = rows.mapInArrow(find_hot, FOUND).withColumn(
        "shard", F.when(F.col("group_size").isNull(), by_digest)
        .otherwise(F.pmod(F.xxhash64("doc_id"), F.lit(shards))))
    found = cells.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(find, FOUND)
    alone = F.col("group_size").isNull()
    found = found.select("doc_id", "digest",
                         F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                         F.coalesce("group_size", F.lit(1)).alias("group_size"))
    same = Window.partitionBy("doc_id", "digest").orderBy("group_size")
    first = F.when(F.col("doc_id").eqNullSafe(F.col("keep_id")), F.row_number().over(same) == 1)
    return found.withColumn("kept", F.coalesce(first, F.lit(False)))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with the columns of ``docs``."""
    kept = copy_groups(docs).where("kept").select("doc_id", "digest")
    return keep_rows(docs, kept, text_digest(docs["text"]))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal texts: ``doc_id, keep_id, group_size, kept, text_sha256`` per document."""
    found = copy_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))
