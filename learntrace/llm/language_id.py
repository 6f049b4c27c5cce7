"""Language of a text from hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The vector of three letters in a row is the
product of their vectors, the first rotated by two places and the second by one, so that order
counts. A text is the sum of the vectors of its letter triples, a language the sum over its
texts, and a text gets the language whose vector is nearest by cosine.

Letters are lower-cased; everything between words counts as one space, which also stands
before the first and after the last word.

Defined results for odd rows: a null text, and one without letters, is ``und`` with score 0, as
is every text if no language was learned; of languages at the same distance the first by name is
taken; texts may have any length; repeated rows are treated alike; an empty table gives an empty
result. Other columns of the input may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learntrace.llm.batches import map_texts, text_slices

SIZE = 2048
SPACE = 32
UNKNOWN = "und"
TEXTS_AT_ONCE = 256
TRIPLES_AT_ONCE = 4096
TABLE_SIZE = 1 << 22


@dataclass
class Profiles:
    """Languages in order of name, and one vector of length 1 for each."""
    names: list[str]
    vectors: np.ndarray


@lru_cache(maxsize=1)
def is_letter() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


@lru_cache(maxsize=8192)
def letter_vector(letter: int) -> np.ndarray:
    """The random vector of a code point: always the same one."""
    words = np.random.Philox(key=letter).random_raw(SIZE // 64)
    bits = np.unpackbits(words.astype("<u8").view(np.uint8))
    return bits.astype(np.int8) * 2 - 1


def distinct(values: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and each value's place among them; all are below ``bound``.

    A table is much faster than sorting, as long as one fits.
    """
    if bound > TABLE_SIZE:
        return np.unique(values, return_inverse=True)
    table = np.zeros(bound, dtype=np.int32)
    table[values] = 1
    found = np.flatnonzero(table)
    table[found] = np.arange(len(found))
    return found, table[values]


def letter_triples(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Owner (position in ``texts``) of every triple and its three letters, as arrays of n and 3 x n."""
    codes = [np.frombuffer(f" {t.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
             for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(c) for c in codes])
    letters = np.concatenate(codes)
    letters = np.where(is_letter()[letters], letters, SPACE)
    same = owner[1:] == owner[:-1]
    kept = np.append(True, (letters[1:] != SPACE) | (letters[:-1] != SPACE) | ~same)
    owner, letters = owner[kept], letters[kept]
    inside = owner[2:] == owner[:-2]
    return owner[2:][inside], np.stack([letters[i:len(letters) - 2 + i][inside] for i in range(3)])


def text_vectors(texts: list[str]) -> np.ndarray:
    """One vector per text: the sum over its letter triples, all zeros without letters."""
    owner, triples = letter_triples(texts)
    letters, codes = distinct(triples, 0x110000)
    total = np.zeros((len(texts), SIZE), dtype=np.float64)
    if not len(letters):
        return total
    base = np.stack([letter_vector(int(c)) for c in letters])
    rotated = [np.roll(base, 2, axis=1), np.roll(base, 1, axis=1), base]
    size = len(letters)
    keys = (codes[0].astype(np.int64) * size + codes[1]) * size + codes[2]
    kinds, column = distinct(keys, size ** 3)
    for start in range(0, len(kinds), TRIPLES_AT_ONCE):
        part = kinds[start:start + TRIPLES_AT_ONCE]
        first, rest = np.divmod(part, size ** 2)
        second, third = np.divmod(rest, size)
        vectors = rotated[0][first] * rotated[1][second] * rotated[2][third]
        here = (column >= start) & (column < start + len(part))
        counts = np.bincount(owner[here] * len(part) + column[here] - start,
                             minlength=len(texts) * len(part)).reshape(len(texts), len(part))
        total += counts.astype(np.float32) @ vectors.astype(np.float32)
    return total


def blocks(texts: list[str]) -> Iterator[list[str]]:
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        yield texts[start:start + TEXTS_AT_ONCE]


def learn_profiles(docs: DataFrame, texts_per_language: int = 2000) -> Profiles:
    """Profiles from ``text`` and ``lang``; rows without a language are left out.

    About ``texts_per_language`` texts of each language are used, chosen by a hash of their
    id; they are summed in the tasks, so one vector per language reaches the driver.
    """
    known = docs.select("lang", F.col("doc_id").alias("id"), "text").where("lang is not null")
    sizes = known.groupBy("lang").count().collect()
    share = F.lit(0.0)
    for row in sizes:
        share = F.when(F.col("lang") == row["lang"], texts_per_language / row["count"]).otherwise(share)
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    chosen = known.where(draw < share).select("lang", "text")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part, texts in text_slices(batch):
                names = np.array(part.column("lang").to_pylist(), dtype=object)
                for start, block in zip(range(0, len(texts), TEXTS_AT_ONCE), blocks(texts)):
                    vectors = text_vectors(block)
                    own = names[start:start + len(block)]
                    for name in set(own):
                        sums[name] = sums.get(name, 0) + vectors[own == name].sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()),
             pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
            names=["lang", "vector"])

    rows = (chosen.mapInArrow(add_up, "lang string, vector array<double>")
            .select("lang", F.posexplode("vector").alias("i", "x"))
            .groupBy("lang", "i").agg(F.sum("x").alias("x"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("i", "x"))).alias("v"))
            .select("lang", "v.x").orderBy("lang").collect())
    vectors = np.array([r["x"] for r in rows]).reshape(len(rows), SIZE)
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return Profiles([r["lang"] for r in rows], vectors / np.maximum(lengths, 1e-9))


def predict_languages(docs: DataFrame, profiles: Profiles, keep: list[str]) -> DataFrame:
    """Columns ``keep``, then ``lang_pred`` and ``score``: the cosine, 0 where it is negative."""
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def run(texts: list[str]) -> dict[str, pa.Array]:
        known = shared.value
        names = np.array([*known.names, UNKNOWN], dtype=object)
        chosen, scores = [], []
        for block in blocks(texts):
            vectors = text_vectors(block)
            lengths = np.linalg.norm(vectors, axis=1)
            cosines = vectors @ known.vectors.T / np.maximum(lengths, 1e-9)[:, None]
            best = cosines.argmax(axis=1) if known.names else np.zeros(len(block), dtype=int)
            found = (lengths > 0) & bool(known.names)
            chosen.append(np.where(found, best, len(known.names)))
            scores.append(np.where(found, cosines[np.arange(len(block)), best], 0.0)
                          if known.names else np.zeros(len(block)))
        return {"lang_pred": pa.array(names[np.concatenate(chosen)], pa.string()),
                "score": pa.array(np.clip(np.concatenate(scores), 0, 1), pa.float64())}

    return map_texts(docs, run, "lang_pred string, score double", keep=keep)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, with a quarter of the ids held out from learning.

    Returns ``doc_id, held_out, lang_pred, score``.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = predict_languages(docs, learn_profiles(docs.where(~held_out)), ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
