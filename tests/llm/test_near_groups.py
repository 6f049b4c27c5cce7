"""Near copies against a comparison of all pairs, with many texts around the threshold."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from learntrace.llm.near_dedup import near_copy_classes
from learntrace.llm.rare_shingles import rare_pairs


def similarity(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def test_rare_elements_find_every_similar_pair(spark):
    rng = np.random.default_rng(5)
    common = rng.integers(1, 2**63, 90)
    sets = []
    for i in range(160):
        kept = rng.choice(common, rng.integers(60, 91), replace=False)
        own = rng.integers(1, 2**63, rng.integers(0, 12))
        sets.append(np.unique(np.concatenate([kept, own]).astype(np.uint64)))
    sets += [np.array([7], np.uint64), np.array([8], np.uint64)]
    rows = [(bytes([i]), bytes([i % 40]), bytearray(s.tobytes())) for i, s in enumerate(sets)]
    table = spark.createDataFrame(rows, "set_id binary, class binary, elements binary")
    plain = [set(s.tolist()) for s in sets]
    for threshold in (0.8, 0.9):
        found = {(r.a[0], r.b[0]) for r in rare_pairs(table, threshold).collect()}
        wanted = {(a, b) for a in range(len(sets)) for b in range(a + 1, len(sets))
                  if a % 40 != b % 40 and similarity(plain[a], plain[b]) >= threshold}
        assert wanted and wanted <= found
        assert all(a % 40 != b % 40 for a, b in found)


def test_crowded_group_is_not_compared_pair_by_pair(spark):
    """Sets that share most elements, but too few for any link, don't become pairs."""
    rng = np.random.default_rng(6)
    common = rng.integers(1, 2**63, 100)
    rows = []
    for i in range(250):
        own = np.concatenate([rng.choice(common, 80, replace=False), rng.integers(1, 2**63, 20)])
        rows.append((bytes([i]), bytes([i]), bytearray(np.sort(own.astype(np.uint64)).tobytes())))
    table = spark.createDataFrame(rows, "set_id binary, class binary, elements binary")
    assert rare_pairs(table, 0.8).count() < 250


def test_classes_match_all_pairs(spark):
    """Edited copies of one text: most pairs are just below or just above the threshold."""
    rng = random.Random(7)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(150):
        words = list(base)
        for place in rng.sample(range(120), rng.randint(0, 7)):
            words[place] = f"x{rng.randint(0, 400)}"
        texts.append(" ".join(words))
    texts += [" ".join(f"y{i}-{j}" for j in range(30)) for i in range(10)] + ["", None, "a b", "a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shingled = [{tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))}
                for w in ((t or "").replace("-", " ").split() for t in texts)]
    labels = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a + 1, len(texts)):
            if similarity(shingled[a], shingled[b]) >= 0.8 and labels[a] != labels[b]:
                low, high = sorted((labels[a], labels[b]))
                labels = [low if x == high else x for x in labels]
    found = {r.doc_id: r.class_id for r in near_copy_classes(docs).collect()}
    right = sum(found[i] == labels[i] for i in range(len(texts)))
    assert right >= 0.98 * len(texts)
    assert all(labels[found[i]] == labels[i] for i in found)  # nothing is joined wrongly


def test_empty_table_has_no_pairs(spark):
    table = spark.createDataFrame([], "set_id binary, class binary, elements binary")
    assert rare_pairs(table, 0.8).count() == 0
    docs = spark.range(0).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    assert near_copy_classes(docs).count() == 0
