"""Merkle manifests, language profiles and hard negatives against plain versions.

All rows are made up for the tests, including altered texts.
"""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from learntrace.llm import hard_negatives, language_id, toxicity
from learntrace.llm.dataset_manifest import document_proofs, fold, proof_text

ROWS = "doc_id long, source string, lang string, n_chars long, text string, leaf string, place long"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([sha("".join(last[i:i + 8])) for i in range(0, len(last), 8)])
    return levels


def plain_manifest(rows: list[tuple]) -> tuple[str, dict[str | None, list[list[str]]]]:
    trees = {}
    for lang in sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode())):
        own = sorted(((r[0] is not None, r[0] or 0, plain_leaf(r)) for r in rows if r[2] == lang))
        trees[lang] = plain_levels([leaf for _, _, leaf in own])
    return plain_levels([t[-1][0] for t in trees.values()])[-1][0], trees


def made_up_rows() -> list[tuple]:
    """Ids far apart, negative, repeated and missing; languages of 1 to 600 rows."""
    rng = random.Random(5)
    ids = rng.sample(range(-10**6, 10**18), 300) + list(range(5, 305)) + [2**63 - 1, -2**63]
    rows = [(i, f"s{i % 3}", "en", i % 7, f"Text {i} ü") for i in ids]
    rows += [(i, None, "de", None, None) for i in range(64, 73)] + [(1, "s", None, 0, ""), (3, "s", "", 1, "x")]
    rows += [(9, "s", "fr", 1, t) for t in "abcabc"] + [(None, "s", "fr", 1, t) for t in "ba"]
    rng.shuffle(rows)
    return [(*r, "mine", 7) for r in rows]


def test_manifest_equals_plain_trees(spark):
    rows = made_up_rows()
    root, trees = plain_manifest(rows)
    proofs = document_proofs(spark.createDataFrame(rows, ROWS), ["lang", "leaf", "place"])
    assert proofs.columns == ["doc_id", "lang", "leaf", "place", "leaf", "subroot", "root", "proof"]
    proofs = proofs.toDF("doc_id", "lang", "own", "place", "leaf", "subroot", "root", "proof")
    got = proofs.select("*", fold(F.col("leaf"), F.col("proof")).alias("folded"),
                        fold(F.sha2("leaf", 256), F.col("proof")).alias("altered"),
                        proof_text(F.col("proof")).alias("beside")).collect()
    assert sorted((r["doc_id"] or 0, r["leaf"]) for r in got) == sorted(
        (r[0] or 0, plain_leaf(r)) for r in rows)
    for r in got:
        assert r["root"] == r["folded"] == root != r["altered"]
        assert r["subroot"] == trees[r["lang"]][-1][0]
        assert r["own"] == "mine" and r["place"] == 7
        run = trees[r["lang"]][0]
        place = run.index(r["leaf"])
        neighbours = [d for i, d in enumerate(run[place // 8 * 8:place // 8 * 8 + 8]) if i != place % 8]
        assert len(run) == 1 or r["beside"].startswith("".join(neighbours))


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, "s", "en", 1, "x" * 300_000, "", 0)], ROWS)
    found = document_proofs(one).first()
    assert found["leaf"] == found["subroot"] == found["root"] and found["proof"] == []
    assert document_proofs(one.limit(0)).count() == 0


SYLLABLES = {"aa": ["ka", "to", "mi"], "bb": ["straß", "über", "ung"], "cc": ["оло", "ить", "ста"]}


def text_in(lang: str, seed: int, words: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(3)) for _ in range(words))


def test_languages_are_told_apart(spark):
    rows = [(i, text_in(lang, i), lang, 0.5) for i in range(60) for lang in SYLLABLES]
    rows += [(900, None, "aa", 0.5), (901, text_in("aa", 901), None, 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    profiles = language_id.learn_profiles(docs.where("doc_id < 30"))
    assert profiles.names == ["aa", "bb", "cc"]
    held_out = docs.where("doc_id between 30 and 100")
    found = language_id.predict_languages(held_out, profiles, ["lang"]).collect()
    assert len(found) == 90 and all(r["lang"] == r["lang_pred"] and 0 < r["score"] <= 1 for r in found)

    odd = [None, "", " 123 !? ", text_in("bb", 1, 40_000), "KATO", text_in("aa", 2), text_in("aa", 2)]
    odd = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in
           language_id.predict_languages(odd, profiles, ["doc_id"]).collect()}
    assert [got[i][0] for i in range(7)] == ["und", "und", "und", "bb", "aa", "aa", "aa"]
    assert got[0][1] == 0 and got[5] == got[6]
    nothing = language_id.learn_profiles(docs.limit(0))
    assert {r["lang_pred"] for r in
            language_id.predict_languages(held_out, nothing, ["doc_id"]).collect()} == {"und"}
    assert language_id.predict_languages(odd.limit(0), profiles, ["doc_id"]).count() == 0


def test_text_vectors_are_sums_over_triples():
    texts = ["Abba", "ab  BA?", "", "b"]
    got = language_id.text_vectors(texts)

    def triple(letters: str) -> np.ndarray:
        a, b, c = [language_id.letter_vector(ord(x)).astype(int) for x in letters]
        return np.roll(a, 2) * np.roll(b, 1) * c
    for vector, triples in zip(got, [[" ab", "abb", "bba", "ba "], [" ab", "ab ", "b b", " ba", "ba "],
                                     [], [" b "]]):
        assert (vector == sum((triple(t) for t in triples), np.zeros(language_id.SIZE))).all()


def plain_negatives(rows: list[tuple], anchors: range) -> set[tuple]:
    scaled = {i: (label, np.floor(256 * np.array(v))) for i, label, v in rows
              if i is not None and label is not None and v is not None
              and all(x is not None and np.isfinite(x) for x in v)}
    found = set()
    for a in anchors:
        if a not in scaled:
            continue
        scores = {i: int(v @ scaled[a][1]) for i, (_, v) in scaled.items() if i != a}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if scaled[i][0] == scaled[a][0]][:5]:
            hard = [i for i in order if scaled[i][0] != scaled[a][0]
                    and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            found |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(hard, 1)}
    return found


@pytest.mark.parametrize("block", [10_000, 50])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, block):
    """Close groups, equal vectors and odd rows, in one block and in many."""
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", block // 10)
    rng = np.random.default_rng(block)
    centres = rng.standard_normal((6, 24))
    rows = [(i, i % 4, (centres[i % 6] + rng.standard_normal(24) * (i % 3)).tolist()) for i in range(300)]
    rows += [(300 + i, 3, rows[0][2]) for i in range(5)]
    rows += [(400, None, rows[0][2]), (None, 1, rows[0][2]), (401, 1, None), (402, 1, [float("nan")] * 24),
             (403, 1, [None] * 24), (404, 1, [float("inf")] * 24)]
    table = spark.createDataFrame([(*r, 1.0) for r in rows],
                                  "vec_id long, label int, embedding array<double>, score double")
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 20 == 0).collect()
    assert {tuple(r) for r in got} == plain_negatives(rows, range(0, 420, 20)) and len(got) > 50
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_score_bounds_hold():
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((400, 32)) * rng.integers(1, 2000, (400, 1))).astype(np.int64)
    vectors[:3] = 0
    coded = hard_negatives.encode(vectors)
    for anchor in vectors[::40]:
        low, high = hard_negatives.score_bounds(anchor, coded)
        assert ((low <= vectors @ anchor) & (vectors @ anchor <= high)).all()


def test_toxic_documents_go_whatever_their_columns(spark):
    rows = [(i, ("you vile grobnak " if i % 3 == 0 else "a calm day at sea ") * 3 + str(i), 0.1, 1, "r")
            for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, predicted int, row string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(90) if i % 3}
