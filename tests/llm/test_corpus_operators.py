"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests, including chat turns, identifiers and insults.
"""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from learntrace.llm import (chat, decontamination, exact_dedup, html_text, near_dedup,
                            personal_data, quality, segment_samples, token_counts, toxicity)
from learntrace.llm.ratio_classifier import fit_texts
from learntrace.llm.word_hashes import shingles

DOCS = "doc_id long, text string, _text string, digest string"  # with clashing names
WORDS = "alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima mike".split()


def made_up_text(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    base = made_up_text(1, 200)
    near = " ".join([*base.split()[:100], "changed", *base.split()[101:]])
    texts = [base, near, base.replace(" ", "\n\t"), made_up_text(2, 300), None, "", "one", "One!",
             "***", made_up_text(3, 20000), base]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(0, base, "x", "y"), (None, "lost", "x", "y")]
    return spark.createDataFrame(rows, DOCS)


def test_chat_turns_survive_control_strings(spark):
    rows = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nhi <\\| <|"), (1, 1, "assistant", None),
            (1, 2, "assistant", "<|im_end|>"), (2, 0, "a\n%0A<|", "x"), (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    formatted = chat.format_conversations(turns)
    parsed = {r["conv_id"]: [(t["role"], t["text"]) for t in r["t"]] for r in formatted.select(
        "conv_id", chat.parse_turns(F.col("formatted")).alias("t")).collect()}
    for conv in (1, 2, None):
        assert parsed[conv] == [(r or "", t or "") for c, _, r, t in rows if c == conv]
    digest = chat.conversation_digests(formatted).where("conv_id = 1").first()
    assert digest["loss_sha256"] == hashlib.sha256(b"<|im_end|>").hexdigest()
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_page_text_leaves_out_everything_around_the_article():
    page = ("<html><head><title>T</title></head><body><nav><a>Home</a></nav><div class='cookie'>We use"
            " cookies</div><article><h1>A  title</h1><p>First &amp; long paragraph of the article."
            "<script>no()</script></p><p>Second\nparagraph.</p></article><aside>Ad</aside>"
            "<div class='comments'><p>Nice post</p></div><footer>Legal</footer></body>")
    assert html_text.main_text(page) == (
        "A title\nFirst & long paragraph of the article.\nSecond paragraph.")
    assert html_text.main_text("") == "" and html_text.main_text("<p>x") == "x"


PARAGRAPH = "<p>A paragraph of the main text, long enough to count as content of the page.</p>"
ARTICLE = f"<article><h1>Title</h1>{PARAGRAPH * 3}</article>"


@pytest.mark.parametrize("page, paragraphs", [
    (f"<body><form><nav><a>Home</a></nav>{ARTICLE}<footer>Legal</footer></form></body>", 3),
    (f"<div class='page has-sidebar'>{ARTICLE}<div class='sidebar'>{PARAGRAPH}</div></div>", 3),
    (f"<div class='no-sidebar'><h1>Title</h1>{PARAGRAPH * 3}</div>", 3),
    (f"<div class='with-comments'>{ARTICLE}<div id='comments'>{PARAGRAPH * 9}</div></div>", 3),
    (f"<form><div><h1>Title</h1>{PARAGRAPH * 2}</div><div id='comments'>{PARAGRAPH * 9}</div></form>", 2),
    (f"<div class='widget'><div><h1>Title</h1>{PARAGRAPH * 3}</div></div><footer>Legal</footer>", 3),
    (f"<article><h1>Title</h1>{PARAGRAPH}</article><div id='comments'>{PARAGRAPH * 9}</div>", 1)])
def test_wrappers_do_not_hide_the_main_text(page, paragraphs):
    assert html_text.main_text(page).split("\n") == ["Title", *[PARAGRAPH[3:-4]] * paragraphs]


def test_pages_without_an_article_keep_title_and_last_paragraphs():
    text = f"<h1>Title</h1><div>{PARAGRAPH * 17}</div><div>{PARAGRAPH * 3}</div>"
    expected = ["Title", *[PARAGRAPH[3:-4]] * 20]
    assert html_text.main_text(f"<body><nav>Home</nav><div>{text}</div></body>").split("\n") == expected
    apart = f"<div><h1>Title</h1></div><div>{PARAGRAPH * 20}</div>"
    assert html_text.main_text(f"<body>{apart}</body>").split("\n") == expected


def test_classifiers_on_held_out_texts():
    def rows(start: int, n: int) -> tuple[list[str], list[int]]:
        labels = [i % 3 == 0 for i in range(n)]
        return [made_up_text(start + i, 60) + (" you utter nitwit" if y else "") for i, y in
                enumerate(labels)], [int(y) for y in labels]

    model = fit_texts(*rows(0, 240), toxicity.SIZES, toxicity.BITS, toxicity.COST)
    texts, labels = rows(1000, 90)
    assert np.mean([(model.score(t) >= 0.5) == y for t, y in zip(texts, labels)]) > 0.95
    assert 0 <= model.score("") <= 1
    assert quality.mark_repeats("a a a b  b") == f"a {quality.REPEAT} {quality.REPEAT} b  b"
    assert fit_texts(["a"], [1], (2,), 10, 1).score("x") > 0.99 and fit_texts([], [], (2,), 10, 1)


def test_toxicity_job_keeps_rows_and_columns(docs, spark):
    labels = spark.createDataFrame([(0, 0), (3, 1), (None, 1), (1, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels), docs.columns)
    assert scored.count() == docs.count() and scored.where("score is null").count() == 0
    assert toxicity.drop_toxic(docs.limit(0), labels).columns == docs.columns


@pytest.mark.parametrize("text, found", [
    ("mail jane (at) example [dot] org", ("email", "jane (at) example [dot] org")),
    ("call +44 two zero seven nine four six zero nine five eight", (
        "phone", "+44 two zero seven nine four six zero nine five eight")),
    ("call plus 44 20 7946 0958", ("phone", "plus 44 20 7946 0958")),
    ("call +44 20 seven 946 0958", ("phone", "+44 20 seven 946 0958")),
    ("host 192.168.one.7", ("ip", "192.168.one.7")),
    ("ſeven two ſix", None),
    ("at １９２．１６８．０．１", ("ip", "１９２．１６８．０．１")),
    ("four one one one one one one one one one one one one one one one", (
        "card", "four one one one one one one one one one one one one one one one")),
    ("we met at noon, at one. The dot was red", None)])
def test_disguised_identifiers_map_back_to_the_source(text, found):
    spans = personal_data.disguised_identifiers(text, personal_data.identifiers(text))
    assert [(personal_data.KINDS[s.kind], text[s.start:s.end]) for s in spans] == (
        [found] if found else [])


def test_personal_data_offsets(docs, spark):
    rows = spark.createDataFrame([(1, "é a@b.co, 10.0.0.256 1.2.3.4"), (2, None)], "doc_id long, text string")
    spans = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(rows, ["doc_id"]).collect()}
    assert spans == {1: "email:2:8,ip:21:28", 2: ""}


def test_token_counts_of_every_prefix():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, counter = Tokenizer.from_file(file), token_counts.PrefixCounter(file)
    parts = [" ", "  ", "\n", "the", "ing", "'re", "'", "!", "<|endoftext|>", "é", "😀", "12", "---"]
    pick = random.Random(5)
    for _ in range(300):
        text = "".join(pick.choice(parts) for _ in range(pick.randrange(12)))
        counts = [len(tokenizer.encode(text[:i], add_special_tokens=False).ids)
                  for i in range(len(text) + 1)]
        steps = counter.steps(text)
        assert token_counts.prefix_counts(steps).tolist() == counts, text
        assert token_counts.longest_prefix(steps, 3) == max(i for i, c in enumerate(counts) if c <= 3)


def test_exact_copies_match_grouping(docs):
    rows = exact_dedup.copy_groups(docs).collect()
    groups = {}
    for doc in docs.collect():
        key = " ".join((doc["text"] or "").replace("\n\t", " ").split(" "))
        groups.setdefault(key, []).append(doc["doc_id"])
    expected = sorted((str(i), str(min([j for j in ids if j is not None], default=None)), len(ids))
                      for ids in groups.values() for i in ids)
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"]) for r in rows) == expected
    assert sum(r["kept"] for r in rows) == len(groups)
    kept = exact_dedup.drop_copies(docs)
    assert kept.count() == len(groups) and kept.columns == docs.columns
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_perfect_hash_is_minimal_and_rejects_others():
    words = np.random.default_rng(0).integers(0, 2**63, (5000, 4)).astype(np.uint64)
    hashed, slots = exact_dedup.PerfectHash.build(words[:4000])
    assert sorted(slots) == list(range(4000)) and (hashed.find(words[:4000]) == slots).all()
    assert (hashed.find(words[4000:]) == -1).all()


def test_signatures_estimate_weighted_similarity():
    pick = np.random.default_rng(0)
    a, b = (pick.integers(0, 2**63, 300).astype(np.uint64) for _ in range(2))
    b[:240] = a[:240]
    weights = np.concatenate([np.full(300, 1.5), np.full(300, 0.5)])
    both, owners = np.concatenate([a, b]), np.repeat([0, 1], 300)
    plain = near_dedup.dart_signatures(both, owners, 2, 20000)
    assert (plain[0] == plain[1]).mean() == pytest.approx(240 / 360, abs=0.02)
    weighted = near_dedup.dart_signatures(both, owners, 2, 20000, weights)
    assert (weighted[0] == weighted[1]).mean() == pytest.approx(120 / (450 + 30), abs=0.02)


def test_near_copies(docs):
    found = {r["doc_id"]: r for r in near_dedup.near_copy_classes(docs).collect()}
    assert {i: found[i]["class_id"] for i in found if i is not None} == {
        0: 0, 1: 0, 2: 0, 10: 0, 3: 3, 4: 4, 5: 4, 6: 6, 7: 6, 8: 8, 9: 9}
    kept = near_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == 7
    assert near_dedup.drop_near_copies(docs.limit(0)).count() == 0


def test_test_items_are_found_in_long_texts(docs, spark):
    item = "Which of the seven rivers runs through the old town? The narrow green one."
    more = docs.unionByName(docs.where("doc_id in (3, 9)").withColumns({
        "doc_id": F.col("doc_id") + 100, "text": F.concat("text", F.lit(". " + item.upper() + " "), "text")}))
    items = spark.createDataFrame([(7, item), (8, "Something else entirely is asked here. Yes."), (9, None)],
                                  "item_id long, text string")
    found = decontamination.find_items(more, items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(103, 7), (109, 7)]
    assert decontamination.drop_contaminated(more, items).count() == docs.count()
    assert decontamination.find_items(more, items.limit(0)).count() == 0


def test_item_scores_equal_plain_bm25_however_items_are_grouped(spark, monkeypatch):
    texts = [made_up_text(i, 12 + 5 * i) + "? " + made_up_text(i + 50, 3) + "." for i in range(20)]
    items = spark.createDataFrame([*enumerate(texts), (3, texts[3])], "item_id long, text string")
    changed = texts[2].split()
    changed[4] = "other"
    docs = spark.createDataFrame([(i, f"so {t}") for i, t in enumerate(texts[:9])] + [
        (90, " ".join(changed)), (91, None), (92, texts[5].upper()), (93, "clean")],
        "doc_id long, text string")

    words = {i: t.lower().replace("?", "").replace(".", "").split()
             for i, t in enumerate([*texts, texts[3]])}
    mean = sum(map(len, words.values())) / len(words)

    def bm25(item: list[str], passage: set[str]) -> float:
        total = 0.0
        for word in set(item) & passage:
            holders, count = sum(word in w for w in words.values()), item.count(word)
            size = 1.2 * (0.25 + 0.75 * len(item) / mean)
            total += math.log(1 + (len(words) - holders + 0.5) / (holders + 0.5)) * (
                count * 2.2 / (count + size))
        return total

    def found() -> list[tuple[int, int, float]]:
        rows = decontamination.find_items(docs, items, overlap=0.5).collect()
        return sorted((r["doc_id"], r["item_id"], round(r["score"], 6)) for r in rows)

    whole = found()
    expected = [(i, i) for i in range(9)] + [(3, 3), (90, 2), (92, 5)]
    assert [row[:2] for row in whole] == sorted(expected)
    passage = {w.strip("?.") for w in changed}
    share = bm25(words[2], passage) / bm25(words[2], set(words[2]))
    assert [s for d, _, s in whole if d == 90] == [pytest.approx(share, abs=1e-5)] and share < 0.99
    assert all(s == pytest.approx(1) for d, _, s in whole if d != 90)
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 3)
    monkeypatch.setattr(decontamination, "PASS_ITEMS", 11)
    assert found() == whole


def test_clean_rows_stay_beside_contaminated_ones_of_the_same_id(spark):
    item = "Which of the seven rivers runs through the old town? The narrow green one."
    rows = [(None, item), (None, "clean"), (5, f"First. {item}"), (5, "clean too"), (5, None), (6, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, items)
    assert sorted(map(str, map(tuple, kept.collect()))) == [
        "(5, 'clean too')", "(5, None)", "(None, 'clean')"]


def test_sampled_segmentations_follow_the_lattice():
    vocab = segment_samples.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = {p: i for i, p in enumerate(vocab.pieces) if i > 258}

    def paths(word: str):
        if not word:
            yield (), 0.0
        for end in range(1, len(word) + 1):
            if word[:end] in ids:
                piece = ids[word[:end]]
                for rest, weight in paths(word[end:]):
                    yield (piece, *rest), weight + vocab.log_probs[piece]

    weights = {p: math.exp(w) for p, w in paths("▁thing")}
    total = sum(weights.values())
    found = segment_samples.sample_texts(["thing"] * 500, list(range(500)), vocab, 3)
    for samples in found:
        assert len({tuple(p.tolist()) for p, _, _ in samples}) == 3
        for pieces, log_prob, _ in samples:
            assert math.exp(log_prob) == pytest.approx(weights[tuple(pieces.tolist())] / total)
    for text in ("", "a", "x\ty  漢😀 ", "▁ a▁b", "▁"):  # the sign for spaces can be in a text itself
        samples = segment_samples.sample_texts([text, "a"], [1, 2], vocab, 3)[0]
        assert vocab.decode([pieces for pieces, _, _ in samples]) == [text] * len(samples)


def test_samples_do_not_depend_on_neighbouring_texts():
    vocab = segment_samples.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [made_up_text(i % 4, 40) for i in range(12)] + ["", "▁漢"]
    together = segment_samples.sample_texts(texts, list(range(14)), vocab, 3)
    for key, text in enumerate(texts):
        alone = segment_samples.sample_texts([text], [key], vocab, 3)[0]
        assert [p.tolist() for p, _, _ in alone] == [p.tolist() for p, _, _ in together[key]]
        assert [s[1:] for s in alone] == [pytest.approx(s[1:]) for s in together[key]]


def test_unigram_pieces_keep_their_probabilities(tmp_path):
    from sentencepiece import sentencepiece_model_pb2

    # A model with a few pieces and probabilities, made up for the test.
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.trainer_spec.byte_fallback = True
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.remove_extra_whitespaces = False
    kinds = model.SentencePiece
    for piece, score, kind in [
            ("<unk>", 0, kinds.UNKNOWN), ("<s>", 0, kinds.CONTROL), ("</s>", 0, kinds.CONTROL),
            *[(f"<0x{i:02X}>", 0, kinds.BYTE) for i in range(256)],
            *[(c, -6 - i / 4, kinds.NORMAL) for i, c in enumerate("▁alph")],
            ("▁al", -3.5, kinds.NORMAL), ("pha", -2.25, kinds.NORMAL), ("▁alpha", -5, kinds.NORMAL)]:
        model.pieces.add(piece=piece, score=score, type=kind)
    file = tmp_path / "unigram.model"
    file.write_bytes(model.SerializeToString())
    vocab = segment_samples.vocabulary(str(file))
    (first, log_first, _), (second, log_second, _) = segment_samples.sample_texts(
        ["alpha"], [1], vocab, 2)[0]
    scores = [sum(map(vocab.processor.get_score, pieces.tolist())) for pieces in (first, second)]
    assert log_first - log_second == pytest.approx(scores[0] - scores[1])


def test_segmentation_rows(docs):
    rows = segment_samples.segmentations(docs)
    assert rows.where("not decoded").count() == 0
    assert rows.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_shingles_are_the_word_runs():
    texts = ["a b c d e f", "A, b!", "b a", "", "a b c d e a b c d e"]
    values, owners = shingles(texts)
    assert np.bincount(owners).tolist() == [2, 1, 1, 1, 5]
