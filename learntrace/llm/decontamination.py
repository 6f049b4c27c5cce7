"""Find test items inside training documents with a BM25 index and block-max WAND.

The index holds the test items; the queries are the passages of every document, windows
of words that overlap so that any item lies wholly within one.  An item's BM25 score is
divided by the score it would get from its own text, so that one threshold suits all.

For a passage, the words whose highest scores cannot reach the threshold together are set
aside, and only the others' postings open blocks of items (the WAND pivot).  A block whose
highest possible score stays below the threshold is skipped, and the items of the rest are
scored in full.  Everything above the threshold is retrieved and then verified: the
five-word shingles of the question and the words of the answer must be there.

How rare a word is and how long items are is counted over all items, and the passages of an
item depend on its own length only, so its scores are the same however many items there are
in an index.

Defined results: items without words match nothing; a null text counts as empty.  The answer
of an item is its last sentence; an item of one sentence is all question.  Repeated documents
and repeated items each give rows of their own, items with equal scores are all reported, and
an empty table on either side gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learntrace.llm.batches import text_slices
from learntrace.llm.word_hashes import SHINGLE_WORDS, shingles, word_hashes, word_shingles
from learntrace.session import materialize

BLOCK = 8  # items in a block
INDEX_ITEMS = 1024  # items in one index
PASS_ITEMS = 16 * INDEX_ITEMS  # items searched in one pass over the documents
LEAST_STEP = 64  # words from one passage to the next, doubled for longer items
CELLS = 20_000  # bounds held at once, in passages times blocks
K1, B = 1.2, 0.75
ANSWER = re.compile(r"[^.!?\n]*\w[^.!?\n]*[.!?]*\s*\Z")


def split_item(text: str) -> tuple[str, str]:
    """Question and answer of a test item."""
    found = ANSWER.search(text)
    return (text[:found.start()], found[0]) if found and found.start() else (text, "")


@dataclass(frozen=True)
class WordStatistics:
    """What BM25 needs to know of all test items."""

    items: int
    mean_length: float
    words: np.ndarray  # hashes, sorted
    holders: np.ndarray  # items that hold each word

    def rarity(self, words: np.ndarray) -> np.ndarray:
        holders = self.holders[np.searchsorted(self.words, words)]
        return np.log(1 + (self.items - holders + 0.5) / (holders + 0.5))


@dataclass(frozen=True)
class ItemIndex:
    """Postings of test items, by word: items, their scores, and the maxima of their blocks."""

    item_ids: list
    terms: np.ndarray  # word hashes, sorted
    bounds: np.ndarray  # highest score of each word
    block_bounds: np.ndarray  # the same per block of items, words by blocks
    cells: np.ndarray  # where the postings of each word and block begin
    items: np.ndarray
    scores: np.ndarray
    questions: list[np.ndarray]  # shingles, or words if there are fewer than five
    answers: list[np.ndarray]  # distinct words
    step: int  # words from one passage to the next; no item is longer

    @classmethod
    def build(cls, item_ids: list, texts: list[str], step: int,
              statistics: WordStatistics) -> ItemIndex:
        parts = [split_item(t) for t in texts]
        words, owners = word_hashes(texts)
        lengths = np.bincount(owners, minlength=len(texts))
        terms, numbers = np.unique(words, return_inverse=True)
        postings, counts = np.unique(numbers * len(texts) + owners, return_counts=True)
        term, item = postings // max(len(texts), 1), postings % max(len(texts), 1)
        size = K1 * (1 - B + B * lengths / max(statistics.mean_length, 1))
        scores = statistics.rarity(terms)[term] * counts * (K1 + 1) / (counts + size[item])
        scores /= np.bincount(item, scores, minlength=len(texts))[item]
        blocks = np.zeros((len(terms), -(-len(texts) // BLOCK)), np.float32)
        np.maximum.at(blocks, (term, item // BLOCK), scores.astype(np.float32))
        question, of = shingles([q for q, _ in parts])
        plain, at = word_hashes([q for q, _ in parts])
        short = np.bincount(at, minlength=len(texts)) < SHINGLE_WORDS
        answer, by = word_hashes([a for _, a in parts])
        return cls(item_ids, terms, blocks.max(axis=1, initial=0), blocks,
                   np.searchsorted(term * blocks.shape[1] + item // BLOCK,
                                   np.arange(blocks.size + 1)), item, scores,
                   [plain[at == i] if short[i] else question[of == i]
                    for i in range(len(texts))],
                   [np.unique(answer[by == i]) for i in range(len(texts))],
                   step)

    def candidates(self, passages: np.ndarray, terms: np.ndarray,
                   threshold: float) -> Iterator[tuple[int, int, float]]:
        """Passage, item and score of everything that scores at least ``threshold``.

        ``passages`` and ``terms`` list the distinct words of each passage, by passage.
        """
        order = np.lexsort((self.bounds[terms], passages))
        passages, terms = passages[order], terms[order]
        first = np.ones(len(passages), bool)
        first[1:] = passages[1:] != passages[:-1]
        begins = np.flatnonzero(first)
        ends = np.append(begins[1:], len(passages))
        sums = np.cumsum(self.bounds[terms], dtype=np.float64)
        before = (sums[begins] - self.bounds[terms[begins]])[np.cumsum(first) - 1]
        pivots = np.flatnonzero(sums - before >= threshold - 1e-6)
        if not len(pivots):
            return
        number = np.cumsum(first) - 1  # passages by place
        blocks = self.block_bounds.shape[1]
        opened = np.zeros((len(begins), blocks), bool)
        np.logical_or.at(opened, number[pivots], self.block_bounds[terms[pivots]] > 0)
        chunk = max(CELLS // blocks, 1)
        for low in range(0, len(begins), chunk):  # bounds of all blocks, some passages at a time
            part = slice(begins[low], ends[min(low + chunk, len(begins)) - 1])
            best = np.add.reduceat(self.block_bounds[terms[part]],
                                   begins[low:low + chunk] - begins[low])
            place, block = np.nonzero(opened[low:low + chunk] & (best >= threshold - 1e-4))
            place += low
            yield from self.score(passages[begins[place]], block, terms, begins[place],
                                  ends[place], threshold)

    def score(self, passages: np.ndarray, blocks: np.ndarray, terms: np.ndarray,
              begins: np.ndarray, ends: np.ndarray,
              threshold: float) -> Iterator[tuple[int, int, float]]:
        """Score all items of some blocks, each for the words ``begins:ends`` of a passage."""
        owner, word = expand(begins, ends)
        cell = terms[word] * self.block_bounds.shape[1] + blocks[owner]
        of, posting = expand(self.cells[cell], self.cells[cell + 1])
        slots = owner[of] * BLOCK + self.items[posting] % BLOCK
        totals = np.bincount(slots, self.scores[posting], minlength=len(passages) * BLOCK)
        for slot in np.flatnonzero(totals >= threshold):
            yield (int(passages[slot // BLOCK]), int(blocks[slot // BLOCK] * BLOCK + slot % BLOCK),
                   float(totals[slot]))

    def matches(self, words: np.ndarray, owners: np.ndarray, threshold: float,
                overlap: float) -> dict[tuple[int, int], tuple[float, float, float]]:
        """Verified items of each text: score, and the shares of question and answer found.

        ``words`` holds the hashed words of all texts, ``owners`` the numbers of their texts.
        """
        if not len(words) or not len(self.terms):
            return {}
        step = self.step
        counts = np.bincount(owners)
        firsts = np.cumsum(counts) - counts
        windows = np.maximum(-(-counts // step), 1)
        offset = np.cumsum(windows) - windows
        places = np.searchsorted(self.terms, words)
        places[places == len(self.terms)] = 0
        known = np.flatnonzero(self.terms[places] == words)
        window = (np.arange(len(words)) - firsts[owners])[known] // step
        own = offset[owners[known]] + window
        earlier = window > 0  # a word lies in its own window's passage and in the one before
        pairs = np.unique(np.concatenate([own, own[earlier] - 1]) * len(self.terms)
                          + np.concatenate([places[known], places[known][earlier]]))
        found: dict[tuple[int, int], tuple[float, float, float]] = {}
        for passage, item, score in self.candidates(pairs // len(self.terms),
                                                    pairs % len(self.terms), threshold):
            text = int(np.searchsorted(offset, passage, side="right")) - 1
            low = firsts[text] + (passage - offset[text]) * step
            part = words[low:min(low + 2 * step, firsts[text] + counts[text])]
            question = share(self.questions[item], np.concatenate([part, word_shingles(part)]))
            answer = share(self.answers[item], part)
            if min(question, answer) >= overlap:
                key = (text, item)
                found[key] = max(found.get(key, (0.0, 0.0, 0.0)), (score, question, answer))
        return found


def expand(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of some ranges, and for each the number of its range."""
    sizes = ends - begins
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(sizes.sum()) - (np.cumsum(sizes) - sizes - begins)[owner]


def share(wanted: np.ndarray, there: np.ndarray) -> float:
    """Share of the wanted values that are there; 1 if nothing is wanted."""
    return float(np.isin(wanted, there).mean()) if len(wanted) else 1.0


def index_items(item_ids: list, texts: list[str], statistics: WordStatistics) -> list[ItemIndex]:
    """Indexes of at most ``INDEX_ITEMS`` items each, by the length of their passages."""
    lengths = np.bincount(word_hashes(texts)[1], minlength=len(texts))
    doublings = np.ceil(np.log2(np.maximum(lengths / LEAST_STEP, 1))).astype(np.int64)
    indexes = []
    for doubling in np.unique(doublings):
        alike = np.flatnonzero(doublings == doubling)
        for low in range(0, len(alike), INDEX_ITEMS):
            part = alike[low:low + INDEX_ITEMS]
            indexes.append(ItemIndex.build([item_ids[i] for i in part], [texts[i] for i in part],
                                           LEAST_STEP << int(doubling), statistics))
    return indexes


def item_words(items: DataFrame) -> DataFrame:
    """For each hashed word of the items: ``word, holders, uses`` (items with it, and its count)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch):
                words, owners = word_hashes(texts)
                terms, numbers = np.unique(words, return_inverse=True)
                held = np.unique(numbers * len(texts) + owners) // len(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms.view(np.int64)),
                     pa.array(np.bincount(held, minlength=len(terms))),
                     pa.array(np.bincount(numbers, minlength=len(terms)))],
                    names=["word", "holders", "uses"])

    return items.select("text").mapInArrow(count, "word long, holders long, uses long").groupBy(
        "word").agg(F.sum("holders").alias("holders"), F.sum("uses").alias("uses"))


def find_items(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.8,
               text: str = "text", key: str = "doc_id") -> DataFrame:
    """Documents that hold test items: ``doc_id, item_id, score, question_share, answer_share``.

    ``items`` has ``item_id`` and ``text``.  The documents are read once for every
    ``PASS_ITEMS`` items, whose indexes are sent to the tasks and released after the pass.
    """
    spark = docs.sparkSession
    source = docs.select(docs[f"`{key}`"].alias("doc_id"), docs[f"`{text}`"].alias("text"))
    kinds = dict(items.dtypes)
    schema = (f"doc_id {dict(source.dtypes)['doc_id']}, item_id {kinds['item_id']}, score double, "
              "question_share double, answer_share double")
    numbered = items.where(F.col("text").isNotNull()).select("item_id", "text").orderBy(
        F.length("text"), "item_id", "text")
    item_type = items.select("item_id").limit(0).toArrow().schema.field(0).type
    total = numbered.count()
    table = materialize(item_words(numbered), "item-words")
    mean_length = (table.agg(F.sum("uses")).first()[0] or 0) / max(total, 1)

    def indexes(start: int) -> list[ItemIndex]:
        rows = numbered.offset(start).limit(PASS_ITEMS).collect()
        texts = [r.text for r in rows]
        held = pa.table({"word": np.unique(word_hashes(texts)[0]).view(np.int64)})
        known = table.join(F.broadcast(spark.createDataFrame(held)), "word", "left_semi").toArrow()
        words = known["word"].to_numpy().view(np.uint64)
        order = np.argsort(words)
        return index_items([r.item_id for r in rows], texts, WordStatistics(
            total, mean_length, words[order], known["holders"].to_numpy()[order]))

    def search(start: int) -> DataFrame:
        shared = spark.sparkContext.broadcast(indexes(start))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, texts in text_slices(batch):
                    words, owners = word_hashes(texts)
                    for index in shared.value:
                        found = sorted(index.matches(words, owners, threshold, overlap).items())
                        values = list(zip(*[value for _, value in found])) or [(), (), ()]
                        yield pa.RecordBatch.from_arrays([
                            part.column(0).take(pa.array([d for (d, _), _ in found], pa.int64())),
                            pa.array([index.item_ids[i] for (_, i), _ in found], item_type),
                            *[pa.array(v, pa.float64()) for v in values]],
                            names=["doc_id", "item_id", "score", "question_share", "answer_share"])

        found = materialize(source.mapInArrow(run, schema), "items-found")
        shared.destroy()
        return found

    return reduce(DataFrame.union, [search(start) for start in range(0, max(total, 1), PASS_ITEMS)])


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no test item, with their own columns.

    Rows are told apart by id and text, as ids may be null or repeated.
    """
    digest = F.sha2(F.coalesce(docs["text"].cast("string"), F.lit("")), 256)
    rows = docs.select(F.struct(docs["doc_id"].alias("id"), digest.alias("digest")).alias("doc_id"),
                       docs["text"])
    held = find_items(rows, items).select("doc_id.*").distinct().toDF("_id", "_digest")
    same = docs["doc_id"].eqNullSafe(held["_id"]) & digest.eqNullSafe(held["_digest"])
    return docs.join(held, same, "left_anti")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test items found in any document; see ``find_items``."""
    return find_items(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                      spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
