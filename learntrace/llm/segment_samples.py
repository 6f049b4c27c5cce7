"""Sample distinct SentencePiece segmentations of texts, without replacement.

Every text is a lattice of vocabulary pieces.  Summing the lattice backwards gives the
exact chance of each piece at each position.  The first sample is a walk through the
lattice with a Gumbel value as its rank.  At every step the pieces not taken open other
branches, whose best ranks are Gumbel values below the walk's own; the next sample starts
from the best open branch.  This is an A* search in the order of perturbed probabilities, so
the samples are the Gumbel top k: distinct, and drawn without replacement.  The best branch
left in the end gives the threshold behind each sample's inclusion probability.

Random numbers depend only on the row's key and the position, so results do not depend on
how rows are spread over tasks.  Walks run for all texts of a batch at once, and each distinct
word of a batch has one lattice.

The pieces of a unigram model have the log probabilities that it stores.  A BPE vocabulary
has ranks instead; pieces then weigh ``1 / (rank + 10)``.

Defined results: null and empty texts have one segmentation, without pieces; texts with
fewer than ``k`` segmentations give all of them, with inclusion 1.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learntrace.llm.batches import free_name, text_slices
from learntrace.llm.word_hashes import BASE, mix, powers

SPACE = 0x2581  # the sign that stands for a space in pieces
OWN_SIGN = 0x110000  # that sign in a text itself, which no piece may match
OPTION_BITS = 16
TABLE_BITS = 21
SLICE_CHARS = 250_000
SAMPLES = ("samples array<struct<pieces: array<int>, log_prob: double, inclusion: double>>")


def ranges(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of some ranges, and for each the number of its range."""
    sizes = ends - begins
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - (np.cumsum(sizes) - sizes - begins)[owner]


class Vocabulary:
    """Pieces of a SentencePiece model, found by rolling hashes of their characters."""

    def __init__(self, model_file: str) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(self.processor.get_piece_size())
        self.pieces = [self.processor.id_to_piece(i) for i in ids]
        self.is_byte = np.array([self.processor.is_byte(i) for i in ids])
        self.byte_ids = np.flatnonzero(self.is_byte)
        signs = [piece.replace(chr(SPACE), " ").encode() for piece in self.pieces]
        for value, piece in enumerate(self.byte_ids):
            signs[piece] = bytes([value])
        self.signs = pa.array(signs, pa.binary())
        self.log_probs = self.piece_weights()
        entries: dict[int, int] = {}  # hash of every start of a piece: its id, or -1
        for i in ids:
            if self.is_byte[i] or self.processor.is_control(i) or self.processor.is_unknown(i):
                continue
            value = 0
            for place, sign in enumerate(self.pieces[i], 1):
                value = (value * int(BASE) + ord(sign) + 1) % 2**64
                if place == len(self.pieces[i]):
                    entries[value] = i
                else:
                    entries.setdefault(value, -1)
        self.hashes = np.array(list(entries), np.uint64)
        self.ids = np.array(list(entries.values()))
        self.tables = []
        left = np.arange(len(entries))
        while len(left):  # entries whose slot is taken go to the next table
            table = np.full(1 << TABLE_BITS, -1, np.int32)
            slots = self.slots(self.hashes[left], len(self.tables))
            table[slots] = left
            self.tables.append(table)
            left = left[table[slots] != left]

    def piece_weights(self) -> np.ndarray:
        """Log probability of each piece.  BPE pieces have whole scores, their ranks."""
        scores = np.array([self.processor.get_score(i) for i in range(len(self.pieces))])
        if (scores == np.round(scores)).all():
            weights = 1 / (np.arange(len(scores)) + 10.0)
            return np.log(weights / weights.sum())
        scores[self.byte_ids] = scores.min() - 10  # spelling in bytes is the last resort
        return scores

    @staticmethod
    def slots(hashes: np.ndarray, table: int) -> np.ndarray:
        return ((hashes ^ (hashes >> np.uint64(29 + table))) * np.uint64(0xBF58476D1CE4E5B9)
                >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The entry of each hash, or -1."""
        found = self.tables[0][self.slots(hashes, 0)]
        missing = np.flatnonzero(self.hashes[found] != hashes)
        found[missing] = -1
        for number, table in enumerate(self.tables[1:], 1):
            other = table[self.slots(hashes[missing], number)]
            good = (other >= 0) & (self.hashes[other] == hashes[missing])
            found[missing[good]] = other[good]
        return found

    def decode(self, segmentations: list[np.ndarray]) -> list[str]:
        """The texts of some segmentations."""
        if not segmentations:
            return []
        spelled = self.signs.take(pa.array(np.concatenate(segmentations)))
        offsets = np.frombuffer(spelled.buffers()[1], np.int32)
        cuts = offsets[np.cumsum([0, *map(len, segmentations)])].tolist()
        letters = memoryview(spelled.buffers()[2] or b"")
        return [str(letters[low + 1:high], "utf-8", "replace") for low, high in zip(cuts, cuts[1:])]


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> Vocabulary:
    """One vocabulary per Python process and file."""
    return Vocabulary(model_file)


class Lattice:
    """All pieces at all positions of the distinct words of some texts, with their exact chances.

    Pieces do not reach across the start of a word, so that each word is a lattice of its own.
    ``at`` leads from each character of the texts to that of the distinct word.  A step in a
    text is one number: its place and which of the pieces there it takes.
    """

    def __init__(self, texts: list[str], vocab: Vocabulary) -> None:
        self.vocab = vocab
        codes = np.frombuffer("".join([" " + t if t else "" for t in texts]).encode("utf-32-le"),
                              np.uint32).copy()
        codes[codes == SPACE] = OWN_SIGN
        codes[codes == ord(" ")] = SPACE
        self.bounds = np.cumsum([0, *[len(t) + 1 if t else 0 for t in texts]])
        space = codes == SPACE
        opens = space.copy()
        opens[1:] &= ~space[:-1]
        opens[self.bounds[:-1][np.diff(self.bounds) > 0]] = True
        self.words = np.flatnonzero(opens)
        self.keep_distinct(codes, np.diff(np.append(self.words, len(codes))))
        self.find_edges()
        self.sum_backwards()
        options = np.diff(self.first)
        self.before = np.append(0, np.cumsum(options[self.at]))  # options at earlier characters

    def keep_distinct(self, codes: np.ndarray, lengths: np.ndarray) -> None:
        """Set ``codes`` to the characters of the distinct words, and ``at``, ``word_end``."""
        up, down = powers(1 << max(20, len(codes).bit_length()))
        sums = np.append(np.uint64(0), np.cumsum((codes + np.uint64(1)) * up[:len(codes)]))
        names = (sums[self.words + lengths] - sums[self.words]) * down[self.words]
        _, chosen, number = np.unique(names, return_index=True, return_inverse=True)
        for picked, numbers in ((chosen, number), (np.arange(len(names)), np.arange(len(names)))):
            sizes = lengths[picked]
            ends = np.cumsum(sizes)
            self.codes = codes[ranges(self.words[picked], self.words[picked] + sizes)[1]]
            self.at = np.arange(len(codes)) + np.repeat((ends - sizes)[numbers] - self.words, lengths)
            self.word_end = np.repeat(ends, sizes)
            if self.at.max(initial=-1) < len(self.codes) and (self.codes[self.at] == codes).all():
                break  # else two words share a hash, and every word stands for itself

    def find_edges(self) -> None:
        """``start, length, piece, weight`` of every piece that fits, by start."""
        size, codes = len(self.codes), self.codes
        room = self.word_end - np.arange(size)
        at, hashes, found, length = np.arange(size), np.zeros(size, np.uint64), [], 0
        single = np.zeros(size, bool)
        while len(at):
            length += 1
            fits = room[at] >= length
            at = at[fits]
            hashes = hashes[fits] * BASE + (codes[at + length - 1].astype(np.uint64) + np.uint64(1))
            entries = self.vocab.find(hashes)
            known = entries >= 0
            at, hashes, pieces = at[known], hashes[known], self.vocab.ids[entries[known]]
            whole = pieces >= 0
            if length == 1:
                single[at[whole]] = True
            found.append((at[whole], np.full(whole.sum(), length), pieces[whole]))
        rest = np.flatnonzero(~single)  # characters outside the vocabulary are spelled in bytes
        found.append((rest, np.ones(len(rest), np.int64), np.full(len(rest), -1)))
        start, step, piece = (np.concatenate(part) for part in zip(*found))
        order = np.argsort(start, kind="stable")
        self.start, self.step, self.piece = start[order], step[order], piece[order]
        n_bytes = 1 + (codes[self.start] > 0x7F) + (codes[self.start] > 0x7FF).astype(np.int64) \
            + (codes[self.start] > 0xFFFF) - (codes[self.start] == OWN_SIGN)
        byte = self.vocab.log_probs[self.vocab.byte_ids].mean() if len(self.vocab.byte_ids) else -20
        self.weight = np.where(self.piece >= 0, self.vocab.log_probs[self.piece], n_bytes * byte)
        self.first = np.append(0, np.cumsum(np.bincount(self.start, minlength=size)))

    def sum_backwards(self) -> None:
        """Turn weights into the log chance of each piece, given that its start is reached."""
        left = self.word_end[self.start] - self.start
        if left.max(initial=0) < 1 << 16:
            left = left.astype(np.uint16)  # sorts faster
        order = np.argsort(left, kind="stable")
        groups = np.searchsorted(left[order], np.arange(1, int(left.max(initial=0)) + 2))
        total = np.zeros(len(self.codes) + 1)
        end = self.start + self.step
        inside = end < self.word_end[self.start]
        for low, high in zip(groups[:-1], groups[1:]):  # from the last characters of all words
            edges = order[low:high]
            if len(edges):
                sums = self.weight[edges] + total[end[edges]] * inside[edges]
                starts = self.start[edges]
                heads = np.flatnonzero(np.append(True, starts[1:] != starts[:-1]))
                total[starts[heads]] = np.logaddexp.reduceat(sums, heads)
        self.chance = self.weight + total[end] * inside - total[self.start]
        self.running = np.cumsum(np.exp(self.chance))
        self.running = np.append(0, self.running)

    def walk(self, places: np.ndarray, texts: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Steps of random walks from some places to the ends of their words, in text order.

        ``texts`` has the number of each place's text and ``seeds`` one seed per text.
        """
        taken = []
        while len(places):
            at = self.at[places]
            low = self.first[at]
            chosen = self.running[low] + uniform(seeds[texts], places - self.bounds[texts])
            edges = self.first[at + 1] - 1  # the longest piece is most often the right one
            rest = np.flatnonzero((self.running[edges] >= chosen) & (edges > low))
            while len(rest):
                edges[rest] -= 1
                rest = rest[(self.running[edges[rest]] >= chosen[rest]) & (edges[rest] > low[rest])]
            taken.append((places << OPTION_BITS) + edges - low)
            size = self.step[edges]
            going = at + size < self.word_end[at]
            places, texts = (places + size)[going], texts[going]
        return np.sort(np.concatenate(taken)) if taken else np.zeros(0, np.int64)

    def edges(self, steps: np.ndarray) -> np.ndarray:
        """The lattice's pieces that some steps take."""
        return self.first[self.at[steps >> OPTION_BITS]] + (steps & ((1 << OPTION_BITS) - 1))


def uniform(seeds: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1, both excluded, from a seed and a place."""
    mixed = mix(seeds ^ (places.astype(np.uint64) * BASE))
    return ((mixed >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52


def sample_texts(texts: list[str], keys: list[int], vocab: Vocabulary,
                 k: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """Up to ``k`` segmentations of each text: pieces, log probability, inclusion probability."""
    lattice = Lattice(texts, vocab)
    seeds = mix(np.array(keys, np.int64).view(np.uint64))
    bounds, words = lattice.bounds, lattice.words
    word_cuts = np.searchsorted(words, bounds)
    # Per text: samples as (steps, log probability), and open branches as a heap of
    # (-rank, log probability, step, number of the sample it leaves).
    samples: list[list[tuple[np.ndarray, float]]] = [[] for _ in texts]
    branches: list[list[tuple[float, float, int, int]]] = [[] for _ in texts]
    first_ranks = -np.log(-np.log(uniform(seeds, np.full(len(texts), -1))))
    for turn in range(k):
        active, kept, starts = [], [], []
        ranks, log_probs = np.zeros(len(texts)), np.zeros(len(texts))
        for i in range(len(texts)):
            own_words = words[word_cuts[i]:word_cuts[i + 1]]
            if turn == 0:
                ranks[i] = first_ranks[i]
                kept.append(np.zeros(0, np.int64))
                starts.append(own_words)
            elif branches[i]:
                rank, log_probs[i], step, parent = heapq.heappop(branches[i])
                ranks[i] = -rank
                before, place = samples[i][parent][0], step >> OPTION_BITS
                kept.append(np.append(before[:np.searchsorted(before, place << OPTION_BITS)], step))
                size = lattice.step[lattice.edges(step)]
                later = own_words[np.searchsorted(own_words, place + size):]
                inside = lattice.at[place] + size < lattice.word_end[lattice.at[place]]
                starts.append(np.append(place + size, later) if inside else later)
            else:
                continue
            active.append(i)
        if not active:
            break
        turn_seeds = mix(seeds, turn + 1)
        steps = lattice.walk(np.concatenate(starts), np.repeat(active, [len(s) for s in starts]),
                             turn_seeds)
        cuts = np.searchsorted(steps, bounds << OPTION_BITS)
        gains = np.append(0, np.cumsum(lattice.chance[lattice.edges(steps)]))
        for i, head in zip(active, kept):
            samples[i].append((np.concatenate([head, steps[cuts[i]:cuts[i + 1]]]),
                               float(log_probs[i] + gains[cuts[i + 1]] - gains[cuts[i]])))
        owners = np.repeat(np.arange(len(texts)), np.diff(cuts))
        reached = log_probs[owners] + gains[:-1] - gains[cuts[owners]]
        others, other_ranks, chances, other_cuts = open_branches(
            lattice, steps, owners, reached, ranks, mix(turn_seeds, 77))
        wanted = k + 1 - turn  # no more branches than that can still matter
        for i in active:
            low, high = other_cuts[i], other_cuts[i + 1]
            best = np.arange(low, high) if high - low <= wanted else \
                low + np.argpartition(-other_ranks[low:high], wanted)[:wanted]
            for j in best:
                heapq.heappush(branches[i], (-float(other_ranks[j]), float(chances[j]),
                                             int(others[j]), len(samples[i]) - 1))
    pieces = iter(spell(lattice, [steps for found in samples for steps, _ in found]))
    return [[(next(pieces), log_prob,
              float(-np.expm1(-np.exp(min(log_prob + left[0][0], 700)))) if left else 1.0)
             for _, log_prob in found] for found, left in zip(samples, branches)]


def open_branches(lattice: Lattice, steps: np.ndarray, owners: np.ndarray, reached: np.ndarray,
                  ranks: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, ...]:
    """The steps not taken along some walks: ``steps, ranks, log probabilities``, and where each text's begin.

    ``reached`` is the log probability up to each step taken, ``ranks`` has the rank of each
    text's walk.
    """
    places = steps >> OPTION_BITS
    low = lattice.first[lattice.at[places]]
    options = lattice.first[lattice.at[places] + 1] - low
    several = np.flatnonzero(options > 1)
    walked, edges = ranges(low[several], (low + options)[several])
    walked = several[walked]
    free = edges != (low + (steps & ((1 << OPTION_BITS) - 1)))[walked]
    walked, edges = walked[free], edges[free]
    texts, option = owners[walked], edges - low[walked]
    chance = reached[walked] + lattice.chance[edges]
    number = (lattice.before[places] - lattice.before[lattice.bounds[owners]])[walked] + option
    noise = uniform(seeds[texts], number)
    found = chance - np.log(np.exp(np.minimum(chance - ranks[texts], 700)) - np.log(noise))
    return ((places[walked] << OPTION_BITS) + option, found, chance,
            np.searchsorted(texts, np.arange(len(ranks) + 1)))


def spell(lattice: Lattice, paths: list[np.ndarray]) -> list[np.ndarray]:
    """Piece ids of some paths, with characters outside the vocabulary as bytes."""
    if not paths:
        return []
    edges = lattice.edges(np.concatenate(paths))
    pieces = lattice.piece[edges].astype(np.int32)
    cuts = np.cumsum([0, *map(len, paths)])
    unknown = np.flatnonzero(pieces < 0)
    if len(unknown):
        signs, kinds = np.unique(lattice.codes[lattice.start[edges[unknown]]], return_inverse=True)
        spelled = [lattice.vocab.byte_ids[list(chr(SPACE if sign == OWN_SIGN else sign).encode())]
                   for sign in signs]
        sizes = np.ones(len(pieces), np.int64)
        sizes[unknown] = np.array([len(ids) for ids in spelled])[kinds]
        ends = np.append(0, np.cumsum(sizes))
        pieces, cuts = np.repeat(pieces, sizes), ends[cuts]
        _, places = ranges(ends[unknown], ends[unknown + 1])
        starts = np.cumsum([0, *map(len, spelled)])
        pieces[places] = np.concatenate(spelled)[ranges(starts[kinds], starts[kinds + 1])[1]]
    return [pieces[low:high] for low, high in zip(cuts, cuts[1:])]


def sample_segmentations(docs: DataFrame, model_file: str, k: int = 2, keep: list[str] | None = None,
                         text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add to the columns ``keep`` up to ``k`` distinct segmentations of each text.

    ``samples`` lists them in the order drawn: piece ids, log probability, and the probability
    of being among the samples.  ``decoded`` tells whether each of them decodes to the text.
    Every executor reads ``model_file``, so it must exist on all of them.
    """
    keep = keep or []
    key_name, text_name = free_name("key", keep), free_name("text", keep)
    source = docs.select(*[docs[f"`{c}`"] for c in keep],
                         F.xxhash64(docs[f"`{key}`"].cast("string")).alias(key_name),
                         F.coalesce(docs[f"`{text}`"].cast("string"), F.lit("")).alias(text_name))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(model_file)
        for batch in batches:
            for part, texts in text_slices(batch, text_name, SLICE_CHARS):
                found = sample_texts(texts, part.column(key_name).to_pylist(), vocab, k)
                flat = [sample for some in found for sample in some]
                spelled = iter(vocab.decode([pieces for pieces, _, _ in flat]))
                decoded = [all([next(spelled) == t for _ in some]) for t, some in zip(texts, found)]
                pieces = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *[len(p) for p, _, _ in flat]]), pa.int32()),
                    pa.array(np.concatenate([p for p, _, _ in flat]), pa.int32()))
                samples = pa.StructArray.from_arrays(
                    [pieces, pa.array([s[1] for s in flat]), pa.array([s[2] for s in flat])],
                    names=["pieces", "log_prob", "inclusion"])
                offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(keep))]
                    + [pa.ListArray.from_arrays(offsets, samples), pa.array(decoded)],
                    names=[*keep, "samples", "decoded"])

    kept = source.select(*[source[f"`{c}`"] for c in keep]).schema
    added = docs.sparkSession.createDataFrame([], f"{SAMPLES}, decoded boolean").schema
    return source.mapInArrow(run, type(kept)(list(kept.fields) + list(added.fields)))


def segmentations(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """One row per document and sample.

    Returns ``doc_id, sample, pieces, n_pieces, log_prob, inclusion, decoded``.
    """
    file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    sampled = sample_segmentations(docs, file, keep=["doc_id"])
    rows = sampled.select("doc_id", F.posexplode("samples").alias("sample", "found"), "decoded")
    return rows.select("doc_id", "sample", "found.pieces", F.size("found.pieces").alias("n_pieces"),
                       "found.log_prob", "found.inclusion", "decoded")


def document_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of every document; see ``segmentations``."""
    return segmentations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
