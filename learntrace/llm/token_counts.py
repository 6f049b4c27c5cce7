"""Exact token counts of texts at every prefix, for a byte-level BPE vocabulary.

A text is cut before each run of white space, where no token can reach across.
Within a piece, dynamic programming finds the last token of every prefix: it is the
one that ends there and stays unmerged after the last token of what precedes it.  One
signed byte per code point then records how the count changes, so that counts,
truncation points and budgets follow from sums, without encoding anything again.

Defined results: a null text counts as empty and has no tokens; special tokens of the
vocabulary inside a text count as one token each.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learntrace.llm.batches import map_texts

# How byte-level BPE cuts a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECE = re.compile(r"\s*\S+|\s+")
MEMO_PIECES = 1_200_000  # about 250 MB; the memo of a task is emptied beyond this
MEMO_PAIRS = 1_000_000
SHORT = 200  # longer pieces are not kept in the memo


def byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte, reversed."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PrefixCounter:
    """Counts tokens at every prefix of a text."""

    def __init__(self, tokenizer_file: str) -> None:
        import regex

        with open(tokenizer_file, encoding="utf-8") as source:
            rules = json.load(source)
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        letters = byte_letters()
        self.ranks = {bytes(letters[c] for c in token): rank
                      for token, rank in rules["model"]["vocab"].items()
                      if token not in self.special}
        self.encoding = tiktoken.Encoding("prefixes", pat_str=WORDS, mergeable_ranks=self.ranks,
                                          special_tokens={})
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.words = regex.compile(WORDS)
        self.marks = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        lengths = defaultdict(lambda: {1})
        for token in self.ranks:
            lengths[token[-2:]].add(len(token))
        # Lengths of the tokens by their last two bytes, the longest first.
        self.lengths = defaultdict(lambda: [1], {
            tail: sorted(found, reverse=True) for tail, found in lengths.items()})
        self.pairs: dict[int, bool] = {}  # by both token ids
        self.memo: dict[str, bytes] = {}

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens remain as they are when merged as one word."""
        if len(self.pairs) > MEMO_PAIRS:
            self.pairs.clear()
        both = self.tokens[left] + self.tokens[right]
        found = self.encoding._encode_single_piece(both) == [left, right]
        self.pairs[left << 20 | right] = found
        return found

    def word_counts(self, word: str) -> list[int]:
        """Token counts of the prefixes of one word, one for each code point."""
        data = word.encode("utf-8", "surrogatepass")
        ranks, pairs, lengths = self.ranks.get, self.pairs.get, self.lengths
        last, counts = [0] * (len(data) + 1), [0] * (len(data) + 1)
        for end in range(1, len(data) + 1):
            for length in lengths[data[end - 2:end] if end > 1 else data[:1]]:
                if length > end:
                    continue
                start = end - length
                token = ranks(data[start:end])
                if token is None:
                    continue
                if start:
                    apart = pairs(last[start] << 20 | token)
                    if not (self.stay_apart(last[start], token) if apart is None else apart):
                        continue
                last[end], counts[end] = token, counts[start] + 1
                break
        if len(data) == len(word):
            return counts[1:]
        ends = [i for i in range(1, len(data) + 1) if i == len(data) or data[i] & 0xC0 != 0x80]
        return [counts[i] for i in ends]

    def plain_counts(self, piece: str) -> list[int]:
        """Counts of the prefixes of a piece without special tokens."""
        found, total = [], 0
        blank = len(piece) - len(piece.lstrip())
        for match in self.words.finditer(piece):
            word = match[0]
            counts = self.word_counts(word)
            if word in ("'re", "'ve", "'ll"):  # "'r" is still two words
                counts[1] = 2
            found += [total + c for c in counts]
            total = found[-1]
        if blank > 1 and blank < len(piece):  # white space alone is one word
            found[:blank] = self.word_counts(piece[:blank])
        return found

    def piece_counts(self, piece: str) -> list[int]:
        """Counts of the prefixes of white space with what follows up to the next one."""
        found, done = [], 0
        for match in self.marks.finditer(piece):
            before = self.plain_counts(piece[done:match.start()])
            base = found[-1] if found else 0
            # Until a special token is complete, its start reads as ordinary signs.
            whole = self.plain_counts(piece[done:match.end() - 1])
            found += [base + c for c in whole] + [base + (before[-1] if before else 0) + 1]
            done = match.end()
        base = found[-1] if found else 0
        return found + [base + c for c in self.plain_counts(piece[done:])]

    def piece_steps(self, piece: str) -> bytes:
        """The change of the token count with each code point of a piece."""
        if piece[-1] in ".,;:!?" and piece[-2:-1].isalnum():  # a sign after a word is a token
            return (self.memo.get(piece[:-1]) or self.piece_steps(piece[:-1])) + b"\x01"
        counts = self.piece_counts(piece)
        return bytes([(after - before) & 255 for before, after in zip([0, *counts], counts)])

    def steps(self, text: str) -> bytes:
        """The change of the token count with each code point, as signed bytes."""
        memo, found = self.memo, []
        for piece in PIECE.findall(text):
            known = memo.get(piece)
            if known is None:
                known = self.piece_steps(piece)
                if len(piece) <= SHORT:
                    if len(memo) >= MEMO_PIECES:
                        memo.clear()
                    memo[piece] = known
            found.append(known)
        return b"".join(found)


@lru_cache(maxsize=2)
def prefix_counter(tokenizer_file: str) -> PrefixCounter:
    """One counter per Python process and vocabulary."""
    return PrefixCounter(tokenizer_file)


def prefix_counts(steps: bytes) -> np.ndarray:
    """Token counts of the prefixes of length 0, 1, 2 ... from recorded steps."""
    return np.concatenate([[0], np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)])


def longest_prefix(steps: bytes, budget: int) -> int:
    """Code points of the longest prefix with at most ``budget`` tokens."""
    return int(np.flatnonzero(prefix_counts(steps) <= budget)[-1])


def count_tokens(docs: DataFrame, tokenizer_file: str, keep: list[str],
                 text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and the recorded steps, ``token_steps``, to the columns ``keep``.

    Every executor reads ``tokenizer_file``, so it must exist on all of them.
    """

    def run(texts: list[str]) -> dict[str, pa.Array]:
        counter = prefix_counter(tokenizer_file)
        steps = [counter.steps(t) for t in texts]
        totals = [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps]
        return {"n_tokens": pa.array(totals, pa.int64()),
                "token_steps": pa.array(steps, pa.binary())}

    return map_texts(docs, run, "n_tokens long, token_steps binary", text, keep)


def truncate_texts(counted: DataFrame, budget: int, keep: list[str],
                   text: str = "text") -> DataFrame:
    """Cut texts with recorded steps to at most ``budget`` tokens, as ``text_cut``."""

    @F.pandas_udf("int")
    def cut(steps: pd.Series) -> pd.Series:
        return pd.Series([longest_prefix(s, budget) for s in steps], dtype="int32")

    return counted.select(*[F.col(f"`{c}`") for c in keep], F.substring(
        F.coalesce(F.col(f"`{text}`"), F.lit("")), F.lit(1), cut("token_steps")).alias("text_cut"))


def token_counts(spark: SparkSession, sf_dir: str, budget: int = 512) -> DataFrame:
    """Size of every document: ``doc_id, n_bytes, n_tokens, over_limit``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn(
        "n_bytes", F.octet_length(F.coalesce("text", F.lit(""))).cast("long"))
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(docs, vocabulary, ["doc_id", "n_bytes"]).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > budget).alias("over_limit"))
