"""Words and word shingles of many texts as arrays of 64-bit hashes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
SHINGLE_WORDS = 5


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = values + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def word_characters() -> np.ndarray:
    """Whether each code point is a letter or digit."""
    return np.array([chr(c).isalnum() for c in range(0x110000)])


@lru_cache(maxsize=1)
def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = pow(int(BASE), -1, 2**64)
    found = []
    for base in (int(BASE), inverse):
        factors = np.full(length + 1, base, np.uint64)
        factors[0] = 1
        found.append(np.cumprod(factors))
    return found[0], found[1]


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts, lower-cased, and the number of its text.

    A word is a run of letters and digits.
    """
    joined = "\n".join(texts).lower()
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lowered = [len(t) if t.isascii() else len(t.lower()) for t in texts]
    ends = np.cumsum(np.array(lowered, np.int64) + 1)
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = word_characters()[codes]
    edges = np.diff(inside)
    starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    up, down = powers(1 << max(20, int(len(codes)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
        (codes.astype(np.uint64) + np.uint64(1)) * up[:len(codes)])])
    hashes = mix((sums[stops] - sums[starts]) * down[starts])
    return hashes, np.searchsorted(ends, starts, side="right")


def word_shingles(hashes: np.ndarray, words: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash for each run of ``words`` neighbouring words."""
    whole = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for i in range(words):
        whole += hashes[i:i + len(whole)] * (BASE ** np.uint64(i + 1))
    return mix(whole)


def shingles(texts: list[str], words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of each text, and the numbers of their texts, in order.

    A text with fewer words has one shingle of all its words; one without words has
    a shingle of its own characters, so that only equal ones match.
    """
    hashes, owners = word_hashes(texts)
    counts = np.bincount(owners, minlength=len(texts))
    whole = word_shingles(hashes, words)
    within = owners[:len(whole)] == owners[words - 1:]
    found, texts_of = [whole[within]], [owners[:len(whole)][within]]
    firsts = np.cumsum(counts) - counts
    for i in np.flatnonzero(counts < words):
        if counts[i]:
            part = hashes[firsts[i]:firsts[i] + counts[i]]
            value = (part * (BASE ** np.arange(7, 7 + len(part), dtype=np.uint64))).sum()
        else:
            data = np.frombuffer(texts[i].strip().encode("utf-32-le", "surrogatepass"), np.uint32)
            value = mix(data.astype(np.uint64) + np.arange(len(data), dtype=np.uint64)
                        * BASE).sum(dtype=np.uint64)
        found.append(mix(np.array([value], np.uint64), 1))
        texts_of.append(np.array([i]))
    values, numbers = np.concatenate(found), np.concatenate(texts_of)
    order = np.lexsort((values, numbers))
    values, numbers = values[order], numbers[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (numbers[1:] != numbers[:-1])
    return values[fresh], numbers[fresh]
