"""Find e-mail and IP addresses, card and phone numbers, also disguised ones.

Plain identifiers are found in the text as it stands.  For disguised ones, small
transducers rewrite the text: look-alike letters and digits to ASCII, spelled digits
to digits, ``(at)``, ``[dot]``, ``at ... dot`` and the like to ``@`` and ``.``.
They keep, for each rewritten piece, where it came from, so that an identifier found
in the rewritten text maps back to the exact characters of the source.

Defined results: a null text counts as empty and holds nothing; all offsets are
code points with an exclusive end.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from learntrace.llm.batches import map_texts

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5",
          "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = f"(?a:{'|'.join(DIGITS)})"  # without letters that only fold to ASCII ones
_OPEN, _CLOSE = r"\s{0,3}[\[({<]\s{0,3}", r"\s{0,3}[\])}>]\s{0,3}"
# What the transducer rewrites: bracketed and spelled signs, and runs of spelled digits.
DISGUISE = re.compile(
    rf"(?P<at>{_OPEN}(?:at|@){_CLOSE}|(?<=\w)\s{{1,3}}at\s{{1,3}}(?=[\w-]{{1,63}}"
    rf"(?:\s{{1,3}}dot\s|{_OPEN}(?:dot|\.))))"
    rf"|(?P<dot>{_OPEN}(?:dot|\.){_CLOSE}|(?<=\w)\s{{1,3}}dot\s{{1,3}}(?=\w))"
    rf"|(?P<plus>\bplus\s{{1,3}}(?=[0-9]|{_DIGIT}\b))"
    rf"|(?P<digits>\b{_DIGIT}(?:[\s-]{{1,3}}{_DIGIT})*\b)", re.I)
# Every piece that DISGUISE matches has one of these in it or right after it.
BRACKETED = re.compile(r"[\[({<]\s{0,3}(?:at|@|dot|\.)", re.I)
WRITTEN = re.compile(rf"\b(?:plus|dot|{'|'.join(DIGITS)})\b")


class Span(NamedTuple):
    start: int
    kind: int  # place in KINDS
    end: int


def lookalikes() -> dict[int, str]:
    """Letters, digits and signs that look like an ASCII character, by code point.

    Full-width forms, digits of other scripts and mathematical letters follow from
    their Unicode decomposition; Cyrillic and Greek letters are listed.
    """
    table = dict(zip(map(ord, "аеорсухіјѕԁһԛԝАВЕКМНОРСТХУІЈЅοαινρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ"),
                     "aeopcyxijsdhqwABEKMHOPCTXYIJSoaivpABEZHIKMNOPTYX"))
    for code in (*range(0x2024, 0x2025), *range(0x2070, 0x208A), *range(0xFE50, 0xFF5F),
                 *range(0x1D400, 0x1D800)):
        plain = unicodedata.normalize("NFKC", chr(code))
        if len(plain) == 1 and plain.isascii():
            table[code] = plain
    for code in range(0x660, 0x1000):
        if unicodedata.category(chr(code)) == "Nd":
            table[code] = str(unicodedata.digit(chr(code)))
    table.update({0x2010: "-", 0x2011: "-", 0x2012: "-", 0x2013: "-", 0x2212: "-", 0xA0: " "})
    return table


LOOKALIKES = lookalikes()
LOOKALIKE_CHARS = frozenset(map(chr, LOOKALIKES))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others by the Luhn sum."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> list[Span]:
    """Leftmost e-mail addresses, in time linear in the text."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        if at >= end and (domain := DOMAIN.match(text, at)):
            start = at
            while start > end and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                end = domain.end()
                found.append(Span(start, 0, end))
        at = text.find("@", at + 1)
    return found


def identifiers(text: str) -> list[Span]:
    """All plain identifiers of a text, by start and kind."""
    found = emails(text)
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            found.append(Span(match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(Span(match.start(), 2, match.end()))
    for match in PHONE.finditer(text):
        if 10 <= sum(c in "0123456789" for c in match[0]) <= 15:
            found.append(Span(match.start(), 3, match.end()))
    return sorted(found)


def has_disguise(text: str) -> bool:
    """A cheap test for signs or digits that are written out; it misses none of them."""
    return bool(WRITTEN.search(text.lower()) or BRACKETED.search(text))


def rewrite(text: str) -> tuple[str, list[int], list[int], list[int]]:
    """Undo disguises: the new text, and for each rewritten piece its start there, and
    the start and end of what it stands for in ``text``."""
    plain = text if text.isascii() else text.translate(LOOKALIKES)  # all offsets stay
    parts, starts, sources, ends, done, size = [], [], [], [], 0, 0
    for match in DISGUISE.finditer(plain) if has_disguise(plain) else ():
        if match.lastgroup == "digits":
            new = "".join(DIGITS[word] for word in re.split(r"[\s-]+", match[0].lower()))
        else:
            new = {"at": "@", "dot": ".", "plus": "+"}[match.lastgroup]
        parts += [plain[done:match.start()], new]
        size += match.start() - done
        starts.append(size)
        sources.append(match.start())
        ends.append(match.end())
        done, size = match.end(), size + len(new)
    return "".join(parts) + plain[done:], starts, sources, ends


def disguised_identifiers(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that show only after the rewriting, as spans of the source text.

    Those that lie within a plain identifier of their kind are not repeated.
    """
    odd = not text.isascii() and not LOOKALIKE_CHARS.isdisjoint(set(text))
    if not odd and not has_disguise(text):
        return []
    new, starts, sources, ends = rewrite(text)

    def source(position: int, last: bool) -> int:
        """Where the character at ``position`` of the new text begins, or ends, in the source."""
        piece = bisect_right(starts, position) - 1
        if piece < 0:
            return position + last
        length = 1 if new[starts[piece]] in "@.+" else len(
            re.split(r"[\s-]+", text[sources[piece]:ends[piece]]))
        if position < starts[piece] + length:  # inside a rewritten piece
            words = [m.span() for m in re.finditer(r"[^\s-]+", text[sources[piece]:ends[piece]])]
            word = words[position - starts[piece]] if length > 1 else (
                0, ends[piece] - sources[piece])
            return sources[piece] + word[last]
        return ends[piece] + position - starts[piece] - length + last

    found = []
    for span in identifiers(new):
        start, end = source(span.start, False), source(span.end - 1, True)
        if text[start:end] != new[span.start:span.end] and not any(
                p.kind == span.kind and p.start <= start and end <= p.end for p in plain):
            found.append(Span(start, span.kind, end))
    return found


def spans_text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in sorted(spans))


def find_personal_data(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Add what each text holds to the columns ``keep``.

    ``n_email, n_ip, n_card, n_phone`` count the plain identifiers and ``base_sha256`` is
    the digest of their spans; ``n_disguised`` counts the others, and ``spans`` lists both,
    as ``kind:start:end`` joined by commas.
    """

    def run(texts: list[str]) -> dict[str, pa.Array]:
        plain = [identifiers(t) for t in texts]
        more = [disguised_identifiers(t, p) for t, p in zip(texts, plain)]
        columns = {f"n_{kind}": pa.array([sum(s.kind == k for s in p) for p in plain], pa.int64())
                   for k, kind in enumerate(KINDS)}
        digests = [hashlib.sha256(spans_text(p).encode()).hexdigest() for p in plain]
        return columns | {
            "base_sha256": pa.array(digests, pa.string()),
            "spans": pa.array([spans_text(p + m) for p, m in zip(plain, more)], pa.string()),
            "n_disguised": pa.array([len(m) for m in more], pa.int64())}

    return map_texts(docs, run, ", ".join(f"n_{k} long" for k in KINDS)
                     + ", base_sha256 string, spans string, n_disguised long", text, keep)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: ``doc_id``, then the columns of ``find_personal_data``."""
    return find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"), ["doc_id"])
