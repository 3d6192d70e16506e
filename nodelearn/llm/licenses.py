"""Licence names and licence wording in texts.

Wording is found with templates (``license_templates``). Each is compiled to an
automaton over words: one state for every word it may read, with ways around
optional regions. A text matches where its words satisfy every mandatory word,
in order and without others between them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodelearn.llm.batches import parts_by_bytes
from nodelearn.llm.license_templates import TEMPLATES
from nodelearn.llm.words import ALPHANUMERIC, Words, hash_words

# A licence's name alone, and the label it stands for.
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
MATCHES = "array<struct<label: string, start: long, end: long, name_only: boolean>>"
_MARKUP = re.compile(r"\[\[|\]\]|\{\{\d+-\d+\}\}|(?:(?!\[\[|\]\]|\{\{).)+", re.S)
# Words at the start of a template by which its places are looked up.
ANCHOR_WORDS = 4


def word_codes(text: str) -> list[int]:
    """The hashes of the words of a text."""
    return hash_words(pa.array([text]), ALPHANUMERIC).hashes.tolist()


class TokenAutomaton:
    """Reads words from a given place on and accepts when a template is complete.

    State i may read word i of the template; sets of states are the bits of an
    integer. A template must begin with a mandatory word.
    """

    def __init__(self, template: str):
        self.takes: dict[int, int] = {}
        self.any_word, size, opened, ways = 0, 0, [], []
        self.anchor: list[int] = []
        for part in _MARKUP.findall(template):
            if part == "[[":
                opened.append(size)
            elif part == "]]":
                ways.append((opened.pop(), size))
            elif part.startswith("{{"):
                least, most = map(int, part[2:-2].split("-"))
                self.any_word |= (1 << most) - 1 << size
                ways += [(size + i, size + most) for i in range(least, most)]
                size += most
            else:
                for code in word_codes(part):
                    if size == len(self.anchor) < ANCHOR_WORDS and not opened and not ways:
                        self.anchor.append(code)
                    self.takes[code] = self.takes.get(code, 0) | 1 << size
                    size += 1
        if opened or not self.anchor:
            raise ValueError("a template must begin with a mandatory word and close every optional region")
        self.size = size
        # States open once a state is reached, itself included; ways only lead forward.
        self.reach = [1 << i for i in range(size + 1)]
        for start, end in sorted(ways, reverse=True):
            self.reach[start] |= self.reach[end]

    def end_of_match(self, words: np.ndarray, start: int) -> int | None:
        """The place after the last word of the shortest match that begins at ``start``, if there is one."""
        active = self.reach[0]
        for at, word in enumerate(words[start : start + self.size].tolist(), start + 1):
            read, active = active & (self.takes.get(word, 0) | self.any_word), 0
            while read:
                low = read & -read
                active |= self.reach[low.bit_length()]
                read ^= low
            if active >> self.size & 1:
                return at
            if not active:
                break
        return None


@lru_cache(maxsize=1)
def _automata() -> tuple[list[tuple[str, list[int]]], list[tuple[str, TokenAutomaton]]]:
    """Names and templates in the form that texts are compared with."""
    return [(label, word_codes(name)) for name, label in NAMES.items()], [(label, TokenAutomaton(t)) for label, t in TEMPLATES]


def _places(words: Words, owner_end: np.ndarray, phrase: list[int]) -> np.ndarray:
    """Where the words of a phrase stand consecutively inside one text."""
    at = np.flatnonzero(words.hashes == np.uint64(phrase[0]))
    at = at[at + len(phrase) <= owner_end[np.searchsorted(owner_end, at, "right")]] if len(at) else at
    for i, code in enumerate(phrase[1:], 1):
        at = at[words.hashes[at + i] == np.uint64(code)]
    return at


def find_licenses(texts: pa.Array) -> tuple[np.ndarray, list[list[dict]], np.ndarray]:
    """The number of words of each text, its matches, and the share of its words that matches cover."""
    words = hash_words(texts, ALPHANUMERIC)
    n_words, ends = np.diff(words.first), words.first[1:]
    names, templates = _automata()
    found = [(at, at + len(phrase), label, True) for label, phrase in names for at in _places(words, ends, phrase).tolist()]
    for label, automaton in templates:
        for at in _places(words, ends, automaton.anchor).tolist():
            own = words.hashes[: ends[np.searchsorted(ends, at, "right")]]
            if end := automaton.end_of_match(own, at):
                found.append((at, end, label, False))
    matches: list[list[dict]] = [[] for _ in range(len(texts))]
    change = np.zeros(len(words.hashes) + 1, np.int64)
    for start, end, label, name_only in sorted(found):
        i = int(np.searchsorted(ends, start, "right"))
        first = int(words.first[i])
        matches[i].append({"label": label, "start": start - first, "end": end - first, "name_only": name_only})
        change[start] += 1
        change[end] -= 1
    covered = np.r_[0, np.cumsum(np.cumsum(change[:-1]) > 0)]
    return n_words, matches, np.diff(covered[words.first]) / np.maximum(n_words, 1)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("name_only", pa.bool_())]))
    for part in parts_by_bytes(batches, 1):
        n_words, matches, share = find_licenses(part.column(1))
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n_words, pa.int64()), pa.array(matches, kind), pa.array(share)], ["id", "n_words", "matches", "share"])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licences in every text; one row (id, n_words, matches, share) per input row.

    A match has a label, the places of its first word and of the word after its
    last, counted from 0, and name_only: true where only a licence's name was
    found, false where its wording matched a template. Matches are ordered by
    place and may overlap. share is the part of the text's words that lie in
    matches. Words are runs of digits, letters and characters outside ASCII.
    Null and empty texts have no words; null and repeated ids pass through row
    by row.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_scan, f"id {dict(rows.dtypes)['id']}, n_words long, matches {MATCHES}, share double").withColumnRenamed("id", id_col)
