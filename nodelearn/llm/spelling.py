"""Spelling variants: frequent words that differ by one letter, each led to its most frequent form.

A word's possible neighbours are generated as edits and looked up in Bloom filters
of the vocabulary, one for each word length, that every task holds. Only edits that
pass a filter are shuffled, to a join with the vocabulary itself, which removes
those that passed by chance. The filters have a fixed greatest size: a larger
vocabulary lets more edits through to the join, but never changes the result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodelearn.llm.storage import stored
from nodelearn.llm.words import mix

RUNS = re.compile(r"[A-Za-zÀ-ÿ]+")
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
_LOWER = {c: c + 32 for c in range(65, 91)}
LEAST_LENGTH, LEAST_COUNT = 5, 3
# A word's form must be this many times as frequent as the word.
FORM_RATIO = 2
# Size of all filters together: this for each word, but no more than the cap.
FILTER_BITS, FILTER_CAP_BYTES = 32, 48 << 20
# A word sets its bits inside one block of this many 64-bit numbers.
BLOCK, BITS_SET = 8, 5
_SUM_FLUSH = 300_000

_CODES = np.random.default_rng(23).integers(1, 2**63, 0x100, np.uint64)
_BASE = np.uint64(0xD1342543DE82EF95)


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) of all words of LEAST_LENGTH or more letters; A-Z count as a-z.

    Null and empty texts have no words. Each task adds up its own words before
    the shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], ["word", "n"])
            total.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                for word, n in Counter(RUNS.findall(text.as_py() or "")).items():
                    if len(word) >= LEAST_LENGTH:
                        total[word if word.islower() else word.translate(_LOWER)] += n
                if len(total) > _SUM_FLUSH:
                    yield flush()
        yield flush()

    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _BASE, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _hash(letters: np.ndarray) -> np.ndarray:
    """A sum over letters and their places, so that the hash of an edit follows from the word's own."""
    return (_CODES[letters] * _powers(letters.shape[1])).sum(axis=1, dtype=np.uint64)


def _filter_bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The first number of each hash's block, and the (number in the block, bit) pairs that it sets."""
    spread = mix(hashes)
    again = mix(spread + np.uint64(0x9E3779B97F4A7C15))
    block = (spread % np.uint64(blocks)).astype(np.int64) * BLOCK
    picks = [(again >> np.uint64(9 * k)) & np.uint64(511) for k in range(BITS_SET)]
    return block, [((p >> np.uint64(6)).astype(np.int64), np.uint64(1) << (p & np.uint64(63))) for p in picks]


@dataclass
class LengthFilters:
    """Blocked Bloom filters of a vocabulary, one for each word length."""

    bits: dict[int, np.ndarray]

    def may_hold(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """The places of the hashes that may belong to words of this length."""
        table = self.bits.get(length)
        if table is None:
            return np.zeros(0, np.int64)
        at = np.arange(hashes.size)
        block, sets = _filter_bits(hashes, len(table) // BLOCK)
        for number, bit in sets:
            at = at[table[block[at] + number[at]] & bit[at] != 0]
        return at


def build_filters(vocabulary: DataFrame) -> LengthFilters:
    """Filters of all words; each task sends only the 64-bit numbers it sets, merged by a bitwise or.

    What reaches the driver is bounded by FILTER_CAP_BYTES.
    """
    sizes = {r["length"]: r["count"] for r in vocabulary.groupBy(F.length("word").alias("length")).count().collect()}
    share = min(FILTER_BITS / 8, FILTER_CAP_BYTES / max(sum(sizes.values()), 1))
    blocks = {length: int(n * share) // (8 * BLOCK) + 1 for length, n in sizes.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, words in _by_length(batch.column(0).to_pylist()):
                block, sets = _filter_bits(_hash(_letters(words)), blocks[length])
                places = np.concatenate([block + number for number, _ in sets])
                bits = np.concatenate([bit for _, bit in sets])
                at, back = np.unique(places, return_inverse=True)
                merged = np.zeros(len(at), np.uint64)
                np.bitwise_or.at(merged, back, bits)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), length)), pa.array(at), pa.array(merged.view(np.int64))], ["length", "place", "bits"])

    parts = vocabulary.select("word").mapInArrow(run, "length long, place long, bits long")
    merged = parts.groupBy("length", "place").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = {length: np.zeros(n * BLOCK, np.uint64) for length, n in blocks.items()}
    length, place, bits = (merged[c].to_numpy() for c in ("length", "place", "bits"))
    for one in out:
        own = length == one
        out[one][place[own]] = bits[own].astype(np.int64).view(np.uint64)
    return LengthFilters(out)


def _by_length(words: list[str]) -> Iterator[tuple[int, list[str]]]:
    groups: dict[int, list[str]] = {}
    for word in words:
        groups.setdefault(len(word), []).append(word)
    return iter(groups.items())


def likely_neighbours(words: list[str], filters: LengthFilters) -> Iterator[tuple[list[int], list[str]]]:
    """Edits of words of one length that pass the filters: (number of the word, edit), in parts of bounded size.

    Edits are deletions, and replacements by a later letter of the alphabet. Every
    pair of words that differ by one edit is thereby generated once, from one side.
    """
    letters, length = _letters(words), len(words[0])
    power, own = _powers(length), _hash(letters)
    codes = np.array([ord(c) for c in LETTERS], np.uint32)
    weighted = _CODES[letters] * power
    if length - 1 in filters.bits:
        # Letters after the deleted one move up by one place.
        moved = np.zeros_like(weighted)
        moved[:, 1:] = _CODES[letters[:, 1:]] * power[:-1]
        after = moved[:, ::-1].cumsum(axis=1, dtype=np.uint64)[:, ::-1]
        before = weighted.cumsum(axis=1, dtype=np.uint64) - weighted
        rest = np.zeros_like(after)
        rest[:, :-1] = after[:, 1:]
        # Deleting any letter of a run of equal letters gives the same word: only the last one counts.
        last = np.ones(letters.shape, bool)
        last[:, :-1] = letters[:, :-1] != letters[:, 1:]
        at = np.flatnonzero(last)
        row, place = np.divmod(at[filters.may_hold(length - 1, (before + rest).ravel()[at])], length)
        yield row.tolist(), [words[r][:p] + words[r][p + 1 :] for r, p in zip(row.tolist(), place.tolist())]
    step = max(1, 500_000 // (len(words) * len(codes)))
    for first in range(0, length, step):
        piece = letters[:, first : first + step, None]
        change = (_CODES[codes] - _CODES[piece]) * power[first : first + step, None]
        at = np.flatnonzero(codes > piece)
        hit = at[filters.may_hold(length, (own[:, None, None] + change).ravel()[at])]
        row, rest_ = np.divmod(hit, piece.shape[1] * len(codes))
        place, letter = np.divmod(rest_, len(codes))
        yield row.tolist(), [words[r][: first + p] + LETTERS[c] + words[r][first + p + 1 :] for r, p, c in zip(row.tolist(), place.tolist(), letter.tolist())]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for every pair of words that differ by one letter added, left out or replaced, both ways round.

    ``vocabulary`` has the distinct words and their counts n.
    """
    filters = vocabulary.sparkSession.sparkContext.broadcast(build_filters(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 2_000):
                rows = batch.slice(i, 2_000)
                count = dict(zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()))
                for _, words in _by_length(list(count)):
                    for row, edits in likely_neighbours(words, filters.value):
                        if row:
                            own = [words[r] for r in row]
                            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array([count[w] for w in own]), pa.array(edits)], ["word", "n", "other"])

    likely = vocabulary.select("word", "n").mapInArrow(run, "word string, n long, other string")
    pairs = likely.join(vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    pairs = stored(pairs.select("word", "n", "other", "other_n"), "near-words")
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where following the forms ends. Each step doubles the way covered."""
    links = stored(forms.select("word", F.col("form").alias("root")), "form-links")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "form-links")
        links = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return links


def spelling_variants(counts: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Lead every word that occurs ``least`` times or more to its more frequent variants.

    ``counts`` has distinct words of LETTERS and their counts n. Returns (word, form, root, n,
    n_near, form_n): n_near words differ from the word by one letter; form is the
    most frequent of them (the first in code-point order, if several are), if it is
    at least FORM_RATIO times as frequent as the word, else null; root is where the
    forms lead, or the word itself. Counts at least double from form to form, so
    forms never lead in a circle.
    """
    vocabulary = stored(counts.where(F.col("n") >= least).select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("other_n")).alias("minus_n"), "other")).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.minus_n") >= FORM_RATIO * F.col("n")
    known = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.other")).alias("form"), F.when(is_form, -F.col("best.minus_n")).alias("form_n")
    )
    known = stored(known, "word-forms")
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
