"""Exact tokenizer output for whole texts, with every distinct word encoded once.

The tokenizers used here never merge across a single space between two visible
characters. A text is therefore cut at those spaces, each distinct piece of an
Arrow batch goes through the tokenizer library once, and the ids are laid out
again in text order. Pieces seen before come from a bounded cache.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Every character that any of the libraries treats as white space.
SPACES = "\\x09-\\x0d\\x1c-\\x20\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# Most words in each of the two generations of a cache; a word takes about 200 bytes.
CACHE_WORDS, CACHE_WORDS_WITH_CASE = 250_000, 400_000
# Words given to a tokenizer library as one text.
WORDS_JOINED = 2_000
# Inside a piece, tokens never span a Latin letter and the stop after it, nor a line break and the visible characters around it.
# The stop after a word of ASCII letters, by far the most common case, needs no search.
_ATOMS = re.compile(r"(?<=[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u017f])(?=[.,])|(?<=\S)(?=\n\S)|(?<=\S\n)(?=\S)")


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the slices values[starts[i] : starts[i] + lengths[i]]."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


def _atoms(piece: str) -> list[str]:
    """The parts of a piece that are encoded independently of each other."""
    word = piece[1:-1]
    if piece[-1:] in (".", ",") and word.isascii() and word.isalpha():
        return [piece[:-1], piece[-1]]
    return _ATOMS.split(piece)


class PieceSplitter:
    """Cuts texts into pieces that a tokenizer encodes independently of each other.

    ``lead`` is put before every piece that followed a space. ``odd`` finds texts
    whose white space needs care; ``cut`` matches the safe places in those.
    Texts that hold one of the strings ``whole`` stay in one piece. ``lower`` is
    for tokenizers that ignore case, which then see fewer distinct pieces.
    """

    def __init__(self, lead: str, odd: str | None = None, cut: str = "(?= )", whole: list[str] | None = None, lower: bool = False):
        self.lead, self.cut, self.whole, self.lower = lead, re.compile(cut), whole or [], lower
        self.odd = odd and re.sub(r"\\[xu]([0-9a-f]+)", r"\\x{\1}", odd)

    def __call__(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Distinct pieces, the number of the piece at each place, and the first place of each text.

        Every text has at least one place; null and empty texts hold the piece "".
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        n = len(texts)
        uncut, odd = np.zeros(n, bool), np.zeros(n, bool)
        for mark in self.whole:
            uncut |= np.asarray(pc.match_substring(texts, mark))
        if self.odd:
            odd = np.asarray(pc.match_substring_regex(texts, self.odd)) & ~uncut
        special = uncut | odd
        plain = pc.if_else(pa.array(special), "", texts) if special.any() else texts
        parts = pc.split_pattern(plain, " ")
        first = np.asarray(parts.offsets)[:n] - parts.offsets[0].as_py()
        values = parts.flatten()
        codes = values.dictionary_encode()
        code, words = np.asarray(codes.indices).astype(np.int64), codes.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.lower:
            words = [w.lower() if w.isascii() else w for w in words]
        pieces = [self.lead + w for w in words] if self.lead else words
        if self.lead:
            code[first] = len(pieces) + np.arange(n)
            pieces += values.take(pa.array(first)).to_pylist()
        if special.any():
            places = np.split(code, first[1:])
            for i in np.flatnonzero(special):
                text = texts[int(i)].as_py()
                head, *tail = [text] if uncut[i] else self.cut.split(text)
                places[i] = len(pieces) + np.arange(1 + len(tail))
                pieces += [head, *(self.lead + t[1:] for t in tail)]
            code = np.concatenate(places)
            first = np.r_[0, np.cumsum([len(p) for p in places])[:-1]]
        return pieces, code, first


class PieceEncoder:
    """Encodes Arrow text columns.

    ``encode`` maps a list of texts to their id lists. Words of letters only are
    given to it many at a time, joined by spaces; ``edge`` tells for every id
    whether it begins a word, or with ``at_end`` whether it ends one, which is
    how their ids are told apart again.
    """

    def __init__(
        self, split: PieceSplitter, encode: Callable[[list[str]], list[list[int]]], edge: np.ndarray, at_end: bool = False, cache_words: int = CACHE_WORDS
    ):
        self.split, self.encode, self.edge, self.at_end, self.cache_words = split, encode, edge, at_end, cache_words
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word of letters, as 16-bit integers."""
        out: list[bytes] = []
        parts = [words[i : i + WORDS_JOINED] for i in range(0, len(words), WORDS_JOINED)]
        between = "" if self.split.lead else " "
        for part, ids in zip(parts, self.encode([between.join(p) for p in parts])):
            flat = np.array(ids, "<u2")
            cuts = np.flatnonzero(self.edge[flat]) + self.at_end
            cuts = np.r_[0, cuts] if self.at_end else np.r_[cuts, len(flat)]
            if len(cuts) != len(part) + 1 or cuts[0] or cuts[-1] != len(flat):
                out += self._encode_each(part)
                continue
            data, at = flat.tobytes(), (2 * cuts).tolist()
            out += [data[a:b] for a, b in zip(at, at[1:])]
        return out

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, "<u2").tobytes() for ids in self.encode(texts)]

    def _learn(self, pieces: list[str]) -> None:
        """Put the ids of all pieces into the recent cache."""
        recent, older, lead = self.recent, self.older, self.split.lead
        new = list(dict.fromkeys(p for p in pieces if p not in recent))
        for p in new:
            if p in older:
                recent[p] = older[p]
        new = [p for p in new if p not in recent]
        words = [p for p in new if p[len(lead) :].isalpha() and p.startswith(lead)]
        recent.update(zip(words, self._encode_words(words)))
        others = [p for p in new if p not in recent]
        atoms = [_atoms(p) for p in others]
        whole = [p for p, a in zip(others, atoms) if len(a) == 1]
        for i in range(0, len(whole), 20_000):
            recent.update(zip(whole[i : i + 20_000], self._encode_each(whole[i : i + 20_000])))
        split = [(p, a) for p, a in zip(others, atoms) if len(a) > 1]
        if split:
            self._learn(list(chain.from_iterable(a for _, a in split)))
            recent.update((p, b"".join([recent[x] for x in a])) for p, a in split)

    def _packed(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as 16-bit integers."""
        if len(self.recent) > self.cache_words:
            self.older, self.recent = self.recent, {}
        self._learn(pieces)
        return list(map(self.recent.__getitem__, pieces))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts in order, and the number of ids of each text."""
        if not len(texts):
            return np.zeros(0, "<u2"), np.zeros(0, np.int64)
        pieces, code, first = self.split(texts)
        packed = self._packed(pieces)
        count = np.fromiter(map(len, packed), np.int64, len(packed)) // 2
        ids, start = np.frombuffer(b"".join(packed), "<u2"), np.cumsum(count) - count
        return ragged_take(ids, start[code], count[code]), np.add.reduceat(count[code], first)


def _library(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tok = Tokenizer.from_file(path)
    return tok, lambda texts: [e.ids for e in tok.encode_batch_fast(texts, add_special_tokens=False)]


def _ids_where(tok, holds: Callable[[str], bool]) -> np.ndarray:
    """A mask over all ids, true where a condition holds for the token's spelling."""
    mask = np.zeros(tok.get_vocab_size(), bool)
    mask[[i for token, i in tok.get_vocab().items() if holds(token)]] = True
    return mask


@lru_cache(maxsize=4)
def byte_level_encoder(path: str) -> PieceEncoder:
    """Encoder of a byte-level BPE file, where a word carries the space before it."""
    tok, encode = _library(path)
    marks = [t.content for t in tok.get_added_tokens_decoder().values()]
    edge = _ids_where(tok, lambda token: token.startswith("Ġ"))  # a space, as the file spells it
    split = PieceSplitter(" ", f"[{SPACES}] | [{SPACES}]", f"(?<=[^{SPACES}])(?= [^{SPACES}])", marks)
    return PieceEncoder(split, encode, edge, cache_words=CACHE_WORDS_WITH_CASE)


@lru_cache(maxsize=4)
def word_end_encoder(path: str) -> PieceEncoder:
    """Encoder of a BPE file that drops white space, so that every space ends a word."""
    tok, encode = _library(path)
    split = PieceSplitter("", whole=[t.content for t in tok.get_added_tokens_decoder().values()], lower=True)
    return PieceEncoder(split, encode, _ids_where(tok, lambda token: token.endswith("</w>")), at_end=True)


def forget_encoders() -> None:
    """Free the tokenizers and caches that earlier jobs left in this process; Spark keeps its Python workers between jobs."""
    byte_level_encoder.cache_clear()
    word_end_encoder.cache_clear()
