"""Licence labels, vector codes and spelling variants against brute-force versions on small rows.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from nodelearn.llm.batches import parts_by_bytes
from nodelearn.llm.license_templates import TEMPLATES
from nodelearn.llm.licenses import TokenAutomaton, find_licenses, scan_licenses
from nodelearn.llm.spelling import LETTERS, count_words, spelling_variants
from nodelearn.llm.vector_codes import compress_vectors, distances, farthest_first, nearest_entries, with_label_error
from nodelearn.llm.words import ALPHANUMERIC, hash_words

MIT = TEMPLATES[0][1].replace("{{1-12}}", "THE AUTHORS OR COPYRIGHT HOLDERS")


def accepts(template: str, text: str) -> bool:
    words = hash_words(pa.array([text]), ALPHANUMERIC).hashes
    return TokenAutomaton(template).end_of_match(words, 0) == len(words)


def test_automaton_accepts_exactly_the_marked_variations():
    template = "a b [[c [[d]] ]] {{1-3}} e [[f]] g"
    middles = ["".join(x) for n in range(5) for x in itertools.product("xy", repeat=n)]
    for optional, middle, last in itertools.product(["", "c", "c d", "d"], middles, ["e g", "e f g", "e f f g", "g"]):
        text = " ".join(["a b", optional, *middle, last])
        words = f"{optional} {' '.join(middle)}".split()
        lead = [["c", "d"], ["c"], []]
        possible = any(words[: len(x)] == x and 1 <= len(words) - len(x) <= 3 for x in lead) and last in ("e g", "e f g")
        assert accepts(template, text) == possible, text
    for bad in ("[[a]] b", "{{0-2}} a", "a [[b"):
        with pytest.raises(ValueError, match="template"):
            TokenAutomaton(bad)


def test_licence_wording_must_match_outside_marked_regions():
    plain = MIT.replace("[[", "").replace("]]", "")
    without_option = MIT.replace("[[(including the next paragraph)]]", "")
    changed = without_option.replace("without restriction", "with restriction")
    _, matches, share = find_licenses(pa.array([plain, without_option.upper(), changed, f"x {without_option} MIT License"]))
    assert [[m["label"] for m in one] for one in matches] == [["mit"], ["mit"], [], ["mit", "mit"]]
    assert share[0] == share[1] == 1 and share[2] == 0 and matches[3][0]["start"] == 1 and matches[3][1]["name_only"]


def test_licences_of_odd_rows(spark):
    rows = [(1, "Licensed under CC BY-NC 4.0.", 1), (1, None, 2), (None, "", 3), (2, "cc. by, CC-BY\nby cc", 4), (3, "ccby cc é by", 5)]
    out = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, matches int")).collect()
    assert sorted((r.doc_id or 0, r.n_words, [(m.label, m.start, m.end, m.name_only) for m in r.matches]) for r in out) == [
        (0, 0, []), (1, 0, []), (1, 7, [("cc-by-nc", 0, 5, False), ("cc-by", 2, 4, True)]), (2, 6, [("cc-by", 0, 2, True), ("cc-by", 2, 4, True)]), (3, 4, [])
    ]
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_parts_stay_within_their_bytes():
    texts = ["ab", None, "x" * 50, "", "cd", "efg"]
    parts = list(parts_by_bytes(iter([pa.RecordBatch.from_pydict({"t": texts})]), 0, 5))
    assert [p.column(0).to_pylist() for p in parts] == [["ab", None], ["x" * 50], ["", "cd", "efg"]]


def test_pivots_prune_most_distances_and_lose_no_nearest_entry():
    r = np.random.default_rng(3)
    part, entries = r.integers(-90, 90, (4000, 4)), r.integers(-90, 90, (64, 4))
    entries[40] = entries[3]
    part[:64] = entries
    pivots = farthest_first(entries, 6)
    choice, best, evaluated = nearest_entries(part, distances(part, pivots).astype(np.float32), entries, pivots)
    exact = ((part[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (choice == exact.argmin(axis=1)).all() and (best == exact.min(axis=1)).all()
    assert evaluated < 0.2 * exact.size


def brute_codes(vectors: list[list[float]], parts: int, size: int, rounds: int) -> list[tuple[list[int], int]]:
    whole = [[math.floor(256 * x) for x in v] for v in vectors]
    width = len(whole[0]) // parts
    cut = [[v[p * width : (p + 1) * width] for v in whole] for p in range(parts)]
    out = [([], 0) for _ in vectors]
    for own in cut:
        book = [list(v) for v in own[:size]]
        far = lambda v, e: sum((a - b) ** 2 for a, b in zip(v, e))
        pick = lambda v: min(range(len(book)), key=lambda k: (far(v, book[k]), k))
        for _ in range(rounds):
            near = [pick(v) for v in own]
            for k in range(len(book)):
                members = [v for v, n in zip(own, near) if n == k]
                if members:
                    book[k] = [sum(c) // len(members) for c in zip(*members)]
        out = [([*codes, pick(v)], error + far(v, book[pick(v)])) for (codes, error), v in zip(out, own)]
    return out


def test_vector_codes_equal_a_plain_version(spark):
    r = random.Random(5)
    vectors = [[r.choice([r.uniform(-1, 1), 0.5, -0.25]) for _ in range(8)] for _ in range(90)]
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf"), *[0.0] * 7]]
    labels = [r.choice([None, 0, 1]) for _ in vectors]
    rows = [(i, v, k, "x") for i, (v, k) in enumerate(zip(vectors, labels))] + [(-1, v, 0, "x") for v in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, codes string").repartition(5)
    coded, books = compress_vectors(table, parts=4, entries=9, rounds=2)
    out = {x.id: x for x in with_label_error(coded).collect()}
    expected = brute_codes(vectors, 4, 9, 2)
    assert books.entries.shape == (4, 9, 2) and [(out[i].codes, out[i].error) for i in range(90)] == expected
    for i, label in enumerate(labels):
        assert out[i].label_error == sum(e for (_, e), k in zip(expected, labels) if k == label)
    few, books = compress_vectors(table.where("vec_id < 0"))
    assert few.count() == 0 and books is None
    with pytest.raises(ValueError, match="one length"):
        compress_vectors(table, parts=3)


def brute_variants(counts: dict[str, int]) -> set:
    def near(a: str, b: str) -> bool:
        short, long_ = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(long_[:i] + long_[i + 1 :] == short for i in range(len(long_)))

    words = {w: n for w, n in counts.items() if n >= 3}
    around = {w: [o for o in words if o != w and near(w, o)] for w in words}
    form = {}
    for w, others in around.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), words[w], len(around[w]), words.get(form[w])) for w in words}


def test_spelling_variants_equal_a_plain_version(spark):
    r = random.Random(9)
    counts = {"aabbcc" * 9: 7, "zzzzz": 3}
    for _ in range(700):
        word = "".join(r.choice("abñÿ") for _ in range(r.randint(5, 7)))
        counts[word] = r.choice([1, 2, 3, 4, 8, 16, 40])
    out = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(6))
    assert {tuple(x) for x in out.select("word", "form", "root", "n", "n_near", "form_n").collect()} == brute_variants(counts)
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Hello, HELLO hello1hello", None, "", "ÉTUDE étude Étude", "abcd " * 9, "naïvetéĀnaïveté", "w" * 100_000]
    out = count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"))
    assert {(x.word, x.n) for x in out.collect()} == {("hello", 4), ("Étude", 2), ("étude", 1), ("naïveté", 2), ("w" * 100_000, 1)}
    assert set(LETTERS) >= set("azßÿ")
