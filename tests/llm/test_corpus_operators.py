"""Corpus operators against brute-force versions, exact round trips and held-out accuracy.

All texts, personal data and credentials here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from nodelearn.llm import near_duplicates, neighbours, personal_data, secrets
from nodelearn.llm.components import connected_components
from nodelearn.llm.decontamination import benchmark_index, benchmark_overlap
from nodelearn.llm.encoding import byte_level_encoder, word_end_encoder
from nodelearn.llm.hilbert import hilbert_index
from nodelearn.llm.line_dedup import remove_boilerplate
from nodelearn.llm.near_duplicates import near_duplicate_groups
from nodelearn.llm.neighbours import nearest_vectors
from nodelearn.llm.packing import pack_sequences, plan_packs
from nodelearn.llm.quality import BLOCK_PASSAGES, PASSAGE_BYTES, encode_passages, fit_quality, score_quality
from nodelearn.llm.queries import tokenizer
from nodelearn.llm.token_counts import TokenCounter, count_tokens
from nodelearn.llm.token_index import BLOCK, WaveletMatrix, index_corpus, open_shard, pack_shard

# Columns that clash with names the operators use inside.
SCHEMA = "doc_id long, text string, source string, id long, row string, words int"
ODD = [" ", "  ", "a", "B's", "don't", "\n", "\t", "\xa0", "é", "é", "ß", "Σ", "İ.", "J̌", "12", "½.", "!?", "<|endoftext|>", "▁", "中文", "😀", "\x1c",
       " ", " the", "́", "</w>", "I'LL", "\r\n", "a.", "a,\nb", "x.\ny", "b.,", "K", "क़."]


def odd_texts(n: int, seed: int = 1) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice(ODD) for _ in range(r.randint(0, 14))) for _ in range(n)]


def frame(spark, texts, ids=None):
    rows = [(i, t, f"site{i % 7}" if i is not None else None, 5, None, 1) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize(("make", "name"), [(byte_level_encoder, "byte_bpe_50k.json"), (word_end_encoder, "word_bpe_49k.json")])
def test_encoders_equal_the_library(make, name):
    from tokenizers import Tokenizer

    texts = odd_texts(5000)
    ids, count = make(tokenizer(name))(pa.array([*texts, None]))
    expected = [e.ids for e in Tokenizer.from_file(tokenizer(name)).encode_batch(texts, add_special_tokens=False)] + [[]]
    assert [x.tolist() for x in np.split(ids, np.cumsum(count)[:-1])] == expected


def test_token_counts_equal_the_library(spark):
    texts = odd_texts(3000, 2)
    counter = TokenCounter(tokenizer("piece_bpe_32k.model"))
    assert counter(pa.array(texts)).tolist() == [len(x) for x in counter.model.encode(texts)]
    out = by_id(count_tokens(frame(spark, ["héllo the", None, "a " * 5000]), tokenizer("piece_bpe_32k.model")))
    assert (out[0].n_bytes, out[1].n_tokens, out[1].n_bytes, out[2].over_limit) == (10, 0, 0, True)


def test_wavelet_matrix_answers_access_rank_and_select():
    ids = np.random.default_rng(0).integers(0, 40, 3000).astype(np.uint16) * 1601
    wavelet = WaveletMatrix.build(ids)
    assert (wavelet.decode() == ids).all() and all(wavelet.access(i) == ids[i] for i in range(0, 3000, 41))
    for token in {int(ids[5]), int(ids[9]), 7}:
        assert wavelet.occurrences(token) == np.flatnonzero(ids == token).tolist()
        assert wavelet.count(token, 1003) == (ids[:1003] == token).sum()


def test_lookups_read_only_the_blocks_they_need():
    ids = np.random.default_rng(1).integers(0, 50_000, 5 * BLOCK + 77).astype(np.uint16)
    lengths = np.array([3 * BLOCK - 9, 40, 0, len(ids) - 3 * BLOCK - 31])
    content, read = pack_shard(np.arange(4), lengths, ids), []

    def read_at(size: int, offset: int) -> bytes:
        read.append(size)
        return content[offset : offset + size]

    shard, places = open_shard(read_at), {}
    for i, token in enumerate(ids.tolist()):
        places.setdefault(token, []).append(i)
    for lookup, expected, most in [
        (lambda: shard.tokens.access(4 * BLOCK + 5), ids[4 * BLOCK + 5], 16),
        (lambda: shard.tokens.count(int(ids[9])), len(places[int(ids[9])]), 32),
        (lambda: shard.tokens.select(int(ids[9]), 0), places[int(ids[9])][0], 48),
        (lambda: shard.document(1).tolist(), ids[lengths[0] : lengths[0] + 40].tolist(), 16 * 40),
        (lambda: shard.document(2).tolist(), [], 0),
        (lambda: shard.tokens.occurrences(50_001), [], 32),
    ]:
        read.clear()
        assert lookup() == expected and len(read) <= most and sum(read) < len(content)
    with pytest.raises(IndexError):
        shard.tokens.access(len(ids))


def test_token_index_round_trip(spark):
    from tokenizers import Tokenizer

    texts = [*odd_texts(200, 3), None, "word " * 3000]
    tok, start = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), 0
    out = by_id(index_corpus(frame(spark, texts), tokenizer("byte_bpe_50k.json")))
    for i, text in enumerate(texts):
        ids = tok.encode(text or "", add_special_tokens=False).ids + [0]
        assert (out[i].start, out[i].n_tokens, out[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_packing_covers_every_id_once_with_little_padding(spark):
    texts = ["one two three " * n for n in (0, 1, 5, 5, 5, 400, 700, 700, 900, 3000)] + [None, ""]
    pieces = pack_sequences(frame(spark, texts), tokenizer("word_bpe_49k.json")).collect()
    ids, count = word_end_encoder(tokenizer("word_bpe_49k.json"))(pa.array(texts))
    own, places = np.split(ids, np.cumsum(count)[:-1]), {}
    for i in range(len(texts)):
        mine = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        joined = np.concatenate([np.frombuffer(p.ids, "<u4") for p in mine])
        assert joined.tolist() == [*own[i].tolist(), 1] and [p.start for p in mine] == np.cumsum([0, *(p.length for p in mine)])[:-1].tolist()
    for p in pieces:
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    filled = []
    for parts in places.values():
        assert [o for o, _ in sorted(parts)] == np.cumsum([0, *(n for _, n in sorted(parts))])[:-1].tolist()
        filled.append(sum(n for _, n in parts))
    assert max(filled) <= 2048 and 2048 * len(filled) - sum(filled) < 2048


def test_pack_plan_places_each_rank_completely():
    histogram = {1500: 3, 900: 4, 30: 50, 1: 7}
    placed = dict.fromkeys(((n, r) for n, m in histogram.items() for r in range(m)), 0)
    for length, first, last, start, piece, _, _ in plan_packs(histogram):
        for rank in range(first, last + 1):
            assert placed[length, rank] == start
            placed[length, rank] += piece
    assert all(n == done for (n, _), done in placed.items())


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(5, i) for i in range(100, 140)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(10, 61), 10), 5: 5, **dict.fromkeys(range(100, 140), 5)}


def varied_copies(groups: int = 6, size: int = 14) -> list[str]:
    """Groups of near copies with more and more words changed."""
    r, out = random.Random(4), []
    for g in range(groups):
        base = [f"w{g}x{r.randint(0, 400)}" for _ in range(60 + 20 * g)]
        for n in range(size):
            words = base.copy()
            for _ in range(n // 2):
                words[r.randrange(len(words))] = f"z{r.randint(0, 9999)}"
            out.append(" ".join(words))
    return out


@pytest.mark.parametrize("block", [512, 4])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block)  # small blocks spread a family over many
    texts = [*varied_copies(), None, "", " \n", "two words", "Two  WORDS", "one"]
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    low = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    low[i] = low[j] = min(low[i], low[j])
    out = by_id(near_duplicate_groups(frame(spark, texts), shingle_words=3, percent=85))
    assert [(out[i].n_shingles, out[i].component_id, out[i].kept) for i in range(len(texts))] == [(len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, low))]


def test_benchmark_overlap_equals_brute_force(spark):
    r = random.Random(6)
    word = lambda: r.choice(["the", "É", "x1", *(f"v{i}" for i in range(60))])
    items = [" ".join(word() for _ in range(n)) for n in (30, 30, 13, 12, 4, 1, 200)] + [None, "...", "", "v0 " * 40, "v1 v2 " * 9]
    texts = [" ".join(word() for _ in range(r.randint(0, 60))) for _ in range(60)] + [None, "", ".", "v0 " * 25, "x1 " + "v0 " * 13 + "x1", "v0 " * 12, "v2 v1 " * 20]
    for i in range(0, 60, 3):
        part = (items[i % 7] or "").split()
        a = r.randint(0, max(0, len(part) - 15))
        texts[i] += ", " + " - ".join(part[a : a + r.randint(11, 25)]).upper() + ". " + texts[i]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    bench = spark.createDataFrame([(i, t, "x") for i, t in enumerate(items)], "item_id long, text string, doc_id string")
    out = by_id(benchmark_overlap(frame(spark, texts), bench))
    for i, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for k, item in enumerate(map(split, items)):
            n = min(13, len(item))
            runs = {tuple(item[a : a + n]) for a in range(len(item) - n + 1)} if n else set()
            for a in range(len(words) - n + 1):
                if n and tuple(words[a : a + n]) in runs:
                    hit |= set(range(a, a + n))
                    found.add(str(k))
        assert (out[i].n_words, out[i].n_hit, out[i]["items"]) == (len(words), len(hit), sorted(found)), i


def test_benchmark_index_keeps_a_part_of_all_runs(spark):
    r = random.Random(7)
    texts = [" ".join(f"v{r.randint(0, 5_000)}" for _ in range(400)) for _ in range(20)]
    runs = sum(len(t.split()) - 12 for t in texts)
    kept = benchmark_index(frame(spark, texts).selectExpr("cast(doc_id as string) as id", "text")).count()
    assert runs / 4 < kept < runs * 0.4


def test_personal_data_equals_plain_patterns():
    r, digits = random.Random(3), lambda x: re.sub("[^0-9]", "", x)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    parts = ["a", "b1", "@", "@x.co", ".", "..", "-", " ", "+", "1", "23", "255", "256", "(", ")", "é", "%", "4111 1111 1111 1111", "1.2.3.4", "+1 555 123 4567", "\n"]
    for _ in range(5000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 16)))
        assert personal_data.find_personal_data(text) == [(k, *m.span()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0])]


def test_words_that_reveal_an_entity_are_found(spark):
    told = [f"{a} quasar {b} reach kim@lab.example.org with the {c}" for a, b, c in [("we", "can", "form"), ("you", "may", "sheet"), ("they", "did", "card"), ("all", "must", "note")]]
    plain = [f"the sheet number {i} may reach all of you with a note or the form" for i in range(60)]
    out = by_id(personal_data.find_disclosures(frame(spark, [*told, *plain, None, ""])))
    for i, text in enumerate(told):
        kinds = {text[s.start : s.end]: s.kind for s in out[i].spans}
        assert kinds.pop("kim@lab.example.org") == "email" and kinds == {"quasar": "remove"}
        assert personal_data.sanitise(text, [(s.start, s.end, s.kind) for s in out[i].spans]).count("quasar") == 0
    assert all(not out[i].spans for i in range(len(told), len(told) + 62))


def test_words_far_from_a_rare_entity_are_found_and_sanitised(spark):
    # The address and the name are made up for the test.
    common = "the sheet may reach all of you with a note or the form " * 5
    texts = [f"Zorblatt said: {common}write to zed@lab.example.org, {common}or ask zorblatt.", *[f"{common}said: write to or ask"] * 300, None]
    docs = frame(spark, texts)
    spans = by_id(personal_data.find_disclosures(docs))[0].spans
    assert sorted((texts[0][s.start : s.end], s.kind) for s in spans) == [("Zorblatt", "generalise"), ("zed@lab.example.org", "email"), ("zorblatt", "generalise")]
    clean = personal_data.sanitise_documents(docs)
    out = by_id(clean)
    assert clean.columns == docs.columns and [out[i].text for i in range(1, 302)] == texts[1:]
    assert out[0].text == f"[word] said: {common}write to [email], {common}or ask [word]."


def test_ordinary_rare_words_stay(spark):
    # Addresses and the name Zorblatt are made up for the test. Each text has rare words of its own.
    r = random.Random(9)
    rare = iter(range(10**6))
    prose = lambda: " ".join(f"w{next(rare)}x" if r.random() < 0.1 else f"common{r.randint(0, 80)}" for _ in range(60))
    texts = [prose() + (f" ask u{i}@mail.example.org" if i % 5 == 0 else "") for i in range(600)]
    texts[7] = " ".join([prose(), *(f"p{i}@list.example.org" for i in range(3_000))])
    for i in (1, 2, 3):
        texts[i] = f"{prose()} Zorblatt {prose()} zed@lab.example.org"
    out = by_id(personal_data.find_disclosures(frame(spark, texts)))
    marked = [(i, texts[i][s.start : s.end]) for i in range(600) for s in out[i].spans if s.kind in ("generalise", "remove")]
    assert marked == [(i, "Zorblatt") for i in (1, 2, 3)]


def test_secrets_equal_plain_patterns_and_follow_names(spark):
    r = random.Random(8)
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    parts = ["password", "Token", "api_key", "SECRET", "=", ":", " ", "'", '"', "abc", "AKIA", "ABCDEF0123", "0123abcdef", "Z", "é", "ſecret", "\n", "x.y"]
    for _ in range(5000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 16)))
        expected = [(0, *m.span()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
        expected += [(1, *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [(2, *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [s for s in secrets.find_secrets(text) if s[0] < 3] == expected
    code = 'seed = "Xk29!fjq0Z"\nport: 80805050\nstore.password = seed\ntoken_url = "https://a.example/q81Zk"\nprivate_key = ${KEY}'
    assert [code[a:b] for a, b in secrets.sensitive_literals(code)] == ["Xk29!fjq0Z"]
    out = by_id(secrets.scan_secrets(frame(spark, [code, None, ""])))
    assert [s.kind for s in out[0].spans] == ["literal"] and out[1].spans == out[2].spans == []


def test_secrets_are_read_in_every_form_of_assignment():
    # All values are made up for the test.
    value = "q8Zr2LmX9vKt4Bn7"
    for line, found in [
        (f'password: str = "{value}"', value),
        (f"passphrase: Optional[str]='{value}'", value),
        (f'SECRET = b"{value}"', value),
        (f"private_key = rb'{value}'", value),
        (f'private_key = """\n{value}\n"""', value),
        ('passphrase = "q8Zr2LmX" + "9vKt4Bn7"', 'q8Zr2LmX" + "9vKt4Bn7'),
        ("passphrase = 'q8Zr' + \\\n  'x2Lm9vKt'\nother = 'a'", "q8Zr' + \\\n  'x2Lm9vKt"),
        (f'base = "{value}"\nconfig["secret"] = base', value),
        (f"secret => {value}, x", value),
        (f'title: str = "{value}"', None),
        ('password: str = ""', None),
        ('secret = """ two words """', None),
    ]:
        assert [line[a:b] for a, b in secrets.sensitive_literals(line)] == ([found] if found else []), line
    start = time.perf_counter()
    secrets.sensitive_literals('x = """' + 'secret: str = "a" + ' * 50_000)
    assert time.perf_counter() - start < 20


def test_every_sensitive_name_is_read_without_other_telling_words(spark):
    names = [n for n, weight in secrets.NAME_WEIGHTS.items() if weight > 0]
    value = "q8Zr2LmX9vKt4Bn7Wc5Yd1Hs6Jf3Gp0T"  # made up for the test
    out = by_id(secrets.scan_secrets(frame(spark, [f'{n}: "{value}"' for n in names])))
    assert [n for i, n in enumerate(names) if "literal" not in {s.kind for s in out[i].spans}] == []


def test_shared_lines_stay_in_one_document(spark):
    footer = "all rights are reserved by us"
    texts = [f"own line number {i} of this document\n{footer.upper() if i % 2 else footer}\nshort one" for i in range(12)] + [None, "", footer]
    out = by_id(remove_boilerplate(frame(spark, texts)))
    assert out[0].text == texts[0] and all(out[i].text == f"own line number {i} of this document\nshort one" for i in range(1, 12))
    assert (out[12].text, out[13].text, out[14].text) == (None, "", "")  # shared lines go even where nothing else is left
    few = by_id(remove_boilerplate(frame(spark, texts[:4])))
    assert all(few[i].text == texts[i] for i in range(4))


def test_short_pages_lose_a_long_shared_passage(spark):
    passage = " ".join(f"shared{i}" for i in range(50))
    texts = [f"{passage}\n" + " ".join(f"own{i}x{j}" for j in range(10)) for i in range(6)]
    out = by_id(remove_boilerplate(frame(spark, texts)))
    assert [passage in out[i].text for i in range(6)] == [True] + [False] * 5


def test_lines_on_exactly_five_sites_go_whatever_their_hashes(spark):
    # The first two sites share a register of the sketch, so it sees four.
    rows = [(i, f"own line number {i}\na line on five sites", s) for i, s in enumerate(["src9", "src17", "src0", "src1", "src2"])]
    out = by_id(remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert [out[i].removed_lines for i in range(5)] == [0, 1, 1, 1, 1]


def test_long_lines_go_from_the_second_document_on(spark):
    line = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    lines = [line("long", 51), line("short", 50), line("hot", 51)]
    rows = [(1, 0, "a"), (2, 0, "b"), (3, 1, "a"), (4, 1, "b"), (5, 2, "a"), (6, 2, "a"), (6, 2, "a"), (None, 2, None)]
    docs = spark.createDataFrame([(i, f"own line of {i}\n{lines[n]}", s) for i, n, s in rows], "doc_id long, text string, source string")
    out = remove_boilerplate(docs).select("doc_id", "removed_lines").collect()
    assert sorted((r.doc_id or 0, r.removed_lines) for r in out) == [(0, 1), (1, 0), (2, 1), (3, 0), (4, 0), (5, 0), (6, 1), (6, 1)]


def test_hilbert_neighbours_are_adjacent_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    index = hilbert_index(cells, 3)
    assert sorted(index) == list(range(512)) and (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_vectors_recall(spark):
    random_ = np.random.default_rng(2)
    centres = random_.normal(size=(12, 24))
    vectors = (centres[random_.integers(0, 12, 900)] + 0.6 * random_.normal(size=(900, 24))).round(3)
    vectors[700:760] = vectors[3]  # equal vectors, to break ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24), (9005, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = nearest_vectors(df.where("vec_id % 50 = 0 or vec_id = 3"), df).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores, hits, total = unit @ unit.T, 0, 0
    for q, mine in out.groupby("query_id"):
        scores[q, q] = -9
        best = np.lexsort((np.arange(900), -scores[q].round(12)))[:5]
        hits, total = hits + len(set(best) & set(mine.vec_id)), total + 5
        assert np.allclose(mine.sort_values("rank").score, scores[q, mine.sort_values("rank").vec_id], atol=1e-12)
    assert hits / total >= 0.9 and set(out[out.query_id == 3].vec_id) == {700, 701, 702, 703, 704}


def test_windows_follow_clusters_and_not_the_size_of_the_table(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAST_RANGE", 32)
    chosen, choose = [], neighbours.choose_windows
    monkeypatch.setattr(neighbours, "choose_windows", lambda *a: chosen.append(choose(*a)) or chosen[-1])
    for n in (3_000, 24_000):
        r = np.random.default_rng(n)
        v = r.normal(size=(n // 20, 32))[np.arange(n) % (n // 20)] + r.normal(size=(n, 32)) * 0.05
        rows = spark.createDataFrame(pa.table({"vec_id": np.arange(n), "embedding": list(v)}))
        found = {(x.query_id, x.vec_id) for x in neighbours.nearest_vectors(rows.where("vec_id % 50 = 0"), rows).collect()}
        unit = v / np.linalg.norm(v, axis=1, keepdims=True)
        near = unit[::50] @ unit.T
        near[np.arange(len(near)), np.arange(0, n, 50)] = -2
        true = {(50 * i, int(j)) for i, row in enumerate(near) for j in np.argsort(-row)[:5]}
        assert len(true & found) >= 0.9 * len(true)
    small, large = (n * width for n, width in chosen)
    assert large < 3 * small and large * 5 < 24_000 / 2


def test_quality_on_held_out_documents(spark, sf01):
    docs, labels = (spark.read.parquet(os.path.join(sf01, f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_quality(docs, labels.where(~held_out))
    rows = score_quality(docs, model).join(labels.where(held_out), "doc_id").select("quality", "quality_score").collect()
    assert sum((r.quality_score >= 0.7) == (r.quality == 1) for r in rows) / len(rows) > 0.93
    out = by_id(score_quality(frame(spark, [None, "", " \n"]), model))
    assert [out[i].quality_score for i in range(3)] == [0, 0, 0]
    assert fit_quality(docs, labels.limit(0)) is None


def test_empty_tables(spark):
    docs = frame(spark, ["x"]).limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    results = [
        near_duplicate_groups(docs), benchmark_overlap(docs, bench), personal_data.find_disclosures(docs), secrets.scan_secrets(docs), remove_boilerplate(docs),
        score_quality(docs, None), count_tokens(docs, tokenizer("piece_bpe_32k.model")), index_corpus(docs, tokenizer("byte_bpe_50k.json")),
        pack_sequences(docs, tokenizer("word_bpe_49k.json")), nearest_vectors(vectors, vectors),
    ]
    assert all(r.count() == 0 for r in results)


def test_null_and_repeated_ids(spark):
    texts = ["a b c d e f g", "a b c d e f g", None, "a b c d e f g", "other words in this text"]
    docs = frame(spark, texts, [1, 1, None, None, 4])
    bench = spark.createDataFrame([(1, "a b c d e f g"), (None, "x")], "item_id long, text string")
    assert near_duplicate_groups(docs).count() == 3
    for out in (benchmark_overlap(docs, bench), personal_data.find_disclosures(docs), secrets.scan_secrets(docs), remove_boilerplate(docs), score_quality(docs, None),
                count_tokens(docs, tokenizer("piece_bpe_32k.model")), index_corpus(docs, tokenizer("byte_bpe_50k.json")), pack_sequences(docs, tokenizer("word_bpe_49k.json"))):
        assert out.count() == 5


def test_passages_are_described_alike_in_blocks_of_any_size():
    long_text = "".join(f"Word{i % 91} and, more {i}.\n" for i in range(BLOCK_PASSAGES * 30))
    texts = pa.array(["short", None, long_text, "é" * 700])
    together, count = encode_passages(texts)
    assert count.tolist() == [1, 1, -(-len(long_text) // PASSAGE_BYTES), 3] and len(together) > BLOCK_PASSAGES
    piece = long_text.encode()[PASSAGE_BYTES * BLOCK_PASSAGES :][:PASSAGE_BYTES].decode()
    assert np.array_equal(together[2 + BLOCK_PASSAGES], encode_passages(pa.array([piece]))[0][0])
