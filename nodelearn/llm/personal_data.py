"""Personal data in texts, and the words that would give it away once it is masked."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodelearn.llm.spans import SPAN_LIST
from nodelearn.llm.storage import stored
from nodelearn.llm.words import ALPHANUMERIC, hash_words

KINDS = ("email", "ip", "card", "phone")
# Taken off each count of documents that a word and an entity share, so that a single one says less than many.
DISCOUNT = 0.5
# Share of an entity's information that a word may give: above the first it is generalised, above the second removed.
GENERALISE, REMOVE = 0.8, 0.95
FILTER_BITS = 1 << 23

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            end = m.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def find_personal_data(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of every e-mail address, IP address, card number and phone number."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    spans = [(0, *s) for s in _emails(text)]
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    spans += [(2, *m.span()) for m in _CARD.finditer(text) if 12 <= len(d := digits(m)) <= 19 and luhn(d)]
    return spans + [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]


def _hash_entities(names: list[str]) -> np.ndarray:
    """One hash for each entity as a whole, whatever the case of A-Z."""
    return hash_words(pa.array(names, pa.string()), ~np.zeros(256, bool)).hashes.view(np.int64)


def _other_words(text: str, spans: list[tuple[int, int]]) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Hashes and places of all words of a text that lie outside its spans."""
    masked, at = [], 0
    for start, end in sorted(spans):
        masked += [text[at:start], " " * (end - max(at, start))]
        at = max(at, end)
    masked = "".join([*masked, text[at:]])
    return hash_words(pa.array([masked]), ALPHANUMERIC).hashes.view(np.int64), [m.span() for m in _WORD.finditer(masked)]


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("place", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans, entities and other words of each text; the text itself is kept only where it has spans."""
    for batch in batches:
        texts = pc.fill_null(batch.column(1), "")
        spans: list[list] = [[]] * batch.num_rows
        entities: list = [None] * batch.num_rows
        terms: list = [None] * batch.num_rows
        uses: list = [None] * batch.num_rows
        kept: list = [None] * batch.num_rows
        for i in np.flatnonzero(np.asarray(pc.match_substring_regex(texts, r"@|[0-9][ ().-]*[0-9]"))):
            text = texts[int(i)].as_py()
            if found := find_personal_data(text):
                spans[i] = [{"start": a, "place": k, "end": b, "kind": KINDS[k]} for k, a, b in found]
                entities[i] = np.unique(_hash_entities([text[a:b] for _, a, b in found]))
                terms[i], uses[i] = np.unique(_other_words(text, [s[1:] for s in found])[0], return_counts=True)
                kept[i] = text
        longs = pa.list_(pa.int64())
        columns = [batch.column(0), pa.array(kept, pa.string()), pa.array(spans, _SPANS), *(pa.array(x, longs) for x in (entities, terms, uses))]
        yield pa.RecordBatch.from_arrays(columns, ["row", "text", "spans", "entities", "terms", "uses"])


def _count_terms(allowed: np.ndarray):
    """In how many texts of a slice each word stands and how often, for words that the bit table ``allowed`` may hold; all words under null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 2_000):
                words = hash_words(batch.column(0).slice(i, 2_000), ALPHANUMERIC)
                bit = (words.hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                at = np.flatnonzero(allowed[bit >> 3] >> (bit & 7) & 1)
                at = at[np.argsort(words.hashes[at], kind="stable")]
                term, text = words.hashes[at].view(np.int64), np.searchsorted(words.first, at, "right")
                first = np.ones(len(at), bool)
                first[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
                values, uses = np.unique(term, return_counts=True)
                texts = np.unique(term[first], return_counts=True)[1]
                columns = [pa.array([*values.tolist(), None], pa.int64()), pa.array(np.r_[texts, 0]), pa.array(np.r_[uses, len(words.hashes)])]
                yield pa.RecordBatch.from_arrays(columns, ["term", "n", "uses"])

    return run


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a span for each place of a revealing word."""
    for batch in batches:
        spans = batch.column(2).to_pylist()
        for i in np.flatnonzero(np.asarray(batch.column(3).is_valid())):
            share = {t["term"]: t["share"] for t in batch.column(3)[int(i)].as_py()}
            hashes, places = _other_words(batch.column(1)[int(i)].as_py(), [(s["start"], s["end"]) for s in spans[i]])
            for h, (a, b) in zip(hashes.tolist(), places):
                if h in share:
                    removed = share[h] >= REMOVE
                    spans[i].append({"start": a, "place": len(KINDS) + removed, "end": b, "kind": "remove" if removed else "generalise"})
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPANS)], ["row", "spans"])


def _bit_table(values: DataFrame, name: str) -> np.ndarray:
    """A bit for each value of a long column, in a table of fixed size; unequal values may share one."""
    bit = values.select(F.col(name).bitwiseAND(F.lit(FILTER_BITS - 1)).alias("bit"))
    rows = bit.groupBy(F.shiftright("bit", 3).alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, cast(bit & 7 as int))"))).toArrow()
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    out[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return out


def _disclosures(rows: DataFrame) -> DataFrame:
    """(row, spans) for every row of (row, text); ``row`` is any struct and passes through."""
    row_type = rows.schema["row"].dataType.simpleString()
    found = rows.mapInArrow(_scan, f"row {row_type}, text string, spans {SPAN_LIST}, entities array<long>, terms array<long>, uses array<long>")
    found = stored(found.withColumn("n", F.monotonically_increasing_id()), "personal-data")
    total = F.lit(float(max(found.count(), 2)))

    terms = found.select("n", F.explode(F.arrays_zip("terms", "uses")).alias("t")).select("n", F.col("t.terms").alias("term"), F.col("t.uses").alias("uses"))
    counted = rows.select("text").mapInArrow(_count_terms(_bit_table(terms, "term")), "term long, n long, uses long")
    with_term = stored(counted.groupBy("term").agg(F.sum("n").alias("n_term"), F.sum("uses").alias("term_uses")), "word-counts")
    all_words = F.lit(float(max(with_term.where("term is null").agg(F.sum("term_uses")).first()[0] or 0, 1)))

    # Entities that stand in the same documents can't be told apart, so a long list of addresses is judged as one.
    mentions = found.select("n", F.explode("entities").alias("entity"), F.aggregate("uses", F.lit(0).cast("long"), lambda a, b: a + b).alias("words"))
    documents = F.struct(F.count("*"), F.bit_xor(F.xxhash64("n")), F.sum(F.shiftright(F.xxhash64("n", F.lit(1)), 24)))
    with_entity = mentions.groupBy("entity").agg(
        F.xxhash64(documents).alias("group"), F.least(F.count("*"), total - 1).alias("n_entity"), F.least((F.sum("words") + 1) / all_words, F.lit(0.5)).alias("chance")
    )
    mentions = stored(mentions.join(with_entity, "entity").select("n", F.col("group").alias("entity"), "n_entity", "chance").distinct(), "entities")
    groups = max(mentions.select("entity").distinct().count(), 1)
    # Fewer than one of about total * groups pairs of a rare word and an entity passes this by chance.
    needed = F.log(total * groups)

    # No word in more documents than this can reach GENERALISE, even if all documents of the entity have it.
    most = F.col("n_entity") * F.pow(total / F.col("n_entity"), F.lit(1 - GENERALISE))
    possible = (F.col("n_term") <= F.col("most")) & (-F.col("term_uses") * F.log("chance") >= needed)
    limits = mentions.groupBy("n").agg(F.max(most).alias("most"), F.min("chance").alias("chance"))
    rare = terms.join(with_term, "term").join(limits, "n").where(possible).drop("most", "chance")
    pairs = stored(rare.join(mentions.withColumn("most", most), "n").where(possible).drop("most"), "entity-words")
    same = [F.first(c).alias(c) for c in ("n_term", "term_uses", "n_entity", "chance")]
    both = pairs.groupBy("entity", "term").agg(F.count("*").alias("n_both"), F.sum("uses").alias("uses"), *same)
    smoothed = (F.col("n_both") - DISCOUNT + DISCOUNT * F.col("n_entity") / total) / F.col("n_term")
    share = 1 + F.log(F.least(smoothed, F.lit(1.0))) / F.log(total / F.col("n_entity"))
    apart = F.col("term_uses") - F.col("uses")
    evidence = F.col("uses") * F.log(F.col("uses") / F.col("term_uses") / F.col("chance"))
    evidence += F.when(apart > 0, apart * F.log(apart / F.col("term_uses") / (1 - F.col("chance")))).otherwise(0.0)
    revealing = both.where(evidence >= needed).select("entity", "term", share.alias("share")).where(F.col("share") >= GENERALISE)

    added = pairs.select("n", "entity", "term").join(revealing, ["entity", "term"]).groupBy("n", "term").agg(F.max("share").alias("share"))
    added = added.groupBy("n").agg(F.collect_list(F.struct("term", "share")).alias("revealing"))
    return found.join(added, "n", "left").select("row", "text", "spans", "revealing").mapInArrow(_mark, f"row {row_type}, spans {SPAN_LIST}")


def find_disclosures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data, and words that reveal it, in every text; one row (id, spans) per input row.

    Spans of the kinds email, ip, card and phone come from their formats. Spans
    of the kinds generalise and remove are words, anywhere in a text with such an
    entity, that tell who is meant even when it is masked. A word t gives the
    share 1 + log p(e|t) / -log p(e) of the information in entity e. The
    probabilities are counted over whole documents; p(e|t) is smoothed by an
    absolute discount, so rare entities are judged too, on less evidence. The word
    must also be used in the entity's documents so often that chance can't explain
    it: by a bound on the binomial tail, less than one such pair is expected in the
    whole corpus. A word used a single time is therefore left alone.

    Null and empty texts have no spans; null and repeated ids pass through row
    by row. Hot entities and words are counted with partial aggregates.
    """
    found = _disclosures(docs.select(F.struct(F.col(id_col).alias("id")).alias("row"), F.col(text_col).cast("string").alias("text")))
    return found.select(F.col("row.id").alias(id_col), "spans")


def sanitise(text: str | None, spans: list[tuple[int, int, str]]) -> str | None:
    """Replace (start, end, kind) spans: entities by their kind, generalised words by "[word]", removed ones by nothing."""
    if text is None:
        return None
    out, at = [], 0
    for start, end, kind in sorted(spans):
        if start >= at:
            out += [text[at:start], {"generalise": "[word]", "remove": ""}.get(kind, f"[{kind}]")]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _sanitise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for i in np.flatnonzero(np.asarray(pc.list_value_length(batch.column(2))) > 0):
            texts[i] = sanitise(texts[i], [(s["start"], s["end"], s["kind"]) for s in batch.column(2)[int(i)].as_py()])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])


def sanitise_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with personal data masked in the text, and the words that reveal it generalised or removed."""
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.col(text_col).cast("string").alias("text"))
    found = _disclosures(rows).select("row", F.col("row")[text_col].cast("string").alias("text"), "spans")
    clean = found.mapInArrow(_sanitise, f"row {rows.schema['row'].dataType.simpleString()}, text string")
    return clean.select(*(F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
