"""Secrets in source code, configuration and prose, found through the names they are assigned to."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodelearn.llm.spans import SPAN_LIST

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

# How much a part of a name says about its value: above zero for secrets, below for what is merely near them.
NAME_WEIGHTS = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "pass": 2, "secret": 3, "token": 2, "apikey": 3, "key": 1, "api": 1, "access": 1,
    "private": 2, "credential": 3, "credentials": 3, "auth": 1, "signing": 1, "encryption": 1, "salt": 2,
    "public": -3, "name": -2, "path": -3, "file": -3, "url": -3, "uri": -3, "length": -3, "size": -3, "count": -3, "limit": -3, "type": -2,
    "id": -1, "hint": -2, "field": -2, "label": -2, "expires": -3, "timeout": -3, "min": -2, "max": -2, "prefix": -2,
}
THRESHOLD = 4.0
_PLACEHOLDER = re.compile(r"(?i)\$\{|\{\{|<[^>]*>|^%|x{4}|\*{3}|\.{3}|change.?me|example|placeholder|your[-_]|^(none|null|true|false|undefined)$")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_DOUBLE, _SINGLE = r"""(?:[^"\\\n]|\\.)*+""", r"""(?:[^'\\\n]|\\.)*+"""
# name, type, operator and value of an assignment, a mapping entry or a configuration line
_PAIR = re.compile(
    r"""(?<![\w.-])(?P<quote>["']?)(?P<name>[A-Za-z_][\w.-]*+)(?P=quote)\]?"""
    r"""(?:[ \t]*+:[ \t]*+[A-Za-z_][\w.]*+(?:\[[^\]\n]*+\])?[ \t]*+(?==))?[ \t]*+(?::=|=>|=(?!=)|:(?![:/]))[ \t]*+"""
    r"""(?:(?:[bBrRuUfF]{1,2}(?=["']))?(?:(?P<fence>\"{3}|'{3})(?P<block>.*?)(?P=fence)|"(?P<double>""" + _DOUBLE + """)"|'(?P<single>""" + _SINGLE + r""")')"""
    r"""|(?P<bare>[^\s,;"'(){}\[\]<>]++))""",
    re.A | re.S,
)
# A further part of a value that is put together with +, on the same line or the next
_MORE = re.compile(r"""[ \t]*+\\?\n?[ \t]*+\+[ \t]*+\\?\n?[ \t]*+[bBrRuUfF]{0,2}(?:"(?P<double>""" + _DOUBLE + """)"|'(?P<single>""" + _SINGLE + """)')""")


def name_score(name: str) -> float:
    """Sum of the weights of a name's parts, cut at punctuation and changes of case."""
    return sum(NAME_WEIGHTS.get(p.lower(), 0) for p in _NAME_PART.findall(name))


def literal_score(value: str) -> float:
    """How much a literal looks like a secret: long, varied and without blanks; 0 or less if it can't be one."""
    if len(value) < 6 or any(c.isspace() for c in value) or _PLACEHOLDER.search(value):
        return 0.0
    counts = Counter(value).values()
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts)
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return entropy / 2 + kinds / 2


def _value(text: str, pair: re.Match) -> tuple[tuple[int, int], str]:
    """Where the literal of an assignment lies, from its first part to its last, and what it says."""
    kind = next(k for k in ("block", "double", "single", "bare") if pair[k] is not None)
    (start, end), value = pair.span(kind), pair[kind]
    if kind == "block":
        return (start + len(value) - len(value.lstrip()), end - len(value) + len(value.rstrip())), value.strip()
    at = pair.end()
    while kind != "bare" and (more := _MORE.match(text, at)):
        part = "double" if more["double"] is not None else "single"
        value, end, at = value + more[part], more.end(part), more.end()
    return (start, end), value


def sensitive_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through names that stand for them."""
    constants: dict[str, tuple[tuple[int, int], str]] = {}
    found = set()
    for m in _PAIR.finditer(text):
        span, value = constants[m["name"]] = constants.get(m["bare"]) or _value(text, m)
        score, literal = name_score(m["name"]), literal_score(value)
        if score > 0 and literal > 0 and score + literal >= THRESHOLD:
            found.add(span)
    return sorted(found)


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of every secret in one text."""
    spans = [(0, *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(1, *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(2, *m.span()) for m in HEX.finditer(text)]
    return spans + [(3, *s) for s in sensitive_literals(text)]


# Every text in which find_secrets can find anything matches this.
_WORTH_READING = "(?i)" + "|".join([*(part for part, weight in NAME_WEIGHTS.items() if weight > 0), "AKIA", "[0-9a-f]{24}"])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(batch.column(1), "")
        spans: list[list] = [[]] * batch.num_rows
        for i in np.flatnonzero(np.asarray(pc.match_substring_regex(texts, _WORTH_READING))):
            spans[i] = [{"start": a, "place": k, "end": b, "kind": KINDS[k]} for k, a, b in find_secrets(texts[int(i)].as_py())]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("place", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["id", "spans"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every text; one row (id, spans) per input row.

    Kinds: ``assign``, a telling word followed by a value; ``access``, an access
    key id; ``hex``, 24 or more hexadecimal digits; ``literal``, a value that
    reaches a variable, key or setting with a sensitive name. Null and empty
    texts have no spans; null and repeated ids pass through row by row. Time and
    memory grow with the length of a text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_scan, f"id {dict(rows.dtypes)['id']}, spans {SPAN_LIST}").withColumnRenamed("id", id_col)
