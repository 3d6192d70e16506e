"""Found spans of a text as columns: kind, start and end in code points, end exclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_LIST = "array<struct<start: long, place: long, end: long, kind: string>>"


def describe(spans: Column) -> Column:
    """kind:start:end of every span, by start and then by the kind's place in its list, comma-joined."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(F.array_sort(spans), one), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
