"""Column expressions that validate and parse raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nodelearn.settings import NUM_LABELS

# A decimal number as written by common float formatters, exponent allowed.
DECIMAL_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def node_id_from_key(key: Column) -> Column:
    """The bigint a key names, or null when the key is not one.

    A key is valid when, trimmed of white space, it is an optional minus sign
    and decimal digits within the bigint range; leading zeros are allowed.
    """
    trimmed = F.regexp_replace(key, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^-?[0-9]+$"), trimmed.try_cast("bigint"))


def label_vector(text: Column, width: int = NUM_LABELS) -> Column:
    """The 0/1 label vector of a JSON array text, or null when the text is not one.

    Valid text is a JSON array of exactly ``width`` numbers each equal to 0 or
    1, with any white space between tokens. The JSON parser reads the array;
    the bracket check rejects text after it, which the parser would ignore.
    Values come back as 0.0 and 1.0 in array order.
    """
    values = F.from_json(text, "array<double>")
    one_array = text.rlike(r"^\s*\[[^\[\]]*\]\s*$")
    only_bits = F.size(F.array_remove(F.array_remove(values, 0.0), 1.0)) == 0
    ok = text.isNotNull() & one_array & values.isNotNull() & (F.size(values) == width) & only_bits
    return F.when(ok, values.try_cast("array<int>").cast("array<double>"))


def label_bits(labels: Column) -> Column:
    """A 0/1 vector spelled as text, so vectors compare and aggregate as strings."""
    return labels.cast("array<int>").cast("string")


def all_finite(values: Column) -> Column:
    """True when no element is NaN or an infinity."""
    return F.forall(
        values,
        lambda v: ~F.isnan(v) & (v != F.lit(float("inf"))) & (v != F.lit(float("-inf"))),
    )
