"""Readers, writers and parsers on small inputs built here, odd rows included."""

from __future__ import annotations

import json
import struct

import numpy as np
import pytest

from nodelearn.operators import nodes as V
from nodelearn.sources.tables import CLASS_MAP_SCHEMA, ID_MAP_SCHEMA

K = 121


def _vec(ones=(0,), width=K):
    return [1 if i in ones else 0 for i in range(width)]


def test_class_map_layouts_keys_and_conflicts(spark):
    # Entries below, malformed ones included, are made up for the test.
    v = _vec((0, 5))
    spaced = json.dumps(v)
    compact = json.dumps(v, separators=(",", ":"))
    pretty = json.dumps(v, indent=4)
    rows = [
        ("1", spaced), ("2", compact), ("3", pretty), (" 007 ", spaced),  # layouts and a padded key
        ("8", json.dumps(_vec(width=120))), ("9", json.dumps(_vec(width=122))),  # wrong widths
        ("10", spaced.replace("1", "2", 1)), ("11", spaced.replace("0", "0.5", 1)),  # not 0/1
        ("12", "[]"), ("13", spaced + "]"), ("14", None),  # empty, stray bracket, null
        ("n/a", spaced), ("", spaced), ("15a", spaced), ("+16", spaced), ("99999999999999999999", spaced),
        ("-5", spaced.replace("1", "1.0", 1)),  # negative id, 1.0 equals 1
        ("20", spaced), ("20", spaced),  # exact repeat counts once
        ("21", spaced), ("21", json.dumps(_vec((1,)))),  # conflict
        ("22", spaced), ("022", compact),  # same id and vector in two spellings
    ]
    checked = V.load_class_map(spark.createDataFrame(rows, CLASS_MAP_SCHEMA))
    got = {r["node_id"]: r["labels"] for r in checked.rows.collect()}
    assert sorted(got) == [-5, 1, 2, 3, 7, 20, 22]
    assert all(got[k] == [float(x) for x in v] for k in got)
    reasons = sorted((r["node_key"], r["reason"]) for r in checked.quarantine.collect())
    assert ("21", "conflict") in reasons and ("n/a", "bad_key") in reasons and ("14", "bad_value") in reasons
    assert len(reasons) == len(rows) - 9


def test_id_map_duplicate_keys(spark):
    # Made-up entries: two spellings of one id, one with a disagreeing row, one bad key.
    rows = [("7", 1), ("07", 1), ("8", 2), ("08", 3), ("x", 4), ("9", 5)]
    got = {r["node_id"]: r["row_idx"] for r in V.load_id_map(spark.createDataFrame(rows, ID_MAP_SCHEMA)).rows.collect()}
    assert got == {7: 1, 9: 5}


@pytest.fixture
def small_ranges(spark):
    """Lets Spark cut files into ranges of 37 bytes."""
    names = {"spark.sql.files.maxPartitionBytes": "37", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)
