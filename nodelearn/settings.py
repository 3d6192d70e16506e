"""Model widths, start weights and the shared work folder."""

from __future__ import annotations

import math
import re
import tempfile
import uuid

import numpy as np
from pyspark.sql import SparkSession

# Width of a node's raw feature vector and of its label vector.
NUM_FEATURES = 50
NUM_LABELS = 121
# Own features plus bias, followed by the neighbour mean of the same 51 values.
INPUT_WIDTH = 2 * (NUM_FEATURES + 1)
# Own features, one bias, then the neighbour mean of the raw features.
SINGLE_BIAS_WIDTH = 2 * NUM_FEATURES + 1

SPLITS = ("train", "val", "test")


def start_weights(n_in: int = INPUT_WIDTH, n_out: int = NUM_LABELS, rows: int | None = None) -> np.ndarray:
    """Deterministic start weights W0.

    W0[i][j] = (((31 i + 17 j) mod 101) / 101 - 0.5) / sqrt(n_in), with the
    last of the n_in rows all zero. ``rows`` keeps only the first rows, as the
    single-bias layer does with the first 101 rows of the 102-row matrix.
    """
    i = np.arange(n_in, dtype=np.int64)[:, None]
    j = np.arange(n_out, dtype=np.int64)[None, :]
    w = (((31 * i + 17 * j) % 101) / 101.0 - 0.5) / math.sqrt(n_in)
    w[n_in - 1, :] = 0.0
    return w[:rows].copy() if rows is not None else w


def init_weights(seed: int, n_in: int = INPUT_WIDTH, n_out: int = NUM_LABELS) -> np.ndarray:
    """Seeded uniform start in +-0.5/sqrt(n_in), with the last row zero."""
    bound = 0.5 / math.sqrt(n_in)
    w = np.random.default_rng(seed).uniform(-bound, bound, size=(n_in, n_out))
    w[n_in - 1, :] = 0.0
    return w


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    A session without one gets a temporary folder if it runs in a single
    process; on a cluster that is an error.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="nodelearn-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach"
        )
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one run of one job."""
    return f"{work_dir(spark)}/nodelearn/{name}-{uuid.uuid4().hex[:12]}"


# Session settings these jobs are designed for on a cluster. Apply them when
# building the session; each is a standard Spark setting.
CLUSTER_CONF = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed join
    # partitions (hot link targets), and broadcast only below the measured size.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Rows per Arrow batch sent to the NumPy kernels: 223 doubles a row, so
    # about 18 MB per batch.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    # Streaming state (distinct pairs, per-key aggregates) kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
}
