"""Intermediate results kept in the shared work folder, so that a lost executor costs one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nodelearn.plans.io import write_table
from nodelearn.settings import new_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder and return it read back."""
    return write_table(df, new_output_dir(df.sparkSession, name))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put after it until no column of ``df`` has it, in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
