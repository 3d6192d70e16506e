"""Writing and re-reading intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back, lineage cut."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        df = reader.parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException:
        return None
