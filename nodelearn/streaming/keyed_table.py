"""A keyed table that micro-batches upsert into, safe to replay.

Each micro-batch writes the new values of the keys it touched into its own
folder, overwriting that folder if the batch is replayed after a failure, so a
restart never double counts. Stateful aggregates upstream carry each key's full
value, so a key's row from the latest batch is the whole answer.

After every BATCHES_PER_MERGE batches, all rows so far are merged into a new base
table. Readers take the last base and the few batches since, so reading costs no
more after years of batches than after a day. Layout of a table's folder:
``changes/epoch=<e>/batch=<b>``, ``base/epoch=<e>``, and ``merged/epoch=<e>``, a
marker written when a base is complete. Older folders are no longer read and may
be removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodelearn.plans.io import read_if_present, write_table

BATCHES_PER_MERGE = 32


def create_table(spark: SparkSession, table_path: str) -> None:
    """Prepare an empty table, unless the folder already holds one."""
    if read_if_present(spark, f"{table_path}/merged") is None:
        _mark_merged(spark, table_path, -1)


def _mark_merged(spark: SparkSession, table_path: str, epoch: int) -> None:
    write_table(spark.range(1).select(F.lit(epoch).cast("long").alias("last")), f"{table_path}/merged/epoch={epoch}")


def upsert_batch(df: DataFrame, table_path: str, batch_id: int, keys: list[str], schema: str) -> None:
    """Write one micro-batch's rows, and merge the table if a run of batches is complete."""
    epoch, place = divmod(batch_id, BATCHES_PER_MERGE)
    df.write.mode("overwrite").parquet(f"{table_path}/changes/epoch={epoch}/batch={batch_id}")
    if place == BATCHES_PER_MERGE - 1:
        write_table(_latest(df.sparkSession, table_path, epoch - 1, keys, schema), f"{table_path}/base/epoch={epoch}")
        _mark_merged(df.sparkSession, table_path, epoch)


def read_latest(spark: SparkSession, table_path: str, keys: list[str], schema: str) -> DataFrame:
    """Each key's row from the latest batch that wrote it; empty before any batch. A folder without a table is an error."""
    merged = read_if_present(spark, f"{table_path}/merged")
    if merged is None:
        raise FileNotFoundError(f"no streamed table at {table_path}")
    return _latest(spark, table_path, merged.agg(F.max("last")).first()[0], keys, schema)


def _latest(spark: SparkSession, table_path: str, base_epoch: int, keys: list[str], schema: str) -> DataFrame:
    """Each key's latest row from the base of an epoch and the batches of the next one."""
    names = [f.split()[0] for f in schema.split(",")]
    values = [n for n in names if n not in keys]
    versions = spark.createDataFrame([], schema + ", batch long")
    if base_epoch >= 0:
        versions = spark.read.parquet(f"{table_path}/base/epoch={base_epoch}").withColumn("batch", F.lit(-1).cast("long"))
    changes = read_if_present(spark, f"{table_path}/changes/epoch={base_epoch + 1}")
    if changes is not None:
        versions = versions.unionByName(changes.withColumn("batch", F.col("batch").cast("long")))
    # max_by is an ordinary aggregate, so versions of a key combine map-side
    # instead of being sorted together.
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*[F.col(k) for k in keys], *[F.col("_v." + v).alias(v) for v in values]).select(*names)
