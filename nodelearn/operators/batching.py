"""Batch assignment: bucket nodes by id, cut each bucket into id-ordered chunks.

Only ids are ranked; a node's vectors stay where they are until the batch is
joined to them.

Ranking within a bucket is done without a window over the whole bucket: the
rows are range-partitioned on (bucket, id) and sorted within partitions; each
row's rank is its position in its partition plus the rows of its bucket in
earlier partitions. Only one count per (partition, bucket) pair is shared,
a table bounded by partitions plus buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Low bits of monotonically_increasing_id hold the row's position in its partition.
_POSITION_BITS = 33


def _partitions(df: DataFrame) -> int:
    """The session's shuffle partition count, the cluster's own sizing of a shuffle."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def rank_within(df: DataFrame, group_col: str, order_col: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``rank``: the 1-based position of each row by ``order_col`` within its ``group_col``.

    ``order_col`` must be unique within a group. The sorted, tagged rows are
    checkpointed so that the positions and the partition counts derived from
    them come from one evaluation.
    """
    n = num_partitions or _partitions(df)
    tagged = (
        df.repartitionByRange(n, group_col, order_col)
        .sortWithinPartitions(group_col, order_col)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_pid", group_col).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group_col).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per (partition, group) pair touched: at most partitions + groups rows.
    return (
        tagged.join(F.broadcast(offsets.select("_pid", group_col, "_first", "_base")), ["_pid", group_col])
        .withColumn("rank", F.col("_base") + F.col("_pos") - F.col("_first") + 1)
        .drop("_pid", "_pos", "_first", "_base")
    )


def assign_batches(nodes: DataFrame, batch_size: int = 512, num_buckets: int = 1) -> DataFrame:
    """Add bucket, chunk, batch_id and batch_n to the (node_id, ...) rows; a node id stands in one row.

    bucket = node_id mod num_buckets taken non-negative; chunk = (rank - 1)
    div batch_size with rank by node_id within the bucket; batch_id = chunk *
    num_buckets + bucket; batch_n = nodes in the batch. No arithmetic touches
    the id beyond the modulus, so ids near 2^63 cannot overflow.
    """
    if batch_size < 1 or num_buckets < 1:
        raise ValueError("batch_size and num_buckets must be positive")
    ids = nodes.select("node_id", F.pmod(F.col("node_id"), F.lit(num_buckets)).cast("int").alias("bucket"))
    ranked = rank_within(ids, "bucket", "node_id")
    chunk = F.floor((F.col("rank") - 1) / batch_size).cast("bigint")
    batched = ranked.withColumn("chunk", chunk).withColumn(
        "batch_id", F.col("chunk") * num_buckets + F.col("bucket")
    )
    # Bucket sizes: one row per bucket, so the broadcast is bounded by num_buckets.
    sizes = batched.groupBy("bucket").agg(F.count(F.lit(1)).alias("_bucket_n"))
    batches = (
        batched.join(F.broadcast(sizes), "bucket")
        .withColumn(
            "batch_n",
            F.least(F.lit(batch_size), F.col("_bucket_n") - F.col("chunk") * batch_size).cast("int"),
        )
        .select("node_id", "bucket", "chunk", "batch_id", "batch_n")
    )
    return batches if nodes.columns == ["node_id"] else nodes.join(batches, "node_id")


def batch_sizes(batched: DataFrame) -> DataFrame:
    """Node count of every non-empty batch."""
    return batched.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))


def pack_batches(design: DataFrame) -> DataFrame:
    """One row per batch: its node ids ascending with their x and label rows aligned.

    A batch holds at most batch_size rows, so each group is bounded.
    """
    packed = design.groupBy("batch_id").agg(
        F.array_sort(F.collect_list(F.struct("node_id", "x", "labels"))).alias("_rows")
    )
    return packed.select(
        "batch_id",
        F.size("_rows").cast("bigint").alias("n"),
        F.col("_rows.node_id").alias("node_ids"),
        F.col("_rows.x").alias("xs"),
        F.col("_rows.labels").alias("ys"),
    )
