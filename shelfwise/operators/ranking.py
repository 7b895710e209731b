"""Numbering rows within a key in order, without sending a whole key to one task.

A window partitioned by the key sorts each key in a single task, so a key holding a large
share of the rows makes that task as large. Here rows are range-partitioned by
(key, order) instead, so a heavy key is cut into consecutive pieces across partitions.
Each piece is numbered on its own (groups of one partition and one key are bounded by the
partition size); the pieces' sizes form a small table with one row per (partition, key),
whose running totals per key give each piece its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import shared_dir


def rank_within_key(df: DataFrame, key: str, order: str, rank_col: str = "rank",
                    size_col: str | None = None) -> DataFrame:
    """Add the 1-based position of each row within its key, in ascending `order`.

    `order` must be unique within a key. With `size_col`, also add the key's row count.
    The partitioned rows are checkpointed, as the numbering and the pieces' sizes must see
    the same pieces: planned twice, the ranges could differ.
    """
    shared_dir(df.sparkSession)  # names the checkpoint folder
    pieces = (df.repartitionByRange(key, order)
              .withColumn("_piece", F.spark_partition_id()).checkpoint())
    local_w = Window.partitionBy("_piece", key).orderBy(order)
    numbered = pieces.withColumn("_local", F.row_number().over(local_w))
    sizes = pieces.groupBy("_piece", key).agg(F.count(F.lit(1)).alias("_n"))
    run_w = Window.partitionBy(key).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_piece", key, F.coalesce(F.sum("_n").over(run_w), F.lit(0)).alias("_offset"),
                           F.sum("_n").over(Window.partitionBy(key)).alias("_size"))
    out = numbered.join(offsets, ["_piece", key]).withColumn(
        rank_col, (F.col("_offset") + F.col("_local")).cast("int"))
    if size_col:
        out = out.withColumn(size_col, F.col("_size"))
    return out.drop("_piece", "_local", "_offset", "_size")
