"""Gap-free 0-based numbering of a table in a key order, without a global window.

A global row_number() pulls every row into one task. Instead the rows are
range-partitioned on the (unique) order key and sorted within partitions;
each row's position inside its partition comes from the low bits of
monotonically_increasing_id(). The partitioned rows are checkpointed to the
shared checkpoint folder so the per-partition counts and the rows agree even
when an executor is lost, then each row adds the count of all earlier
partitions -- a table with one row per partition, safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlens.session import shared_dir

# monotonically_increasing_id keeps the partition id above bit 33.
_LOCAL_BITS = 33


def dense_index(df: DataFrame, order: Sequence[Column | str], index_col: str = "id",
                num_partitions: int | None = None) -> DataFrame:
    """Add `index_col` = 0, 1, 2, ... in `order` (which must identify rows uniquely)."""
    spark = df.sparkSession
    shared_dir(spark)  # makes sure the checkpoint folder is configured
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    local = (ranged.withColumn("_pid", F.spark_partition_id())
             .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), _LOCAL_BITS)))
    local = local.checkpoint(eager=True)
    counts = local.groupBy("_pid").agg(F.count("*").alias("_n"))
    # One row per partition: a single-task running sum over at most n rows.
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    out = local.join(F.broadcast(offsets), "_pid").withColumn(index_col, (F.col("_off") + F.col("_local")).cast("bigint"))
    return out.drop("_pid", "_local", "_off")
