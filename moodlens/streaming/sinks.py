"""Idempotent micro-batch sinks built on versioned snapshots.

Each micro-batch writes its output as version <batch_id> of a folder; a
replayed batch (after a failure between the write and the commit) finds its
version complete and writes nothing, and a batch that crashed mid-write is
rewritten into a fresh attempt folder. Readers only ever see complete
versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.operators.snapshots import complete_versions, latest_version, write_snapshot


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> str:
    return write_snapshot(df, root, version=batch_id, fmt=fmt)


def read_all_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Union of every complete batch version under `root`, with its batch id."""
    versions = complete_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("bigint"))
    paths = [versions[v] for v in sorted(versions)]
    df = spark.read.schema(schema).parquet(*paths)
    bid = F.regexp_extract(F.input_file_name(), r"/v=([0-9]+)/", 1).cast("bigint")
    return df.withColumn("batch_id", bid)


def read_previous(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """The newest complete version written by an earlier batch (empty when none)."""
    found = latest_version(spark, root, below=batch_id)
    if found is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(found[1])


def read_newest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    found = latest_version(spark, root)
    if found is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(found[1])
