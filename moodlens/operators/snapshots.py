"""Versioned snapshots on a shared file system.

Parquet has no merge and an overwrite is not atomic, so a table is a folder of
complete versions. Each write goes to a fresh attempt folder `v=<n>/<id>`;
a version is complete once one of its attempts carries Spark's _SUCCESS
marker, and readers take the newest complete version. A crashed or repeated
write therefore never exposes a partial table, and nothing is ever deleted or
overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _complete_attempt(fs, jvm, version_dir) -> str | None:
    attempts = sorted((st.getPath() for st in fs.listStatus(version_dir) if st.isDirectory()),
                      key=lambda p: p.getName())
    for attempt in attempts:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(attempt, "_SUCCESS")):
            return attempt.toString()
    return None


def _attempt_of(spark: SparkSession, root: str, version: int) -> str | None:
    """The complete attempt of one version, found without listing the others."""
    fs, p, jvm = _fs(spark, f"{root.rstrip('/')}/v={version}")
    return _complete_attempt(fs, jvm, p) if fs.exists(p) else None


def _version_numbers(spark: SparkSession, root: str) -> list[int]:
    """Versions under `root`, complete or not, newest first."""
    fs, p, _ = _fs(spark, root)
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()] if fs.exists(p) else []
    return sorted((int(n[2:]) for n in names if n.startswith("v=")), reverse=True)


def complete_versions(spark: SparkSession, root: str, after: int = -1, below: int | None = None) -> dict[int, str]:
    """Complete versions under `root` (those above `after` and below `below`) and the folder holding each."""
    wanted = [v for v in _version_numbers(spark, root) if v > after and (below is None or v < below)]
    found = {v: _attempt_of(spark, root, v) for v in wanted}
    return {v: path for v, path in found.items() if path is not None}


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def write_snapshot(df: DataFrame, root: str, version: int | None = None, fmt: str = "parquet",
                   partition_by: list[str] | None = None) -> str:
    """Write `df` as a new complete version under `root`; returns its folder.

    With an explicit `version` (e.g. a stream's batch id) a version that is
    already complete is left as it is, which makes replays idempotent.
    """
    spark = df.sparkSession
    if version is None:
        newest = latest_version(spark, root)
        version = 0 if newest is None else newest[0] + 1
    written = _attempt_of(spark, root, version)
    if written is not None:
        return written
    path = f"{root.rstrip('/')}/v={version}/{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> tuple[int, str] | None:
    """(version, folder) of the newest complete version, optionally only those below `below`.

    The version just below `below` is tried first, so a stream that writes one
    for each batch never lists the older ones.
    """
    if below is not None and below > 0:
        path = _attempt_of(spark, root, below - 1)
        if path is not None:
            return below - 1, path
    for version in _version_numbers(spark, root):
        if below is None or version < below:
            path = _attempt_of(spark, root, version)
            if path is not None:
                return version, path
    return None


def read_latest(spark: SparkSession, root: str, schema: str | None = None, fmt: str = "parquet",
                below: int | None = None) -> DataFrame:
    found = latest_version(spark, root, below)
    if found is None:
        if schema is None:
            raise FileNotFoundError(f"no complete snapshot under {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(found[1])
