"""Per-session memo of facts read from small lookup tables.

The lexicon, modifier and stop-word tables and the word-vector table's shape
are read once per session and data folder instead of once per job: each read
is a small driver-side job, and on a busy session they add up. The memo is
keyed by the session's application id and by name, length and modification time
of the folder's entries, so new or replaced tables are read afresh.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

_MEMO: dict[tuple, Any] = {}


def _state(spark: SparkSession, key: tuple) -> tuple:
    """The key with what its folder (second element) holds now."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(key[1]))
    entries = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    listed = sorted((e.getPath().getName(), e.getLen(), e.getModificationTime()) for e in entries)
    return (spark.sparkContext.applicationId, *key, *listed)


def remember(spark: SparkSession, key: tuple, compute: Callable[[], Any]) -> Any:
    full = _state(spark, key)
    if full not in _MEMO:
        _MEMO[full] = compute()
    return _MEMO[full]


def store(spark: SparkSession, key: tuple, value: Any) -> None:
    _MEMO[_state(spark, key)] = value
