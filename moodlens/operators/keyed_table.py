"""A table with one row per key that grows by merging, and rewrites only what a merge touches.

Rows lie in buckets. A bucket is a value computed from the key, best one that new
rows share (a day, say), so that small merges touch few buckets. A merge reads the
touched buckets, combines their rows with the new ones, writes the result to a new
folder and then commits a list of all buckets and where each lies now. Readers
follow the newest committed list, so they never see half a merge. Merges are
numbered, and a number that is committed already changes nothing: a stream that
replays a batch after a stop neither loses nor repeats a row.

The combining rule must not depend on order or grouping (a minimum, a sum), and
must give one row for each key. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.operators.snapshots import latest_version, write_snapshot

BUCKETS = "bucket bigint, path string"


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, schema: str, bucket: Column, combine: Callable[[DataFrame], DataFrame]):
        """`bucket` is a bigint expression over the key columns; `combine` gives one row for each key."""
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.bucket, self.combine = F.coalesce(bucket, F.lit(-1)).cast("bigint"), combine

    def last_merge(self) -> int | None:
        """The number of the newest committed merge."""
        found = latest_version(self.spark, f"{self.root}/merges")
        return None if found is None else found[0]

    def _places(self, below: int | None = None) -> dict[int, str]:
        found = latest_version(self.spark, f"{self.root}/merges", below=below)
        return {} if found is None else dict(self.spark.read.schema(BUCKETS).parquet(found[1]).collect())

    def _rows(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        return self._rows(sorted(self._places().values()))

    def merge(self, rows: DataFrame, number: int) -> None:
        """Combine `rows` with the table as merge `number`; numbers rise."""
        last = self.last_merge()
        if last is not None and last >= number:
            return
        places = self._places()
        touched = [r[0] for r in rows.select(self.bucket.alias("bucket")).distinct().collect()]
        before = self._rows([places[b] for b in touched if b in places])
        merged = self.combine(before.unionByName(rows)).withColumn("_bucket", self.bucket)
        path = f"{self.root}/rows/{uuid.uuid4().hex}"
        # Adaptive execution splits a large bucket over several files and keeps small ones whole.
        merged.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(path)
        places |= {b: f"{path}/_bucket={b}" for b in touched}
        write_snapshot(self.spark.createDataFrame(sorted(places.items()), BUCKETS).coalesce(1), f"{self.root}/merges", number)
