"""Counts per key that a stream adds to, batch by batch.

Each micro-batch appends its own counts under its batch id, so a replay adds
nothing. Every `fold_every` batches the appended counts are merged into a keyed
table; a bucket of that table, such as a day of windows, is rewritten only when a
count in it changed. Reading sums the table and the batches behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.operators.keyed_table import KeyedTable
from moodlens.operators.snapshots import complete_versions
from moodlens.streaming.sinks import write_batch


class TallyLog:
    """Keyed counts below `root`: `keys` and `counts` are column definitions, `bucket` is computed from the keys."""

    def __init__(self, spark: SparkSession, root: str, keys: dict[str, str], counts: list[str], bucket: Column,
                 fold_every: int = 100):
        self.spark, self.root, self.keys, self.counts = spark, root.rstrip("/"), list(keys), counts
        self.schema = ", ".join([f"{k} {t}" for k, t in keys.items()] + [f"{c} bigint" for c in counts])
        self.fold_every = max(1, int(fold_every))
        self.folded = KeyedTable(spark, f"{self.root}/folded", self.schema, bucket, self._sum)

    def _sum(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in self.counts])

    def _appended(self, below: int | None = None) -> DataFrame:
        """Counts of the batches that aren't folded yet."""
        last = self.folded.last_merge()
        found = complete_versions(self.spark, f"{self.root}/batches", after=-1 if last is None else last, below=below)
        if not found:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[found[v] for v in sorted(found)])

    def add(self, counts: DataFrame, batch_id: int) -> None:
        write_batch(counts.select(*self.keys, *self.counts), f"{self.root}/batches", batch_id)
        if batch_id % self.fold_every == self.fold_every - 1:
            self.folded.merge(self._appended(below=batch_id + 1), batch_id)

    def read(self) -> DataFrame:
        return self._sum(self.folded.read().unionByName(self._appended()))
