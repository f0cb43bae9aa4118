"""Numbered text shards that grow: a list says where each shard's newest complete file lies.

A writer gives the shards it changes whole, the part-filled one included. They are
written to a new folder, as text files and as rows, and the list then points there.
All other shards stay where they are. So a shard is one complete file after any
number of writes, and readers never see half of one. Writes are numbered, and a
number that is committed already changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.operators.snapshots import latest_version, write_snapshot

PLACES = "shard int, text string, rows string"


class ShardSet:
    """Shards below `root`, named tweets_<mode>_<shard>.txt; `schema` is that of their rows, with shard, line and text."""

    def __init__(self, spark: SparkSession, root: str, mode: str, schema: str):
        self.spark, self.root, self.mode, self.schema = spark, root.rstrip("/"), mode, schema

    def _places(self, before: int | None = None) -> dict[int, tuple[str, str]]:
        found = latest_version(self.spark, f"{self.root}/list", below=before)
        rows = [] if found is None else self.spark.read.schema(PLACES).parquet(found[1]).collect()
        return {r.shard: (r.text, r.rows) for r in rows}

    def files(self) -> dict[int, str]:
        """The folder of each shard's text file."""
        return {shard: text for shard, (text, _) in sorted(self._places().items())}

    def read(self, before: int | None = None, first: int = 1) -> DataFrame:
        """The rows of all shards from `first` on, as they were before write number `before`."""
        paths = [rows for shard, (_, rows) in sorted(self._places(before).items()) if shard >= first]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, number: int) -> None:
        """Write the shards in `rows`, which holds each of them whole, as write `number`; numbers rise."""
        # A shard is one file in line order, so one task writes it; it holds a bounded number of lines.
        name = F.concat(F.lit(f"tweets_{self.mode}_"), F.col("shard").cast("string"), F.lit(".txt"))
        dealt = rows.withColumn("file", name).repartition("file").sortWithinPartitions("file", "line")
        kept = write_snapshot(dealt, f"{self.root}/rows", number, partition_by=["file"])
        stored = self.spark.read.parquet(kept)
        changed = [r.shard for r in stored.select("shard").distinct().collect()]
        texts = stored.repartition("file").sortWithinPartitions("file", "line").select("file", F.col("text").alias("value"))
        text = write_snapshot(texts, f"{self.root}/text", number, fmt="text", partition_by=["file"])
        places = self._places(number)
        for shard in changed:
            file = f"file=tweets_{self.mode}_{shard}.txt"
            places[shard] = f"{text}/{file}", f"{kept}/{file}"
        listed = [(shard, *where) for shard, where in sorted(places.items())]
        write_snapshot(self.spark.createDataFrame(listed, PLACES).coalesce(1), f"{self.root}/list", number)
