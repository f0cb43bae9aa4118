"""Live collection: topic posts from the feed stored as numbered stream shards up to a quota."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.text import cleanse
from moodlens.functions.topic import DEFAULT_LANGUAGES, DEFAULT_TERMS, holds_term, lang_in
from moodlens.operators.numbering import dense_index
from moodlens.operators.shards import ShardSet
from moodlens.plans.collect import shard_columns
from moodlens.session import run_dir
from moodlens.sources.feed import parse_statuses
from moodlens.streaming.live import feed_stream, finish, run_stream, table_stream
from moodlens.streaming.sinks import write_batch

ROWS_SCHEMA = "line_id bigint, id_str string, text string, shard int, line int"
PROGRESS_SCHEMA = "stored bigint, finished_files bigint, open_file_lines bigint, last_line_id bigint"


class ShardCollector:
    """foreachBatch handler: the first posts by line_id of all that came so far, up to the quota, as numbered shards.

    Posts mostly arrive in order, and then only the open shard is written again. One
    that comes late takes its place, and the shards behind it are renumbered. What a
    batch adds depends on earlier batches alone, so a replay changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, nums_line: int, nums_file: int):
        self.root, self.nums_line, self.quota = root.rstrip("/"), nums_line, nums_line * nums_file
        self.shards = ShardSet(spark, f"{self.root}/shards", "stream", ROWS_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored, batch = self.shards.read(before=batch_id), batch.persist()
        least = batch.agg(F.min("line_id")).first()[0]
        earlier = 0 if least is None else stored.where(F.col("line_id") < least).count()
        if least is not None and earlier < self.quota:
            later = stored.where(F.col("line_id") >= least).select("line_id", "id_str", "text")
            numbered = dense_index(later.unionByName(batch.select("line_id", "id_str", "text")), ["line_id"], "_i")
            moved = numbered.withColumn("_n", F.col("_i") + F.lit(earlier + 1)).where(F.col("_n") <= self.quota).select(
                "line_id", "id_str", "text", *shard_columns("_n", self.nums_line))
            # The shard that the first new post falls into keeps the lines in front of it.
            in_front = stored.where((F.col("shard") > earlier // self.nums_line) & (F.col("line_id") < least))
            self.shards.replace(in_front.unionByName(moved), batch_id)
        batch.unpersist()
        total, last = self.shards.read(before=batch_id + 1).agg(F.count("*"), F.max("line_id")).first()
        progress = spark.createDataFrame(
            [(total, total // self.nums_line, total % self.nums_line, last)], PROGRESS_SCHEMA)
        write_batch(progress, f"{self.root}/progress", batch_id)


def collect_stream(spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_TERMS,
                   languages: Sequence[str] = DEFAULT_LANGUAGES, nums_line: int = 1000, nums_file: int = 10,
                   source: str | None = None, out_dir: str | None = None, interval: str | None = None) -> DataFrame:
    """Select, cleanse and store live topic posts as numbered stream shards until the quota is full.

    `source` names a landing folder of feed files instead of the `feed_lines` table.
    """
    out = out_dir or run_dir(spark, "collect_stream")
    statuses = parse_statuses(feed_stream(spark, source) if source else table_stream(spark, data_dir))
    posts = statuses.where(holds_term(F.col("post_text"), terms) & lang_in(F.col("lang"), languages))
    posts = posts.select("line_id", "id_str", cleanse(F.col("post_text")).alias("text"))
    collector = ShardCollector(spark, f"{out}/output", nums_line, nums_file)
    finish(run_stream(posts, collector, f"{out}/checkpoint", interval))
    return collector.shards.read()


def _collect_stream_sql() -> str:
    from moodlens.plans.sql_parts import CLEANSE, FEED_STATUSES, TOPIC_KOVRA_POST
    return f"""WITH {FEED_STATUSES},
kept AS (SELECT line_id, id_str, {CLEANSE.format(text='post_text')} AS text,
                row_number() OVER (ORDER BY line_id) AS n FROM fs WHERE {TOPIC_KOVRA_POST} AND lang IN ('en'))
SELECT line_id, id_str, text, ((n - 1) // 1000 + 1)::INT AS shard, ((n - 1) % 1000)::INT AS line FROM kept WHERE n <= 10000
"""


# DuckDB statement of collect_stream with default parameters, once the whole feed is read.
COLLECT_STREAM_SQL = _collect_stream_sql()
