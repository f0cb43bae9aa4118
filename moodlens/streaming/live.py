"""The live jobs: the feed read with Structured Streaming.

Scoring is row-local (the lexicon is inlined), so the streams themselves are
stateless; per-window counts are merged into versioned output tables inside
foreachBatch. That gives exactly-once results across restarts (outputs are
keyed by batch id), window counts that only grow, and no row dropped as
late: a line arriving after its window was reported simply updates it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.classes import tally_columns
from moodlens.functions.timefmt import window_start
from moodlens.functions.topic import DEFAULT_TERMS
from moodlens.operators.keyed_table import KeyedTable
from moodlens.operators.lexicon import Lexicon, load_lexicon, with_scores
from moodlens.operators.lines import kept_topic_lines
from moodlens.operators.statuses import id_day
from moodlens.session import run_dir
from moodlens.sources.feed import parse_statuses
from moodlens.sources.tables import FEED_LINES, table_path
from moodlens.streaming.sinks import read_all_batches, read_newest, read_previous, write_batch

TALLY_SCHEMA = "window_start timestamp, positive bigint, negative bigint, neutral bigint"
SCORED_SCHEMA = "window_start timestamp, line_id bigint, pos int, text string, label int"
COUNT_SCHEMA = "window_start timestamp, lines bigint"


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The feed as a stream with its declared schema.

    `source` is a folder of landed Parquet files or a glob; each trigger
    picks up files that appeared since the last one, a backlog in batches of
    `max_files_per_trigger`.
    """
    return spark.readStream.schema(FEED_LINES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)


def table_stream(spark: SparkSession, data_dir: str, name: str = "feed_lines") -> DataFrame:
    """A table file read as a stream (a one-file glob, since stream sources list folders)."""
    path = table_path(data_dir, name)
    return feed_stream(spark, path[: -len(".parquet")] + "[.]parquet")


def run_stream(df: DataFrame, handler, checkpoint: str, interval: str | None = None):
    """Run `handler(batch_df, batch_id)` per micro-batch; without an interval, process what is available and stop."""
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    query = writer.start()
    if not interval:
        query.awaitTermination()
    return query


def finish(query) -> None:
    """Let a query work through what has arrived, then stop it."""
    if query.isActive:
        query.processAllAvailable()
        query.stop()


def run_to_files(df: DataFrame, out: str, checkpoint: str, interval: str | None = None):
    """Append a stateless stream to Parquet files (exactly once through the file sink's log)."""
    writer = df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    query = writer.start()
    if not interval:
        query.awaitTermination()
    return query


class LiveTally:
    """foreachBatch handler of the live sentiment job.

    Per batch it writes, each as version <batch_id>:
      * `deltas`: the batch's class counts per window (an append-only log);
      * `tally_snapshot`: the latest window's counts, kept incrementally --
        a batch whose newest window is later than the snapshot's starts a
        fresh window (no earlier batch saw it), the same window adds up, an
        older one leaves it unchanged -- plus the same counts as three text
        lines (`tally_lines`: positive, negative, neutral);
      * `scored_snapshot`: the latest window's kept lines with their classes.
    Every `compact_every` batches the deltas so far are folded into `base`.
    Per-batch work depends on the batch, not on how long the stream has run;
    the full tally is base + later deltas, summed when read.
    """

    def __init__(self, out_root: str, compact_every: int = 100):
        self.root = out_root.rstrip("/")
        self.compact_every = max(1, int(compact_every))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.select("window_start", "line_id", "pos", "text", "label").cache()
        delta = lines.groupBy("window_start").agg(*tally_columns(F.col("label"))).cache()
        write_batch(delta, self.path("deltas"), batch_id)
        prev = read_previous(spark, self.path("tally_snapshot"), batch_id, TALLY_SCHEMA).first()
        newest = delta.orderBy(F.col("window_start").desc()).first()
        latest = prev
        if newest is not None and (prev is None or newest["window_start"] > prev["window_start"]):
            latest = newest
        elif newest is not None and newest["window_start"] == prev["window_start"]:
            latest = tuple([prev["window_start"]] + [prev[c] + newest[c] for c in ("positive", "negative", "neutral")])
        if latest is not None:
            snap = spark.createDataFrame([tuple(latest)], TALLY_SCHEMA)
            write_batch(snap, self.path("tally_snapshot"), batch_id)
            text = spark.createDataFrame([(str(latest[1]),), (str(latest[2]),), (str(latest[3]),)], "value string")
            write_batch(text.coalesce(1), self.path("tally_lines"), batch_id, fmt="text")
            prev_scored = read_previous(spark, self.path("scored_snapshot"), batch_id, SCORED_SCHEMA)
            scored = prev_scored.unionByName(lines).where(F.col("window_start") == F.lit(latest[0]))
            write_batch(scored, self.path("scored_snapshot"), batch_id)
        if batch_id % self.compact_every == self.compact_every - 1:
            write_batch(tally_as_of(spark, self.root, batch_id), self.path("base"), batch_id)
        delta.unpersist()
        lines.unpersist()


def tally_as_of(spark: SparkSession, out_root: str, batch_id: int | None = None) -> DataFrame:
    """Per-window counts after `batch_id` (default: all complete batches): base plus later deltas."""
    from moodlens.operators.snapshots import complete_versions, latest_version
    root = out_root.rstrip("/")
    below = None if batch_id is None else batch_id + 1
    base = latest_version(spark, f"{root}/base", below=below)
    start = -1 if base is None else base[0]
    deltas = complete_versions(spark, f"{root}/deltas", after=start, below=below)
    parts = ([base[1]] if base is not None else []) + [deltas[v] for v in sorted(deltas)]
    if not parts:
        return spark.createDataFrame([], TALLY_SCHEMA)
    df = spark.read.schema(TALLY_SCHEMA).parquet(*parts)
    return df.groupBy("window_start").agg(*[F.sum(c).cast("bigint").alias(c)
                                            for c in ("positive", "negative", "neutral")])


def scored_line_stream(stream: DataFrame, lex: Lexicon, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Kept topic lines of a feed stream with hits, sum_milli and label (row-local, stateless)."""
    if not lex.inline:
        raise ValueError("the live job needs a lexicon small enough to inline")
    return with_scores(kept_topic_lines(stream, terms), "text", lex)


def run_live_tally(spark: SparkSession, stream: DataFrame, lex: Lexicon, out_root: str, checkpoint: str,
                   interval: str | None = None, terms: Sequence[str] = DEFAULT_TERMS):
    return run_stream(scored_line_stream(stream, lex, terms), LiveTally(out_root), checkpoint, interval)


def read_tally(spark: SparkSession, out_root: str) -> DataFrame:
    """The live job's per-window tally: the newest base plus every later batch's counts."""
    return tally_as_of(spark, out_root)


def _live(spark: SparkSession, data_dir: str, out_dir: str | None, interval: str | None,
          source: str | None = None) -> str:
    out = out_dir or run_dir(spark, "live_sentiment")
    stream = feed_stream(spark, source) if source else table_stream(spark, data_dir)
    finish(run_live_tally(spark, stream, load_lexicon(spark, data_dir), f"{out}/output", f"{out}/checkpoint", interval))
    return out


def start_live_tally(spark: SparkSession, data_dir: str, out_dir: str, interval: str = "10 seconds",
                     source: str | None = None):
    """Start the live tally as a continuously running query and return its StreamingQuery.

    Counts so far are read with read_tally(spark, f"{out_dir}/output"); stop the
    query with .stop(). Starting again with the same out_dir resumes from the
    checkpoint.
    """
    stream = feed_stream(spark, source) if source else table_stream(spark, data_dir)
    return run_live_tally(spark, stream, load_lexicon(spark, data_dir), f"{out_dir}/output",
                          f"{out_dir}/checkpoint", interval)


def live_window_sentiment(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          interval: str | None = None, source: str | None = None) -> DataFrame:
    """Run the live tally over the feed and return the per-window class counts.

    The feed that has arrived is processed, with `interval` (e.g. "10 seconds")
    in batches that far apart, and the query stops; start_live_tally keeps one running.
    `source` names a landing folder of feed files to read instead of the
    `feed_lines` table of `data_dir`; `out_dir` keeps checkpoint and outputs,
    so a second call with the same folder resumes.
    """
    out = _live(spark, data_dir, out_dir, interval, source)
    return read_tally(spark, f"{out}/output")


def live_tally_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the live tally and return its one-row snapshot of the latest window."""
    out = _live(spark, data_dir, out_dir, None)
    return read_newest(spark, f"{out}/output/tally_snapshot", TALLY_SCHEMA)


def live_scored_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the live tally and return the latest window's kept lines with their classes."""
    out = _live(spark, data_dir, out_dir, None)
    return read_newest(spark, f"{out}/output/scored_snapshot", SCORED_SCHEMA)


# ---------------------------------------------------------------- row-local streams

def stream_status_text(spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_TERMS,
                       out_dir: str | None = None) -> DataFrame:
    """Topic statuses of the feed as raw text rows, one per received status line."""
    from moodlens.functions.topic import holds_term
    out = out_dir or run_dir(spark, "stream_status_text")
    statuses = parse_statuses(table_stream(spark, data_dir))
    rows = statuses.where(holds_term(F.col("post_text"), terms)).select(
        "line_id", "arrived_at", "id_str", "created_at", "lang", F.col("post_text").alias("text"))
    run_to_files(rows, f"{out}/rows", f"{out}/checkpoint")
    return spark.read.schema(rows.schema).parquet(f"{out}/rows")


def stream_lexicon_labels(spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_TERMS,
                          out_dir: str | None = None) -> DataFrame:
    """Every kept topic line classified with the lexicon as it arrives, ahead of any window."""
    out = out_dir or run_dir(spark, "stream_lexicon_labels")
    rows = scored_line_stream(table_stream(spark, data_dir), load_lexicon(spark, data_dir), terms).select(
        "line_id", "pos", "window_start", "text", "hits", "sum_milli", "label")
    run_to_files(rows, f"{out}/rows", f"{out}/checkpoint")
    return spark.read.schema(rows.schema).parquet(f"{out}/rows")


class WindowCounts:
    """foreachBatch handler keeping per-window line counts: deltas per batch, merged on read."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("window_start").agg(F.count("*").alias("lines")), self.root, batch_id)


def stream_tumbling_window(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Received feed lines per 10-second arrival window (every line counts, malformed ones too)."""
    out = out_dir or run_dir(spark, "stream_tumbling_window")
    lines = table_stream(spark, data_dir).select(window_start(F.col("arrived_at")).alias("window_start"))
    run_stream(lines, WindowCounts(f"{out}/deltas"), f"{out}/checkpoint")
    deltas = read_all_batches(spark, f"{out}/deltas", COUNT_SCHEMA)
    merged = deltas.groupBy("window_start").agg(F.sum("lines").cast("bigint").alias("lines"))
    return merged.select("window_start", (F.col("window_start") + F.expr("INTERVAL 10 SECONDS")).alias("window_end"),
                         "lines")


# ---------------------------------------------------------------- sketches and dedupe

class WindowSketches:
    """foreachBatch handler: per window, the status count and a mergeable HLL sketch of user ids."""

    def __init__(self, root: str, lg_k: int):
        self.root = root
        self.lg_k = lg_k

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        agg = batch.groupBy("window_start").agg(F.count("*").alias("statuses"),
                                                F.hll_sketch_agg("user_id", self.lg_k).alias("sketch"))
        write_batch(agg, self.root, batch_id)


def approx_distinct_users_by_window(spark: SparkSession, data_dir: str, width_seconds: int = 60, lg_k: int = 12,
                                    out_dir: str | None = None) -> DataFrame:
    """Estimated distinct posting accounts per window of the feed (HLL sketches merged across batches)."""
    out = out_dir or run_dir(spark, "approx_distinct_users")
    statuses = parse_statuses(table_stream(spark, data_dir)).where(F.col("user_id").isNotNull())
    rows = statuses.select(window_start(F.col("arrived_at"), width_seconds * 1_000_000).alias("window_start"),
                           "user_id")
    run_stream(rows, WindowSketches(f"{out}/sketches", lg_k), f"{out}/checkpoint")
    parts = read_all_batches(spark, f"{out}/sketches", "window_start timestamp, statuses bigint, sketch binary")
    merged = parts.groupBy("window_start").agg(F.sum("statuses").cast("bigint").alias("statuses"),
                                               F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("window_start", "statuses",
                         F.least(F.hll_sketch_estimate("sketch"), F.col("statuses")).cast("bigint").alias("users_est"))


DELIVERY_SCHEMA = "id_str string, line_id bigint, arrived_at timestamp, deliveries bigint"


def first_deliveries(rows: DataFrame) -> DataFrame:
    """Per status id the delivery with the least line_id, and the number of deliveries."""
    return rows.groupBy("id_str").agg(F.min("line_id").alias("line_id"), F.min_by("arrived_at", "line_id").alias("arrived_at"),
                                      F.sum("deliveries").cast("bigint").alias("deliveries"))


def stream_dedupe_feed(spark: SparkSession, data_dir: str, source: str | None = None, out_dir: str | None = None) -> DataFrame:
    """First delivery of each status id in the feed, with the number of deliveries.

    Deliveries are merged into a stored table with one row per id, in buckets of the
    ids of one day, so none is too late and a batch rewrites only the days it holds
    posts of. `source` names a landing folder of feed files instead of the
    `feed_lines` table; the same `out_dir` resumes.
    """
    out = out_dir or run_dir(spark, "stream_dedupe_feed")
    table = KeyedTable(spark, f"{out}/deliveries", DELIVERY_SCHEMA, id_day(F.col("id_str")), first_deliveries)
    stream = feed_stream(spark, source) if source else table_stream(spark, data_dir)
    rows = parse_statuses(stream).select("id_str", "line_id", "arrived_at", F.lit(1).cast("bigint").alias("deliveries"))
    run_stream(rows, table.merge, f"{out}/checkpoint")
    return table.read()


# DuckDB statements of what the live jobs hold once the whole feed is read (default topic).
def _kept_scored() -> str:
    from moodlens.plans.sql_parts import FEED_TOPIC_LINES, lexicon_scores
    return FEED_TOPIC_LINES + ", kept AS (SELECT * FROM tl WHERE length(text) > 5)," + \
        lexicon_scores("kept", "line_id, pos", "text")


def _feed_statuses() -> str:
    from moodlens.plans.sql_parts import FEED_STATUSES
    return FEED_STATUSES


STREAM_LEXICON_LABELS_SQL = _kept_scored() + """
SELECT line_id, pos, window_start, text, hits, sum_milli, label FROM scores
"""

LIVE_SCORED_SNAPSHOT_SQL = _kept_scored() + """
SELECT window_start, line_id, pos, text, label FROM scores WHERE window_start = (SELECT max(window_start) FROM scores)
"""

STREAM_STATUS_TEXT_SQL = f"WITH {_feed_statuses()}" + r"""
SELECT line_id, arrived_at, id_str, created_at, lang, post_text AS text FROM fs
WHERE regexp_matches(post_text, '(?i)(^|[^\p{L}\p{N}_])(kovra)([^\p{L}\p{N}_]|$)')
"""

STREAM_TUMBLING_WINDOW_SQL = """
SELECT make_timestamp((epoch_us(arrived_at) // 10000000) * 10000000) AS window_start,
       make_timestamp((epoch_us(arrived_at) // 10000000) * 10000000 + 10000000) AS window_end, count(*)::BIGINT AS lines
FROM feed_lines GROUP BY 1, 2
"""

STREAM_DEDUPE_FEED_SQL = f"WITH {_feed_statuses()}" + """
SELECT id_str, min(line_id) AS line_id, arg_min(arrived_at, line_id) AS arrived_at, count(*)::BIGINT AS deliveries
FROM fs GROUP BY 1
"""
