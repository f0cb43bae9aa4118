"""Live sentiment of raw messages, from any source that Spark can stream.

A message needs no id and no time: it is stamped when it arrives. Counts go to two
logs, one per 10-second arrival window and one per distinct text of a kept line.
A restarted job goes on from its checkpoint; a replayed batch keeps its stamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.timefmt import DAY_US
from moodlens.functions.topic import DEFAULT_TERMS
from moodlens.operators.lexicon import Lexicon, load_lexicon, with_scores
from moodlens.operators.lines import long_enough, post_lines, topic_statuses
from moodlens.plans.sql_parts import FEED_TOPIC_LINES, lexicon_scores
from moodlens.session import run_dir
from moodlens.sources.tables import table_path
from moodlens.streaming.live import run_stream
from moodlens.streaming.tally_log import TallyLog

TEXT_BUCKETS = 64


def raw_messages(spark: SparkSession, source: str | None, fmt: str = "text", column: str = "value",
                 options: dict[str, str] | None = None) -> DataFrame:
    """A stream of messages (value, arrived_at) from `source`, read in any streaming format.

    `column` holds the message, as text or bytes. Formats without a location, such
    as message queues, take None as source and everything else from `options`.
    File formats with columns need the message column alone.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt not in ("text", "kafka", "socket"):
        reader = reader.schema(f"{column} string")
    stream = reader.load(source) if source else reader.load()
    # A batch's time is part of its checkpoint, so a replay stamps its messages alike.
    return stream.select(F.col(column).cast("string").alias("value"), F.current_timestamp().alias("arrived_at"))


class RawTally:
    """foreachBatch handler: class counts per arrival window, and per distinct text with its class."""

    def __init__(self, spark: SparkSession, root: str, fold_every: int = 100):
        self.windows = TallyLog(spark, f"{root}/windows", {"window_start": "timestamp"}, ["positive", "negative", "neutral"],
                                F.unix_micros("window_start") / DAY_US, fold_every)
        self.texts = TallyLog(spark, f"{root}/texts", {"text": "string", "label": "int"}, ["lines"],
                              F.pmod(F.xxhash64("text"), F.lit(TEXT_BUCKETS)), fold_every)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Texts are counted once; the windows are sums of these counts.
        counted = batch.groupBy("window_start", "text", "label").agg(F.count("*").alias("lines")).persist()
        self.texts.add(counted.groupBy("text", "label").agg(F.sum("lines").alias("lines")), batch_id)
        self.windows.add(counted.groupBy("window_start").agg(*[
            F.sum(F.when(F.col("label") == code, F.col("lines")).otherwise(0)).alias(name)
            for name, code in (("positive", 1), ("negative", 2), ("neutral", 0))]), batch_id)
        counted.unpersist()


def scored_messages(messages: DataFrame, lex: Lexicon, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Kept lines of the topic statuses among raw messages, with their class. Other messages are skipped."""
    lines = long_enough(post_lines(topic_statuses(messages, terms, keep=("arrived_at",)), keep=("arrived_at",)))
    return with_scores(lines, "text", lex).select("window_start", "text", "label")


def run_raw_tally(spark: SparkSession, messages: DataFrame, lex: Lexicon, out_dir: str, interval: str | None = None,
                  terms: Sequence[str] = DEFAULT_TERMS, fold_every: int = 100):
    """Count what has arrived and stop or, with an interval, keep running; returns the query."""
    return run_stream(scored_messages(messages, lex, terms), RawTally(spark, f"{out_dir}/output", fold_every),
                      f"{out_dir}/checkpoint", interval)


def live_raw_text_sentiment(spark: SparkSession, data_dir: str, source: str | None = None, fmt: str = "parquet",
                            options: dict[str, str] | None = None, out_dir: str | None = None,
                            terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Each distinct kept line of a stream of raw messages, with its class and how often it came.

    `source` defaults to the messages of the `feed_lines` table. The class counts
    per arrival window are read with read_raw_windows.
    """
    if source is None:
        source = table_path(data_dir, "feed_lines")[: -len(".parquet")] + "[.]parquet"
    out = out_dir or run_dir(spark, "live_raw_text")
    run_raw_tally(spark, raw_messages(spark, source, fmt, options=options), load_lexicon(spark, data_dir), out, terms=terms)
    return RawTally(spark, f"{out}/output").texts.read()


def read_raw_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Class counts per 10-second arrival window so far."""
    return RawTally(spark, f"{out_dir}/output").windows.read()


LIVE_RAW_TEXT_SENTIMENT_SQL = (
    FEED_TOPIC_LINES + ", kept AS (SELECT * FROM tl WHERE length(text) > 5)," + lexicon_scores("kept", "line_id, pos", "text")
    + "SELECT text, label, count(*)::BIGINT AS lines FROM scores GROUP BY 1, 2")
