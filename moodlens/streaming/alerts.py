"""Alerts while the feed runs: a topic's share of negative lines jumps above that of the hour before."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.timefmt import DAY_US, window_start
from moodlens.functions.topic import DEFAULT_TERMS
from moodlens.operators.lexicon import load_lexicon
from moodlens.plans.sql_parts import FEED_TOPIC_LINES, lexicon_scores
from moodlens.session import run_dir
from moodlens.streaming.live import feed_stream, run_stream, scored_line_stream, table_stream
from moodlens.streaming.sinks import read_newest, write_batch
from moodlens.streaming.tally_log import TallyLog

TEN_MINUTES_US = 600_000_000
BASE_WINDOWS = 6
ALERT_SCHEMA = ("window_start timestamp, lines bigint, negative bigint, base_lines bigint, base_negative bigint, alert boolean")


def judge_windows(counts: DataFrame, min_negative: int = 5, factor: float = 2) -> DataFrame:
    """Add to each window's counts (window_start, lines, negative) those of the hour before, and whether it is an alert.

    A window is one with at least `min_negative` negative lines whose share is more
    than `factor` times the share of the hour before; an hour without lines gives none.
    """
    ahead = F.explode(F.sequence(F.lit(1), F.lit(BASE_WINDOWS))).alias("_ahead")
    later = F.timestamp_micros(F.unix_micros("window_start") + F.col("_ahead").cast("bigint") * TEN_MINUTES_US)
    base = (counts.select("*", ahead).groupBy(later.alias("window_start"))
            .agg(F.sum("lines").alias("base_lines"), F.sum("negative").alias("base_negative")))
    zero = F.lit(0).cast("bigint")
    joined = counts.join(base, "window_start", "left").select(
        "window_start", "lines", "negative", F.coalesce("base_lines", zero).alias("base_lines"),
        F.coalesce("base_negative", zero).alias("base_negative"))
    # Shares are compared as products of whole numbers.
    times = Fraction(str(factor))
    whole = lambda c: F.col(c).cast("decimal(12,0)")
    jumped = (whole("negative") * whole("base_lines") * F.lit(times.denominator)
              > whole("base_negative") * whole("lines") * F.lit(times.numerator))
    return joined.withColumn("alert", (F.col("negative") >= min_negative) & (F.col("base_lines") > 0) & jumped)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts that stand at the moment, as the newest batch left them."""
    return read_newest(spark, f"{out_dir}/alerts", ALERT_SCHEMA)


def sentiment_alerts(spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_TERMS, min_negative: int = 5,
                     factor: float = 2, source: str | None = None, out_dir: str | None = None,
                     interval: str | None = None) -> DataFrame:
    """Every 10-minute window of a topic's live lines with its baseline and whether it is an alert.

    Each batch adds its counts and writes the alerts that now stand (read_alerts), so a
    late line can raise or withdraw one. That table has one row for each ten minutes at
    most, whatever the feed's volume. `source` names a landing folder of feed files
    instead of the `feed_lines` table; the same `out_dir` resumes.
    """
    out = out_dir or run_dir(spark, "sentiment_alerts")
    log = TallyLog(spark, f"{out}/counts", {"window_start": "timestamp"}, ["lines", "negative"], F.unix_micros("window_start") / DAY_US)
    stream = feed_stream(spark, source) if source else table_stream(spark, data_dir)
    scored = scored_line_stream(stream, load_lexicon(spark, data_dir), terms).select("window_start", "label")

    def update(batch: DataFrame, batch_id: int) -> None:
        start = window_start(F.col("window_start"), TEN_MINUTES_US).alias("window_start")
        log.add(batch.groupBy(start).agg(F.count("*").alias("lines"), F.count_if(F.col("label") == 2).alias("negative")), batch_id)
        write_batch(judge_windows(log.read(), min_negative, factor).where("alert").coalesce(1), f"{out}/alerts", batch_id)

    query = run_stream(scored, update, f"{out}/checkpoint", interval)
    if interval:
        query.processAllAvailable()
        query.stop()
    return judge_windows(log.read(), min_negative, factor)


SENTIMENT_ALERTS_SQL = (
    FEED_TOPIC_LINES + ", kept AS (SELECT * FROM tl WHERE length(text) > 5)," + lexicon_scores("kept", "line_id, pos", "text") + """,
w AS (SELECT make_timestamp((epoch_us(arrived_at) // 600000000) * 600000000) AS t, count(*) AS lines,
             count(*) FILTER (WHERE label = 2) AS negative FROM scores GROUP BY 1),
b AS (SELECT w.t, w.lines, w.negative, coalesce(sum(e.lines), 0) AS base_lines, coalesce(sum(e.negative), 0) AS base_negative
      FROM w LEFT JOIN w e ON e.t < w.t AND e.t >= w.t - INTERVAL 60 MINUTES GROUP BY ALL)
SELECT t AS window_start, lines::BIGINT AS lines, negative::BIGINT AS negative, base_lines::BIGINT AS base_lines,
       base_negative::BIGINT AS base_negative,
       negative >= 5 AND base_lines > 0 AND negative * base_lines > 2 * base_negative * lines AS alert
FROM b
""")
