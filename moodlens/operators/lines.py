"""Post lines of the feed: topic statuses split at line feeds.

The live job scores lines, not posts: a post's text is split at line feeds
and each line longer than five characters (code points, untrimmed) is scored
on its own. Shared by the batch and streaming forms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.functions.text import split_lines
from moodlens.functions.timefmt import window_start
from moodlens.functions.topic import DEFAULT_TERMS, holds_term
from moodlens.sources.feed import parse_statuses

MIN_LINE_CHARS = 5


def topic_statuses(feed: DataFrame, terms: Sequence[str] = DEFAULT_TERMS,
                   keep: tuple[str, ...] = ("line_id", "arrived_at")) -> DataFrame:
    """Feed statuses holding a topic term as a whole word."""
    statuses = parse_statuses(feed, keep)
    return statuses.where(holds_term(F.col("post_text"), terms))


def post_lines(statuses: DataFrame, keep: tuple[str, ...] = ("line_id", "arrived_at")) -> DataFrame:
    """One row per line of each status's post text: kept columns, pos, text, window_start."""
    return (statuses.select(*keep, F.posexplode(split_lines(F.col("post_text"))).alias("pos", "text"))
            .withColumn("pos", F.col("pos").cast("int"))
            .withColumn("window_start", window_start(F.col("arrived_at"))))


def long_enough(df: DataFrame, col: str = "text") -> DataFrame:
    return df.where(F.length(F.col(col)) > MIN_LINE_CHARS)


def kept_topic_lines(feed: DataFrame, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Topic lines longer than five characters, with their 10-second window."""
    return long_enough(post_lines(topic_statuses(feed, terms)))
