"""Batch form of the live sentiment job: class counts per 10-second window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.functions.classes import tally_columns
from moodlens.functions.topic import DEFAULT_TERMS
from moodlens.operators.lexicon import Lexicon, load_lexicon, with_scores
from moodlens.operators.lines import kept_topic_lines, long_enough, post_lines, topic_statuses
from moodlens.sources.tables import read_table

DEFAULT_CAP = 1001
# Sub-groups a window is split into before ranking, so a hot window is ranked by many tasks.
RANK_SALTS = 16


def window_tally(scored_lines: DataFrame) -> DataFrame:
    """positive/negative/neutral counts per window_start (partial aggregation, skew-safe)."""
    return (scored_lines.groupBy("window_start").agg(*tally_columns(F.col("label"))))


def scored_topic_lines(feed: DataFrame, lex: Lexicon, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    lines = kept_topic_lines(feed, terms)
    return with_scores(lines, "text", lex, key_cols=["line_id", "pos"])


def sentiment_by_window(spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Lexicon class counts of topic post lines per 10-second arrival window.

    Columns: window_start, positive, negative, neutral; one row per window
    with at least one kept line.
    """
    feed = read_table(spark, data_dir, "feed_lines")
    lex = load_lexicon(spark, data_dir)
    return window_tally(scored_topic_lines(feed, lex, terms))


def first_lines_per_window(lines: DataFrame, cap: int) -> DataFrame:
    """The first `cap` lines of each window by (line_id, pos).

    Ranked in two steps so no task holds a whole hot window: first within
    salted sub-groups of each window (each sub-group's first `cap` rows are a
    superset of its share of the window's first `cap`), then among those
    survivors, at most RANK_SALTS * cap rows per window.
    """
    order = [F.col("line_id"), F.col("pos")]
    salted = lines.withColumn("_salt", F.pmod(F.xxhash64("line_id", "pos"), F.lit(RANK_SALTS)))
    step1 = (salted.withColumn("_r", F.row_number().over(Window.partitionBy("window_start", "_salt").orderBy(*order)))
             .where(F.col("_r") <= cap).drop("_r", "_salt"))
    return (step1.withColumn("_r", F.row_number().over(Window.partitionBy("window_start").orderBy(*order)))
            .where(F.col("_r") <= cap).drop("_r"))


def capped_window_sentiment(spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_TERMS,
                            cap: int = DEFAULT_CAP) -> DataFrame:
    """Window class counts scoring only the first `cap` lines of each window.

    Lines are counted after the line-feed split and before the length filter,
    in (line_id, position) order.
    """
    feed = read_table(spark, data_dir, "feed_lines")
    lex = load_lexicon(spark, data_dir)
    lines = post_lines(topic_statuses(feed, terms))
    capped = long_enough(first_lines_per_window(lines, cap))
    return window_tally(with_scores(capped, "text", lex, key_cols=["line_id", "pos"]))


# DuckDB statement of sentiment_by_window for the default topic, over the raw tables.
SENTIMENT_BY_WINDOW_SQL = r"""
WITH parsed AS (
  SELECT line_id, arrived_at, try(value::JSON) AS j FROM feed_lines
), statuses AS (
  SELECT line_id, arrived_at,
         CASE WHEN json_type(j, '$.extended_tweet.full_text') = 'VARCHAR'
              THEN j ->> '$.extended_tweet.full_text' ELSE j ->> '$.text' END AS post_text
  FROM parsed
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id_str') = 'VARCHAR'
    AND (json_type(j, '$.text') = 'VARCHAR' OR json_type(j, '$.extended_tweet.full_text') = 'VARCHAR')
), topic AS (
  SELECT * FROM statuses
  WHERE regexp_matches(post_text, '(?i)(^|[^\p{L}\p{N}_])(kovra)([^\p{L}\p{N}_]|$)')
), lines AS (
  SELECT line_id, arrived_at, unnest(generate_series(0, len(parts) - 1)) AS pos, parts
  FROM (SELECT line_id, arrived_at, string_split(post_text, chr(10)) AS parts FROM topic)
), kept AS (
  SELECT line_id, arrived_at, pos, parts[pos + 1] AS line FROM lines WHERE length(parts[pos + 1]) > 5
), words AS (
  SELECT line_id, pos, ws, unnest(generate_series(1, len(ws))) AS i
  FROM (SELECT line_id, pos, list_transform(regexp_extract_all(line, '[A-Za-z]+'), lambda x: lower(x)) AS ws
        FROM kept)
), hits AS (
  SELECT w.line_id, w.pos,
         greatest(-1000000, least(1000000, l.polarity_milli::BIGINT * coalesce(m.factor_milli, 1000))) AS c
  FROM words w JOIN polarity_lexicon l ON l.word = w.ws[w.i]
  LEFT JOIN modifier_words m ON w.i > 1 AND m.word = w.ws[w.i - 1]
), sums AS (
  SELECT line_id, pos, sum(c) AS s FROM hits GROUP BY ALL
)
SELECT make_timestamp((epoch_us(k.arrived_at) // 10000000) * 10000000) AS window_start,
       count(*) FILTER (WHERE coalesce(s.s, 0) > 0)::BIGINT AS positive,
       count(*) FILTER (WHERE coalesce(s.s, 0) < 0)::BIGINT AS negative,
       count(*) FILTER (WHERE coalesce(s.s, 0) = 0)::BIGINT AS neutral
FROM kept k LEFT JOIN sums s USING (line_id, pos)
GROUP BY 1
"""

# The same with the per-window cap: the first 1,001 lines of each window by (line_id, position).
CAPPED_WINDOW_SENTIMENT_SQL = SENTIMENT_BY_WINDOW_SQL.replace(
    """), kept AS (
  SELECT line_id, arrived_at, pos, parts[pos + 1] AS line FROM lines WHERE length(parts[pos + 1]) > 5""",
    """), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY epoch_us(arrived_at) // 10000000 ORDER BY line_id, pos) AS rn FROM lines
), kept AS (
  SELECT line_id, arrived_at, pos, parts[pos + 1] AS line FROM ranked WHERE rn <= 1001 AND length(parts[pos + 1]) > 5""")

# The newest window's row of the tally.
LIVE_TALLY_SNAPSHOT_SQL = "SELECT * FROM (" + SENTIMENT_BY_WINDOW_SQL + ") ORDER BY window_start DESC LIMIT 1\n"
