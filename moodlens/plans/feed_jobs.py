"""Batch jobs over the landed feed: parsed status rows and their quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.sources.feed import parse_statuses, quarantine
from moodlens.plans.sql_parts import FEED_STATUSES
from moodlens.sources.tables import read_table


def scan_status_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages parsed into status rows with the declared schema (non-statuses left out)."""
    st = parse_statuses(read_table(spark, data_dir, "feed_lines"))
    return st.select("line_id", "arrived_at", "id_str", "created_at", "lang", "user_id", "screen_name", "text",
                     "full_text", "retweeted_text")


def scan_status_json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that are not statuses, with line_id and reason."""
    return quarantine(read_table(spark, data_dir, "feed_lines"))


def scan_status_json_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses plus quarantined lines per reason; the counts add up to the input rows."""
    from moodlens.sources.feed import classify_lines
    lines = classify_lines(read_table(spark, data_dir, "feed_lines"))
    return lines.groupBy(F.coalesce("reject", F.lit("status")).alias("kind")).agg(F.count("*").alias("rows"))


SCAN_STATUS_JSON_SQL = f"""WITH {FEED_STATUSES}
SELECT line_id, arrived_at, id_str, created_at, lang, user_id, screen_name, text, full_text, retweeted_text FROM fs
"""
