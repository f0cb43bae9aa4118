"""The live feed merged into the status archive, so that both routes end in one table.

The archive is a keyed table of the canonical copy of each status. Ids rise with
time, and a bucket holds the ids of one day: a batch of new posts rewrites the
newest bucket, a late delivery the one of its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.operators.keyed_table import KeyedTable
from moodlens.operators.statuses import canonical_statuses, id_day
from moodlens.plans.sql_parts import FEED_STATUSES
from moodlens.session import run_dir
from moodlens.sources.feed import archive_rows
from moodlens.sources.tables import STATUSES, read_table
from moodlens.streaming.live import feed_stream, run_stream, table_stream


def status_archive(spark: SparkSession, root: str) -> KeyedTable:
    """The merged archive below `root`; read() gives it in the columns of the `statuses` table."""
    return KeyedTable(spark, root, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STATUSES),
                      id_day(F.col("id_str")), canonical_statuses)


def archive_live_feed(spark: SparkSession, data_dir: str, source: str | None = None, out_dir: str | None = None,
                      interval: str | None = None) -> DataFrame:
    """One row per status collected by either route: the copy that was retrieved first.

    The stored archive is merged once, then each batch of the feed. `source` names a
    landing folder of feed files instead of the `feed_lines` table; the same
    `out_dir` resumes after a stop. Feed lines that are no statuses add nothing.
    """
    out = out_dir or run_dir(spark, "archive_live_feed")
    archive = status_archive(spark, f"{out}/archive")
    archive.merge(read_table(spark, data_dir, "statuses").where("id_str IS NOT NULL"), 0)
    stream = feed_stream(spark, source) if source else table_stream(spark, data_dir)
    query = run_stream(archive_rows(stream), lambda batch, batch_id: archive.merge(batch, batch_id + 1), f"{out}/checkpoint", interval)
    if interval:
        query.processAllAvailable()
        query.stop()
    return archive.read()


ARCHIVE_LIVE_FEED_SQL = f"""WITH {FEED_STATUSES},
both_routes AS (
  SELECT id_str, created_at, user_id, screen_name, user_location, lang, text, full_text, extended_tweet, retweeted_status,
         retrieved_at FROM statuses WHERE id_str IS NOT NULL
  UNION ALL
  SELECT fs.id_str, fs.created_at, fs.user_id, fs.screen_name, j ->> '$.user.location', fs.lang, fs.text, post_text,
         CASE WHEN json_type(j, '$.extended_tweet') = 'OBJECT' THEN {{'full_text': fs.full_text}} END,
         CASE WHEN json_type(j, '$.retweeted_status') = 'OBJECT'
              THEN {{'id_str': j ->> '$.retweeted_status.id_str', 'full_text': retweeted_text}} END, fs.arrived_at
  FROM fs JOIN parsed USING (line_id))
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_str ORDER BY retrieved_at NULLS FIRST,
    created_at NULLS FIRST, text NULLS FIRST, full_text NULLS FIRST, user_id NULLS FIRST, screen_name NULLS FIRST,
    user_location NULLS FIRST, lang NULLS FIRST, extended_tweet NULLS FIRST, retweeted_status NULLS FIRST) AS rn
  FROM both_routes) WHERE rn = 1
"""
