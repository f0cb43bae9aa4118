"""Posts that their authors deleted leave the archive, with the retweets that carry their text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.operators.statuses import id_day
from moodlens.session import run_dir
from moodlens.sources.feed import deleted_ids
from moodlens.sources.tables import STATUSES, read_table
from moodlens.streaming.live import feed_stream, run_stream, table_stream
from moodlens.streaming.tally_log import TallyLog


def notice_log(spark: SparkSession, out_dir: str) -> TallyLog:
    """The ids of all delete notices that arrived so far, kept below `out_dir`."""
    return TallyLog(spark, f"{out_dir}/notices", {"id_str": "string"}, ["notices"], id_day(F.col("id_str")))


def without_deleted(statuses: DataFrame, ids: DataFrame) -> DataFrame:
    """The statuses that neither are one of the `ids` (id_str) nor retweet one; all else stays as it is."""
    ids = ids.select(F.col("id_str").alias("_deleted"))
    # Rows without an original look up their own id again, so they don't meet in one task.
    original = F.coalesce(F.col("retweeted_status.id_str"), F.col("id_str"))
    return (statuses.join(ids, F.col("id_str") == F.col("_deleted"), "left_anti")
            .join(ids, original == F.col("_deleted"), "left_anti"))


def purge_deleted_posts(spark: SparkSession, data_dir: str, source: str | None = None, out_dir: str | None = None,
                        archive_dir: str | None = None) -> DataFrame:
    """The archive without the posts that the live feed reports as deleted, and without their retweets.

    Works through the notices that have arrived, adds them to those kept below `out_dir`
    and applies them all, so a copy that is fetched after its notice goes too. The same
    `out_dir` resumes after a stop. The rest is written as the table `statuses` of
    `archive_dir`, a new folder that the archive jobs can read. `source` names a landing
    folder of feed files instead of the `feed_lines` table.
    """
    out = out_dir or run_dir(spark, "purge_deleted_posts")
    log = notice_log(spark, out)
    stream = feed_stream(spark, source) if source else table_stream(spark, data_dir)
    run_stream(deleted_ids(stream), lambda batch, batch_id: log.add(
        batch.groupBy("id_str").agg(F.count("*").alias("notices")), batch_id), f"{out}/checkpoint")
    path = f"{archive_dir or run_dir(spark, 'purged_archive')}/statuses.parquet"
    without_deleted(read_table(spark, data_dir, "statuses"), log.read()).write.parquet(path)
    return spark.read.schema(STATUSES).parquet(path)


PURGE_DELETED_POSTS_SQL = """
WITH parsed AS (SELECT try(value::JSON) AS j FROM feed_lines),
gone AS (SELECT DISTINCT CASE WHEN json_type(j, '$.delete.status.id_str') = 'VARCHAR' THEN j ->> '$.delete.status.id_str'
                              WHEN json_type(j, '$.delete.status.id') IN ('BIGINT', 'UBIGINT') THEN j ->> '$.delete.status.id' END AS id
         FROM parsed WHERE json_type(j) = 'OBJECT')
SELECT * FROM statuses s
WHERE NOT EXISTS (SELECT 1 FROM gone WHERE id = s.id_str) AND NOT EXISTS (SELECT 1 FROM gone WHERE id = s.retweeted_status.id_str)
"""
