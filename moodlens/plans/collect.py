"""Collecting the archive into numbered text shards, in one pass or in resumable rounds.

A collection selects posts on a topic, language and date, cleanses them and
stores the newest nums_line * nums_file of them, newest first, as shard
files tweets_<mode>_<n>.txt of nums_line lines each, with a progress record
(finished files, lines in the open file, last id written).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.functions.text import cleanse
from moodlens.functions.topic import DEFAULT_LANGUAGES, DEFAULT_TERMS
from moodlens.operators.numbering import dense_index
from moodlens.operators.shards import ShardSet
from moodlens.operators.snapshots import latest_version, read_latest, write_snapshot
from moodlens.operators.statuses import IDS_PER_DAY, is_digits, numeric_order
from moodlens.plans.archive import selected_posts
from moodlens.session import run_dir
from moodlens.sources.tables import read_table

ROWS_SCHEMA = "id_str string, text string, shard int, line int"
PROGRESS_SCHEMA = "finished_files bigint, open_file_lines bigint, stored bigint, last_id string, rounds bigint"
SELECTION_SCHEMA = "id_str string, text string, n int, d string"


def selection(statuses: DataFrame, terms: Sequence[str], languages: Sequence[str],
              until: str | dt.date | None, last_id: str | None) -> DataFrame:
    """Selected posts with digit ids, cleansed text and the numeric sort key (n, d)."""
    posts = selected_posts(statuses, terms, languages, until, last_id)
    posts = posts.where(is_digits(F.col("id_str")))
    key = numeric_order(F.col("id_str"))
    return posts.select("id_str", cleanse(F.col("text")).alias("text"), key["n"].alias("n"), key["d"].alias("d"))


def shard_columns(rank: str, nums_line: int) -> list:
    r = F.col(rank) - 1
    return [(F.floor(r / nums_line) + 1).cast("int").alias("shard"), F.pmod(r, F.lit(nums_line)).cast("int").alias("line")]


def write_shards(rows: DataFrame, out: str, mode: str, version: int = 0) -> str:
    """One folder per shard, file=tweets_<mode>_<shard>.txt, holding its lines in line order.

    Written as a complete version under `out` (a repeated write of the same
    version is skipped). A shard holds at most nums_line lines, so one task
    per shard is bounded.
    """
    named = rows.withColumn("file", F.concat(F.lit(f"tweets_{mode}_"), F.col("shard").cast("string"), F.lit(".txt")))
    text = named.repartition("file").sortWithinPartitions("file", "line").select("file", F.col("text").alias("value"))
    return write_snapshot(text, out, version=version, fmt="text", partition_by=["file"])


def progress_of(rows: DataFrame, nums_line: int, rounds: int = 1) -> DataFrame:
    """Progress after storing `rows`: finished files, lines in the open file, stored count, last id written."""
    agg = rows.agg(F.count("*").alias("stored"),
                   F.min_by("id_str", F.struct(F.length(F.regexp_replace("id_str", "^0+", "")),
                                               F.regexp_replace("id_str", "^0+", ""))).alias("last_id"))
    return agg.select((F.floor(F.col("stored") / nums_line)).cast("bigint").alias("finished_files"),
                      F.pmod(F.col("stored"), F.lit(nums_line)).cast("bigint").alias("open_file_lines"),
                      F.col("stored").cast("bigint").alias("stored"), "last_id", F.lit(rounds).cast("bigint").alias("rounds"))


def newest(df: DataFrame, count: int) -> DataFrame:
    """The `count` rows with the greatest numeric id, ranked 1 = newest (count is the collection quota).

    Rows are counted by the hour that their ids belong to, and only those of the last
    hours that together reach the quota are sorted and numbered, over all tasks. `df`
    is read several times, so it is best a stored table.
    """
    # Longer numbers than a decimal holds are newer than all others.
    hour = F.coalesce(F.floor(F.col("d").try_cast("decimal(38,0)") / F.lit(IDS_PER_DAY // 24)), F.lit("9" * 38).cast("decimal(38,0)"))
    hours = df.groupBy(hour.alias("hour")).agg(F.count("*").alias("rows"))
    # One row for each hour of the archive, so its running sum is a small task.
    so_far = F.sum("rows").over(Window.orderBy(F.col("hour").desc()))
    oldest = hours.select("hour", so_far.alias("rows")).where(F.col("rows") >= count).agg(F.max("hour")).first()[0]
    recent = df if oldest is None else df.where(hour >= F.lit(oldest))
    ranked = dense_index(recent, [F.col("n").desc(), F.col("d").desc()], "_idx")
    return ranked.where(F.col("_idx") < count).withColumn("rank", F.col("_idx") + 1).drop("_idx")


def collect_history(spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_TERMS,
                    languages: Sequence[str] = DEFAULT_LANGUAGES, until: str | dt.date | None = None,
                    last_id: str | None = None, nums_line: int = 1000, nums_file: int = 10,
                    out_dir: str | None = None) -> DataFrame:
    """Cleansed topic posts, newest first, stored as numbered history shards with a progress record."""
    out = out_dir or run_dir(spark, "collect_history")
    sel = selection(read_table(spark, data_dir, "statuses"), terms, languages, until, last_id)
    write_snapshot(sel, f"{out}/selection")
    taken = newest(read_latest(spark, f"{out}/selection", SELECTION_SCHEMA), nums_line * nums_file)
    rows = taken.select("id_str", "text", *shard_columns("rank", nums_line)).cache()
    write_shards(rows, f"{out}/shards", "hist")
    write_snapshot(progress_of(rows, nums_line), f"{out}/progress")
    write_snapshot(rows, f"{out}/rows")
    rows.unpersist()
    return read_latest(spark, f"{out}/rows", ROWS_SCHEMA)


def collect_history_resume(spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_TERMS,
                           languages: Sequence[str] = DEFAULT_LANGUAGES, until: str | dt.date | None = None,
                           last_id: str | None = None, nums_line: int = 1000, nums_file: int = 10,
                           round_size: int = 1000, state_dir: str | None = None,
                           max_rounds: int | None = None) -> DataFrame:
    """The same collection in rounds of at most `round_size` posts, each resuming below the smallest id stored.

    State lives under `state_dir`: the selection (written once), one rows
    version per round and a progress version per round. Calling again with
    the same state_dir resumes after the last complete round; `max_rounds`
    stops early (as a crash between rounds would). Shards continue across
    rounds: a round appends to the open shard before starting the next one.
    """
    state = state_dir or run_dir(spark, "collect_history_resume")
    round_size = max(1, int(round_size))
    quota = nums_line * nums_file
    if latest_version(spark, f"{state}/selection") is None:
        sel = selection(read_table(spark, data_dir, "statuses"), terms, languages, until, last_id)
        write_snapshot(sel, f"{state}/selection")
    sel = read_latest(spark, f"{state}/selection", SELECTION_SCHEMA)
    done = 0
    while max_rounds is None or done < max_rounds:
        found = latest_version(spark, f"{state}/progress")
        if found is None:
            stored, last, rnd = 0, None, 0
        else:
            p = spark.read.schema(PROGRESS_SCHEMA).parquet(found[1]).first()
            stored, last, rnd = int(p["stored"]), p["last_id"], int(p["rounds"])
        if stored >= quota:
            break
        remaining = sel
        if last is not None:
            bound = last.lstrip("0") or "0"
            remaining = sel.where((F.col("n") < len(bound)) | ((F.col("n") == len(bound)) & (F.col("d") < bound)))
        take = min(round_size, quota - stored)
        batch = newest(remaining, take).withColumn("rank", F.col("rank") + F.lit(stored))
        rows = batch.select("id_str", "text", *shard_columns("rank", nums_line)).cache()
        got = rows.count()
        if got == 0:
            rows.unpersist()
            break
        write_snapshot(rows, f"{state}/rounds", version=rnd)
        all_rows = read_rounds(spark, state)
        # The open shard is written again with the lines it gained, so it stays one file.
        history_shards(spark, state).replace(all_rows.where(F.col("shard") > stored // nums_line), rnd)
        write_snapshot(progress_of(all_rows, nums_line, rnd + 1), f"{state}/progress", version=rnd)
        rows.unpersist()
        done += 1
    return read_rounds(spark, state)


def history_shards(spark: SparkSession, state_dir: str) -> ShardSet:
    """The text shards that a resumed collection has stored so far."""
    return ShardSet(spark, f"{state_dir}/shards", "hist", ROWS_SCHEMA)


def read_rounds(spark: SparkSession, state_dir: str) -> DataFrame:
    """The union of every complete round's rows."""
    from moodlens.operators.snapshots import complete_versions
    versions = complete_versions(spark, f"{state_dir}/rounds")
    if not versions:
        return spark.createDataFrame([], ROWS_SCHEMA)
    return spark.read.schema(ROWS_SCHEMA).parquet(*[versions[v] for v in sorted(versions)])


def _collect_history_sql() -> str:
    from moodlens.plans.sql_parts import CANONICAL_STATUSES, CLEANSE, HISTORY_TEXT, TOPIC_KOVRA
    return f"""WITH {CANONICAL_STATUSES},
sel AS (SELECT id_str, text FROM (SELECT id_str, lang, {HISTORY_TEXT} AS text FROM canon)
        WHERE text IS NOT NULL AND text <> '' AND lang IN ('en') AND regexp_matches(id_str, '^[0-9]+$')
          AND {TOPIC_KOVRA.format(text='text')}),
r AS (SELECT id_str, {CLEANSE.format(text='text')} AS text,
             row_number() OVER (ORDER BY length(ltrim(id_str, '0')) DESC, ltrim(id_str, '0') DESC) AS rank FROM sel)
SELECT id_str, text, ((rank - 1) // 1000 + 1)::INT AS shard, ((rank - 1) % 1000)::INT AS line FROM r WHERE rank <= 10000
"""


# DuckDB statement of collect_history (and of the resumed collection) with default parameters.
COLLECT_HISTORY_SQL = _collect_history_sql()
