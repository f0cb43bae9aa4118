"""Jobs over the raw cell log: current cells, key-range scans, range cuts, training labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.classes import sign_to_class
from moodlens.functions.text import letters_only
from moodlens.operators.lexicon import load_lexicon, with_scores
from moodlens.operators.compute import with_computed
from moodlens.operators.numbering import dense_index
from moodlens.operators.snapshots import latest_version, read_latest, write_snapshot
from moodlens.plans.sql_parts import lexicon_scores
from moodlens.session import run_dir
from moodlens.sources.tables import read_table

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]
CELL_SCHEMA = "row_key string, family string, qualifier string, value string, version bigint"
RECORD_SCHEMA = "row_key string, family string, qualifier string, value string"


def current_cells(cells: DataFrame) -> DataFrame:
    """The newest write per (row_key, family, qualifier): greatest version, then greatest value.

    A max over (version, value) structs: partially aggregated, idempotent, and
    indifferent to input order and repeated rows.
    """
    latest = (cells.groupBy("row_key", "family", "qualifier")
              .agg(F.max(F.struct("version", "value")).alias("_c")))
    return latest.select("row_key", "family", "qualifier", F.col("_c.value").alias("value"),
                         F.col("_c.version").alias("version"))


def upsert_cells(spark: SparkSession, table_root: str, writes: DataFrame) -> DataFrame:
    """Apply cell writes to the newest snapshot of a cell table; the newest write per cell wins.

    The merged table is written as the next complete version, so readers see
    either the old or the new table, never a mix. All other cells stay.
    """
    base = read_latest(spark, table_root, CELL_SCHEMA) if latest_version(spark, table_root) else None
    merged = current_cells(writes if base is None else base.unionByName(writes.select(*base.columns)))
    write_snapshot(merged, table_root)
    return read_latest(spark, table_root, CELL_SCHEMA)


def load_cells(spark: SparkSession, table_root: str, cells: DataFrame) -> DataFrame:
    """Put cells without a version (one row per cell) in a table as its newest writes.

    They win over what the table holds, whatever its versions. A cell that holds
    the loaded value already keeps its version, so loading again changes nothing.
    """
    base = read_latest(spark, table_root, CELL_SCHEMA)
    newest = base.agg(F.max("version")).first()[0]
    keys = ["row_key", "family", "qualifier"]
    held = base.select(*keys, "value", F.lit(True).alias("_held"))
    fresh = cells.join(held, keys + ["value"], "left").where("_held IS NULL").select(
        *keys, "value", F.lit(0 if newest is None else newest + 1).cast("bigint").alias("version"))
    return upsert_cells(spark, table_root, fresh)


def cells_latest(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the cell log into the current cell table, written as a new complete snapshot."""
    return upsert_cells(spark, table_dir or run_dir(spark, "cells_latest"), read_table(spark, data_dir, "tweet_cells"))


CURRENT_CELLS_SQL = """
current AS (
  SELECT row_key, family, qualifier, arg_max(value, (version, value)) AS value, max(version) AS version
  FROM tweet_cells GROUP BY ALL
)"""

CELLS_LATEST_SQL = f"WITH {CURRENT_CELLS_SQL}\nSELECT row_key, family, qualifier, value, version FROM current\n"


def key_in_range(key, start: str | None, stop: str | None):
    cond = F.lit(True)
    if start not in (None, ""):
        cond = cond & (key >= F.lit(start))
    if stop not in (None, ""):
        cond = cond & (key < F.lit(stop))
    return cond


def cells_range_scan(spark: SparkSession, data_dir: str, start: str | None = None,
                     stop: str | None = "101000") -> DataFrame:
    """Current content:tweet cells with start <= row_key < stop in binary string order.

    The key and column filters are on grouping keys, so they reach the Parquet
    scan before the latest-write aggregation.
    """
    cells = read_table(spark, data_dir, "tweet_cells")
    cur = current_cells(cells).where((F.col("family") == "content") & (F.col("qualifier") == "tweet")
                                     & key_in_range(F.col("row_key"), start, stop))
    return cur.select("row_key", "value", "version")


CELLS_RANGE_SCAN_SQL = f"""WITH {CURRENT_CELLS_SQL}
SELECT row_key, value, version FROM current
WHERE family = 'content' AND qualifier = 'tweet' AND row_key < '101000'
"""


def range_plan(keys: DataFrame, part: int) -> tuple[DataFrame, DataFrame]:
    """Cut distinct string keys into ranges of floor(total / part) keys.

    Returns (ranges: range_no, start_key, stop_key) and (keys: key, range_no).
    """
    part = max(1, int(part))
    indexed = dense_index(keys.select("key").distinct(), ["key"], "idx")
    total = indexed.count()
    step = max(1, total // part)
    range_no = F.expr(f"idx div {int(step)}").cast("int")
    keyed = indexed.select("key", range_no.alias("range_no"))
    starts = indexed.where(F.pmod(F.col("idx"), F.lit(step)) == 0).select(
        range_no.alias("range_no"), F.col("key").alias("start_key"))
    # At most ~2 * part starts: the stop of each range is the next range's start.
    nxt = starts.select((F.col("range_no") - 1).alias("range_no"), F.col("start_key").alias("stop_key"))
    ranges = starts.join(nxt, "range_no", "left").select("range_no", "start_key", "stop_key")
    return ranges, keyed


def key_ranges(spark: SparkSession, data_dir: str, part: int = 300) -> DataFrame:
    """Ranges of equal key count over the raw table's string-sorted row keys."""
    keys = read_table(spark, data_dir, "tweet_cells").select(F.col("row_key").alias("key")).where("key IS NOT NULL")
    ranges, _ = range_plan(keys, part)
    return ranges


_RANGES_SQL = """
keys AS (SELECT DISTINCT row_key AS key FROM {table} WHERE row_key IS NOT NULL),
idx AS (SELECT key, row_number() OVER (ORDER BY key) - 1 AS i FROM keys),
st AS (SELECT greatest(1, (SELECT count(*) FROM keys) // {part}) AS step),
keyed AS (SELECT key, (i // step)::INT AS range_no FROM idx, st),
starts AS (SELECT (i // step)::INT AS range_no, key AS start_key FROM idx, st WHERE i % step = 0),
ranges AS (SELECT a.range_no, a.start_key, b.start_key AS stop_key FROM starts a LEFT JOIN starts b ON b.range_no = a.range_no + 1)
"""

KEY_RANGES_SQL = "WITH " + _RANGES_SQL.format(table="tweet_cells", part=300) + "SELECT * FROM ranges\n"


def range_counts(spark: SparkSession, data_dir: str, part: int = 300) -> DataFrame:
    """Per key range: the row keys holding a current content:tweet cell (zero counts kept)."""
    cells = read_table(spark, data_dir, "tweet_cells")
    ranges, keyed = range_plan(cells.select(F.col("row_key").alias("key")).where("key IS NOT NULL"), part)
    posts = (cells.where((F.col("family") == "content") & (F.col("qualifier") == "tweet"))
             .select(F.col("row_key").alias("key")).distinct())
    per_range = keyed.join(posts, "key", "left_semi").groupBy("range_no").agg(F.count("*").alias("posts"))
    return (ranges.join(per_range, "range_no", "left")
            .select("range_no", "start_key", "stop_key", F.coalesce("posts", F.lit(0).cast("bigint")).alias("posts")))


RANGE_COUNTS_SQL = "WITH " + _RANGES_SQL.format(table="tweet_cells", part=300) + """,
posts AS (SELECT DISTINCT row_key AS key FROM tweet_cells WHERE family = 'content' AND qualifier = 'tweet')
SELECT r.range_no, r.start_key, r.stop_key, count(p.key)::BIGINT AS posts
FROM ranges r LEFT JOIN keyed k ON k.range_no = r.range_no LEFT JOIN posts p ON p.key = k.key
GROUP BY ALL
"""


def label_posts(posts: DataFrame, lex) -> DataFrame:
    """Weakly labelled records from posts (id, value): id, polarity (labeller codes), text, json; empty ones drop out."""
    clean = with_computed(posts.select("id", "value"), "text", letters_only(F.col("value"))).drop("value").where(F.col("text") != F.lit(""))
    scored = with_scores(clean, "text", lex, key_cols=["id"])
    rec = scored.select("id", sign_to_class(F.col("sum_milli"), "positive_first").alias("polarity"), "text")
    return rec.withColumn("json", F.to_json(F.struct("id", "polarity", "text")))


def training_records(cells: DataFrame, lex) -> DataFrame:
    """Weakly labelled records from current content:tweet cells."""
    posts = current_cells(cells).where((F.col("family") == "content") & (F.col("qualifier") == "tweet"))
    return label_posts(posts.select(F.col("row_key").alias("id"), "value"), lex)


def record_cells(records: DataFrame) -> DataFrame:
    """Labelled records as cells of the training table, at trainset:json."""
    return records.select(F.col("id").alias("row_key"), F.lit("trainset").alias("family"),
                          F.lit("json").alias("qualifier"), F.col("json").alias("value"))


def build_training_set(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Label the raw table's posts with the lexicon and store them at trainset:json.

    Every record is written in one distributed write (a new snapshot of the
    training table); empty records are dropped rather than stored empty. The
    records are computed once and written below the shared folder; both the
    snapshot and the returned table read that copy, so nothing stays cached
    and a lost executor costs no recomputation of the labelling.
    """
    fresh = training_records(read_table(spark, data_dir, "tweet_cells"), load_lexicon(spark, data_dir))
    staged = run_dir(spark, "trainset_records")
    fresh.write.mode("errorifexists").parquet(staged)
    records = spark.read.schema(fresh.schema).parquet(staged)
    root = table_dir or run_dir(spark, "trainset")
    write_snapshot(record_cells(records), root)
    return records


BUILD_TRAINING_SET_SQL = f"""WITH {CURRENT_CELLS_SQL},
clean AS (
  SELECT row_key AS id, array_to_string(list_filter(list_transform(regexp_extract_all(value, '[A-Za-z]+'),
           lambda x: lower(x)), lambda w: NOT regexp_matches(w, '^x.?$')), ' ') AS text
  FROM current WHERE family = 'content' AND qualifier = 'tweet'),
kept AS (SELECT * FROM clean WHERE text <> ''),
{lexicon_scores('kept', 'id', 'text')}
SELECT id, CASE WHEN sum_milli > 0 THEN 0 WHEN sum_milli < 0 THEN 2 ELSE 1 END AS polarity, text,
       to_json({{'id': id, 'polarity': CASE WHEN sum_milli > 0 THEN 0 WHEN sum_milli < 0 THEN 2 ELSE 1 END, 'text': text}})::VARCHAR AS json
FROM scores
"""
