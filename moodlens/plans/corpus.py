"""Jobs over the collected text shards: numbering, raw-table loading, keyed lines, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.text import is_blank, split_lines, split_spaces, trim_unicode
from moodlens.operators.compute import with_computed
from moodlens.operators.numbering import dense_index
from moodlens.operators.snapshots import latest_version, read_latest, write_snapshot
from moodlens.plans.cells import CURRENT_CELLS_SQL, load_cells, upsert_cells
from moodlens.session import run_dir
from moodlens.sources.tables import read_table

SHARD_NAME = r"^tweets_(.+)_([0-9]+)\.txt$"


def numbered_corpus_lines(corpus: DataFrame) -> DataFrame:
    """Non-blank trimmed lines of the shards numbered 0, 1, 2, ... in (file_name, line_no, position) order."""
    lines = (corpus.where(F.col("value").isNotNull())
             .select("file_name", "line_no", F.posexplode(split_lines(F.col("value"))).alias("pos", "raw")))
    lines = with_computed(lines, "text", trim_unicode(F.col("raw")))
    lines = lines.select("file_name", "line_no", "pos", "text").where(F.col("text") != F.lit(""))
    numbered = dense_index(lines, ["file_name", "line_no", "pos"], "id")
    return numbered.select("id", "text")


def index_corpus_tsv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number the non-blank shard lines from 0 without gaps and write them as 'id TAB text' lines."""
    numbered = numbered_corpus_lines(read_table(spark, data_dir, "corpus_lines"))
    out = out_dir or run_dir(spark, "index_corpus_tsv")
    numbered.select(F.concat_ws("\t", F.col("id").cast("string"), F.col("text")).alias("value")) \
        .write.mode("errorifexists").text(out)
    return numbered


def _numbered_lines_sql() -> str:
    return r"""
WITH parts AS (
  SELECT file_name, line_no, string_split(value, chr(10)) AS ps FROM corpus_lines WHERE value IS NOT NULL
), lines AS (
  SELECT file_name, line_no, unnest(generate_series(1, len(ps))) AS pos, ps FROM parts
), trimmed AS (
  SELECT file_name, line_no, pos, regexp_replace(ps[pos],
    '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS text FROM lines
), numbered AS (
  SELECT (row_number() OVER (ORDER BY file_name, line_no, pos) - 1)::BIGINT AS id, text FROM trimmed WHERE text <> ''
)"""


INDEX_CORPUS_TSV_SQL = _numbered_lines_sql() + "\nSELECT id, text FROM numbered\n"


def load_raw_table(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the corpus into the keyed raw cell table (content:tweet); the table's other cells stay.

    The merged table is written as a new complete snapshot.
    """
    numbered = numbered_corpus_lines(read_table(spark, data_dir, "corpus_lines"))
    cells = numbered.select(F.col("id").cast("string").alias("row_key"), F.lit("content").alias("family"),
                            F.lit("tweet").alias("qualifier"), F.col("text").alias("value"))
    return load_cells(spark, table_dir or run_dir(spark, "raw_table"), cells).drop("version")


LOAD_RAW_TABLE_SQL = _numbered_lines_sql() + """
SELECT CAST(id AS VARCHAR) AS row_key, 'content' AS family, 'tweet' AS qualifier, text AS value FROM numbered
"""


def split_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus lines split at every single space, case and empty tokens kept."""
    return read_table(spark, data_dir, "corpus_lines").select(
        "file_name", "line_no", split_spaces(F.col("value")).alias("tokens"))


SPLIT_CORPUS_SQL = "SELECT file_name, line_no, string_split(value, ' ') AS tokens FROM corpus_lines"


def corpus_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard file: lines, blank lines, distinct non-blank trimmed lines, longest line, line-number span."""
    df = read_table(spark, data_dir, "corpus_lines")
    trimmed = F.when(~is_blank(F.col("value")), trim_unicode(F.col("value")))
    return df.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(is_blank(F.col("value"))).alias("blank"),
        F.count_distinct(trimmed).alias("distinct_lines"),
        F.coalesce(F.max(F.length("value")), F.lit(0)).cast("int").alias("max_chars"),
        F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"))


CORPUS_FILE_STATS_SQL = r"""
WITH t AS (
  SELECT *, regexp_replace(value, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS tv
  FROM corpus_lines)
SELECT file_name, count(*)::BIGINT AS lines, count(*) FILTER (WHERE value IS NULL OR tv = '')::BIGINT AS blank,
       count(DISTINCT CASE WHEN tv <> '' THEN tv END)::BIGINT AS distinct_lines,
       coalesce(max(length(value)), 0)::INT AS max_chars, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM t GROUP BY 1
"""


def ingest_progress(spark: SparkSession, data_dir: str, nums_line: int = 5000) -> DataFrame:
    """Per collection mode: shard files, finished files, lines in the open file, last file number."""
    df = read_table(spark, data_dir, "corpus_lines").select("file_name")
    named = df.where(F.col("file_name").rlike(SHARD_NAME)).select(
        "file_name", F.regexp_extract("file_name", SHARD_NAME, 1).alias("mode"),
        F.regexp_extract("file_name", SHARD_NAME, 2).cast("decimal(38,0)").alias("n"))
    agg = named.groupBy("mode").agg(F.count("*").alias("lines"), F.count_distinct("file_name").alias("files"),
                                    F.max("n").cast("bigint").alias("last_file"))
    return agg.select("mode", "files", F.floor(F.col("lines") / nums_line).cast("bigint").alias("finished_files"),
                      F.pmod(F.col("lines"), F.lit(nums_line)).cast("bigint").alias("open_file_lines"), "last_file")


INGEST_PROGRESS_SQL = r"""
WITH n AS (SELECT file_name, regexp_extract(file_name, '^tweets_(.+)_([0-9]+)\.txt$', 1) AS mode,
                  CAST(regexp_extract(file_name, '^tweets_(.+)_([0-9]+)\.txt$', 2) AS HUGEINT) AS k
           FROM corpus_lines WHERE regexp_matches(file_name, '^tweets_(.+)_([0-9]+)\.txt$'))
SELECT mode, count(DISTINCT file_name)::BIGINT AS files, (count(*) // 5000)::BIGINT AS finished_files,
       (count(*) % 5000)::BIGINT AS open_file_lines, max(k)::BIGINT AS last_file
FROM n GROUP BY 1
"""


# ---------------------------------------------------------------- keyed lines

KEYED = r"(?s)^([^\t]*)\t(.*)$"


def keyed_lines(indexed: DataFrame) -> DataFrame:
    """value cut at its first tab: key (as is), text (the rest, tabs included), has_tab."""
    return indexed.select(
        "value",
        F.when(F.col("value").rlike(KEYED), F.regexp_extract("value", KEYED, 1)).alias("key"),
        F.when(F.col("value").rlike(KEYED), F.regexp_extract("value", KEYED, 2)).alias("text"))


def _scan_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    df = keyed_lines(read_table(spark, data_dir, "indexed_lines"))
    valid_key = F.coalesce(F.col("key").rlike(r"^[0-9]+\z"), F.lit(False)) & F.col("key").try_cast("bigint").isNotNull()
    reason = (F.when(F.col("value").isNull(), F.lit("null"))
              .when(F.col("key").isNull(), F.lit("no_tab"))
              .when(~valid_key, F.lit("bad_key")))
    return df.withColumn("reject", reason)


def scan_keyed_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """'id TAB text' lines split into a 64-bit numeric key and the whole text; bad lines are left out."""
    df = _scan_keyed(spark, data_dir)
    return df.where(F.col("reject").isNull()).select(F.col("key").cast("bigint").alias("id"), "text")


def scan_keyed_tsv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines scan_keyed_tsv quarantines, with the reason."""
    return _scan_keyed(spark, data_dir).where(F.col("reject").isNotNull()).select("value", "reject")


SCAN_KEYED_TSV_SQL = r"""
SELECT CAST(regexp_extract(value, '(?s)^([^\t]*)\t(.*)$', 1) AS BIGINT) AS id, regexp_extract(value, '(?s)^([^\t]*)\t(.*)$', 2) AS text
FROM indexed_lines
WHERE regexp_matches(value, '(?s)^([^\t]*)\t(.*)$') AND regexp_matches(regexp_extract(value, '(?s)^([^\t]*)\t', 1), '^[0-9]+$')
  AND TRY_CAST(regexp_extract(value, '(?s)^([^\t]*)\t', 1) AS BIGINT) IS NOT NULL
"""


def keyed_cells(indexed: DataFrame) -> DataFrame:
    """'id TAB text' lines as content:tweet cells; of lines with the same key the greatest value (binary order) stays."""
    df = keyed_lines(indexed).where(F.col("key").isNotNull())
    return (df.groupBy("key").agg(F.max("text").alias("value"))
            .select(F.col("key").alias("row_key"), F.lit("content").alias("family"), F.lit("tweet").alias("qualifier"), "value"))


def load_keyed_tsv(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """'id TAB text' lines merged into the raw cell table at content:tweet, one current value per key.

    Cells already in `table_dir` stay, unless their key is loaded again. The merged
    table is written as a new snapshot. Lines without a tab are kept beside it.
    """
    root, indexed = table_dir or run_dir(spark, "keyed_table"), read_table(spark, data_dir, "indexed_lines")
    write_snapshot(lines_without_key(indexed), f"{root}/rejected")
    return load_cells(spark, root, keyed_cells(indexed)).drop("version")


def lines_without_key(indexed: DataFrame) -> DataFrame:
    """Lines that are NULL or have no tab, with how often each occurs."""
    return keyed_lines(indexed).where(F.col("key").isNull()).groupBy("value").agg(F.count("*").alias("lines"))


def read_rejected_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """The lines that the last load into a cell table left out."""
    return read_latest(spark, f"{table_dir}/rejected", "value string, lines bigint")


def merge_keyed_posts(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Current raw cells with 'id TAB text' lines put in as their newest posts; `loaded` marks those.

    The write log's current cells come first, into `table_dir` if it has no table yet.
    Loaded posts replace cells with exactly the same row key, also by an empty text;
    all other cells stay. Loading the same lines again changes nothing.
    """
    root, indexed = table_dir or run_dir(spark, "merged_posts"), read_table(spark, data_dir, "indexed_lines")
    if latest_version(spark, root) is None:
        upsert_cells(spark, root, read_table(spark, data_dir, "tweet_cells"))
    write_snapshot(lines_without_key(indexed), f"{root}/rejected")
    new, keys = keyed_cells(indexed), ["row_key", "family", "qualifier"]
    table = load_cells(spark, root, new)
    return table.join(new.select(*keys, F.lit(True).alias("loaded")), keys, "left").select(
        *keys, "value", F.coalesce("loaded", F.lit(False)).alias("loaded"))


MERGE_KEYED_POSTS_SQL = rf"""WITH {CURRENT_CELLS_SQL},
new AS (
  SELECT regexp_extract(value, '(?s)^([^\t]*)\t(.*)$', 1) AS row_key, 'content' AS family, 'tweet' AS qualifier,
         max(regexp_extract(value, '(?s)^([^\t]*)\t(.*)$', 2)) AS value
  FROM indexed_lines WHERE regexp_matches(value, '(?s)^([^\t]*)\t(.*)$') GROUP BY 1)
SELECT row_key, family, qualifier, value, true AS loaded FROM new
UNION ALL
SELECT row_key, family, qualifier, value, false FROM current ANTI JOIN new USING (row_key, family, qualifier)
"""


def keyed_tsv_quarantine_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines load_keyed_tsv quarantines (NULL or no tab)."""
    df = keyed_lines(read_table(spark, data_dir, "indexed_lines"))
    return df.agg(F.count_if(F.col("key").isNull()).alias("quarantined"))


LOAD_KEYED_TSV_SQL = r"""
SELECT regexp_extract(value, '(?s)^([^\t]*)\t(.*)$', 1) AS row_key, 'content' AS family, 'tweet' AS qualifier,
       max(regexp_extract(value, '(?s)^([^\t]*)\t(.*)$', 2)) AS value
FROM indexed_lines WHERE regexp_matches(value, '(?s)^([^\t]*)\t(.*)$') GROUP BY 1
"""
