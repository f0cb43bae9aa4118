"""Single steps of the pipelines, each runnable on its own over the raw tables.

The end-to-end jobs compose these rules; exposing each step as a job of its
own lets a data team inspect or reuse one rule (one cleansing pattern, one
filter, one coding conversion) and test it in isolation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions import text as T
from moodlens.functions.classes import SCHEMES, class_name, recode, sign_to_class
from moodlens.functions.topic import DEFAULT_LANGUAGES, DEFAULT_TERMS, before_date, holds_term, lang_in
from moodlens.operators.compute import with_computed
from moodlens.operators.lexicon import load_lexicon, with_scores
from moodlens.operators.lines import post_lines, topic_statuses
from moodlens.operators.statuses import canonical_archive, history_text, non_empty
from moodlens.operators.vocab import load_stop_words
from moodlens.plans.cells import current_cells, upsert_cells
from moodlens.plans.collect import newest, shard_columns, selection
from moodlens.plans.corpus import numbered_corpus_lines
from moodlens.plans.sql_parts import CANONICAL_STATUSES, FEED_TOPIC_LINES, HISTORY_TEXT
from moodlens.plans.windows import first_lines_per_window
from moodlens.session import run_dir
from moodlens.sources.records import decode_training_cells, eval_results
from moodlens.sources.tables import SCHEMAS, read_table


def _statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statuses")


# ---------------------------------------------------------------- cleansing steps, one rule each

def _text_step(rule):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _statuses(spark, data_dir).select("id_str", rule(F.col("full_text")).alias("text"))
    return job


strip_newlines = _text_step(T.strip_newlines)
strip_newlines.__doc__ = "full_text with line feeds deleted (neighbouring words join)."
strip_emoji = _text_step(T.strip_emoji)
strip_emoji.__doc__ = "full_text with the collector's emoji ranges deleted (CJK included)."
strip_links = _text_step(T.strip_links)
strip_links.__doc__ = "full_text with scheme:// links deleted up to the next white space."
strip_mentions = _text_step(T.strip_mentions)
strip_mentions.__doc__ = "full_text with @mentions deleted anywhere."
strip_hashtags = _text_step(T.strip_hashtags)
strip_hashtags.__doc__ = "full_text with #hashtags deleted, the word included."
strip_entity_trim = _text_step(lambda c: T.trim_unicode(T.strip_entity(c)))
strip_entity_trim.__doc__ = "full_text with '&amp;' deleted, then trimmed of Unicode white space."
strip_non_ascii = _text_step(lambda c: F.regexp_replace(c, T.NON_ASCII, ""))
strip_non_ascii.__doc__ = "full_text with non-ASCII characters deleted, leaving no gap."
strip_http_urls = _text_step(lambda c: F.regexp_replace(c, T.HTTP_URL, ""))
strip_http_urls.__doc__ = "full_text with lower-case http(s) URLs deleted (stopping at '#' and '~')."
fold_punctuation = _text_step(lambda c: F.lower(F.regexp_replace(c, T.PUNCT, " ")))
fold_punctuation.__doc__ = "full_text with ASCII punctuation turned into spaces, lower-cased."


def _sql_text(expr: str) -> str:
    return f"SELECT id_str, {expr} AS text FROM statuses"


STRIP_NEWLINES_SQL = _sql_text("replace(full_text, chr(10), '')")
STRIP_EMOJI_SQL = _sql_text(r"regexp_replace(full_text, '[\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}\x{1F910}-\x{1F9FF}]+', '', 'g')")
STRIP_LINKS_SQL = _sql_text(r"regexp_replace(full_text, '[A-z]+://[^\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]*', '', 'g')")
STRIP_MENTIONS_SQL = _sql_text(r"regexp_replace(full_text, '@[\p{L}\p{N}_]+', '', 'g')")
STRIP_HASHTAGS_SQL = _sql_text(r"regexp_replace(full_text, '#[\p{L}\p{N}_]+', '', 'g')")
STRIP_ENTITY_TRIM_SQL = _sql_text(r"regexp_replace(replace(full_text, '&amp;', ''), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')")
STRIP_NON_ASCII_SQL = _sql_text(r"regexp_replace(full_text, '[^\x00-\x7F]', '', 'g')")
STRIP_HTTP_URLS_SQL = _sql_text(r"regexp_replace(full_text, 'https?://[!$-_a-z]+', '', 'g')")
FOLD_PUNCTUATION_SQL = _sql_text(r"lower(regexp_replace(full_text, '[!-/:-@\[-`{-~]', ' ', 'g'))")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased white-space tokens of full_text without stop words and 1-character tokens (repeats kept)."""
    stops = sorted(set(load_stop_words(spark, data_dir)))
    parts = F.split(F.lower(F.col("full_text")), T.ASCII_WS, -1)
    kept = F.filter(parts, lambda t: (F.length(t) > 1) & ~t.isin(stops))
    return _statuses(spark, data_dir).select("id_str", kept.alias("tokens"))


REMOVE_STOPWORDS_SQL = r"""
WITH sw AS (SELECT list(word) AS stops FROM stop_words)
SELECT id_str, CASE WHEN full_text IS NULL THEN NULL ELSE list_filter(string_split_regex(lower(full_text), '[ \t\n\x0B\f\r]+'),
  lambda t: length(t) > 1 AND NOT list_contains(stops, t)) END AS tokens
FROM statuses, sw
"""


# ---------------------------------------------------------------- selection steps

def filter_topic(spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Archive rows whose full_text holds a tracked term as a whole word, any case."""
    return _statuses(spark, data_dir).where(holds_term(F.col("full_text"), terms)).select("id_str", "full_text")


FILTER_TOPIC_SQL = r"""
SELECT id_str, full_text FROM statuses
WHERE regexp_matches(full_text, '(?i)(^|[^\p{L}\p{N}_])(kovra)([^\p{L}\p{N}_]|$)')
"""


def filter_language(spark: SparkSession, data_dir: str, languages: Sequence[str] = DEFAULT_LANGUAGES) -> DataFrame:
    """Archive rows in one of the listed languages (NULL never matches)."""
    return _statuses(spark, data_dir).where(lang_in(F.col("lang"), languages)).select("id_str", "lang")


FILTER_LANGUAGE_SQL = "SELECT id_str, lang FROM statuses WHERE lang IN ('en')"


def filter_until(spark: SparkSession, data_dir: str, until: str | dt.date | None = "2026-02-15") -> DataFrame:
    """Archive rows created before `until` at 00:00 UTC (no bound for None)."""
    return _statuses(spark, data_dir).where(before_date(F.col("created_at"), until)).select("id_str", "created_at")


FILTER_UNTIL_SQL = "SELECT id_str, created_at FROM statuses WHERE created_at < TIMESTAMPTZ '2026-02-15 00:00:00+00'"


def filter_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus lines (values split at line feeds) trimmed, with blank ones dropped."""
    lines = (read_table(spark, data_dir, "corpus_lines").where(F.col("value").isNotNull())
             .select("file_name", "line_no", F.posexplode(T.split_lines(F.col("value"))).alias("pos", "raw")))
    trimmed = with_computed(lines, "text", T.trim_unicode(F.col("raw")))
    return (trimmed.select("file_name", "line_no", F.col("pos").cast("int").alias("pos"), "text")
            .where(F.col("text") != ""))


FILTER_BLANK_SQL = r"""
WITH p AS (SELECT file_name, line_no, string_split(value, chr(10)) AS ps FROM corpus_lines WHERE value IS NOT NULL),
l AS (SELECT file_name, line_no, unnest(generate_series(1, len(ps))) AS i, ps FROM p),
t AS (SELECT file_name, line_no, (i - 1)::INT AS pos,
      regexp_replace(ps[i], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS text FROM l)
SELECT * FROM t WHERE text <> ''
"""


def project_cell_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and value of every logged cell whose qualifier is 'tweet'."""
    return read_table(spark, data_dir, "tweet_cells").where(F.col("qualifier") == "tweet").select("row_key", "value")


PROJECT_CELL_TEXT_SQL = "SELECT row_key, value FROM tweet_cells WHERE qualifier = 'tweet'"


def filter_empty_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current post cells whose letters-only text is not empty (the others would give empty records)."""
    cur = current_cells(read_table(spark, data_dir, "tweet_cells"))
    posts = cur.where((F.col("family") == "content") & (F.col("qualifier") == "tweet"))
    clean = with_computed(posts.select("row_key", "value"), "clean", T.letters_only(F.col("value")))
    return clean.select("row_key", "clean").where(F.col("clean") != "")


FILTER_EMPTY_CLEAN_SQL = r"""
WITH current AS (SELECT row_key, family, qualifier, arg_max(value, (version, value)) AS value FROM tweet_cells GROUP BY ALL),
c AS (SELECT row_key, array_to_string(list_filter(list_transform(regexp_extract_all(value, '[A-Za-z]+'), lambda x: lower(x)),
      lambda w: NOT regexp_matches(w, '^x.?$')), ' ') AS clean FROM current WHERE family = 'content' AND qualifier = 'tweet')
SELECT * FROM c WHERE clean <> ''
"""


def filter_min_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic feed lines longer than five characters (code points, untrimmed)."""
    lines = post_lines(topic_statuses(read_table(spark, data_dir, "feed_lines")))
    return lines.where(F.length("text") > 5).select("line_id", "pos", "text")




FILTER_MIN_LENGTH_SQL = FEED_TOPIC_LINES + "SELECT line_id, pos, text FROM tl WHERE length(text) > 5\n"


def limit_per_window(spark: SparkSession, data_dir: str, cap: int = 1001) -> DataFrame:
    """The first `cap` topic lines of each 10-second window, by (line_id, position), before the length filter."""
    lines = post_lines(topic_statuses(read_table(spark, data_dir, "feed_lines")))
    return first_lines_per_window(lines, cap).select("window_start", "line_id", "pos")


LIMIT_PER_WINDOW_SQL = FEED_TOPIC_LINES + """
SELECT make_timestamp((epoch_us(arrived_at) // 10000000) * 10000000) AS window_start, line_id, pos FROM (
  SELECT *, row_number() OVER (PARTITION BY epoch_us(arrived_at) // 10000000 ORDER BY line_id, pos) AS rn FROM tl)
WHERE rn <= 1001
"""


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every raw table (one scan each, counted from Parquet metadata where possible)."""
    parts = [read_table(spark, data_dir, name).agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"))
             for name in sorted(SCHEMAS)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


COUNT_ROWS_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows FROM {t}"
                                    for t in sorted(SCHEMAS))


# ---------------------------------------------------------------- numbering steps

def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank trimmed corpus lines numbered 0, 1, 2, ... without gaps in shard order."""
    return numbered_corpus_lines(read_table(spark, data_dir, "corpus_lines"))


def assign_shards(spark: SparkSession, data_dir: str, stored: int = 250, nums_line: int = 1000,
                  nums_file: int = 10) -> DataFrame:
    """Shard and line of the newest topic posts when `stored` lines already fill part of the open shard."""
    sel = selection(_statuses(spark, data_dir), DEFAULT_TERMS, DEFAULT_LANGUAGES, None, None)
    taken = newest(sel, max(0, nums_line * nums_file - stored)).withColumn("rank", F.col("rank") + F.lit(stored))
    return taken.select("id_str", *shard_columns("rank", nums_line))


ASSIGN_SHARDS_SQL = f"""
WITH {CANONICAL_STATUSES},
sel AS (SELECT id_str FROM (SELECT id_str, lang, {HISTORY_TEXT} AS text FROM canon)
        WHERE text IS NOT NULL AND text <> '' AND lang IN ('en') AND regexp_matches(id_str, '^[0-9]+$')
          AND regexp_matches(text, '(?i)(^|[^\\p{{L}}\\p{{N}}_])(kovra)([^\\p{{L}}\\p{{N}}_]|$)')),
r AS (SELECT id_str, 250 + row_number() OVER (ORDER BY length(ltrim(id_str, '0')) DESC, ltrim(id_str, '0') DESC) AS rank FROM sel)
SELECT id_str, ((rank - 1) // 1000 + 1)::INT AS shard, ((rank - 1) % 1000)::INT AS line FROM r WHERE rank <= 10000
"""


# ---------------------------------------------------------------- coding steps

def polarity_to_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archived status's lexicon sum mapped to a class in every coding scheme (only 0 is neutral)."""
    canon = canonical_archive(spark, data_dir, ["full_text", "retweeted_status"])
    df = canon.withColumn("text", history_text()).where(non_empty(F.col("text")))
    scored = with_scores(df, "text", load_lexicon(spark, data_dir), key_cols=["id_str"])
    return scored.select("id_str", "sum_milli", *[sign_to_class(F.col("sum_milli"), s).alias(s) for s in SCHEMES])


def recode_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation labels (0 negative, 1 neutral, 2 positive) converted to every scheme, with class names."""
    ev = eval_results(read_table(spark, data_dir, "eval_files"))
    cols = [recode(F.col("polarity"), "negative_first", s).alias(s) for s in SCHEMES]
    return ev.select("file_name", "pos", "polarity", *cols, class_name(F.col("polarity"), "negative_first").alias("name"))


def decode_cell_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training cells decoded: envelope fields and the nested record (NULLs where a part does not parse)."""
    cells = read_table(spark, data_dir, "trainset_cells")
    env = cells.select("row_key", F.explode(F.array(F.try_parse_json(F.col("cell")))).alias("e"))
    fields = [F.try_variant_get("e", f"$.{k}", "string").alias(k.lower() if k != "columnFamily" else "column_family")
              for k in ["qualifier", "timestamp", "columnFamily", "row", "type"]]
    decoded = decode_training_cells(cells).select("row_key", "id", "polarity", "text", "reject")
    return env.select("row_key", *fields).join(decoded, "row_key", "left")


# ---------------------------------------------------------------- cell writes

def cells_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Build the current cell table from the write log in two successive upserts (older writes, then newer)."""
    log = read_table(spark, data_dir, "tweet_cells")
    cut = log.agg(F.percentile_approx("version", 0.5)).first()[0]
    root = table_dir or run_dir(spark, "cells_upsert")
    if cut is None:
        return upsert_cells(spark, root, log).select("row_key", "family", "qualifier", "value")
    upsert_cells(spark, root, log.where(F.col("version") <= cut))
    merged = upsert_cells(spark, root, log.where(~(F.col("version") <= cut) | F.col("version").isNull()))
    return merged.select("row_key", "family", "qualifier", "value")


# ---------------------------------------------------------------- text files

def scan_text_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the corpus as text shard files and read them back with the text source, one row per line."""
    out = out_dir or run_dir(spark, "text_shards")
    corpus = read_table(spark, data_dir, "corpus_lines").where(F.col("value").isNotNull())
    (corpus.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "value").write.mode("errorifexists").partitionBy("file_name").text(out, lineSep="\n"))
    return spark.read.text(out, lineSep="\n").select("file_name", "value")


def stream_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The feed read as a stream and stored line by line (exactly once through the file sink)."""
    from moodlens.streaming.live import run_to_files, table_stream
    out = out_dir or run_dir(spark, "stream_lines")
    stream = table_stream(spark, data_dir)
    run_to_files(stream, f"{out}/rows", f"{out}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{out}/rows")


STREAM_LINES_SQL = "SELECT line_id, arrived_at, value FROM feed_lines"


def _polarity_sql() -> str:
    from moodlens.plans.archive import _HISTORY_CANON
    return _HISTORY_CANON + """
SELECT id_str, sum_milli,
  CASE WHEN sum_milli > 0 THEN 1 WHEN sum_milli < 0 THEN 2 ELSE 0 END AS neutral_first,
  CASE WHEN sum_milli > 0 THEN 0 WHEN sum_milli < 0 THEN 2 ELSE 1 END AS positive_first,
  CASE WHEN sum_milli > 0 THEN 2 WHEN sum_milli < 0 THEN 0 ELSE 1 END AS negative_first
FROM scores
"""


POLARITY_TO_CLASS_SQL = _polarity_sql()


def _recode_sql() -> str:
    from moodlens.plans.records import _EVAL_SQL
    return f"WITH {_EVAL_SQL}" + """
SELECT file_name, pos, polarity,
  CASE polarity WHEN 0 THEN 2 WHEN 1 THEN 0 WHEN 2 THEN 1 END AS neutral_first,
  CASE polarity WHEN 0 THEN 2 WHEN 1 THEN 1 WHEN 2 THEN 0 END AS positive_first,
  CASE polarity WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 2 THEN 2 END AS negative_first,
  CASE polarity WHEN 0 THEN 'negative' WHEN 1 THEN 'neutral' WHEN 2 THEN 'positive' END AS name
FROM evl
"""


RECODE_CLASSES_SQL = _recode_sql()


def _row_index_sql() -> str:
    from moodlens.plans.corpus import INDEX_CORPUS_TSV_SQL
    return INDEX_CORPUS_TSV_SQL


ROW_INDEX_SQL = _row_index_sql()


def _upsert_sql() -> str:
    from moodlens.plans.cells import CURRENT_CELLS_SQL
    return f"WITH {CURRENT_CELLS_SQL}\nSELECT row_key, family, qualifier, value FROM current\n"


CELLS_UPSERT_SQL = _upsert_sql()
