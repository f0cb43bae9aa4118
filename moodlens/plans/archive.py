"""Batch jobs over the archive of collected statuses.

Each public function takes (spark, data_dir) plus keyword parameters and
returns a DataFrame; nothing is collected to the driver except the small,
size-checked lookup tables (lexicon, modifiers, stop words).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.classes import tally_columns
from moodlens.functions.text import cleanse, letters_only, split_lines, tokenize
from moodlens.functions.timefmt import DEFAULT_FORMAT, cutoff_slots, format_time, utc_day
from moodlens.functions.topic import DEFAULT_LANGUAGES, DEFAULT_TERMS, before_date, holds_term, lang_in
from moodlens.operators.compute import with_computed
from moodlens.operators.lexicon import load_lexicon, with_scores
from moodlens.operators.statuses import (canonical_archive, canonical_matching, history_text, id_below, is_digits,
                                         non_empty, numeric_order, stream_text)
from moodlens.operators.vocab import load_stop_words
from moodlens.plans.sql_parts import CANONICAL_STATUSES, CLEANSE, HISTORY_TEXT, TOPIC_KOVRA, lexicon_scores
from moodlens.session import run_dir
from moodlens.sources.tables import read_table

DAILY_TERMS = ("kovra", "lumetta", "zentro", "purchase", "launch", "election", "weather", "brisklane")


def _statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statuses")


# ---------------------------------------------------------------- text picks

def full_text_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archived row's complete text (the original's for retweets); empty texts dropped."""
    df = _statuses(spark, data_dir).select("id_str", history_text().alias("text"))
    return df.where(non_empty(F.col("text")))


def full_text_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's text as the live collector picks it: extended text, else the short text."""
    return _statuses(spark, data_dir).select("id_str", stream_text().alias("text"))


FULL_TEXT_HISTORY_SQL = f"""
SELECT id_str, {HISTORY_TEXT} AS text FROM statuses
WHERE {HISTORY_TEXT} IS NOT NULL AND {HISTORY_TEXT} <> ''
"""

FULL_TEXT_STREAM_SQL = """
SELECT id_str, CASE WHEN extended_tweet IS NOT NULL AND extended_tweet.full_text IS NOT NULL
                    THEN extended_tweet.full_text ELSE text END AS text
FROM statuses
"""


# ---------------------------------------------------------------- selection

def selected_posts(statuses: DataFrame, terms: Sequence[str] = DEFAULT_TERMS,
                   languages: Sequence[str] = DEFAULT_LANGUAGES, until: str | dt.date | None = None,
                   last_id: str | None = None) -> DataFrame:
    """Canonical statuses on a topic, language and date, optionally below an id.

    Returns id_str, created_at, lang, text (history text); ids that are not
    all digits are dropped only when `last_id` is given.
    """
    def condition(text, lang, created_at, id_str):
        cond = (non_empty(text) & holds_term(text, terms) & lang_in(lang, languages) & before_date(created_at, until))
        if last_id is not None:
            cond = cond & is_digits(id_str) & id_below(id_str, last_id)
        return cond

    raw = condition(history_text(), F.col("lang"), F.col("created_at"), F.col("id_str"))
    canon = canonical_matching(statuses, raw, ["created_at", "lang", "full_text", "retweeted_status"])
    df = canon.select("id_str", "created_at", "lang", history_text().alias("text"))
    cond = condition(F.col("text"), F.col("lang"), F.col("created_at"), F.col("id_str"))
    return df.where(cond)


def select_posts(spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_TERMS,
                 languages: Sequence[str] = DEFAULT_LANGUAGES, until: str | dt.date | None = None) -> DataFrame:
    """Archive posts holding a tracked term, in a language, before a date: one row per status."""
    return selected_posts(_statuses(spark, data_dir), terms, languages, until)


SELECT_POSTS_SQL = f"""
WITH {CANONICAL_STATUSES}
SELECT id_str, created_at, lang, text FROM (
  SELECT id_str, created_at, lang, {HISTORY_TEXT} AS text FROM canon)
WHERE text IS NOT NULL AND text <> '' AND {TOPIC_KOVRA.format(text='text')} AND lang IN ('en')
"""


def filter_resume(spark: SparkSession, data_dir: str, last_id: str | None = None) -> DataFrame:
    """Statuses strictly below the last stored id (numeric order), to resume a newest-first collection."""
    canon = canonical_archive(spark, data_dir, ["created_at"])
    cond = is_digits(F.col("id_str"))
    if last_id is not None:
        cond = cond & id_below(F.col("id_str"), last_id)
    return canon.where(cond).select("id_str", "created_at")


FILTER_RESUME_SQL = f"""
WITH {CANONICAL_STATUSES}
SELECT id_str, created_at FROM canon WHERE regexp_matches(id_str, '^[0-9]+$')
"""


def limit_recent(spark: SparkSession, data_dir: str, n: int = 10000) -> DataFrame:
    """The newest `n` distinct all-digit ids, ranked 1 = greatest.

    Only ids of the last hours that together hold `n` are sorted and numbered.
    """
    from moodlens.plans.collect import newest
    ids = _statuses(spark, data_dir).select("id_str").where(is_digits(F.col("id_str"))).distinct()
    key = numeric_order(F.col("id_str"))
    path = run_dir(spark, "limit_recent")
    ids.select("id_str", key["n"].alias("n"), key["d"].alias("d")).write.parquet(path)
    top = newest(spark.read.schema("id_str string, n int, d string").parquet(path), n)
    return top.select("id_str", F.col("rank").cast("int").alias("rank"))


LIMIT_RECENT_SQL = """
SELECT id_str, rank::INT AS rank FROM (
  SELECT id_str, row_number() OVER (ORDER BY length(ltrim(id_str, '0')) DESC, ltrim(id_str, '0') DESC) AS rank
  FROM (SELECT DISTINCT id_str FROM statuses WHERE regexp_matches(id_str, '^[0-9]+$')))
WHERE rank <= 10000
"""


# ---------------------------------------------------------------- text rules

def cleanse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """full_text cleansed as the collector does, one row per archived row."""
    return _statuses(spark, data_dir).select("id_str", cleanse(F.col("full_text")).alias("clean"))


CLEANSE_POSTS_SQL = f"SELECT id_str, {CLEANSE.format(text='full_text')} AS clean FROM statuses"


def letters_only_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """full_text reduced to lower-case ASCII words, short x-words dropped."""
    return _statuses(spark, data_dir).select("id_str", letters_only(F.col("full_text")).alias("letters"))


LETTERS_ONLY_SQL = r"""
SELECT id_str, CASE WHEN full_text IS NULL THEN NULL ELSE array_to_string(list_filter(
  list_transform(regexp_extract_all(full_text, '[A-Za-z]+'), lambda x: lower(x)),
  lambda w: NOT regexp_matches(w, '^x.?$')), ' ') END AS letters
FROM statuses
"""


def tokenize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """full_text turned into the model's token lists."""
    stops = load_stop_words(spark, data_dir)
    return _statuses(spark, data_dir).select("id_str", tokenize(F.col("full_text"), stops).alias("tokens"))


def tokens_sql(text: str) -> str:
    """DuckDB expression of the tokenizer over `text` (stop words from the stop_words table)."""
    return (r"list_filter(string_split_regex(lower(regexp_replace(regexp_replace(regexp_replace("
            f"{text}, " r"'[^\x00-\x7F]', '', 'g'), 'https?://[!$-_a-z]+', '', 'g'), '[!-/:-@\[-`{{-~]', ' ', 'g')),"
            r" '[ \t\n\x0B\f\r]+'), lambda t: length(t) > 1 AND NOT list_contains(stops, t))")


TOKENIZE_SQL = f"""
WITH sw AS (SELECT list(word) AS stops FROM stop_words)
SELECT id_str, CASE WHEN full_text IS NULL THEN NULL ELSE {tokens_sql('full_text')} END AS tokens
FROM statuses, sw
"""


def explode_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line feed-separated line of full_text (empty and trailing lines kept)."""
    df = _statuses(spark, data_dir).select("id_str", F.posexplode(split_lines(F.col("full_text"))).alias("pos", "line"))
    return df.withColumn("pos", F.col("pos").cast("int"))


EXPLODE_LINES_SQL = """
SELECT id_str, (unnest(generate_series(1, len(parts))) - 1)::INT AS pos, unnest(parts) AS line
FROM (SELECT id_str, string_split(full_text, chr(10)) AS parts FROM statuses WHERE full_text IS NOT NULL)
"""


# ---------------------------------------------------------------- lexicon

def scored_statuses(spark: SparkSession, data_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    """Canonical statuses with non-empty history text, scored with the lexicon."""
    canon = canonical_archive(spark, data_dir, sorted(set(["full_text", "retweeted_status", *extra])))
    df = canon.withColumn("text", history_text()).where(non_empty(F.col("text")))
    return with_scores(df, "text", load_lexicon(spark, data_dir), key_cols=["id_str"])


def lexicon_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon score in [-1, 1] and class of each archived status."""
    return scored_statuses(spark, data_dir).select("id_str", "hits", "sum_milli", "score", "label")


_HISTORY_CANON = f"""
WITH {CANONICAL_STATUSES},
hist AS (SELECT *, {HISTORY_TEXT} AS htext FROM canon WHERE {HISTORY_TEXT} IS NOT NULL AND {HISTORY_TEXT} <> ''),
{lexicon_scores('hist', 'id_str', 'htext')}
"""

LEXICON_POLARITY_SQL = _HISTORY_CANON + """
SELECT id_str, hits, sum_milli, score, label FROM scores
"""


def class_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of archived statuses per lexicon class; always one row."""
    return lexicon_polarity(spark, data_dir).agg(*tally_columns(F.col("label")))


CLASS_TALLY_SQL = _HISTORY_CANON + """
SELECT count(*) FILTER (WHERE label = 1)::BIGINT AS positive, count(*) FILTER (WHERE label = 2)::BIGINT AS negative,
       count(*) FILTER (WHERE label = 0)::BIGINT AS neutral FROM scores
"""


def daily_topic_sentiment(spark: SparkSession, data_dir: str, terms: Sequence[str] = DAILY_TERMS) -> DataFrame:
    """Daily lexicon class counts and mean score per tracked term."""
    scored = scored_statuses(spark, data_dir, ["created_at"]).where(F.col("created_at").isNotNull())
    matched = F.filter(F.array(*[F.when(holds_term(F.col("text"), [t]), F.lit(t)) for t in terms]),
                       lambda x: x.isNotNull())
    per_term = scored.select(utc_day(F.col("created_at")).alias("day"), F.explode(matched).alias("term"), "label", "score")
    return (per_term.groupBy("day", "term")
            .agg(F.count("*").alias("posts"), *tally_columns(F.col("label")), F.avg("score").alias("mean_score")))


DAILY_TOPIC_SENTIMENT_SQL = _HISTORY_CANON + """
SELECT CAST(created_at AS DATE) AS day, term, count(*)::BIGINT AS posts,
       count(*) FILTER (WHERE label = 1)::BIGINT AS positive, count(*) FILTER (WHERE label = 2)::BIGINT AS negative,
       count(*) FILTER (WHERE label = 0)::BIGINT AS neutral, avg(score) AS mean_score
FROM (SELECT *, unnest(list_filter([""" + ", ".join(
    "CASE WHEN " + TOPIC_KOVRA.replace("kovra", t).format(text="htext") + f" THEN '{t}' END" for t in DAILY_TERMS
) + """], lambda x: x IS NOT NULL)) AS term FROM scores)
WHERE created_at IS NOT NULL
GROUP BY 1, 2
"""


def user_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account volume, retweets, class mix, first/last post time and latest screen name.

    Grouping by user is partially aggregated, so a bulk account holding a large
    share of the archive is combined on the map side.
    """
    canon = canonical_archive(spark, data_dir, ["created_at", "user_id", "screen_name", "full_text", "retweeted_status"])
    canon = canon.where(F.col("user_id").isNotNull()).withColumn("text", history_text())
    lex = load_lexicon(spark, data_dir)
    scored = with_scores(canon, "text", lex, key_cols=["id_str"])
    label = F.when(non_empty(F.col("text")), F.col("label"))
    return (scored.groupBy("user_id").agg(
        F.max(F.struct("created_at", "screen_name"))["screen_name"].alias("screen_name"),
        F.count("*").alias("posts"),
        F.count_if(F.col("retweeted_status").isNotNull()).alias("retweets"),
        *tally_columns(label),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")))


USER_SENTIMENT_PROFILE_SQL = f"""
WITH {CANONICAL_STATUSES},
hist AS (SELECT *, {HISTORY_TEXT} AS htext FROM canon WHERE user_id IS NOT NULL),
{lexicon_scores('hist', 'id_str', 'htext')}
SELECT h.user_id, arg_max(h.screen_name, (h.created_at, h.screen_name)) AS screen_name, count(*)::BIGINT AS posts,
       count(*) FILTER (WHERE h.retweeted_status IS NOT NULL)::BIGINT AS retweets,
       count(*) FILTER (WHERE s.label = 1 AND h.htext <> '')::BIGINT AS positive,
       count(*) FILTER (WHERE s.label = 2 AND h.htext <> '')::BIGINT AS negative,
       count(*) FILTER (WHERE s.label = 0 AND h.htext <> '')::BIGINT AS neutral,
       min(h.created_at) AS first_at, max(h.created_at) AS last_at
FROM hist h LEFT JOIN scores s USING (id_str)
GROUP BY 1
"""


# ---------------------------------------------------------------- archive hygiene

def dedupe_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per status id: the earliest fetch, ties broken by created_at, text, full_text."""
    return canonical_archive(spark, data_dir).select(
        "id_str", "created_at", "user_id", "screen_name", "user_location", "lang", "text", "full_text",
        "extended_tweet", "retweeted_status", "retrieved_at")


DEDUPE_STATUSES_SQL = f"""
WITH {CANONICAL_STATUSES}
SELECT id_str, created_at, user_id, screen_name, user_location, lang, text, full_text, extended_tweet,
       retweeted_status, retrieved_at FROM canon
"""


def late_arrival_report(spark: SparkSession, data_dir: str, lateness_seconds: int = 24 * 3600) -> DataFrame:
    """Per creation day: statuses, those collected later than `lateness`, the worst delay, early fetches."""
    df = canonical_archive(spark, data_dir, ["created_at", "retrieved_at"])
    df = df.where(F.col("created_at").isNotNull() & F.col("retrieved_at").isNotNull())
    delay_us = F.unix_micros("retrieved_at") - F.unix_micros("created_at")
    df = df.select(utc_day(F.col("created_at")).alias("day"), delay_us.alias("d"))
    return (df.groupBy("day").agg(
        F.count("*").alias("posts"),
        F.count_if(F.col("d") > F.lit(lateness_seconds * 1_000_000)).alias("late"),
        # Whole seconds, truncated toward zero.
        (F.max("d") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
        F.count_if(F.col("d") < 0).alias("negative_delay")))


LATE_ARRIVAL_REPORT_SQL = f"""
WITH {CANONICAL_STATUSES}
SELECT CAST(created_at AS DATE) AS day, count(*)::BIGINT AS posts,
       count(*) FILTER (WHERE epoch_us(retrieved_at) - epoch_us(created_at) > 86400000000)::BIGINT AS late,
       trunc(max(epoch_us(retrieved_at) - epoch_us(created_at)) / 1000000)::BIGINT AS max_delay_s,
       count(*) FILTER (WHERE epoch_us(retrieved_at) < epoch_us(created_at))::BIGINT AS negative_delay
FROM canon WHERE created_at IS NOT NULL AND retrieved_at IS NOT NULL GROUP BY 1
"""


def format_epoch(spark: SparkSession, data_dir: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Creation time of each status rendered as text in UTC, fractions dropped."""
    canon = canonical_archive(spark, data_dir, ["created_at"])
    return canon.select("id_str", format_time(F.col("created_at"), fmt).alias("created_text"))


FORMAT_EPOCH_SQL = f"""
WITH {CANONICAL_STATUSES}
SELECT id_str, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_text FROM canon
"""


def collection_cutoffs(spark: SparkSession, data_dir: str, as_of: str | dt.date = "2026-03-03") -> DataFrame:
    """The earliest of three collection slots (4 days back, 2 days back, none) admitting each status."""
    canon = canonical_archive(spark, data_dir, ["created_at"])
    slot, until = cutoff_slots(F.col("created_at"), as_of)
    return canon.select("id_str", slot.alias("slot"), until.alias("until"))


COLLECTION_CUTOFFS_SQL = f"""
WITH {CANONICAL_STATUSES}
SELECT id_str,
  CASE WHEN created_at < TIMESTAMPTZ '2026-02-27 00:00:00+00' THEN 1
       WHEN created_at < TIMESTAMPTZ '2026-03-01 00:00:00+00' THEN 2 ELSE 3 END AS slot,
  CASE WHEN created_at < TIMESTAMPTZ '2026-02-27 00:00:00+00' THEN DATE '2026-02-27'
       WHEN created_at < TIMESTAMPTZ '2026-03-01 00:00:00+00' THEN DATE '2026-03-01' END AS until
FROM canon
"""


def duplicate_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of statuses sharing the same cleansed, lower-cased text (copies, bulk promotions)."""
    canon = canonical_archive(spark, data_dir, ["created_at", "user_id", "full_text", "retweeted_status"])
    df = with_computed(canon, "clean", F.lower(cleanse(history_text())))
    df = df.select("id_str", "user_id", "created_at", "clean").where(non_empty(F.col("clean")))
    agg = df.groupBy("clean").agg(
        F.count("*").alias("posts"),
        F.count_distinct("user_id").alias("users"),
        F.min(F.struct(numeric_order(F.col("id_str")).alias("k"), F.col("id_str")))["id_str"].alias("first_id"),
        F.min("created_at").alias("first_at"))
    return agg.where(F.col("posts") >= 2)


DUPLICATE_TEXT_REPORT_SQL = f"""
WITH {CANONICAL_STATUSES},
c AS (SELECT id_str, user_id, created_at, lower({CLEANSE.format(text=HISTORY_TEXT)}) AS clean FROM canon)
SELECT clean, count(*)::BIGINT AS posts, count(DISTINCT user_id)::BIGINT AS users,
       arg_min(id_str, (length(ltrim(id_str, '0')), ltrim(id_str, '0'), id_str)) AS first_id, min(created_at) AS first_at
FROM c WHERE clean IS NOT NULL AND clean <> '' GROUP BY 1 HAVING count(*) >= 2
"""
