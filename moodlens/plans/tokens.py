"""Token frequency reports over the archive: exact per class, and bounded-error over everything."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.functions.text import tokenize
from moodlens.functions.timefmt import utc_day
from moodlens.operators.compute import with_computed
from moodlens.operators.statuses import canonical_archive, history_text, non_empty
from moodlens.operators.vocab import load_stop_words
from moodlens.plans.archive import _HISTORY_CANON, scored_statuses, tokens_sql


def top_tokens_by_class(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent model tokens within each lexicon class (ties by token).

    A post counts at the first place of a token in it, so both counts are plain
    sums, partially aggregated; the per-class ranking keeps only the top k of each
    map partition before its shuffle (Spark's window group limit), so no task sees
    a class's whole vocabulary.
    """
    scored = scored_statuses(spark, data_dir).select("label", "text")
    texts = with_computed(scored, "tokens", tokenize(F.col("text"), load_stop_words(spark, data_dir)))
    occ = texts.select("label", "tokens", F.posexplode("tokens").alias("pos", "token"))
    is_first = F.array_position(F.col("tokens"), F.col("token")) == F.col("pos") + 1
    counts = occ.groupBy("label", "token").agg(F.count("*").alias("occurrences"), F.count_if(is_first).alias("posts"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.col("occurrences").desc(), F.col("token")))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("label", F.col("rank").cast("int").alias("rank"), "token", "occurrences", "posts"))


TOP_TOKENS_BY_CLASS_SQL = _HISTORY_CANON + f"""
, sw AS (SELECT list(word) AS stops FROM stop_words),
occ AS (SELECT id_str, label, unnest({tokens_sql('htext')}) AS token FROM scores, sw),
counts AS (SELECT label, token, count(*)::BIGINT AS occurrences, count(DISTINCT id_str)::BIGINT AS posts FROM occ GROUP BY 1, 2)
SELECT label, rank::INT AS rank, token, occurrences, posts FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY occurrences DESC, token) AS rank FROM counts)
WHERE rank <= 20
"""


def _archive_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    stops = load_stop_words(spark, data_dir)
    canon = canonical_archive(spark, data_dir, ["full_text", "retweeted_status"])
    text = history_text()
    return canon.select(F.explode(tokenize(F.when(non_empty(text), text), stops)).alias("token"))


def approx_top_tokens(spark: SparkSession, data_dir: str, k: int = 50, eps: float = 0.001) -> DataFrame:
    """The most frequent model tokens of the archive, each count within eps * N of the truth.

    Every task keeps a frequent-items sketch of bounded size and the sketches are
    merged, so little is shuffled however large the vocabulary.
    """
    # A sketch that tracks m items is off by at most 3.5 / m of all occurrences.
    tracked = max(k, math.ceil(4 / eps))
    top = _archive_tokens(spark, data_dir).agg(F.expr(f"approx_top_k(token, {int(k)}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("token"), F.col("t.count").alias("est"))


QUANTILES = [("q10", 0.10), ("q25", 0.25), ("q50", 0.50), ("q75", 0.75), ("q90", 0.90)]


def approx_polarity_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Daily quantiles (10, 25, 50, 75, 90 %) of lexicon scores among statuses with a hit.

    Each is a score of the day whose rank is off by at most 1 / accuracy of the day's
    posts. The summaries behind it are of bounded size and merge, so no day meets in one task.
    """
    found = F.percentile_approx("score", [q for _, q in QUANTILES], accuracy)
    days = daily_scores(spark, data_dir).groupBy("day").agg(F.count("*").alias("n"), found.alias("q"))
    return days.select("day", "n", *[F.col("q")[i].alias(name) for i, (name, _) in enumerate(QUANTILES)])


def exact_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact occurrences of every archive token: the exact answer approx_top_tokens is checked against."""
    return _archive_tokens(spark, data_dir).groupBy("token").agg(F.count("*").alias("n"))


def daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(day, score) of statuses with a hit: the exact input approx_polarity_quantiles is checked against."""
    scored = scored_statuses(spark, data_dir, ["created_at"]).where((F.col("hits") > 0) & F.col("created_at").isNotNull())
    return scored.select(utc_day(F.col("created_at")).alias("day"), "score")
