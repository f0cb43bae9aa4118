"""Why sentiment moved: the lexicon words behind each day's score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.timefmt import utc_day
from moodlens.operators.lexicon import explain_scores, load_lexicon
from moodlens.operators.statuses import canonical_archive, history_text
from moodlens.plans.sql_parts import CANONICAL_STATUSES, HISTORY_TEXT


def sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and lexicon word: its hits, the posts holding it and what it added to the day's sum.

    A post's repeats of a word are combined before the shuffle, so the counts of
    posts need no second pass. Sums over a day's words equal those of lexicon_polarity.
    """
    posts = canonical_archive(spark, data_dir, ["created_at", "full_text", "retweeted_status"]).select(
        utc_day(F.col("created_at")).alias("day"), history_text().alias("text"))
    words = explain_scores(posts, "text", load_lexicon(spark, data_dir), ["day"])
    return words.groupBy("day", "word").agg(F.sum("hits").alias("hits"), F.count("*").alias("posts"), F.sum("sum_milli").alias("sum_milli"))


SENTIMENT_DRIVERS_SQL = f"""WITH {CANONICAL_STATUSES},
ws AS (SELECT id_str, CAST(created_at AS DATE) AS day,
              list_transform(regexp_extract_all({HISTORY_TEXT}, '[A-Za-z]+'), lambda x: lower(x)) AS w FROM canon),
places AS (SELECT id_str, day, w, unnest(generate_series(1, len(w))) AS i FROM ws)
SELECT day, l.word, count(*)::BIGINT AS hits, count(DISTINCT id_str)::BIGINT AS posts,
       sum(greatest(-1000000, least(1000000, l.polarity_milli::BIGINT * coalesce(m.factor_milli, 1000))))::BIGINT AS sum_milli
FROM places p JOIN polarity_lexicon l ON l.word = p.w[p.i] LEFT JOIN modifier_words m ON p.i > 1 AND m.word = p.w[p.i - 1]
GROUP BY ALL
"""
