"""Words on the rise in the archive: candidates for the terms that a collection tracks next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.functions.text import tokenize
from moodlens.functions.timefmt import utc_day
from moodlens.operators.statuses import canonical_archive, history_text, non_empty
from moodlens.operators.vocab import load_stop_words
from moodlens.plans.archive import tokens_sql
from moodlens.plans.sql_parts import CANONICAL_STATUSES, HISTORY_TEXT


def rising_tokens(posts: DataFrame, k: int, days: int, min_posts: int) -> DataFrame:
    """The `k` tokens of each day whose share of posts rose most over the `days` calendar days before.

    `posts` has a day and an array of distinct tokens per post. Tokens are counted per
    day before anything else, so what follows has at most one row for a token and day.
    """
    totals = posts.where("day IS NOT NULL").groupBy("day").agg(F.count("*").alias("total"))
    before = (totals.select(F.explode(F.sequence(F.lit(1), F.lit(days))).alias("_ahead"), "day", "total")
              .groupBy(F.date_add("day", F.col("_ahead")).alias("day")).agg(F.sum("total").alias("base_total")))
    counts = (posts.where("day IS NOT NULL").select("day", F.explode("tokens").alias("token"))
              .groupBy("day", "token").agg(F.count("*").alias("posts")))
    earlier = Window.partitionBy("token").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    counts = counts.withColumn("base_posts", F.coalesce(F.sum("posts").over(earlier), F.lit(0))).where(F.col("posts") >= min_posts)
    rated = counts.join(totals.join(before, "day"), "day")
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    risen = rated.where(exact("posts") * (exact("base_total") + 1) > exact("total") * (exact("base_posts") + 1))
    # Within a day the totals are the same, so this quotient orders as the lift does, and equal lifts stay equal.
    order = Window.partitionBy("day").orderBy((F.col("posts") / (F.col("base_posts") + 1)).desc(), "token")
    lift = (F.col("posts") / F.col("total")) / ((F.col("base_posts") + 1) / (F.col("base_total") + 1))
    return (risen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("day", "rank", "token", "posts", "base_posts", lift.alias("lift")))


def trending_terms(spark: SparkSession, data_dir: str, k: int = 20, days: int = 7, min_posts: int = 5) -> DataFrame:
    """The words that rose most on each day of the archive, each status counted once.

    A word qualifies with `min_posts` posts on the day and a lift above 1. Days without
    any post in the `days` before have nothing to compare with and give no rows.
    """
    text = history_text()
    posts = canonical_archive(spark, data_dir, ["created_at", "full_text", "retweeted_status"]).where(non_empty(text))
    tokens = F.array_distinct(tokenize(text, load_stop_words(spark, data_dir)))
    return rising_tokens(posts.select(utc_day(F.col("created_at")).alias("day"), tokens.alias("tokens")), k, days, min_posts)


TRENDING_TERMS_SQL = f"""WITH {CANONICAL_STATUSES},
sw AS (SELECT list(word) AS stops FROM stop_words),
texts AS (SELECT CAST(created_at AS DATE) AS day, {HISTORY_TEXT} AS text FROM canon
          WHERE created_at IS NOT NULL AND {HISTORY_TEXT} <> ''),
totals AS (SELECT day, count(*) AS total FROM texts GROUP BY 1),
counts AS (SELECT day, token, count(*) AS posts FROM (
  SELECT day, unnest(list_distinct({tokens_sql('text')})) AS token FROM texts, sw) GROUP BY 1, 2),
based AS (
  SELECT c.day, c.token, c.posts, t.total,
         coalesce((SELECT sum(b.posts) FROM counts b WHERE b.token = c.token AND b.day < c.day AND b.day >= c.day - 7), 0) AS base_posts,
         coalesce((SELECT sum(b.total) FROM totals b WHERE b.day < c.day AND b.day >= c.day - 7), 0) AS base_total
  FROM counts c JOIN totals t USING (day) WHERE c.posts >= 5)
SELECT day, rank::INT AS rank, token, posts::BIGINT AS posts, base_posts::BIGINT AS base_posts,
       (posts / total) / ((base_posts + 1) / (base_total + 1)) AS lift
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY posts / (base_posts + 1) DESC, token) AS rank FROM based
      WHERE base_total > 0 AND posts * (base_total + 1) > total * (base_posts + 1))
WHERE rank <= 20
"""
