"""Live class counts per account, to spot bulk accounts that swing the tally."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.classes import tally_columns
from moodlens.functions.timefmt import DAY_US, window_start
from moodlens.functions.topic import DEFAULT_TERMS
from moodlens.operators.lexicon import load_lexicon, with_scores
from moodlens.operators.lines import long_enough, post_lines, topic_statuses
from moodlens.plans.sql_parts import FEED_TOPIC_LINES, lexicon_scores
from moodlens.session import run_dir
from moodlens.streaming.live import feed_stream, run_stream, table_stream
from moodlens.streaming.tally_log import TallyLog

TEN_MINUTES_US = 600_000_000


def account_log(spark: SparkSession, out_dir: str, fold_every: int = 100) -> TallyLog:
    """The counts a job keeps below `out_dir`; read() gives them at any time."""
    return TallyLog(spark, f"{out_dir}/tally", {"window_start": "timestamp", "user_id": "bigint"},
                    ["positive", "negative", "neutral"], F.unix_micros("window_start") / DAY_US, fold_every)


def sentiment_by_user_window(spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_TERMS,
                             width_us: int = TEN_MINUTES_US, source: str | None = None, out_dir: str | None = None,
                             interval: str | None = None, fold_every: int = 100) -> DataFrame:
    """Class counts of live topic lines per arrival window and account (NULL: messages without a user id).

    Works through what has arrived and returns the counts so far. No line is late:
    whenever it comes, it is added to its window. `source` names a landing folder of
    feed files instead of the `feed_lines` table; the same `out_dir` resumes.
    """
    out = out_dir or run_dir(spark, "sentiment_by_user_window")
    stream = feed_stream(spark, source) if source else table_stream(spark, data_dir)
    kept = ("arrived_at", "user_id")
    lines = long_enough(post_lines(topic_statuses(stream, terms), keep=kept))
    scored = with_scores(lines, "text", load_lexicon(spark, data_dir)).select(
        window_start(F.col("arrived_at"), width_us).alias("window_start"), "user_id", "label")
    log = account_log(spark, out, fold_every)

    def count(batch: DataFrame, batch_id: int) -> None:
        log.add(batch.groupBy("window_start", "user_id").agg(*tally_columns(F.col("label"))), batch_id)

    query = run_stream(scored, count, f"{out}/checkpoint", interval)
    if interval:
        query.processAllAvailable()
        query.stop()
    return log.read()


SENTIMENT_BY_USER_WINDOW_SQL = (
    FEED_TOPIC_LINES + ", kept AS (SELECT * FROM tl WHERE length(text) > 5)," + lexicon_scores("kept", "line_id, pos", "text") + """
SELECT make_timestamp((epoch_us(s.arrived_at) // 600000000) * 600000000) AS window_start,
       TRY_CAST(json_extract(try(f.value::JSON), '$.user.id') AS BIGINT) AS user_id,
       count(*) FILTER (WHERE label = 1)::BIGINT AS positive, count(*) FILTER (WHERE label = 2)::BIGINT AS negative,
       count(*) FILTER (WHERE label = 0)::BIGINT AS neutral
FROM scores s JOIN feed_lines f USING (line_id) GROUP BY 1, 2
""")
