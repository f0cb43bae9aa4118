"""Live jobs whose results later lines correct: alerts, deletions and first deliveries. The messages are made up."""

import datetime as dt
import json

from pyspark.sql import functions as F

from moodlens.session import run_dir
from moodlens.sources.feed import deleted_ids
from moodlens.sources.tables import FEED_LINES, read_table
from moodlens.streaming.alerts import judge_windows, read_alerts, sentiment_alerts
from moodlens.streaming.deletions import purge_deleted_posts
from moodlens.streaming.live import stream_dedupe_feed

NOON = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def _feed(spark, lines):
    """Feed lines of (minutes after noon, message)."""
    return spark.createDataFrame([(i, NOON + dt.timedelta(minutes=m), v if isinstance(v, str) else json.dumps(v))
                                  for i, (m, v) in enumerate(lines)], FEED_LINES)


def test_only_delete_notices_give_ids(spark):
    notice = lambda **status: (0, {"delete": {"status": status}})
    feed = _feed(spark, [notice(id=1, id_str="1"), notice(id=22), notice(id=3, id_str=4), notice(id="5"), notice(id=6.5), notice(id=None),
                         notice(id=18446744073709551615), (0, {"delete": "7"}), (0, {"id_str": "8", "text": "x"}), (0, '{"delete": '), (0, "")])
    assert sorted(r[0] for r in deleted_ids(feed).collect()) == ["1", "18446744073709551615", "22", "3"]


def test_deleted_posts_stay_out_when_they_are_fetched_again(spark, sf0001):
    base = run_dir(spark, "purge-test")
    statuses = read_table(spark, sf0001, "statuses")
    first = statuses.where("retweeted_status IS NOT NULL").first()["retweeted_status"]["id_str"]
    second = statuses.where("retweeted_status IS NULL").first()["id_str"]
    for i, gone in enumerate((first, second)):
        _feed(spark, [(0, {"delete": {"status": {"id_str": gone}}})]).write.parquet(f"{base}/landing/p{i}")
    purge_deleted_posts(spark, sf0001, source=f"{base}/landing/p0", out_dir=f"{base}/out")
    left = purge_deleted_posts(spark, sf0001, source=f"{base}/landing/p*", out_dir=f"{base}/out", archive_dir=f"{base}/archive")
    kept = statuses.where(~F.coalesce(F.col("id_str").isin(first, second), F.lit(False))
                          & ~F.coalesce(F.col("retweeted_status.id_str").isin(first, second), F.lit(False)))
    assert left.exceptAll(kept).count() == kept.exceptAll(left).count() == 0
    # The rest is an archive itself, and the notices still apply to it.
    again = purge_deleted_posts(spark, f"{base}/archive", source=f"{base}/landing/p*", out_dir=f"{base}/out")
    assert again.count() == kept.count() < statuses.count()


def test_late_lines_withdraw_an_alert(spark, sf0001):
    base = run_dir(spark, "alerts-test")
    post = lambda minutes, words: (minutes, {"id_str": "1", "text": f"kovra is {words}"})
    lexicon = {r["word"]: r["polarity_milli"] for r in read_table(spark, sf0001, "polarity_lexicon").collect()}
    bad = min(lexicon, key=lexicon.get)
    _feed(spark, [post(5, "here")] * 9 + [post(6, bad)] + [post(65, bad)] * 5).write.parquet(f"{base}/landing/p0")
    _feed(spark, [post(7, bad)] * 30).write.parquet(f"{base}/landing/p1")
    run = lambda files: sentiment_alerts(spark, sf0001, source=f"{base}/landing/{files}", out_dir=f"{base}/out")
    assert run("p0").where("alert").count() == 1
    assert [(r["lines"], r["base_lines"], r["base_negative"]) for r in read_alerts(spark, f"{base}/out").collect()] == [(5, 10, 1)]
    assert run("p*").where("alert").count() == 0
    assert read_alerts(spark, f"{base}/out").count() == 0


def test_an_alert_needs_more_than_the_factor(spark):
    counts = spark.createDataFrame([(NOON, 10, 4), (NOON + dt.timedelta(minutes=60), 10, 6)],
                                   "window_start timestamp, lines bigint, negative bigint")
    alerts = lambda factor: judge_windows(counts, 5, factor).where("alert").count()
    assert [alerts(1.4), alerts(1.5), alerts(2)] == [1, 0, 0]


def test_a_delivery_days_late_still_counts(spark, sf0001):
    base = run_dir(spark, "deliveries-test")
    post = {"id_str": "77", "text": "kovra"}
    _feed(spark, [(9000, post), (9001, {"id_str": "78", "text": "x"})]).write.parquet(f"{base}/landing/p0")
    _feed(spark, [(0, post)]).withColumn("line_id", F.lit(-1).cast("bigint")).write.parquet(f"{base}/landing/p1")
    stream_dedupe_feed(spark, sf0001, source=f"{base}/landing/p0", out_dir=f"{base}/out")
    found = stream_dedupe_feed(spark, sf0001, source=f"{base}/landing/p*", out_dir=f"{base}/out")
    assert sorted((r["id_str"], r["line_id"], r["deliveries"]) for r in found.collect()) == [("77", -1, 2), ("78", 1, 1)]
