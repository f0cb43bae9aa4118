"""Live jobs that merge into tables: any split of the feed, restarts and replays give the same result."""

from pyspark.sql import functions as F

from moodlens.operators.keyed_table import KeyedTable
from moodlens.plans.windows import sentiment_by_window
from moodlens.session import run_dir
from moodlens.sources.tables import read_table
from moodlens.streaming.accounts import sentiment_by_user_window
from moodlens.streaming.archive_feed import archive_live_feed
from moodlens.streaming.raw_text import live_raw_text_sentiment, raw_messages, read_raw_windows, run_raw_tally
from moodlens.operators.lexicon import load_lexicon


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _land(feed, folder, parts):
    """The feed dealt over several files, newest lines first."""
    for p in range(parts):
        feed.where(F.pmod("line_id", F.lit(parts)) == parts - 1 - p).write.parquet(f"{folder}/p{p}")


def test_a_merge_rewrites_only_touched_buckets(spark):
    table = KeyedTable(spark, run_dir(spark, "keyed-test"), "k bigint, v bigint", F.col("k") / 10,
                       lambda rows: rows.groupBy("k").agg(F.max("v").alias("v")))
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "k bigint, v bigint")
    assert table.read().count() == 0
    table.merge(rows((1, 1), (2, 5), (15, 1), (None, 3)), 0)
    before = table._places()
    table.merge(rows((2, 4), (1, 9), (7, 7)), 1)
    after = table._places()
    assert {b for b in after if before.get(b) != after[b]} == {0}
    table.merge(rows((1, 100)), 1)  # the same merge again, as after a stop before its commit
    assert _rows(table.read()) == _rows(rows((1, 9), (2, 5), (7, 7), (15, 1), (None, 3)))


def test_archive_takes_the_feed_in_any_order_and_across_a_stop(spark, sf0001):
    base = run_dir(spark, "archive-test")
    _land(read_table(spark, sf0001, "feed_lines"), f"{base}/landing", 3)
    archive_live_feed(spark, sf0001, source=f"{base}/landing/p[01]", out_dir=f"{base}/out")
    merged = archive_live_feed(spark, sf0001, source=f"{base}/landing/p*", out_dir=f"{base}/out")
    assert _rows(merged) == _rows(archive_live_feed(spark, sf0001))


def test_account_windows_add_up_to_the_short_ones(spark, sf0001):
    base = run_dir(spark, "accounts-test")
    feed = read_table(spark, sf0001, "feed_lines")
    # A message without a user, made up for the test.
    nobody = spark.createDataFrame([(-1, '{"id_str": "5", "text": "kovra is good today"}')], "line_id bigint, value string").select(
        "line_id", F.lit(feed.first()["arrived_at"]).alias("arrived_at"), "value")
    feed.unionByName(nobody).write.parquet(f"{base}/feed_lines.parquet")
    _land(spark.read.parquet(f"{base}/feed_lines.parquet"), f"{base}/landing", 3)
    for name in ("polarity_lexicon", "modifier_words"):
        read_table(spark, sf0001, name).write.parquet(f"{base}/{name}.parquet")
    sentiment_by_user_window(spark, base, source=f"{base}/landing/p0", out_dir=f"{base}/out", fold_every=2)
    sentiment_by_user_window(spark, base, source=f"{base}/landing/p[01]", out_dir=f"{base}/out", fold_every=2)
    found = sentiment_by_user_window(spark, base, source=f"{base}/landing/p*", out_dir=f"{base}/out", fold_every=2)
    assert found.where("user_id IS NULL AND positive = 1").count() == 1
    counts = [F.sum(c).alias(c) for c in ("positive", "negative", "neutral")]
    start = F.window("window_start", "10 minutes")["start"].alias("at")
    assert _rows(found.groupBy(start).agg(*counts)) == _rows(sentiment_by_window(spark, base).groupBy(start).agg(*counts))


def test_raw_text_files_give_the_counts_of_the_stored_feed(spark, sf0001):
    base = run_dir(spark, "raw-test")
    # Text files hold one message a line, so messages with line ends inside stay out.
    feed = read_table(spark, sf0001, "feed_lines").where("NOT value RLIKE '[\\r\\n]'")
    for p in range(2):
        feed.where(F.pmod("line_id", F.lit(2)) == p).select("value").write.text(f"{base}/landing/p{p}")
    lex = load_lexicon(spark, sf0001)
    run_raw_tally(spark, raw_messages(spark, f"{base}/landing/p0"), lex, f"{base}/out", fold_every=1)
    run_raw_tally(spark, raw_messages(spark, f"{base}/landing/p*"), lex, f"{base}/out", fold_every=1)
    texts = live_raw_text_sentiment(spark, sf0001, source=f"{base}/landing/p*", fmt="text", out_dir=f"{base}/out")
    sums = sentiment_by_window(spark, sf0001).agg(F.sum("neutral"), F.sum("positive"), F.sum("negative")).first()
    by_label = dict(texts.groupBy("label").agg(F.sum("lines")).collect())
    assert [by_label.get(k, 0) for k in range(3)] == list(sums)
    windows = read_raw_windows(spark, f"{base}/out")
    assert list(windows.agg(F.sum("neutral"), F.sum("positive"), F.sum("negative")).first()) == list(sums)
