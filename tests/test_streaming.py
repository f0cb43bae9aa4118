"""Live jobs: stream equals batch over several micro-batches, across a restart and a replayed batch."""

from pyspark.sql import functions as F

from moodlens.operators.lexicon import load_lexicon
from moodlens.plans.windows import sentiment_by_window
from moodlens.session import run_dir
from moodlens.sources.tables import read_table
from moodlens.streaming.live import (LiveTally, feed_stream, read_tally, run_live_tally, scored_line_stream,
                                     stream_dedupe_feed, stream_tumbling_window)


def _land(spark, data_dir, folder, parts):
    feed = read_table(spark, data_dir, "feed_lines")
    cuts = feed.agg(F.percentile_approx("line_id", [(i + 1) / parts for i in range(parts - 1)])).first()[0]
    bounds = [None, *cuts, None]
    for p in range(parts):
        cond = F.lit(True)
        if bounds[p] is not None:
            cond = cond & (F.col("line_id") > bounds[p])
        if bounds[p + 1] is not None:
            cond = cond & (F.col("line_id") <= bounds[p + 1])
        feed.where(cond).write.parquet(f"{folder}/p{p:03d}")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_live_tally_equals_batch_across_batches_and_restart(spark, sf0001):
    base = run_dir(spark, "live-test")
    _land(spark, sf0001, f"{base}/landing", 3)
    lex = load_lexicon(spark, sf0001)
    # First run: one file per micro-batch, only the first two parts landed so far.
    stream = feed_stream(spark, f"{base}/landing/p00[01]", max_files_per_trigger=1)
    run_live_tally(spark, stream, lex, f"{base}/out", f"{base}/cp")
    # Restart with the same checkpoint over all parts.
    stream = feed_stream(spark, f"{base}/landing/p*", max_files_per_trigger=1)
    run_live_tally(spark, stream, lex, f"{base}/out", f"{base}/cp")
    assert _rows(read_tally(spark, f"{base}/out")) == _rows(sentiment_by_window(spark, sf0001))


def test_replayed_batch_changes_nothing(spark, sf0001):
    base = run_dir(spark, "replay-test")
    lex = load_lexicon(spark, sf0001)
    feed = read_table(spark, sf0001, "feed_lines")
    lines = scored_line_stream(feed, lex)
    handler = LiveTally(f"{base}/out")
    handler(lines, 0)
    first = _rows(read_tally(spark, f"{base}/out"))
    handler(lines, 0)  # the same batch again, as after a failure before its commit
    assert _rows(read_tally(spark, f"{base}/out")) == first
    assert first == _rows(sentiment_by_window(spark, sf0001))


def test_tumbling_window_counts_every_line(spark, sf0001):
    out = stream_tumbling_window(spark, sf0001)
    feed = read_table(spark, sf0001, "feed_lines")
    assert out.agg(F.sum("lines")).first()[0] == feed.count()
    assert out.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 10 SECONDS")).count() == 0


def test_dedupe_keeps_first_delivery(spark, sf0001):
    from moodlens.sources.feed import parse_statuses
    out = stream_dedupe_feed(spark, sf0001)
    statuses = parse_statuses(read_table(spark, sf0001, "feed_lines"))
    want = statuses.groupBy("id_str").agg(F.min("line_id").alias("line_id"),
                                          F.min_by("arrived_at", "line_id").alias("arrived_at"),
                                          F.count("*").alias("deliveries"))
    assert _rows(out) == _rows(want)


def test_compacted_tally_and_snapshots_over_batches(spark, sf0001):
    from moodlens.operators.snapshots import latest_version
    from moodlens.streaming.live import tally_as_of
    base_dir = run_dir(spark, "compact-test")
    lex = load_lexicon(spark, sf0001)
    lines = scored_line_stream(read_table(spark, sf0001, "feed_lines"), lex).cache()
    cuts = lines.agg(F.percentile_approx("line_id", [0.33, 0.66])).first()[0]
    parts = [lines.where(F.col("line_id") <= cuts[0]),
             lines.where((F.col("line_id") > cuts[0]) & (F.col("line_id") <= cuts[1])),
             lines.where(F.col("line_id") > cuts[1])]
    handler = LiveTally(f"{base_dir}/out", compact_every=2)
    for batch_id, part in enumerate(parts):
        handler(part, batch_id)
    handler(parts[1], 1)  # a replayed batch changes nothing
    assert latest_version(spark, f"{base_dir}/out/base") is not None
    want = sentiment_by_window(spark, sf0001)
    assert _rows(read_tally(spark, f"{base_dir}/out")) == _rows(want)
    newest = want.orderBy(F.col("window_start").desc()).first()
    snap = spark.read.parquet(latest_version(spark, f"{base_dir}/out/tally_snapshot")[1]).first()
    assert tuple(snap) == tuple(newest)
    scored = spark.read.parquet(latest_version(spark, f"{base_dir}/out/scored_snapshot")[1])
    assert scored.count() == newest.positive + newest.negative + newest.neutral
    assert _rows(tally_as_of(spark, f"{base_dir}/out", 0)) == _rows(
        parts[0].groupBy("window_start").agg(F.count_if(F.col("label") == 1).alias("p"),
                                             F.count_if(F.col("label") == 2).alias("n"),
                                             F.count_if(F.col("label") == 0).alias("z")))
