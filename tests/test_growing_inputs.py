"""Jobs behave alike when word lists, cell tables and streams grow."""

from pyspark.sql import functions as F

from moodlens.operators.lexicon import lexicon_from_tables, with_scores
from moodlens.operators.snapshots import latest_version, write_snapshot
from moodlens.plans import archive, corpus
from moodlens.session import run_dir
from moodlens.sources.tables import read_table
from moodlens.streaming.live import live_window_sentiment, scored_line_stream


def test_a_long_lexicon_scores_live_lines_as_the_joined_form_does(spark, sf0001):
    words = read_table(spark, sf0001, "polarity_lexicon")
    # Words made up for the test lengthen the list.
    words = words.unionByName(spark.range(6000).select(F.concat(F.lit("madeup"), "id").alias("word"),
                                                       F.lit(500).alias("polarity_milli")))
    modifiers = read_table(spark, sf0001, "modifier_words")
    live = scored_line_stream(read_table(spark, sf0001, "feed_lines"), lexicon_from_tables(words, modifiers))
    joined = with_scores(live.select("line_id", "pos", "text"), "text", lexicon_from_tables(words, modifiers, inline_limit=1),
                         key_cols=["line_id", "pos"])
    columns = ["line_id", "pos", "hits", "sum_milli", "label"]
    got = sorted(live.select(*columns).collect())
    assert got and got == sorted(joined.select(*columns).collect())


def test_a_second_keyed_load_keeps_the_rows_of_the_first(spark, tmp_path):
    table = run_dir(spark, "keyed-load-test")
    for number, lines in enumerate([["1\told", "2\tb"], ["1\tnew", "3\tc"]]):
        spark.createDataFrame([(line,) for line in lines], "value string").write.parquet(f"{tmp_path}/{number}/indexed_lines.parquet")
        rows = corpus.load_keyed_tsv(spark, f"{tmp_path}/{number}", table)
    assert sorted((r.row_key, r.value) for r in rows.collect()) == [("1", "new"), ("2", "b"), ("3", "c")]


def test_an_archive_job_reads_only_the_columns_it_needs(spark, sf0001):
    plan = archive.format_epoch(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "full_text" not in plan and "screen_name" not in plan


def test_interval_mode_returns_the_counts_and_leaves_nothing_running(spark, sf0001):
    got = sorted(live_window_sentiment(spark, sf0001, interval="1 second").collect())
    assert got and got == sorted(live_window_sentiment(spark, sf0001).collect())
    assert not spark.streams.active


def test_newest_version_below_a_missing_one(spark):
    root = run_dir(spark, "version-gap-test")
    for version in (0, 1, 4):
        write_snapshot(spark.createDataFrame([(version,)], "x int"), root, version=version)
    assert [latest_version(spark, root, below=b)[0] for b in (1, 2, 4, 5, 9)] == [0, 1, 1, 4, 4]
    assert latest_version(spark, root)[0] == 4 and latest_version(spark, root, below=0) is None
