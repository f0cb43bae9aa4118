"""Behaviour of writing and collecting jobs: outputs on disk, quotas, restarts, NULL handling."""

from pyspark.sql import functions as F

from moodlens.plans import collect, model_jobs, windows
from moodlens.session import run_dir
from moodlens.streaming import collect as stream_collect
from moodlens.streaming import live


def test_tally_text_lists_positive_negative_neutral(spark, sf0001):
    out = run_dir(spark, "tally-lines-test")
    snap = live.live_tally_snapshot(spark, sf0001, out_dir=out).first()
    from moodlens.operators.snapshots import latest_version
    path = latest_version(spark, f"{out}/output/tally_lines")[1]
    lines = [r.value for r in spark.read.text(path).collect()]
    assert lines == [str(snap.positive), str(snap.negative), str(snap.neutral)]
    newest = windows.sentiment_by_window(spark, sf0001).orderBy(F.col("window_start").desc()).first()
    assert tuple(snap) == tuple(newest)


def test_stream_collector_stops_at_quota_and_resumes_without_repeats(spark, sf001):
    out = run_dir(spark, "collect-stream-test")
    first = stream_collect.collect_stream(spark, sf001, nums_line=7, nums_file=3, out_dir=out)
    rows = sorted(tuple(r) for r in first.collect())
    assert len(rows) == 21
    assert sorted((r[3], r[4]) for r in rows) == [(s, l) for s in (1, 2, 3) for l in range(7)]
    line_ids = [r[0] for r in sorted(rows, key=lambda r: (r[3], r[4]))]
    assert line_ids == sorted(line_ids)
    again = stream_collect.collect_stream(spark, sf001, nums_line=7, nums_file=3, out_dir=out)
    assert sorted(tuple(r) for r in again.collect()) == rows


def test_history_shards_hold_lines_in_rank_order(spark, sf001):
    out = run_dir(spark, "collect-history-test")
    rows = collect.collect_history(spark, sf001, nums_line=50, nums_file=2, out_dir=out)
    from moodlens.operators.snapshots import latest_version
    shards = latest_version(spark, f"{out}/shards")[1]
    first = [r.value for r in spark.read.text(f"{shards}/file=tweets_hist_1.txt").collect()]
    want = [r.text for r in rows.where("shard = 1").orderBy("line").collect()]
    assert first == want and len(want) == 50
    progress = spark.read.parquet(latest_version(spark, f"{out}/progress")[1]).first()
    assert (progress.finished_files, progress.open_file_lines, progress.stored) == (2, 0, 100)


def test_null_vectors_get_null_predictions(spark, sf001):
    out = model_jobs.predict_batch(spark, sf001)
    from moodlens.plans.vector_jobs import document_vectors
    empty = document_vectors(spark, sf001).where(F.col("vector").isNull()).select("id_str")
    got = out.join(empty, "id_str").collect()
    assert got and all(r.votes is None and r.label is None for r in got)
    assert out.where(F.col("label").isNull()).count() == len(got)


def test_resumed_collection_equals_one_pass(spark, sf001):
    one = sorted(tuple(r) for r in collect.collect_history(spark, sf001, nums_line=40, nums_file=4).collect())
    state = run_dir(spark, "resume-test")
    collect.collect_history_resume(spark, sf001, nums_line=40, nums_file=4, round_size=25, state_dir=state,
                                   max_rounds=3)
    # A stop after three rounds, then a restart from the stored progress.
    resumed = collect.collect_history_resume(spark, sf001, nums_line=40, nums_file=4, round_size=25,
                                             state_dir=state)
    assert sorted(tuple(r) for r in resumed.collect()) == one and len(one) == 160


def test_raw_table_load_is_idempotent(spark, sf0001):
    from moodlens.plans import corpus
    root = run_dir(spark, "raw-table-test")
    first = sorted(tuple(r) for r in corpus.load_raw_table(spark, sf0001, table_dir=root).collect())
    second = sorted(tuple(r) for r in corpus.load_raw_table(spark, sf0001, table_dir=root).collect())
    assert first == second and len(first) > 0


def test_index_tsv_round_trip(spark, sf0001):
    from moodlens.plans import corpus
    out = run_dir(spark, "tsv-test")
    rows = sorted(tuple(r) for r in corpus.index_corpus_tsv(spark, sf0001, out_dir=out).collect())
    back = spark.read.text(out).select(F.split("value", "\t", 2).alias("p"))
    parsed = sorted((int(r.p[0]), r.p[1]) for r in back.collect())
    assert parsed == rows
    assert [r[0] for r in rows] == list(range(len(rows)))


def test_shared_canonical_archive_follows_new_files(spark, sf0001):
    from moodlens.operators.statuses import canonical_archive, canonical_statuses
    from moodlens.sources.tables import read_table
    folder = run_dir(spark, "canonical-archive-test")
    raw = read_table(spark, sf0001, "statuses")
    raw.write.parquet(f"{folder}/statuses.parquet")
    first = canonical_archive(spark, folder)
    assert sorted(first.collect()) == sorted(canonical_statuses(raw).collect())
    # A status with an id unseen in the archive, appended as a new file of the same table.
    extra = raw.limit(1).withColumn("id_str", F.lit("99999999999999999999"))
    extra.write.mode("append").parquet(f"{folder}/statuses.parquet")
    again = canonical_archive(spark, folder, ["created_at"])
    assert again.count() == first.count() + 1
    assert again.where(F.col("id_str") == "99999999999999999999").count() == 1
