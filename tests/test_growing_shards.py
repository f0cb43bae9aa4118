"""Shards that grow over rounds and batches: each stays one complete file."""

from moodlens.plans import collect
from moodlens.session import run_dir
from moodlens.sources.tables import read_table
from moodlens.streaming import collect as stream_collect
from tests.test_live_merges import _land, _rows


def _texts(spark, files):
    """The lines of each shard's only file."""
    out = {}
    for shard, path in files.items():
        assert len(spark.read.text(path).inputFiles()) == 1
        out[shard] = [r.value for r in spark.read.text(path).collect()]
    return out


def _expected(rows):
    out = {}
    for r in rows.orderBy("shard", "line").collect():
        out.setdefault(r.shard, []).append(r.text)
    return out


def test_rounds_fill_the_open_shard(spark, sf0001):
    state = run_dir(spark, "growing-test")
    rows = collect.collect_history_resume(spark, sf0001, nums_line=10, nums_file=3, round_size=7, state_dir=state)
    found = _texts(spark, collect.history_shards(spark, state).files())
    assert found == _expected(rows) and max(map(len, found.values())) == 10


def test_late_posts_take_their_place(spark, sf0001):
    base = run_dir(spark, "growing-test")
    _land(read_table(spark, sf0001, "feed_lines"), f"{base}/landing", 3)
    whole = stream_collect.collect_stream(spark, sf0001, nums_line=8, nums_file=3)
    for part in ("p0", "p[01]", "p*"):
        parts = stream_collect.collect_stream(spark, sf0001, nums_line=8, nums_file=3, source=f"{base}/landing/{part}", out_dir=f"{base}/out")
    assert _rows(parts) == _rows(whole)
    shards = stream_collect.ShardCollector(spark, f"{base}/out/output", 8, 3).shards
    assert _texts(spark, shards.files()) == _expected(whole)
