"""Versioned snapshots: complete versions only, idempotent replays, nothing overwritten."""

from moodlens.operators.snapshots import complete_versions, read_latest, write_snapshot
from moodlens.plans.cells import current_cells
from moodlens.session import run_dir


def test_versions_and_replay(spark):
    root = run_dir(spark, "snapshot-test")
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    write_snapshot(a, root)
    write_snapshot(b, root)
    assert sorted(complete_versions(spark, root)) == [0, 1]
    assert [r.x for r in read_latest(spark, root).collect()] == [2]
    # Replaying version 1 with other content leaves the complete version as it is.
    write_snapshot(a, root, version=1)
    assert [r.x for r in read_latest(spark, root).collect()] == [2]


def test_current_cells_laws(spark):
    # Cell writes made up for the test: rewrites, an out-of-order log, a replay and a version tie.
    log = [("1", "content", "tweet", "old", 5), ("1", "content", "tweet", "new", 9), ("1", "content", "tweet", "new", 9),
           ("2", "content", "tweet", "b", 3), ("2", "content", "tweet", "a", 3), ("2", "meta", "lang", "en", 1),
           ("3", "content", "tweet", None, 4), ("3", "content", "tweet", "", 4)]
    df = spark.createDataFrame(log, "row_key string, family string, qualifier string, value string, version bigint")
    cur = current_cells(df)
    got = sorted(tuple(r) for r in cur.collect())
    assert got == [("1", "content", "tweet", "new", 9), ("2", "content", "tweet", "b", 3),
                   ("2", "meta", "lang", "en", 1), ("3", "content", "tweet", "", 4)]
    assert sorted(tuple(r) for r in current_cells(cur).collect()) == got
    assert sorted(tuple(r) for r in current_cells(df.union(df)).collect()) == got
