"""Gap-free numbering and key ranges: independent of partitioning, hot keys included."""

import pytest

from moodlens.operators.numbering import dense_index
from moodlens.plans.cells import range_plan


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_dense_index_has_no_gaps(spark, parts):
    # One file holds a third of the rows, as a hot key would.
    rows = [("hot", i) for i in range(300)] + [(f"f{i % 13}", i) for i in range(600)]
    df = spark.createDataFrame(rows, "file string, n int").repartition(5)
    out = dense_index(df, ["file", "n"], "id", num_partitions=parts).collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(len(rows)))
    expected = sorted(rows)
    got = sorted(out, key=lambda r: r.id)
    assert [(r.file, r.n) for r in got] == expected


def test_key_ranges_cover_every_key_once(spark):
    keys = spark.createDataFrame([(str(k),) for k in [0, 1, 10, 100, 101000, 11, 2, 20, 3, 1000000]], "key string")
    for part in [1, 3, 4, 10, 50]:
        ranges, keyed = range_plan(keys, part)
        rs = sorted(ranges.collect())
        total = 10
        step = max(1, total // part)
        assert len(rs) == -(-total // step)
        assert rs[-1].stop_key is None
        for a, b in zip(rs, rs[1:]):
            assert a.stop_key == b.start_key
        # every key in exactly one range, by binary string order
        for k in keyed.collect():
            inside = [r for r in rs if r.start_key <= k.key and (r.stop_key is None or k.key < r.stop_key)]
            assert [r.range_no for r in inside] == [k.range_no]


def test_newest_ids_equal_a_plain_sort(spark, sf001):
    from moodlens.plans import archive
    from moodlens.sources.tables import read_table
    ids = {r[0] for r in read_table(spark, sf001, "statuses").select("id_str").collect() if r[0] and r[0].isdigit()}
    want = [(i, n + 1) for n, i in enumerate(sorted(ids, key=int, reverse=True)[:500])]
    got = sorted((tuple(r) for r in archive.limit_recent(spark, sf001, n=500).collect()), key=lambda r: r[1])
    assert got == want and len(got) == 500
