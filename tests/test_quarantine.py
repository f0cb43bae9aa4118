"""Every input row is either accepted or quarantined with a reason."""

import os

import pytest
from pyspark.sql import functions as F

from moodlens.plans import corpus, feed_jobs, records
from moodlens.sources.tables import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request):
    from tests.conftest import data_root
    return os.path.join(data_root(), request.param)


def test_feed_lines_accounted_for(spark, data_dir):
    counts = {r.kind: r.rows for r in feed_jobs.scan_status_json_counts(spark, data_dir).collect()}
    total = read_table(spark, data_dir, "feed_lines").count()
    assert sum(counts.values()) == total
    assert counts["status"] == feed_jobs.scan_status_json(spark, data_dir).count()
    q = feed_jobs.scan_status_json_quarantine(spark, data_dir)
    assert q.count() == total - counts["status"] and q.where(F.col("reject").isNull()).count() == 0


def test_keyed_lines_accounted_for(spark, data_dir):
    total = read_table(spark, data_dir, "indexed_lines").count()
    ok = corpus.scan_keyed_tsv(spark, data_dir).count()
    bad = corpus.scan_keyed_tsv_rejects(spark, data_dir)
    assert ok + bad.count() == total
    assert set(r.reject for r in bad.select("reject").distinct().collect()) <= {"null", "no_tab", "bad_key"}


def test_training_cells_accounted_for(spark, data_dir):
    total = read_table(spark, data_dir, "trainset_cells").count()
    ok = records.decode_training_cells(spark, data_dir).count()
    bad = records.training_cell_rejects(spark, data_dir).count()
    assert ok + bad == total
