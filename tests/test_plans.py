"""Plan shape: filters reach the scan, no Python in the hot path, no single-task window over data rows."""

from moodlens.plans import archive, cells, windows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_no_python_and_prunes_columns(spark, sf001):
    plan = _plan(windows.sentiment_by_window(spark, sf001))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<arrived_at:timestamp,value:string>" in \
        windows.sentiment_by_window(spark, sf001)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_range_scan_pushes_key_filter(spark, sf001):
    df = cells.cells_range_scan(spark, sf001)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters" in text and "LessThan(row_key,101000)" in text


def test_lexicon_job_has_no_single_partition_window(spark, sf001):
    plan = _plan(archive.lexicon_polarity(spark, sf001))
    assert "SinglePartition" not in plan and "EvalPython" not in plan


def test_hot_keys_are_combined_before_the_shuffle(spark, sf001):
    # Repeated ids (the archive dedupe), a bulk account, a busy window and rewritten cells all
    # aggregate partially on the map side, below the exchange that moves them.
    from moodlens.sources.tables import read_table
    from moodlens.operators.statuses import canonical_statuses
    cases = [(canonical_statuses(read_table(spark, sf001, "statuses")), "partial_min"),
             (archive.user_sentiment_profile(spark, sf001), "partial_count"),
             (windows.sentiment_by_window(spark, sf001), "partial_count"),
             (cells.current_cells(read_table(spark, sf001, "tweet_cells")), "partial_max")]
    for df, partial in cases:
        plan = _plan(df)
        assert partial in plan and plan.index(partial) > plan.index("Exchange hashpartitioning")


def test_window_tally_partial_count_precedes_exchange(spark, sf001):
    plan = _plan(windows.sentiment_by_window(spark, sf001))
    assert plan.index("partial_count") > plan.index("Exchange")
