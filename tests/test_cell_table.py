"""One cell table for all writers: loads win over older and newer writes and keep everything else."""

from moodlens.plans import cells, corpus
from moodlens.session import run_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _data(spark, lines):
    """A data folder made up for the test: a short write log and lines to load."""
    folder = run_dir(spark, "cell-table-data")
    log = [("7", "content", "tweet", "old", 50), ("7", "meta", "lang", "en", 50), ("07", "content", "tweet", "other key", 60),
           ("9", "content", "tweet", "nine", 10)]
    spark.createDataFrame(log, cells.CELL_SCHEMA).write.parquet(f"{folder}/tweet_cells.parquet")
    spark.createDataFrame([(x,) for x in lines], "value string").write.parquet(f"{folder}/indexed_lines.parquet")
    return folder


def test_loaded_posts_win_and_all_other_cells_stay(spark):
    folder, table = _data(spark, ["7\tnew", "9\t", "no tab", "no tab", None, "3\ta\tb"]), run_dir(spark, "cell-table")
    want = [("07", "content", "tweet", "other key", False), ("3", "content", "tweet", "a\tb", True), ("7", "content", "tweet", "new", True),
            ("7", "meta", "lang", "en", False), ("9", "content", "tweet", "", True)]
    assert _rows(corpus.merge_keyed_posts(spark, folder, table)) == want
    stored = _rows(cells.read_latest(spark, table, cells.CELL_SCHEMA))
    assert _rows(corpus.merge_keyed_posts(spark, folder, table)) == want
    assert _rows(cells.read_latest(spark, table, cells.CELL_SCHEMA)) == stored
    assert _rows(corpus.read_rejected_lines(spark, table)) == [("no tab", 2), (None, 1)]
    # Older writes that arrive late don't bring back what was loaded over.
    assert _rows(cells.cells_latest(spark, folder, table)) == stored


def test_parts_can_be_loaded_in_either_order(spark):
    a, b = _data(spark, ["1\tone", "7\tseven"]), _data(spark, ["2\ttwo", "9\tagain"])
    found = []
    for order in ((a, b), (b, a)):
        table = run_dir(spark, "cell-table")
        cells.cells_latest(spark, a, table)
        for folder in order:
            merged = corpus.load_keyed_tsv(spark, folder, table)
        found.append(_rows(merged))
    assert found[0] == found[1] and len(found[0]) == 6


def test_the_corpus_load_keeps_cells_of_other_writers(spark, sf0001):
    table = run_dir(spark, "cell-table")
    cells.upsert_cells(spark, table, spark.createDataFrame([("x1", "meta", "lang", "en", 5)], cells.CELL_SCHEMA))
    loaded = corpus.load_raw_table(spark, sf0001, table)
    assert loaded.where("row_key = 'x1'").count() == 1
    assert loaded.count() == 1 + corpus.index_corpus_tsv(spark, sf0001).count()
