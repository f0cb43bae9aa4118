"""Replaced tables are noticed within a session, and keys are digits to their very end."""

from pyspark.sql import functions as F

from moodlens.operators.statuses import is_digits
from moodlens.operators.vocab import load_stop_words, stop_words_from


def test_replaced_stop_words_are_read_again(spark, tmp_path):
    table = str(tmp_path / "stop_words.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(table)
    assert load_stop_words(spark, str(tmp_path)) == ["the"]
    spark.createDataFrame([("a",), ("of",)], "word string").write.mode("overwrite").parquet(table)
    assert load_stop_words(spark, str(tmp_path)) == ["a", "of"]


def test_a_stop_list_of_any_length_is_used(spark):
    assert len(stop_words_from(spark.range(11_000).select(F.col("id").cast("string").alias("word")))) == 11_000


def test_a_line_end_is_no_digit(spark):
    rows = spark.createDataFrame([("123",), ("123\n",), ("7\r",)], "k string").select(is_digits(F.col("k"))).collect()
    assert [r[0] for r in rows] == [True, False, False]
