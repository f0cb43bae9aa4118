"""Lookup word lists: stop words for the model tokenizer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlens.sources.tables import read_table


def stop_words_from(df: DataFrame) -> list[str]:
    """The distinct stop words; the list is as long as a language's function words, whatever the corpus."""
    return sorted(r[0] for r in df.select("word").where("word IS NOT NULL").distinct().collect())


def load_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    from moodlens.operators.memo import remember
    return remember(spark, ("stop_words", data_dir),
                    lambda: stop_words_from(read_table(spark, data_dir, "stop_words")))
