"""Declared schemas of the raw tables, and a reader that applies them.

Every job reads through `read_table`, so column pruning and filter pushdown
reach the Parquet scan and a drifting file schema fails loudly instead of
being inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STATUSES = _struct(
    ("id_str", S), ("created_at", TS), ("user_id", L), ("screen_name", S), ("user_location", S),
    ("lang", S), ("text", S), ("full_text", S),
    ("extended_tweet", _struct(("full_text", S))),
    ("retweeted_status", _struct(("id_str", S), ("full_text", S))),
    ("retrieved_at", TS),
)
FEED_LINES = _struct(("line_id", L), ("arrived_at", TS), ("value", S))
CORPUS_LINES = _struct(("file_name", S), ("line_no", L), ("value", S))
INDEXED_LINES = _struct(("value", S))
TWEET_CELLS = _struct(("row_key", S), ("family", S), ("qualifier", S), ("value", S), ("version", L))
TRAINSET_CELLS = _struct(("row_key", S), ("cell", S))
EVAL_FILES = _struct(("file_name", S), ("body", S))
PREDICT_REQUESTS = _struct(("request_id", L), ("received_at", TS), ("input_txt", S))
WORD_VECS = _struct(("word", S), ("vector", T.ArrayType(T.FloatType(), True)))
POLARITY_LEXICON = _struct(("word", S), ("polarity_milli", I))
MODIFIER_WORDS = _struct(("word", S), ("factor_milli", I))
STOP_WORDS = _struct(("word", S))

SCHEMAS = {
    "statuses": STATUSES,
    "feed_lines": FEED_LINES,
    "corpus_lines": CORPUS_LINES,
    "indexed_lines": INDEXED_LINES,
    "tweet_cells": TWEET_CELLS,
    "trainset_cells": TRAINSET_CELLS,
    "eval_files": EVAL_FILES,
    "predict_requests": PREDICT_REQUESTS,
    "word_vecs": WORD_VECS,
    "polarity_lexicon": POLARITY_LEXICON,
    "modifier_words": MODIFIER_WORDS,
    "stop_words": STOP_WORDS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
