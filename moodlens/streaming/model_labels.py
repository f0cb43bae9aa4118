"""Live classification with the trained forest instead of the lexicon."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.text import tokenize
from moodlens.functions.topic import DEFAULT_TERMS
from moodlens.operators import forest as fr
from moodlens.operators.lines import kept_topic_lines
from moodlens.operators.vectors import checked_vectors, document_vectors_of, expected_dim
from moodlens.operators.vocab import load_stop_words
from moodlens.session import run_dir
from moodlens.streaming.live import run_stream, table_stream
from moodlens.streaming.sinks import read_all_batches, write_batch

ROWS_SCHEMA = "line_id bigint, pos int, window_start timestamp, label int"


class ForestLabeller:
    """foreachBatch handler holding a forest and its vectors, loaded once for the whole query."""

    def __init__(self, spark: SparkSession, bundle_path: str, stop_words: list[str], root: str):
        self.model, vectors, _ = fr.load_bundle(spark, bundle_path)
        self.dim = expected_dim(vectors)
        self.vectors = checked_vectors(vectors.cache())
        self.stops = stop_words
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        docs = batch.select(F.struct("line_id", "pos").alias("key"), "window_start",
                            tokenize(F.col("text"), self.stops).alias("tokens"))
        vecs = document_vectors_of(docs, "key", self.vectors, self.dim, keep=["window_start"])
        voted = fr.vote_or_null(self.model, vecs, "vector")
        rows = voted.select(F.col("key.line_id").alias("line_id"), F.col("key.pos").alias("pos"), "window_start", "label")
        write_batch(rows, self.root, batch_id)


def stream_model_labels(spark: SparkSession, data_dir: str, bundle_path: str | None = None,
                        terms: Sequence[str] = DEFAULT_TERMS, out_dir: str | None = None) -> DataFrame:
    """Label each kept live topic line with the forest (class passed through, NULL without a known token)."""
    if bundle_path is None:
        from moodlens.plans.model_jobs import trained_bundle
        bundle_path = trained_bundle(spark, data_dir)
    out = out_dir or run_dir(spark, "stream_model_labels")
    lines = kept_topic_lines(table_stream(spark, data_dir), terms)
    handler = ForestLabeller(spark, bundle_path, load_stop_words(spark, data_dir), f"{out}/rows")
    run_stream(lines, handler, f"{out}/checkpoint")
    return read_all_batches(spark, f"{out}/rows", ROWS_SCHEMA).drop("batch_id")
