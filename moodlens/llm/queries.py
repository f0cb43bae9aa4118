"""Ready jobs over a folder of tables: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm import (filter_audit, html_text, interpolation, languages, licenses, mixture, near_duplicates, phrases,
                          quality, record_files, token_counts, toxicity, vector_codes)
from moodlens.session import run_dir, shared_dir


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """How many words of each document a mix of all sources, weighted 1, 2, 3 in turn, takes."""
    shared_dir(spark)
    docs = _read(spark, folder, "documents").select(
        "doc_id", "source", "text", F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"))
    # The narrow table is read several times, the texts once.
    sized = mixture.count_words(docs, keep=["doc_id", "source", "key"]).checkpoint()
    return mixture.mix_sources(sized, F.col("key")).select("doc_id", "source", "size", "source_size", "target", "taken")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and SentencePiece tokens of every document, and whether it exceeds a 4,096-token window."""
    return token_counts.count_tokens(_read(spark, folder, "documents"), _vocabulary("piece_bpe_32k.model", tokenizers),
                                     keep=["doc_id"])


def token_records(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document's byte-level BPE ids to record files and return what they hold when read back."""
    out = run_dir(spark, "token_records")
    record_files.write_records(_read(spark, folder, "documents"), out, _vocabulary("byte_bpe_50k.json", tokenizers))
    return record_files.read_records(spark, out)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the statistics they were judged by."""
    shared_dir(spark)
    stats = quality.add_stats(_read(spark, folder, "documents"), keep=["doc_id", "lang", "source"]).checkpoint()
    return quality.judge(stats, quality.fit_groups(stats)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(_read(spark, folder, "pages"), keep=["page_id", "url"])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one document in four, by a hash of its id, is held out from learning."""
    shared_dir(spark)
    part = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4))
    docs = _read(spark, folder, "documents")
    labels = _read(spark, folder, "labels").where(part != 2).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxicity.learn(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), "score", "predicted")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in every document."""
    return licenses.scan_licenses(_read(spark, folder, "documents"), keep=["doc_id"])


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = phrases.find_items(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("found_items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "found_items"), 256).alias("items_sha256"), "contaminated")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    shared_dir(spark)
    return near_duplicates.link_documents(_read(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of every document; one document in seven, by a hash of its id, is held out from learning."""
    shared_dir(spark)
    part = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7))
    role = (F.when(part == 2, interpolation.HELD_OUT).when(part == 3, interpolation.DELETED).otherwise(interpolation.TRAINED))
    return interpolation.score_texts(_read(spark, folder, "documents"), role).select(
        "doc_id", (F.col("role") == interpolation.HELD_OUT).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; one document in five, by a hash of its id, is held out from learning."""
    shared_dir(spark)
    docs = _read(spark, folder, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))
    model = languages.learn(docs.where(~held_out))
    return languages.predict(docs.select("doc_id", "text"), model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four bytes, with its squared error and that of all embeddings with the same label."""
    shared_dir(spark)
    coded, books = vector_codes.compress_vectors(_read(spark, folder, "embeddings"), keep=["vec_id", "label"])
    coded = coded.checkpoint()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.describe_codebooks(books)).alias("codebooks_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove at each place of every order, for each language."""
    shared_dir(spark)
    return filter_audit.audit(filter_audit.failed_filters(_read(spark, folder, "documents")), _read(spark, folder, "labels"))
