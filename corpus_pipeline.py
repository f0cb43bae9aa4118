"""The cleaning pipeline: documents in, token records for training out.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
as Parquet and read again before the next stage. All but the last return the
columns of documents. A row travels whole, as one struct, beside the columns
that a stage looks at, so no name that a stage adds can clash with one of its own.

Null texts fail the quality rules. Null languages, sources and ids are values
like others. An empty table passes through every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm import mixture, near_duplicates, phrases, quality, record_files
from moodlens.session import run_dir, shared_dir


def _wrapped(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *[docs[c] for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules or are outliers of their language and source."""
    shared_dir(spark)
    fitted = quality.fit_groups(quality.add_stats(docs, keep=["lang", "source"]).checkpoint())
    judged = quality.judge(quality.add_stats(_wrapped(docs, "text", "lang", "source"), keep=["row", "lang", "source"]), fitted)
    return judged.where("kept").select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once."""
    shared_dir(spark)
    # Ids may repeat with other texts: the text tells such rows apart.
    row = F.xxhash64(F.col("doc_id"), F.col("text"))
    named = docs.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row.alias("row")).alias("key"), "text")
    groups = near_duplicates.link_documents(named, key="key")
    first = groups.where("doc_id = component_id").select(F.col("doc_id.row").alias("_row")).distinct()
    return (_wrapped(docs, "doc_id", "text").select("row", row.alias("_row")).join(first, "_row")
            .dropDuplicates(["_row"]).select("row.*"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return phrases.find_items(_wrapped(docs, "text"), items, keep=["row"]).where("NOT contaminated").select("row.*")


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's share of the words: documents left out, taken whole, repeated or, at the edge, cut."""
    sized = mixture.count_words(_wrapped(docs, "doc_id", "source", "text"), keep=["row", "doc_id", "source", "text"])
    mixed = mixture.write_out_mix(mixture.mix_sources(sized, F.xxhash64(F.lit(7), "doc_id", "text")))
    cut = F.col("text") != F.col("row.text")
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.when(cut, length).otherwise(F.col("row.n_chars")))
    return mixed.select(row.alias("row")).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents' tokens to record files and return what the files hold."""
    out = run_dir(spark, "pipeline_records")
    record_files.write_records(docs, out, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return record_files.read_records(spark, out)


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_copies),
    ("mixing sources to target weights", mix_by_weight),
    ("token-ID / binary output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over a folder's documents, each written to the shared folder before the next reads it."""
    docs, out = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
