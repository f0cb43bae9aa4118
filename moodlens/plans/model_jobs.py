"""Model jobs: word vectors, the forest, batch and typed-text prediction, evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.classes import class_name
from moodlens.functions.text import split_lines, tokenize, trim_unicode, utf8_prefix
from moodlens.operators import forest as fr
from moodlens.operators.memo import remember, store
from moodlens.operators.vectors import checked_vectors, document_vectors_of, expected_dim, vector_table
from moodlens.operators.vocab import load_stop_words
from moodlens.operators.word2vec import DEFAULT_SEED as W2V_SEED
from moodlens.operators.word2vec import WORD2VEC_SETTINGS, fit_word2vec, read_vectors, save_vectors
from moodlens.plans.records import REQUEST_BYTE_LIMIT, labelled_features, scan_eval_json
from moodlens.session import run_dir
from moodlens.sources.tables import read_table


def corpus_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenized non-blank corpus lines (values split at line feeds)."""
    stops = load_stop_words(spark, data_dir)
    lines = read_table(spark, data_dir, "corpus_lines").select(
        "file_name", "line_no", F.posexplode(split_lines(F.col("value"))).alias("pos", "line"))
    lines = lines.where(trim_unicode(F.col("line")) != F.lit(""))
    return lines.select("file_name", "line_no", "pos", tokenize(F.col("line"), stops).alias("tokens"))


def train_word_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = W2V_SEED,
                       num_partitions: int | None = None) -> DataFrame:
    """Fit size-10 word vectors on the tokenized corpus and save them; returns the saved table.

    The same corpus, seed and number of partitions give the same vectors.
    """
    vectors = fit_word2vec(corpus_sentences(spark, data_dir), ["file_name", "line_no", "pos"], seed=seed, num_partitions=num_partitions)
    return read_vectors(spark, save_vectors(vectors, out_dir or run_dir(spark, "word2vec")))


# ---------------------------------------------------------------- forest

class ForestRun:
    """A forest trained on labelled records and word vectors, saved as a bundle with both.

    By default the records and vectors are those of the data folder's
    `trainset_cells` and `word_vecs`; `features` (row_key, label, features) and the
    `vectors` they were made with replace them.
    """

    def __init__(self, spark: SparkSession, data_dir: str, seed: int = fr.DEFAULT_SEED, bundle_dir: str | None = None,
                 features: DataFrame | None = None, vectors: DataFrame | None = None, settings: dict | None = None):
        self.spark = spark
        self.data_dir = data_dir
        # Features are written once below the shared folder and read back: the fit, the
        # evaluations and the returned tables all read that copy, and nothing stays cached.
        fresh = labelled_features(spark, data_dir) if features is None else features
        staged = run_dir(spark, "forest_features")
        fresh.write.mode("errorifexists").parquet(staged)
        self.features = spark.read.schema(fresh.schema).parquet(staged)
        settings = {**fr.FOREST_SETTINGS, **(settings or {})}
        self.model = fr.fit_forest(self.features, seed, settings)
        self.path = bundle_dir or run_dir(spark, "forest")
        fr.save_bundle(spark, self.model, vector_table(spark, data_dir) if vectors is None else vectors, self.path,
                       {**settings, "seed": seed, "word2vec": WORD2VEC_SETTINGS})
        if features is None and settings == fr.FOREST_SETTINGS:
            store(spark, ("forest", data_dir, seed), self.path)


def trained_bundle(spark: SparkSession, data_dir: str, seed: int = fr.DEFAULT_SEED) -> str:
    """The session's saved forest bundle for this data folder and seed, trained on first use.

    Prediction jobs load this bundle once instead of retraining; the training
    jobs (train_forest, train_and_evaluate, forest_roundtrip) always fit anew
    and register their bundle here.
    """
    return remember(spark, ("forest", data_dir, seed), lambda: ForestRun(spark, data_dir, seed).path)


def _features_for(spark: SparkSession, data_dir: str, docs: DataFrame, key: str, vectors: DataFrame,
                  text: str = "text", keep: list[str] | None = None, dim: int | None = None) -> DataFrame:
    stops = load_stop_words(spark, data_dir)
    dim = dim if dim is not None else expected_dim(vectors)
    toks = docs.select(key, *(keep or []), tokenize(F.col(text), stops).alias("tokens"))
    return document_vectors_of(toks, key, vectors, dim, keep=keep)


def train_forest(spark: SparkSession, data_dir: str, seed: int = fr.DEFAULT_SEED) -> DataFrame:
    """Fit the forest; one row per tree: depth, node count and the forest's training accuracy."""
    run = ForestRun(spark, data_dir, seed)
    acc = fr.vote(run.model, run.features.withColumnRenamed("label", "truth")) \
        .agg(F.avg((F.col("label") == F.col("truth").cast("int")).cast("double"))).first()[0]
    trees = spark.read.parquet(f"{run.path}/trees")
    return (trees.groupBy("tree_id").agg(F.max("depth").alias("depth"), F.count("*").cast("int").alias("nodes"))
            .withColumn("train_accuracy", F.lit(float(acc)).cast("double")))


def forest_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Predictions of the trained forest and of its saved-and-reloaded copy on the training rows."""
    run = ForestRun(spark, data_dir, bundle_dir=path)
    reloaded, _, _ = fr.load_bundle(spark, run.path)
    before = fr.vote(run.model, run.features).select("row_key", F.col("label").alias("before"))
    after = fr.vote(reloaded, run.features).select("row_key", F.col("label").alias("after"))
    return before.join(after, "row_key")


def describe_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split and leaf of the trained forest, from the saved model."""
    return spark.read.parquet(f"{trained_bundle(spark, data_dir)}/trees").select(*fr.NODE_COLUMNS)


def forest_feature_importance(spark: SparkSession, data_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Per dimension of the document vectors: how many nodes of the saved forest split on it, and their total gain."""
    path = bundle_path or trained_bundle(spark, data_dir)
    model, _, _ = fr.load_bundle(spark, path)
    return fr.feature_gains(spark.read.parquet(f"{path}/trees"), model.numFeatures)


def predict_batch(spark: SparkSession, data_dir: str, rule: str = "majority") -> DataFrame:
    """Classes of the archive's document vectors by majority of tree votes (or, with
    rule="average", by mean tree probability); NULL vectors give NULL votes and label."""
    from moodlens.plans.vector_jobs import document_vectors
    model, _, _ = fr.load_bundle(spark, trained_bundle(spark, data_dir))
    docs = document_vectors(spark, data_dir)
    return fr.vote_or_null(model, docs, "vector", rule).select("id_str", "votes", "label")


def _evaluation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return (scan_eval_json(spark, data_dir).where(F.col("label").isNotNull() & F.col("text").isNotNull())
            .select("file_name", "pos", "label", "text"))


def evaluate_bundle(spark: SparkSession, data_dir: str, bundle_path: str) -> DataFrame:
    """Evaluation rows with `predicted` from the reloaded bundle (NULL when no token has a vector)."""
    model, vectors, _ = fr.load_bundle(spark, bundle_path)
    vectors = checked_vectors(vectors)
    rows = _evaluation_rows(spark, data_dir).withColumn("key", F.struct("file_name", "pos"))
    vecs = _features_for(spark, data_dir, rows, "key", vectors, keep=["label"])
    voted = fr.vote_or_null(model, vecs.withColumnRenamed("label", "truth"), "vector")
    return voted.select(F.col("key.file_name").alias("file_name"), F.col("key.pos").alias("pos"),
                        F.col("truth").alias("label"), F.col("label").alias("predicted"))


def pair_labels_predictions(spark: SparkSession, data_dir: str, seed: int = fr.DEFAULT_SEED) -> DataFrame:
    """Each evaluation row's true class beside its own prediction, paired by position (never by text)."""
    return evaluate_bundle(spark, data_dir, trained_bundle(spark, data_dir, seed))


def train_and_evaluate(spark: SparkSession, data_dir: str, seed: int = fr.DEFAULT_SEED) -> DataFrame:
    """Train and save the forest, reload it, and report its error rate on the evaluation files."""
    run = ForestRun(spark, data_dir, seed)
    return error_summary(evaluate_bundle(spark, data_dir, run.path), run.features.count())


def error_summary(evaluated: DataFrame, n_train: int) -> DataFrame:
    """One row: n_train, n_eval, n_unscored and the error rate over the scored rows of evaluate_bundle."""
    return evaluated.agg(
        F.lit(n_train).cast("bigint").alias("n_train"), F.count("*").alias("n_eval"),
        F.count_if(F.col("predicted").isNull()).alias("n_unscored"),
        F.coalesce(F.try_divide(F.count_if(F.col("predicted").isNotNull() & (F.col("predicted") != F.col("label"))),
                                F.count("predicted")), F.lit(0.0)).cast("double").alias("error_rate"))


def confusion_matrix(spark: SparkSession, data_dir: str, seed: int = fr.DEFAULT_SEED) -> DataFrame:
    """Evaluation rows per (true class, predicted class) pair."""
    ev = evaluate_bundle(spark, data_dir, trained_bundle(spark, data_dir, seed))
    return ev.groupBy("label", "predicted").agg(F.count("*").alias("rows"))


def classify_texts(spark: SparkSession, data_dir: str, docs: DataFrame, key: str, text: str,
                   bundle_path: str, keep: list[str] | None = None) -> DataFrame:
    """Classify free texts with a saved bundle: key, *keep, label, name (NULL without a known token)."""
    model, vectors, _ = fr.load_bundle(spark, bundle_path)
    vecs = _features_for(spark, data_dir, docs, key, checked_vectors(vectors), text=text, keep=keep)
    voted = fr.vote_or_null(model, vecs, "vector")
    return voted.select(key, *(keep or []), "label", class_name(F.col("label")).alias("name"))


def predict_text(spark: SparkSession, data_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Classify typed requests (cut to 1,000 UTF-8 bytes) as neutral, positive or negative."""
    if bundle_path is None:
        bundle_path = trained_bundle(spark, data_dir)
    req = read_table(spark, data_dir, "predict_requests").select(
        "request_id", utf8_prefix(F.col("input_txt"), REQUEST_BYTE_LIMIT).alias("text"))
    return classify_texts(spark, data_dir, req, "request_id", "text", bundle_path)
