"""The sentiment model rebuilt from the collected archive in one run.

Each stage writes what the next one reads, so a run leaves its posts, labelled
records, word vectors and forest behind, and a stage can be given artefacts of
another run instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.classes import recode
from moodlens.functions.text import cleanse, letters_only, tokenize
from moodlens.operators import forest as fr
from moodlens.operators.compute import with_computed
from moodlens.operators.lexicon import load_lexicon
from moodlens.operators.snapshots import write_snapshot
from moodlens.operators.statuses import canonical_archive, history_text, non_empty
from moodlens.operators.vocab import load_stop_words
from moodlens.operators.word2vec import DEFAULT_SEED as W2V_SEED
from moodlens.operators.word2vec import WORD2VEC_SETTINGS, count_words, fit_word2vec, read_vectors, save_vectors
from moodlens.plans.archive import tokens_sql
from moodlens.plans.cells import label_posts, record_cells
from moodlens.plans.model_jobs import ForestRun, error_summary, evaluate_bundle
from moodlens.plans.records import record_features
from moodlens.plans.sql_parts import CANONICAL_STATUSES, CLEANSE, HISTORY_TEXT, lexicon_scores
from moodlens.session import run_dir


def archive_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, value): each archived status's cleansed text; empty ones are left out."""
    posts = canonical_archive(spark, data_dir, ["full_text", "retweeted_status"]).select("id_str", history_text().alias("raw"))
    return with_computed(posts, "value", cleanse(F.col("raw"))).where(non_empty(F.col("value"))).select(F.col("id_str").alias("id"), "value")


def retrain_from_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None, vectors_dir: str | None = None,
                         seed: int = fr.DEFAULT_SEED, word_seed: int = W2V_SEED, num_partitions: int | None = None) -> DataFrame:
    """Cleanse and label the archive, fit word vectors, train the forest on them and evaluate it; one row of figures.

    `out_dir` receives posts, their tokens, the training table, the vectors and the forest bundle,
    which the prediction jobs take. `vectors_dir` names saved vectors to train the
    forest on instead of new ones.
    """
    out, stops = out_dir or run_dir(spark, "retraining"), load_stop_words(spark, data_dir)

    archive_posts(spark, data_dir).write.parquet(f"{out}/posts")
    posts = spark.read.schema("id string, value string").parquet(f"{out}/posts")
    label_posts(posts, load_lexicon(spark, data_dir)).write.parquet(f"{out}/records")
    records = spark.read.schema("id string, polarity int, text string, json string").parquet(f"{out}/records")
    write_snapshot(record_cells(records), f"{out}/training_table")

    # Tokens are counted, learned from and counted again: each post is tokenized once.
    posts.select("id", tokenize(F.col("value"), stops).alias("tokens")).write.parquet(f"{out}/sentences")
    sentences = spark.read.schema("id string, tokens array<string>").parquet(f"{out}/sentences")
    if vectors_dir is None:
        vectors_dir = save_vectors(fit_word2vec(sentences, ["id"], seed=word_seed, num_partitions=num_partitions), f"{out}/vectors")
    vectors = read_vectors(spark, vectors_dir)
    labelled = records.select(F.col("id").alias("row_key"), recode(F.col("polarity"), "positive_first").alias("label"), "text")
    run = ForestRun(spark, data_dir, seed, f"{out}/forest", record_features(labelled, stops, vectors, WORD2VEC_SETTINGS["vector_size"]), vectors)

    counts = records.agg(*[F.count_if(F.col("polarity") == code).alias(name)
                           for name, code in (("positive", 0), ("negative", 2), ("neutral", 1))]).first().asDict()
    figures = {"posts": posts.count(), **counts, "vocabulary": count_words(sentences).count()}
    errors = error_summary(evaluate_bundle(spark, data_dir, run.path), run.features.count())
    return errors.select(*[F.lit(n).cast("bigint").alias(name) for name, n in figures.items()], *errors.columns)


# DuckDB statement of the figures that no model decides.
RETRAINING_COUNTS_SQL = f"""WITH {CANONICAL_STATUSES},
posts AS (SELECT id_str AS id, {CLEANSE.format(text=f'({HISTORY_TEXT})')} AS value FROM canon),
full_posts AS (SELECT * FROM posts WHERE value <> ''),
clean AS (SELECT id, array_to_string(list_filter(list_transform(regexp_extract_all(value, '[A-Za-z]+'),
                 lambda x: lower(x)), lambda w: NOT regexp_matches(w, '^x.?$')), ' ') AS text FROM full_posts),
kept AS (SELECT * FROM clean WHERE text <> ''),{lexicon_scores('kept', 'id', 'text')},
sw AS (SELECT list(word) AS stops FROM stop_words),
vocabulary AS (SELECT t FROM (SELECT unnest({tokens_sql('value')}) AS t FROM full_posts, sw) GROUP BY t HAVING count(*) >= 5),
trained AS (SELECT DISTINCT id FROM (SELECT id, unnest({tokens_sql('text')}) AS t FROM kept, sw) SEMI JOIN vocabulary USING (t))
SELECT (SELECT count(*) FROM full_posts), count(*) FILTER (WHERE label = 1), count(*) FILTER (WHERE label = 2),
       count(*) FILTER (WHERE label = 0), (SELECT count(*) FROM vocabulary), (SELECT count(*) FROM trained)
FROM scores
"""
