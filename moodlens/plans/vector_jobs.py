"""Batch jobs over word vectors: validation, lookups, document vectors, coverage, similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.text import tokenize
from moodlens.operators.statuses import canonical_archive
from moodlens.operators.vectors import (cosine_top_k, document_vectors_of, join_vectors, token_occurrences,
                                        validate_vectors, vector_table)
from moodlens.operators.vocab import load_stop_words
from moodlens.plans.archive import tokens_sql
from moodlens.plans.sql_parts import CANONICAL_STATUSES
from moodlens.sources.tables import read_table


def load_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated word vectors (word, vector<double>, dim); rejected words are left out."""
    good, _, _ = validate_vectors(read_table(spark, data_dir, "word_vecs"))
    return good


def word_vector_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows of the word-vector table with their reason."""
    _, bad, _ = validate_vectors(read_table(spark, data_dir, "word_vecs"))
    return bad


LOAD_WORD_VECTORS_SQL = """
WITH dims AS (SELECT len(vector) AS n, count(*) AS c FROM word_vecs WHERE vector IS NOT NULL GROUP BY 1),
d AS (SELECT n FROM dims ORDER BY c DESC, n DESC LIMIT 1),
counted AS (SELECT *, count(*) OVER (PARTITION BY word) AS k FROM word_vecs)
SELECT word, CAST(vector AS DOUBLE[]) AS vector, (SELECT n FROM d)::INT AS dim FROM counted
WHERE word IS NOT NULL AND k = 1 AND vector IS NOT NULL AND len(vector) = (SELECT n FROM d)
  AND NOT list_bool_or(list_transform(vector, lambda x: x IS NULL OR isnan(x)))
"""


def _status_tokens(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    stops = load_stop_words(spark, data_dir)
    canon = canonical_archive(spark, data_dir, ["full_text", *(extra or [])])
    return canon.select("id_str", *(extra or []), tokenize(F.col("full_text"), stops).alias("tokens"))


def join_token_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token occurrence of each status that has a word vector, with the vector."""
    occ = token_occurrences(_status_tokens(spark, data_dir), "id_str")
    return join_vectors(occ, vector_table(spark, data_dir)).select("id_str", "pos", "word", "vector")


_TOKENS = f"""
WITH {CANONICAL_STATUSES},
sw AS (SELECT list(word) AS stops FROM stop_words),
toks AS (SELECT id_str, lang, CASE WHEN full_text IS NULL THEN NULL ELSE {tokens_sql('full_text')} END AS tokens
         FROM canon, sw),
occ AS (SELECT id_str, lang, unnest(generate_series(0, len(tokens) - 1))::INT AS pos, tokens FROM toks),
occw AS (SELECT id_str, lang, pos, tokens[pos + 1] AS word FROM occ)
"""

JOIN_TOKEN_VECTORS_SQL = _TOKENS + """
SELECT o.id_str, o.pos, o.word, CAST(v.vector AS DOUBLE[]) AS vector FROM occw o JOIN word_vecs v ON v.word = o.word
"""


def document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of (vector + 1) over each status's known token occurrences; NULL when none is known."""
    vectors, dim = _vectors_and_dim(spark, data_dir)
    docs = _status_tokens(spark, data_dir)
    return document_vectors_of(docs, "id_str", vectors, dim)


def _vectors_and_dim(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    from moodlens.operators.vectors import table_dim
    vectors = vector_table(spark, data_dir)
    dim = table_dim(spark, data_dir)
    if dim is None:
        raise ValueError("the word-vector table is empty")
    return vectors, dim


DOCUMENT_VECTORS_SQL = _TOKENS + """
, hits AS (SELECT o.id_str, CAST(v.vector AS DOUBLE[]) AS vec FROM occw o JOIN word_vecs v ON v.word = o.word),
dims AS (SELECT id_str, unnest(generate_series(1, len(vec))) AS d, vec FROM hits),
per_dim AS (SELECT id_str, d, sum(vec[d] + 1) AS s, count(*) AS n FROM dims GROUP BY ALL),
vecs AS (SELECT id_str, max(n)::INT AS known, list(s / n ORDER BY d) AS vector FROM per_dim GROUP BY 1)
SELECT t.id_str, coalesce(v.known, 0)::INT AS known, v.vector FROM toks t LEFT JOIN vecs v USING (id_str)
"""


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: statuses, token occurrences, known occurrences, statuses with no known token,
    and distinct tokens without a vector."""
    vectors, dim = _vectors_and_dim(spark, data_dir)
    docs = _status_tokens(spark, data_dir, ["lang"])
    per_doc = document_vectors_of(docs.withColumn("_ntok", F.coalesce(F.size("tokens"), F.lit(0))), "id_str",
                                  vectors, 1, keep=["lang", "_ntok"])
    per_lang = per_doc.groupBy("lang").agg(
        F.count("*").alias("posts"), F.sum("_ntok").cast("bigint").alias("tokens"),
        F.sum("known").cast("bigint").alias("known_tokens"),
        F.count_if(F.col("known") == 0).alias("empty_docs"))
    unknown = (docs.select("lang", F.explode("tokens").alias("word"))
               .join(vectors.select("word"), "word", "left_anti")
               .groupBy("lang").agg(F.count_distinct("word").alias("distinct_unknown")))
    out = per_lang.join(unknown, per_lang["lang"].eqNullSafe(unknown["lang"]), "left").drop(unknown["lang"])
    return out.select("lang", "posts", "tokens", "known_tokens", "empty_docs",
                      F.coalesce("distinct_unknown", F.lit(0).cast("bigint")).alias("distinct_unknown"))


VOCABULARY_COVERAGE_SQL = _TOKENS + """
, known AS (SELECT o.id_str, count(*) AS k FROM occw o JOIN word_vecs v ON v.word = o.word GROUP BY 1),
unk AS (SELECT lang, count(DISTINCT o.word) AS u FROM occw o WHERE NOT EXISTS (SELECT 1 FROM word_vecs v WHERE v.word = o.word) GROUP BY 1),
per AS (SELECT t.id_str, t.lang, coalesce(len(t.tokens), 0) AS ntok, coalesce(k.k, 0) AS k FROM toks t LEFT JOIN known k USING (id_str))
SELECT p.lang, count(*)::BIGINT AS posts, sum(ntok)::BIGINT AS tokens, sum(k)::BIGINT AS known_tokens,
       count(*) FILTER (WHERE k = 0)::BIGINT AS empty_docs, coalesce(any_value(unk.u), 0)::BIGINT AS distinct_unknown
FROM per p LEFT JOIN unk ON p.lang IS NOT DISTINCT FROM unk.lang GROUP BY p.lang
"""


def similar_words(spark: SparkSession, data_dir: str, word: str = "good", k: int = 5) -> DataFrame:
    """The k words closest by cosine similarity to `word` (itself excluded); empty if it has no vector."""
    vectors = vector_table(spark, data_dir).where(F.col("vector").isNotNull())
    row = vectors.where(F.col("word") == F.lit(word)).select("vector").first()
    if row is None or not row[0] or not any(x for x in row[0]):
        return spark.createDataFrame([], "rank int, word string, similarity double")
    return cosine_top_k(vectors, list(row[0]), k, exclude_word=word)


SIMILAR_WORDS_SQL = """
WITH q AS (SELECT CAST(vector AS DOUBLE[]) AS qv FROM word_vecs WHERE word = 'good' LIMIT 1),
s AS (SELECT word, list_dot_product(CAST(vector AS DOUBLE[]), qv) /
        (sqrt(list_dot_product(CAST(vector AS DOUBLE[]), CAST(vector AS DOUBLE[]))) * sqrt(list_dot_product(qv, qv))) AS similarity
      FROM word_vecs, q WHERE word <> 'good' AND list_dot_product(CAST(vector AS DOUBLE[]), CAST(vector AS DOUBLE[])) > 0)
SELECT row_number() OVER (ORDER BY similarity DESC, word)::INT AS rank, word, similarity FROM s
ORDER BY similarity DESC, word LIMIT 5
"""
