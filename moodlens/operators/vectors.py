"""Word vectors: validation, token lookup, document vectors and similarity.

A document vector is the mean of (vector + 1) over the token occurrences that
have a vector -- unknown tokens neither contribute nor enter the divisor, and
a document with no known token gets a NULL vector rather than NaNs. It is
computed as an equi-join of exploded tokens with the vector table followed by one partially aggregated
sum per dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.sources.tables import read_table


def as_doubles(vector: Column) -> Column:
    return vector.cast("array<double>")


def expected_dim(vectors: DataFrame) -> int | None:
    """The most common vector length (ties to the larger); None for an empty table."""
    row = (vectors.where(F.col("vector").isNotNull()).groupBy(F.size("vector").alias("n")).count()
           .orderBy(F.col("count").desc(), F.col("n").desc()).first())
    return None if row is None else int(row["n"])


def validate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame, int | None]:
    """(accepted word, vector<double>, dim), (quarantined word, reason), dim.

    A word is accepted when it is not NULL, occurs once, and its vector has
    the expected size with no NULL or NaN component.
    """
    dim = expected_dim(vectors)
    counted = vectors.withColumn("_n", F.count("*").over(Window.partitionBy("word")))
    vec = as_doubles(F.col("vector"))
    bad_component = F.exists(vec, lambda x: x.isNull() | F.isnan(x))
    reason = (F.when(F.col("word").isNull(), F.lit("null_word"))
              .when(F.col("_n") > 1, F.lit("repeated_word"))
              .when(F.col("vector").isNull(), F.lit("null_vector"))
              .when(F.size("vector") != F.lit(dim if dim is not None else -1), F.lit("wrong_size"))
              .when(bad_component, F.lit("bad_component")))
    marked = counted.withColumn("reject", reason)
    good = marked.where(F.col("reject").isNull()).select("word", vec.alias("vector"), F.lit(dim).cast("int").alias("dim"))
    bad = marked.where(F.col("reject").isNotNull()).select("word", "reject")
    return good, bad, dim


def vector_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored word vectors as (word, vector array<double>), without those of another size than most."""
    table = read_table(spark, data_dir, "word_vecs").select("word", as_doubles(F.col("vector")).alias("vector"))
    return table.where(F.size("vector") == F.lit(table_dim(spark, data_dir)))


def table_dim(spark: SparkSession, data_dir: str) -> int | None:
    """The expected vector size of the stored word vectors (memoized per session)."""
    from moodlens.operators.memo import remember
    return remember(spark, ("word_vecs_dim", data_dir), lambda: expected_dim(read_table(spark, data_dir, "word_vecs")))


def token_occurrences(docs: DataFrame, key: str, tokens: str = "tokens") -> DataFrame:
    """One row per token occurrence: key, pos, word (keys with no tokens give no row)."""
    return docs.select(key, F.posexplode(tokens).alias("pos", "word")).withColumn("pos", F.col("pos").cast("int"))


def join_vectors(occurrences: DataFrame, vectors: DataFrame) -> DataFrame:
    """Occurrences that have a vector, with it; unknown tokens drop out, repeats stay.

    `vectors` comes from vector_table or checked_vectors.
    """
    return occurrences.join(vectors.select("word", "vector"), "word", "inner")


def checked_vectors(vectors: DataFrame) -> DataFrame:
    """The lookup columns of a vector table; Spark picks the join by the table's size."""
    return vectors.select("word", "vector")


def document_vectors_of(docs: DataFrame, key: str, vectors: DataFrame, dim: int, shift: float = 1.0,
                        tokens: str = "tokens", keep: list[str] | None = None) -> DataFrame:
    """key, known (int), vector (array<double> or NULL) per row of `docs` (keys unique).

    Rows with no tokens or NULL tokens keep their key via an outer explode;
    the group-by on the key reuses the docs' partitioning when they were just
    grouped by that key. `vectors` comes from vector_table or checked_vectors.
    """
    keep = keep or []
    occ = docs.select(key, *keep, F.explode_outer(tokens).alias("word"))
    lookup = vectors.select("word", F.col("vector").alias("_vec"))
    joined = occ.join(lookup, "word", "left")
    sums = [F.sum(F.col("_vec")[i] + F.lit(shift)).alias(f"_d{i}") for i in range(dim)]
    agg = joined.groupBy(key, *keep).agg(F.count("_vec").cast("int").alias("known"), *sums)
    mean = F.array(*[F.col(f"_d{i}") / F.col("known") for i in range(dim)])
    return agg.select(key, *keep, "known", F.when(F.col("known") > 0, mean).alias("vector"))


def cosine_top_k(vectors: DataFrame, query: list[float], k: int, exclude_word: str | None = None) -> DataFrame:
    """rank, word, similarity of the k words most similar to `query` (zero vectors skipped)."""
    q = F.lit([float(x) for x in query])
    qnorm = sum(float(x) * float(x) for x in query) ** 0.5
    dot = F.aggregate(F.zip_with(F.col("vector"), q, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    norm = F.sqrt(F.aggregate(F.col("vector"), F.lit(0.0), lambda acc, x: acc + x * x))
    df = vectors.withColumn("_norm", norm).where(F.col("_norm") > 0)
    if exclude_word is not None:
        df = df.where(F.col("word") != F.lit(exclude_word))
    sim = df.select("word", (dot / (F.col("_norm") * F.lit(qnorm))).alias("similarity"))
    top = sim.orderBy(F.col("similarity").desc(), F.col("word").asc()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("similarity").desc(), F.col("word").asc()))
                      .cast("int").alias("rank"), "word", "similarity")
