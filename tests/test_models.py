"""Forest and vector checks: laws, not fitted weights."""

import pytest
from pyspark.sql import functions as F
from moodlens.plans import model_jobs


@pytest.fixture(scope="module")
def run(spark, sf001):
    return model_jobs.ForestRun(spark, sf001)


def test_tree_table_laws(spark, run):
    nodes = spark.read.parquet(f"{run.path}/trees")
    assert sorted(r.tree_id for r in nodes.select("tree_id").distinct().collect()) == [0, 1, 2]
    assert nodes.agg(F.max("depth")).first()[0] <= 4
    children = nodes.where(F.col("parent_id").isNotNull()).groupBy("tree_id", "parent_id").count()
    inner = nodes.where(~F.col("is_leaf")).count()
    assert children.count() == inner and children.where(F.col("count") != 2).count() == 0


def test_word_vectors_cover_frequent_tokens(spark, sf001):
    import math
    out = model_jobs.train_word_vectors(spark, sf001, num_partitions=2)
    got = {r.word: r.vector for r in out.collect()}
    counts = (model_jobs.corpus_sentences(spark, sf001).select(F.explode("tokens").alias("w"))
              .groupBy("w").count().where("count >= 5"))
    assert set(got) == {r.w for r in counts.collect()}
    assert all(len(v) == 10 and all(math.isfinite(x) for x in v) for v in got.values())
