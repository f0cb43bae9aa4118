"""Repeatable word vectors, retraining from the archive, held-out errors and the forest's use of dimensions."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from moodlens.operators.word2vec import fit_word2vec
from moodlens.plans import model_jobs, retraining
from moodlens.session import run_dir
from tests.oracle import duck


def test_parallel_runs_give_the_same_vectors(spark, sf001):
    first, second = [
        {r.word: r.vector for r in model_jobs.train_word_vectors(spark, sf001, num_partitions=3).collect()} for _ in range(2)]
    assert first == second and len(first) > 100
    other = {r.word: r.vector for r in model_jobs.train_word_vectors(spark, sf001, num_partitions=3, seed=5).collect()}
    assert other != first


def test_words_used_alike_get_close_vectors(spark):
    draw = np.random.default_rng(1)
    rows = [(i, [f"{'ab'[i % 2]}{k}" for k in draw.integers(0, 8, 9)]) for i in range(6000)]
    table = spark.createDataFrame(rows + [(-1, []), (-2, None), (-3, ["rare", None])], "id long, tokens array<string>")
    found = {r.word: np.array(r.vector) for r in fit_word2vec(table, ["id"], num_partitions=2).collect()}
    assert sorted(found) == sorted(f"{t}{k}" for t in "ab" for k in range(8))
    near = lambda a, b: found[a] @ found[b] / np.linalg.norm(found[a]) / np.linalg.norm(found[b])
    assert min(near("a0", f"a{k}") for k in range(1, 8)) > max(near("a0", f"b{k}") for k in range(8))
    assert fit_word2vec(table.limit(0), ["id"]).count() == 0


def test_retraining_counts_and_leaves_a_usable_model(spark, sf001):
    out = run_dir(spark, "retraining-test")
    # The stored vectors are no input: without their table the run works all the same.
    data = run_dir(spark, "retraining-data")
    for name in ("statuses", "polarity_lexicon", "modifier_words", "stop_words", "eval_files"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    row = retraining.retrain_from_archive(spark, data, out).first()
    want = duck(sf001).execute(retraining.RETRAINING_COUNTS_SQL).fetchone()
    assert (row.posts, row.positive, row.negative, row.neutral, row.vocabulary, row.n_train) == want
    assert 0 <= row.error_rate <= 1 and 0 <= row.n_unscored <= row.n_eval
    assert spark.read.parquet(f"{out}/sentences").count() == row.posts
    texts = spark.createDataFrame([(1, "kovra is good today"), (2, "")], "id int, text string")
    labels = {r.id: r.label for r in model_jobs.classify_texts(spark, sf001, texts, "id", "text", f"{out}/forest").collect()}
    assert labels[1] in (0, 1, 2) and labels[2] is None
    again = retraining.retrain_from_archive(spark, data, vectors_dir=f"{out}/vectors").first()
    assert again == row


def test_feature_gains_follow_the_saved_trees(spark, sf001):
    path = model_jobs.ForestRun(spark, sf001).path
    found = {r.feature: r for r in model_jobs.forest_feature_importance(spark, sf001, path).collect()}
    nodes = spark.read.parquet(f"{path}/trees").collect()
    assert sorted(found) == list(range(10))
    gains = dict.fromkeys(found, 0.0)
    for n in nodes:
        if not n.is_leaf:
            parts = [m for m in nodes if (m.tree_id, m.parent_id) == (n.tree_id, n.node_id)]
            assert sum(m.rows for m in parts) == pytest.approx(n.rows)
            gains[n.feature] += n.impurity - sum(m.impurity * m.rows for m in parts) / n.rows
    for feature, r in found.items():
        assert r.splits == sum(n.feature == feature for n in nodes)
        assert r.gain == pytest.approx(gains[feature]) and 0 <= r.gain <= r.splits * 2 / 3
