"""Word vectors from tokenized sentences, trained in parallel and repeatable.

Skip-gram with negative samples: a word's vector learns to tell the words around
it from words drawn at random. Sentences are dealt to a fixed number of slices by a
hash of their keys, so copies of one sentence spread over all slices. Each slice is
read once, batch by batch, and starts from the same vectors. A word's final vector
is the mean of what the slices learned, weighted by how often each met the word.

Spark's own Word2Vec gives other vectors on every parallel run, as its tasks write
to shared arrays. Here nothing depends on timing: the vocabulary, slices and their
order follow from the data, and sums are kept in whole numbers. The same rows, seed
and number of slices give the same vectors on any cluster.

The vocabulary travels through the driver, as it does in Spark's trainer. It holds
the words seen at least min_count times; raise that for very large corpora.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Word-vector settings: size 10, minimum count 5, window 5, learning rate 0.025, one iteration.
WORD2VEC_SETTINGS = {"vector_size": 10, "min_count": 5, "window": 5, "step_size": 0.025, "max_iter": 1}
DEFAULT_SEED = 11
#: Random words that each pair of neighbours is told from.
NEGATIVES = 5
#: Tokens whose pairs are learned at once; so few that a frequent word can't run away.
BLOCK = 64
#: Random words that a block's pairs share, and blocks that are prepared at a time.
SHARED, BLOCKS = 32, 64
#: Sums over slices are exact in units of 2**-UNIT_BITS.
UNIT_BITS = 24
_STEPS = np.delete(np.arange(-WORD2VEC_SETTINGS["window"], WORD2VEC_SETTINGS["window"] + 1), WORD2VEC_SETTINGS["window"])


def count_words(sentences: DataFrame, tokens: str = "tokens", min_count: int = WORD2VEC_SETTINGS["min_count"]) -> DataFrame:
    """(word, n) of the words that occur at least `min_count` times."""
    words = sentences.select(F.explode(tokens).alias("word")).where("word IS NOT NULL")
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def fit_word2vec(sentences: DataFrame, keys: list[str], tokens: str = "tokens", seed: int = DEFAULT_SEED,
                 num_partitions: int | None = None) -> DataFrame:
    """(word, vector array<float>) for the frequent words of an array<string> column.

    `keys` tell sentences apart. `num_partitions` is the number of slices (None: the
    session's default parallelism).
    """
    s, spark = WORD2VEC_SETTINGS, sentences.sparkSession
    slices = num_partitions or max(1, spark.sparkContext.defaultParallelism)
    vocabulary = count_words(sentences, tokens).orderBy(F.desc("n"), "word").toPandas()
    start = ((np.random.default_rng(seed).random((len(vocabulary), s["vector_size"])) - 0.5) / s["vector_size"]).astype(np.float32)
    starts = spark.createDataFrame(
        [(w, i, v) for i, (w, v) in enumerate(zip(vocabulary["word"], start.tolist()))], "word string, id int, start array<float>")
    if not len(vocabulary):
        return starts.select("word", F.col("start").alias("vector"))
    hashed = sentences.select(F.xxhash64(F.lit(seed), *keys).alias("_hash"), F.col(tokens).alias("tokens")).where("size(tokens) > 1")
    dealt = hashed.withColumn("_slice", F.pmod("_hash", F.lit(slices)).cast("int"))
    # One task may get several slices, one after the other; a slice never spans tasks.
    ordered = dealt.repartition(slices, "_slice").sortWithinPartitions("_slice", "_hash", "tokens").select("_slice", "tokens")
    train = _train_slices(pa.array(vocabulary["word"], pa.string()), vocabulary["n"].to_numpy(), start, seed, slices)
    learned = ordered.mapInArrow(train, "id int, uses long, total array<long>")
    sums = learned.groupBy("id").agg(F.sum("uses").alias("uses"), *[
        F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"t{i}") for i in range(s["vector_size"])])
    unit = F.col("uses").cast("double") * F.lit(float(1 << UNIT_BITS))
    vector = F.array(*[(F.col(f"t{i}").cast("double") / unit).cast("float") for i in range(s["vector_size"])])
    return starts.join(sums.select("id", vector.alias("vector")), "id", "left").select("word", F.coalesce("vector", "start").alias("vector"))


def _train_slices(words: pa.Array, counts: np.ndarray, start: np.ndarray, seed: int, slices: int):
    # Frequent words are drawn as negatives less than in proportion.
    chance = np.cumsum(counts ** 0.75)
    chance /= chance[-1]
    tokens_a_slice = counts.sum() / slices

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in filter(len, batches):
            numbers = batch.column("_slice").to_numpy()
            cuts = np.flatnonzero(np.diff(numbers)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(numbers)]):
                if current is None or current.number != numbers[lo]:
                    if current is not None:
                        yield current.result()
                    current = _Slice(int(numbers[lo]), start, chance, seed, tokens_a_slice)
                sentences = batch.column("tokens").slice(lo, hi - lo)
                ids = pc.fill_null(pc.index_in(sentences.flatten(), value_set=words), -1).to_numpy()
                current.learn(ids, np.repeat(np.arange(hi - lo), pc.list_value_length(sentences).to_numpy()))
        if current is not None:
            yield current.result()

    return run


class _Slice:
    """The vectors of one slice while it learns."""

    def __init__(self, number: int, start: np.ndarray, chance: np.ndarray, seed: int, expected: float):
        self.number, self.chance, self.expected, self.seen = number, chance, expected, 0
        self.vectors, self.contexts = start.copy(), np.zeros_like(start)
        self.uses = np.zeros(len(start), np.int64)
        self.draw = np.random.default_rng([seed, number])

    def learn(self, ids: np.ndarray, sentence: np.ndarray) -> None:
        known = ids >= 0
        ids, sentence = ids[known], sentence[known]
        for lo in range(0, len(ids), BLOCK * BLOCKS):
            self._learn_blocks(ids, sentence, lo, min(lo + BLOCK * BLOCKS, len(ids)))

    def _learn_blocks(self, ids: np.ndarray, sentence: np.ndarray, lo: int, hi: int) -> None:
        """Learn from the tokens lo to hi, block by block; all that doesn't depend on the vectors is found beforehand."""
        window, rate = WORD2VEC_SETTINGS["window"], WORD2VEC_SETTINGS["step_size"]
        n = -(-(hi - lo) // BLOCK)
        at = lo + np.arange(n * BLOCK).reshape(n, BLOCK)
        near = at[:, :, None] + _STEPS
        # Each word looks at a random part of its window, so close neighbours count more.
        reach = self.draw.integers(1, window + 1, at.shape)
        inside = (np.abs(_STEPS) <= reach[:, :, None]) & (near >= 0) & (near < len(ids)) & (at < hi)[:, :, None]
        at, near = np.minimum(at, len(ids) - 1), np.clip(near, 0, len(ids) - 1)
        inside &= sentence[near] == sentence[at][:, :, None]
        around = np.clip(lo + np.arange(n)[:, None] * BLOCK + np.arange(-window, BLOCK + window), 0, len(ids) - 1)
        pairs = np.zeros((n, BLOCK, around.shape[1]), np.float32)
        pairs[:, np.arange(BLOCK)[:, None], np.arange(BLOCK)[:, None] + window + _STEPS] = inside
        # The pairs of a block share the words that they are told from, each with its part of the weight.
        others = np.minimum(np.searchsorted(self.chance, self.draw.random((n, SHARED))), len(self.chance) - 1)
        words, contexts = ids[at], np.concatenate([ids[around], others], axis=1)
        # A negative that is the true neighbour says nothing.
        same = (ids[around].astype(np.int32)[:, :, None] == others.astype(np.int32)[:, None, :]).astype(np.float32)
        met = inside.sum(axis=2)
        rates = np.maximum(rate * (1 - (self.seen + np.arange(n) * BLOCK) / self.expected), rate * 1e-4).astype(np.float32)
        half = np.empty((n, BLOCK, contexts.shape[1]), np.float32)
        half[:, :, :-SHARED] = pairs
        half[:, :, -SHARED:] = (met[:, :, None].astype(np.float32) - pairs @ same) * np.float32(NEGATIVES / SHARED)
        half *= rates[:, None, None] / 2
        # A pair's error is its truth less its guess, (1 + tanh(x y / 2)) / 2.
        sign = np.where(np.arange(contexts.shape[1]) < around.shape[1], np.float32(1), np.float32(-1))
        for word, context, part in zip(words, contexts, half):
            x, y = self.vectors.take(word, 0), self.contexts.take(context, 0)
            error = np.tanh((x * np.float32(0.5)) @ y.T)
            np.subtract(sign, error, out=error)
            error *= part
            np.add.at(self.vectors, word, error @ y)
            np.add.at(self.contexts, context, error.T @ x)
        np.add.at(self.uses, words.ravel(), met.ravel())
        self.seen += hi - lo

    def result(self) -> pa.RecordBatch:
        used = np.flatnonzero(self.uses)
        whole = np.rint(self.vectors[used].astype(np.float64) * (1 << UNIT_BITS)).astype(np.int64) * self.uses[used][:, None]
        return pa.RecordBatch.from_pydict({"id": pa.array(used.astype(np.int32)), "uses": pa.array(self.uses[used]),
                                           "total": pa.array(list(whole), pa.list_(pa.int64()))})


def save_vectors(vectors: DataFrame, path: str) -> str:
    """Write a table (word, vector) to a new folder, which read_vectors and the forest jobs take."""
    vectors.select("word", "vector").write.mode("errorifexists").parquet(path)
    return path


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("word string, vector array<float>").parquet(path)
