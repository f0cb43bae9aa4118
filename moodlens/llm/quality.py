"""Quality rules: reject texts whose statistics lie far from those of their language and source.

Fixed rules come first (too short, or mostly repeated). The other documents are
judged against each other: four shape statistics make a vector, and a minimum
covariance determinant (MCD) estimate for each language and source tells where
the bulk of its documents lies. Junk can't drag that estimate along, since only
the most central half of a group enters it. A document is rejected when its
squared Mahalanobis distance exceeds the 1 - 1e-6 quantile of the chi-squared
distribution.

Few documents make a poor estimate. So each group is estimated as if it also held
PRIOR typical documents of its language, and each language as if it held PRIOR
documents of all languages. That decides for a source with three documents and
vanishes in one with thousands. Every document enters the estimates; each step
sends one row of sums for each group and task, and a large group is dealt over
many tasks. Null languages and sources are groups of their own; null and empty texts
fail the fixed rules. Repeated rows count each. An empty table stays empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.llm.rows import map_texts
from moodlens.llm.text_stats import STATS, text_stats
from moodlens.session import run_dir

LEAST_WORDS = 50
PRIOR = 100
#: Tasks that may share one group's documents.
SHARES = 16
STEPS = 3
TAIL = 1e-6

#: Each feature and the least standard deviation it is given: differences below it are never odd.
FEATURES = {
    "ln(word_chars / n_words)": 0.07,
    "ln(1 + n_symbols / n_words)": 0.03,
    "least(1, n_dup_lines * 10 / n_words)": 0.15,
    "n_repeat_words / n_words": 0.10,
}
_N = len(FEATURES)
_PAIRS = [(i, j) for i in range(_N) for j in range(i, _N)]


def _below(x: float, degrees: int) -> float:
    """Chi-squared distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(degrees // 2))


def _quantile(p: float, degrees: int) -> float:
    low, high = 0.0, 200.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _below(middle, degrees) < p else (low, middle)
    return high


def add_stats(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the text statistics and base_failed, the verdict of the fixed rules."""
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return map_texts(docs, text_stats, STATS, text, keep).withColumn("base_failed", failed)


def _group(*names: Column) -> Column:
    """A key for a combination of values; null is a value like others."""
    return F.to_json(F.struct(*names))


def _stored(table: DataFrame) -> DataFrame:
    """Written to the shared folder and read back: Spark knows its size and broadcasts it only while it is small."""
    path = run_dir(table.sparkSession, "quality_estimates")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _shared(estimates: DataFrame) -> DataFrame:
    return estimates.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))


def fit_groups(stats: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """MCD estimates for each (lang, source) of documents with statistics: _group, _center, _precision."""
    language = stats[lang].alias("lang")
    points = stats.where(~F.col("base_failed")).select(
        _group(language, stats[source].alias("source")).alias("_group"), _group(language).alias("_language"),
        F.array(*[F.expr(f).cast("double") for f in FEATURES]).alias("x"),
        F.pmod(F.monotonically_increasing_id(), F.lit(SHARES)).cast("int").alias("_share")).checkpoint()
    middle = points.groupBy("_group", "_language").agg(F.array(*[
        F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(_N)]).alias("_center"))
    floors = [0.0] * _N * _N
    for i, least in enumerate(FEATURES.values()):
        floors[i * _N + i] = least ** -2
    fitted = _stored(middle.withColumn("_precision", F.array(*map(F.lit, floors))))
    for share in [0.5] * STEPS + [None]:
        near = points.join(_shared(fitted.drop("_language")), ["_group", "_share"]).withColumn("d", distance(F.col("x")))
        if share:
            edge = _stored(near.groupBy("_group").agg(F.percentile_approx("d", share, 1000).alias("edge")))
            inside = near.join(_shared(edge), ["_group", "_share"]).where("d <= edge")
        else:  # Last, all documents that lie where 97.5% of a normal group do.
            share = 0.975
            inside = near.where(F.col("d") <= _quantile(share, _N))
        fitted = _stored(_estimate(fitted.select("_group", "_language"), inside, share))
    return fitted.drop("_language")


def distance(x: Column) -> Column:
    """Squared Mahalanobis distance of x from _center under _precision."""
    off = [x[i] - F.col("_center")[i] for i in range(_N)]
    return sum((off[i] * off[j] * F.col("_precision")[i * _N + j] * (1 if i == j else 2) for i, j in _PAIRS), F.lit(0.0))


def _estimate(groups: DataFrame, inside: DataFrame, share: float) -> DataFrame:
    """Center and precision of every group from the documents inside it, its language's and all others'."""
    def sums(rows: DataFrame, by: list[str], name: str) -> DataFrame:
        return rows.groupBy(*by).agg(F.array(*[F.sum(F.col("m")[i]) for i in range(1 + _N + len(_PAIRS))]).alias(name))

    x = F.col("x")
    moments = inside.select("_group", "_language", F.array(
        F.lit(1.0), *[x[i] for i in range(_N)], *[x[i] * x[j] for i, j in _PAIRS]).alias("m"))
    own = _stored(sums(moments, ["_group", "_language"], "m"))
    languages, everything = sums(own, ["_language"], "of_language"), np.array(sums(own, [], "m").first()[0], float)
    # A cut-off normal group looks too narrow by this factor.
    wider = share / _below(_quantile(share, _N), _N + 2)
    least = np.array(list(FEATURES.values()))

    def add(few: list[float] | None, many: np.ndarray) -> np.ndarray:
        return PRIOR * many / many[0] + (0 if few is None else np.asarray(few))

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for group, language, few, many in frame.itertuples(index=False):
                total = add(few, add(many, everything))
                total /= total[0]
                center, spread = total[1:_N + 1], np.zeros((_N, _N))
                for (i, j), value in zip(_PAIRS, total[_N + 1:]):
                    spread[i, j] = spread[j, i] = (value - center[i] * center[j]) * wider
                # The least deviation comes on top, which keeps constant features invertible.
                rows.append((group, language, center, np.linalg.inv(spread + np.diag(least ** 2)).ravel()))
            yield pd.DataFrame(rows, columns=["_group", "_language", "_center", "_precision"])

    known = groups.join(own.select("_group", "m"), "_group", "left").join(languages, "_language", "left")
    return known.select("_group", "_language", "m", "of_language").mapInPandas(
        invert, "_group string, _language string, _center array<double>, _precision array<double>")


def judge(stats: DataFrame, fitted: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add distance (null if base_failed) and kept."""
    x = F.array(*[F.expr(f).cast("double") for f in FEATURES])
    group = _group(stats[lang].alias("lang"), stats[source].alias("source"))
    joined = stats.withColumn("_group", group).join(fitted, "_group", "left")
    return (joined.withColumn("distance", F.when(~F.col("base_failed"), distance(x)))
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= _quantile(1 - TAIL, _N), F.lit(True)))
            .drop("_group", "_center", "_precision"))
