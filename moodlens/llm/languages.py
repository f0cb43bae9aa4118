"""The language of whole texts: first the family, then the language within it.

A text is described by how often each letter stands between its two neighbours.
Linear support vector machines learn on these shares: one for each family against
all others, and one for each pair of languages of a family. The family of the
highest margin wins; among its languages the one that wins most pairs, or the
larger margins where wins are equal. A language that FAMILIES doesn't list is a
family of its own.

Each machine learns from a bounded sample: about SAMPLE different texts of each
language, chosen by a hash of the text, so that copies count once. Machines are
fitted side by side, each in one task. Letters are compared in lower case. A text
that is null, empty or without a letter gets UNKNOWN and the score 0, and nothing
is learned from it or from rows without a language. Without any language to learn
every text gets UNKNOWN.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.llm.rows import map_texts
from moodlens.llm.words import text_bytes

SAMPLE = 1000
UNKNOWN = "und"
FAMILIES = {
    "Germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "Romance": "ca es fr gl it la oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Celtic": "br cy ga gd",
    "Baltic": "lt lv",
    "Uralic": "et fi hu",
    "Turkic": "az kk ky tr tt ug uz",
    "Indo-Aryan": "as bn gu hi mr ne or pa sa si ur",
    "Iranian": "fa ku ps tg",
    "Semitic": "am ar he mt ti",
    "Dravidian": "kn ml ta te",
    "Austronesian": "ceb id jv mg mi ms su tl",
}

CELL_BITS = 16
#: Passes of a fit over its texts, and the weight of an error against a wide margin.
PASSES, COST = 20, 10.0
#: Shares are small numbers; the machines see them this many times larger.
STRETCH = 30.0

_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
#: Digits, punctuation and white space are one class; all other bytes are letters.
_CLASS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 0 for b in range(256))


def family_of(language: str) -> str:
    return _FAMILY_OF.get(language, language)


def letter_cells(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each letter with its neighbours, for all texts in turn, and where each text's begin.

    Texts come from `readable`, so a letter's neighbours are in the same text.
    """
    data, row_starts = text_bytes(column)
    classes = np.frombuffer(data.translate(_CLASS), np.uint8).astype(np.uint32)
    at = np.flatnonzero(classes)
    around = (classes[at - 1] << np.uint32(16)) | (classes[at] << np.uint32(8)) | classes[at + 1]
    return ((around * np.uint32(0x9E3779B1)) >> np.uint32(32 - CELL_BITS)).astype(np.int64), np.searchsorted(at, row_starts)


@dataclass
class Model:
    """Weights and a threshold for each machine, in the order of `machines`: (family, "") or (language, other language)."""
    languages: list[str]
    machines: list[tuple[str, str]]
    weights: np.ndarray
    thresholds: np.ndarray


def learn(docs: DataFrame, lang: str = "lang", text: str = "text", sample: int = SAMPLE) -> Model:
    """Fit all machines to documents whose language is known."""
    spark = docs.sparkSession
    known = docs.select(docs[lang].alias("lang"), readable(docs[text]).alias("text")).where(
        "lang IS NOT NULL AND text IS NOT NULL").withColumn("hash", F.xxhash64("text"))
    # Texts whose hash lies in a share of all hashes: about `sample` of them, as their number is estimated.
    shares = known.groupBy("lang").agg(F.approx_count_distinct("hash", 0.02).alias("texts")).toPandas()
    languages = sorted(shares["lang"])
    machines = [(f, "") for f in sorted({family_of(x) for x in languages})]
    machines = (machines if len(machines) > 1 else []) + [
        (a, b) for a, b in combinations(languages, 2) if family_of(a) == family_of(b)]
    if not machines:
        return Model(languages, [], np.zeros((0, 1 << CELL_BITS), np.float32), np.zeros(0))
    least = spark.createDataFrame(
        [(x, int(min(1.0, sample / n) * 2 ** 32)) for x, n in zip(shares["lang"], shares["texts"])], "lang string, top long")
    chosen = known.join(F.broadcast(least), "lang").where("pmod(hash, 4294967296) < top").groupBy("lang", "hash").agg(F.first("text").alias("text"))

    def count(column: pa.Array) -> list:
        cells, first = letter_cells(column)
        found = [np.unique(cells[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])]
        return [pa.array([c.astype(np.int32) for c, _ in found], pa.list_(pa.int32())),
                pa.array([(n / n.sum() * STRETCH).astype(np.float32) for _, n in found], pa.list_(pa.float32()))]

    roles = [(x, i, 1 if x == a or family_of(x) == a and not b else -1) for i, (a, b) in enumerate(machines)
             for x in languages if not b or x in (a, b)]
    described = map_texts(chosen, count, "cells array<int>, shares array<float>", keep=["lang", "hash"]).checkpoint()
    fitted = (described.join(F.broadcast(spark.createDataFrame(roles, "lang string, machine int, side int")), "lang")
              .groupBy("machine").applyInPandas(_fit, "machine int, weights binary, threshold double").toPandas().sort_values("machine"))
    return Model(languages, machines, np.stack([np.frombuffer(w, np.float32) for w in fitted["weights"]]), fitted["threshold"].to_numpy())


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    """A linear support vector machine by dual coordinate descent; both sides weigh the same."""
    rows = rows.sort_values(["hash", "lang"])
    side = rows["side"].to_numpy()
    cost = COST * len(rows) / 2 / np.where(side > 0, (side > 0).sum(), (side < 0).sum())
    cells, shares = list(rows["cells"]), list(rows["shares"])
    # The last weight belongs to a constant and becomes the threshold.
    weights, alpha = np.zeros((1 << CELL_BITS) + 1), np.zeros(len(rows))
    square = np.array([float(np.dot(x, x)) + 1 for x in shares])
    draw = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in draw.permutation(len(rows)):
            slope = side[i] * (np.dot(weights[cells[i]], shares[i]) + weights[-1]) - 1
            new = min(max(alpha[i] - slope / square[i], 0.0), cost[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * side[i]
                weights[cells[i]] += step * shares[i]
                weights[-1] += step
                alpha[i] = new
    return pd.DataFrame({"machine": [int(rows["machine"].iloc[0])], "weights": [weights[:-1].astype(np.float32).tobytes()],
                         "threshold": [float(weights[-1])]})


def readable(text: Column) -> Column:
    """The text in lower case between two spaces; null if it has no letter."""
    return F.when(text.rlike(r"\p{L}"), F.concat(F.lit(" "), F.lower(text), F.lit(" ")))


def predict(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` (default: all) with lang_pred and score, from 0 to 1, for every text."""
    families = sorted({family_of(x) for x in model.languages})

    def choose(column: pa.Array) -> list:
        cells, first = letter_cells(column)
        n = np.maximum(np.diff(first), 1)
        margins = {}
        for machine, weights, threshold in zip(model.machines, model.weights, model.thresholds):
            total = np.append(0, np.cumsum(weights[cells], dtype=np.float64))
            margins[machine] = (total[first[1:]] - total[first[:-1]]) * STRETCH / n + threshold
        sure = np.stack([margins.get((f, ""), np.full(len(n), np.inf)) for f in families])
        family, score = sure.argmax(axis=0), _certainty(sure.max(axis=0))
        found = np.full(len(n), UNKNOWN, object)
        for i, name in enumerate(families):
            members = [x for x in model.languages if family_of(x) == name]
            rows = np.flatnonzero(family == i)
            # Wins count first; margins, squeezed below 1, decide between equal ones.
            wins = np.zeros((len(members), len(rows)))
            closest = np.full((len(members), len(rows)), np.inf)
            for (a, x), (b, y) in combinations(enumerate(members), 2):
                margin = margins[x, y][rows]
                for place, value in ((a, margin), (b, -margin)):
                    wins[place] += (value > 0) + np.tanh(value) / (2 * len(members))
                    closest[place] = np.minimum(closest[place], value)
            best = wins.argmax(axis=0)
            found[rows] = np.array(members, object)[best]
            score[rows] *= _certainty(closest[best, np.arange(len(rows))])
        empty = np.diff(first) == 0
        found[empty], score[empty] = UNKNOWN, 0.0
        return [pa.array(found, pa.string()), score]

    kept = [docs[c] for c in (docs.columns if keep is None else keep)]
    if not model.languages:
        return docs.select(*kept).withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    return map_texts(docs.select(*kept, readable(docs[text]).alias("_readable")), choose, "lang_pred string, score double",
                     "_readable", docs.select(*kept).columns)


def _certainty(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(2 * margin, -50, 50)))
