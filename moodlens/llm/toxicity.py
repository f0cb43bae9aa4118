"""Toxicity of whole texts by a weighted finite-state pattern grammar.

Words become symbols: insult, threat, target, negation, reported speech, other.
Small transducers read the symbols of one clause and rewrite them: an insult
behind a negation is weakened, one in reported speech is quoted, one that
follows or precedes a target is aimed. Composed, they are one machine that runs
over each clause that holds an insult or a threat; targets behind an insult are
found by reading the clause from its end. A text's score is a logistic function
of its matched clauses.

What counts as an insult is learned: word beginnings (and whole words) that
occur in toxic texts far more often than chance allows. So are the weights of
the clause kinds. Both are fitted on at most SAMPLE labelled texts, taken by a
hash of their content; equal texts count once. Null and empty texts match
nothing and get the score of a text without a match.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.rows import map_texts
from moodlens.llm.words import ALNUM, Words

#: Most labelled texts that the lexicon and the weights are fitted on.
SAMPLE = 20_000
#: An entry stands in toxic texts so often that chance would do it with a probability below e**-SURPRISE.
#: Four texts are enough, so rare insults and languages with few texts are learned too.
SURPRISE = 7
SHORTEST, LONGEST = 4, 12

#: English, German, French and Spanish words of each class.
THREATS = frozenset("kill hurt destroy beat murder stab shoot töten umbringen verprügeln tuer frapper matar golpear".split())
TARGETS = frozenset("you your yours he she they him her them du dich dir ihr euch sie tu te toi vous ils elles tú usted "
                    "ustedes ellos ellas".split())
NEGATIONS = frozenset("not no never isn aren wasn don doesn nicht kein keine nie pas jamais nunca jamás".split())
REPORTS = frozenset("said says say called calls wrote quoted claimed sagte sagt nannte schrieb dit disait appelé dijo dice "
                    "llamó escribió".split())

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "ITGNRO"
#: What a match is worth before any label is seen: plain, aimed, weakened, quoted insult; threat, aimed threat.
KINDS = {"I": 2.0, "A": 2.5, "W": 1.0, "Q": 1.0, "T": 1.0, "B": 2.0}
_CLAUSE_ENDS = bytes(b in b".!?;:\n" for b in range(256))


class Transducer:
    """Reads symbols, writes symbols; `moves` maps (state, symbol) to (state, written).

    A symbol without a move is copied and the state kept. State 0 is the start.
    """

    def __init__(self, moves: dict[tuple[int, str], tuple[int, str]]):
        self.moves = moves
        self.states = {0} | {s for s, _ in moves} | {s for s, _ in moves.values()}

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.moves.get((state, symbol), (state, symbol))

    def then(self, other: Transducer) -> Transducer:
        """The composition: what this one writes, the other reads."""
        number = {pair: i for i, pair in enumerate(product(sorted(self.states), sorted(other.states)))}
        moves = {}
        for (a, b), i in number.items():
            for symbol in (INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER, *KINDS):
                a2, middle = self.step(a, symbol)
                b2, out = other.step(b, middle)
                moves[i, symbol] = number[a2, b2], out
        return Transducer(moves)

    def run(self, symbols: str) -> str:
        state, out = 0, []
        for symbol in symbols:
            state, written = self.step(state, symbol)
            out.append(written)
        return "".join(out)


#: A negation weakens an insult or a threat up to three words further on.
WEAKEN = Transducer({(s, NEGATION): (1, OTHER) for s in range(4)} | {(s, OTHER): ((s + 1) % 4, OTHER) for s in (1, 2, 3)}
                    | {(s, k): (0, "W") for s in (1, 2, 3) for k in (INSULT, THREAT)})
#: After a verb of saying, the rest of the clause is quoted.
QUOTE = Transducer({(0, REPORT): (1, OTHER)} | {(1, k): (1, "Q") for k in (INSULT, THREAT)})
#: With a target in front, an insult or a threat is aimed.
AIM = Transducer({(0, TARGET): (1, OTHER), (1, INSULT): (1, "A"), (1, THREAT): (1, "B")})
GRAMMAR = WEAKEN.then(QUOTE).then(AIM)


def read_clause(symbols: str) -> str:
    """What the grammar writes for a clause; an insult or a threat left plain is aimed if a target comes behind it."""
    behind = AIM.run(symbols[::-1])[::-1]
    return "".join(b if w in (INSULT, THREAT) else w for w, b in zip(GRAMMAR.run(symbols), behind))


@dataclass
class Model:
    """The learned lexicon (text and whether it is a whole word, with a weight) and the clause weights."""

    lexicon: dict[tuple[str, bool], float]
    bias: float = -2.0
    weights: dict[str, float] = field(default_factory=lambda: dict(KINDS))

    def tables(self) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Sorted hashes of the beginnings and of the whole words, and the beginnings' lengths in bytes."""
        starts = [text for text, whole in self.lexicon if not whole]
        whole = [text for text, whole in self.lexicon if whole] + sorted(THREATS)
        return _hashes(starts), _hashes(whole), sorted({len(s.encode()) for s in starts})


def _hashes(texts: list[str]) -> np.ndarray:
    words = Words(pa.array(texts, pa.string()), ALNUM)
    return np.sort(words.hashes(words.row_starts[:-1], words.row_starts[1:]))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def clause_values(column: pa.Array, model: Model) -> np.ndarray:
    """For each text, the summed weight of its matches of each kind, in the order of KINDS."""
    starts, whole, lengths = model.tables()
    words = Words(column, ALNUM)
    hit = _among(words.hashes(), whole)
    if lengths:
        fits = (words.ends - words.starts)[:, None] >= np.array(lengths)
        word, which = np.nonzero(fits)
        begin = words.starts[word]
        found = _among(words.hashes(begin, begin + np.array(lengths)[which]), starts)
        hit[word[found]] = True
    out = np.zeros((len(column), len(KINDS)))
    breaks = np.flatnonzero(np.frombuffer(words.data.translate(_CLAUSE_ENDS), np.int8))
    kinds, done = list(KINDS), -1
    for i in np.flatnonzero(hit):
        if i < done:
            continue
        row = int(np.searchsorted(words.first, i, side="right")) - 1
        at = int(np.searchsorted(breaks, words.starts[i]))
        low = max(int(words.row_starts[row]), int(breaks[at - 1]) + 1 if at else 0)
        high = min(int(words.row_starts[row + 1]), int(breaks[at]) if at < len(breaks) else len(words.data))
        first, done = int(np.searchsorted(words.starts, low)), int(np.searchsorted(words.starts, high))
        texts = [words.data[words.starts[k]:words.ends[k]].decode() for k in range(first, done)]
        read = [symbol(text, model) for text in texts]
        for (_, weight), written in zip(read, read_clause("".join(s for s, _ in read))):
            if written in KINDS:
                out[row, kinds.index(written)] += weight
    return out


def symbol(word: str, model: Model) -> tuple[str, float]:
    """The class of a lower-case word and its weight."""
    if weight := model.lexicon.get((word, True)):
        return INSULT, weight
    for n in range(SHORTEST, min(len(word), LONGEST) + 1):
        if weight := model.lexicon.get((word[:n], False)):
            return INSULT, weight
    for words, name in ((THREATS, THREAT), (TARGETS, TARGET), (NEGATIONS, NEGATION), (REPORTS, REPORT)):
        if word in words:
            return name, 1.0
    return OTHER, 0.0


def learn(labelled: DataFrame, text: str = "text", label: str = "toxic", sample: int = SAMPLE) -> Model:
    """Fit lexicon and weights on at most about `sample` distinct texts with a 0/1 label.

    A null label or text is left out. Without toxic examples the lexicon stays
    empty and only threats can match.
    """
    rows = labelled.where(labelled[text].isNotNull() & labelled[label].isNotNull()).select(
        labelled[text].alias("text"), labelled[label].cast("int").alias("toxic"))
    count = rows.count()
    if count > sample:
        # The key is spread evenly, so a bound on it keeps about `sample` rows.
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * sample / count))
    rows = rows.groupBy("text").agg(F.max("toxic").alias("toxic")).checkpoint()
    model = Model(_lexicon(rows))
    names = [f"k{i}" for i in range(len(KINDS))]
    values = map_texts(rows, lambda column: list(clause_values(column, model).T), ", ".join(f"{n} double" for n in names),
                       keep=["toxic"])
    table = np.array([tuple(r) for r in values.groupBy("toxic", *names).count().collect()], float).reshape(-1, len(names) + 2)
    return _weigh(model, table[:, 1:-1], table[:, 0], table[:, -1])


def _lexicon(rows: DataFrame) -> dict[tuple[str, bool], float]:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = rows.select("toxic", F.explode(F.array_distinct(F.split(
        F.translate("text", upper, upper.lower()), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))).alias("word")).where("word <> ''")
    counts = words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    entries = counts.select("bad", "good", F.explode(F.concat(
        F.array(F.struct(F.col("word").alias("entry"), F.lit(True).alias("whole"))),
        F.when(F.length("word") >= SHORTEST, F.transform(
            F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST))),
            lambda n: F.struct(F.substring(F.col("word"), F.lit(1), n).alias("entry"), F.lit(False).alias("whole")))
        ).otherwise(F.array().cast("array<struct<entry:string,whole:boolean>>")))).alias("e")).select("bad", "good", "e.*")
    total = counts.agg(F.sum("bad"), F.sum("good")).first()
    if not total[0] or not total[1]:
        return {}
    bad, good = map(float, total)
    # Many occurrences in toxic texts, and hardly any others.
    surprise = F.col("bad") * math.log((bad + good) / bad)
    found = (entries.groupBy("entry", "whole").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
             .where((surprise > SURPRISE) & (F.col("good") * 20 <= F.col("bad")))
             .orderBy(F.desc("bad"), "entry", "whole").collect())
    starts = {r.entry for r in found if not r.whole}
    out = {}
    for r in found:
        # A longer entry adds nothing where a shorter beginning is in the list.
        shorter = any(r.entry[:n] in starts for n in range(SHORTEST, len(r.entry) + bool(r.whole)))
        if not shorter:
            out[r.entry, r.whole] = min(3.0, math.log((r.bad / bad + 1e-9) / ((r.good + 0.5) / good)) / 3)
    return out


def _weigh(model: Model, values: np.ndarray, toxic: np.ndarray, times: np.ndarray) -> Model:
    """Logistic regression by Newton steps; weights are drawn to those of KINDS, not to zero."""
    prior = np.array([model.bias, *KINDS.values()])
    x, w = np.column_stack([np.ones(len(values)), np.log1p(values)]), prior.copy()
    pull = np.array([0.01] + [1.0] * len(KINDS))
    for _ in range(25 if len(values) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (times * (p - toxic)) + pull * (w - prior)
        curve = (x * (times * p * (1 - p))[:, None]).T @ x + np.diag(pull)
        w = w - np.linalg.solve(curve, slope)
    return Model(model.lexicon, float(w[0]), dict(zip(KINDS, np.maximum(w[1:], 0).tolist())))


def score_toxicity(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None,
                   threshold: float = 0.3) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from `threshold` on)."""
    def scores(column: pa.Array) -> list[np.ndarray]:
        value = model.bias + np.log1p(clause_values(column, model)) @ np.array(list(model.weights.values()))
        return [1 / (1 + np.exp(-np.clip(value, -30, 30)))]

    return map_texts(docs, scores, "score double", text, keep).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
