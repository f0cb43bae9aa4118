"""Find benchmark items in documents with an FM-index for each shard of the corpus.

Items are cut into windows of WINDOW words (a shorter item is one window). A
shard's words become symbols: the place of the word among the items' words, or
a gap. Only runs of item words at least as long as the shortest window can hold
one, so the others collapse into gaps before the index is built. The index is
the Burrows-Wheeler transform of the symbols with wavelet-matrix ranks. All
windows are searched backward at once; sampled suffix positions tell where they
occur, and overlapping occurrences merge into spans of words.

Items pass in blocks of at most BLOCK_WORDS words, each of which is sent to all
tasks, so a large set of items takes more passes and no more memory. Null and
empty texts have no words and no hits; items without words are never found;
items that share an id count as one, and those without an id have hits only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.llm.rows import map_texts
from moodlens.llm.words import ALNUM, Words

WINDOW = 13
BLOCK_WORDS = 1_000_000
#: Every so many positions of the indexed text, the index knows its place.
SAMPLED = 8


class WaveletMatrix:
    """Counts of each symbol in every prefix of a sequence, one bit of the symbols at a time."""

    def __init__(self, symbols: np.ndarray, most: int):
        self.levels = []
        for bit in range(int(most).bit_length() - 1, -1, -1):
            ones = (symbols >> bit) & 1
            zeros = np.append(0, np.cumsum(1 - ones))
            self.levels.append((bit, zeros))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])
        #: Where each symbol's run starts on the last level.
        self.starts = np.searchsorted(_reverse(symbols, len(self.levels)), _reverse(np.arange(most + 1), len(self.levels)))

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position beside it."""
        at = ends
        for bit, zeros in self.levels:
            one = ((symbols >> bit) & 1).astype(bool)
            at = np.where(one, zeros[-1] + at - zeros[at], zeros[at])
        return at - self.starts[symbols]


def _reverse(symbols: np.ndarray, bits: int) -> np.ndarray:
    """The numbers with their bits in reverse: the last level of a wavelet matrix is in this order."""
    out = np.zeros_like(symbols)
    for bit in range(bits):
        out |= ((symbols >> bit) & 1) << (bits - 1 - bit)
    return out


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The positions of a sequence, ordered by what follows from each; ranks double their reach each round."""
    rank, reach = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while True:
        behind = np.append(rank[reach:], np.full(min(reach, len(rank)), -1)) + 1
        key = rank * (len(rank) + 1) + behind
        order = np.argsort(key, kind="stable")
        steps = np.append(0, np.cumsum(key[order[1:]] != key[order[:-1]]))
        rank = np.empty_like(rank)
        rank[order] = steps
        if steps[-1] == len(rank) - 1:
            return order
        reach *= 2


class Index:
    """An FM-index over symbols from 1 to `most`, the last of which is followed by the end, symbol 0."""

    def __init__(self, symbols: np.ndarray, most: int):
        symbols = np.append(symbols, 0)
        order = suffix_order(symbols)
        self.before = symbols[order - 1]
        self.matrix = WaveletMatrix(self.before, most)
        self.smaller = np.append(0, np.cumsum(np.bincount(symbols, minlength=most + 1)))
        self.known = order % SAMPLED == 0
        self.places = np.where(self.known, order, 0)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each pattern (one a row), read from its end."""
        low, high = self.smaller[patterns[:, -1]], self.smaller[patterns[:, -1] + 1]
        for symbol in patterns.T[-2::-1]:
            low = self.smaller[symbol] + self.matrix.rank(symbol, low)
            high = self.smaller[symbol] + self.matrix.rank(symbol, high)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The position of each suffix: walk back to a sampled one and count the steps."""
        out, at, walking, steps = np.empty(len(rows), np.int64), rows.copy(), np.arange(len(rows)), 0
        while len(walking):
            known = self.known[at]
            out[walking[known]] = self.places[at[known]] + steps
            walking, at = walking[~known], at[~known]
            symbol = self.before[at]
            at, steps = self.smaller[symbol] + self.matrix.rank(symbol, at), steps + 1
        return out


class Phrases:
    """A block of items: the hashes of their words and their windows, by length."""

    def __init__(self, ids: list[str | None], texts: list[str]):
        words = Words(pa.array(texts, pa.string()), ALNUM)
        hashes = words.hashes()
        self.ids = ids
        self.words = np.unique(hashes)
        symbols = np.searchsorted(self.words, hashes) + 2
        found: dict[int, dict[tuple[int, ...], set[int]]] = {}
        for item, (lo, hi) in enumerate(zip(words.first[:-1], words.first[1:])):
            n = min(WINDOW, hi - lo)
            for at in range(lo, hi - n + 1) if n else ():
                found.setdefault(int(n), {}).setdefault(tuple(symbols[at:at + n].tolist()), set()).add(item)
        self.windows = {n: (np.array(list(of)), [sorted(items) for items in of.values()]) for n, of in found.items()}


def blocks(items: DataFrame, key: str, text: str) -> Iterator[Phrases]:
    ids, texts, size = [], [], 0
    for row in items.where(items[text].isNotNull()).select(items[key].cast("string"), items[text]).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += row[1].count(" ") + 1
        if size >= BLOCK_WORDS:
            yield Phrases(ids, texts)
            ids, texts, size = [], [], 0
    if texts:
        yield Phrases(ids, texts)


def find_windows(column: pa.Array, phrases: Phrases) -> list[list]:
    """For each text: its number of words, its hit spans (first word, end word) and the ids of items found."""
    words = Words(column, ALNUM)
    rows = len(column)
    spans: list[list] = [[] for _ in range(rows)]
    items: list[set] = [set() for _ in range(rows)]
    if len(phrases.words) and len(words.starts):
        hashes = words.hashes()
        at = np.minimum(np.searchsorted(phrases.words, hashes), len(phrases.words) - 1)
        known = phrases.words[at] == hashes
        # Runs of item words, ended by other words and by the ends of rows.
        edge = np.zeros(len(known) + 1, bool)
        edge[words.first] = True
        starts = np.flatnonzero(known & (edge[:-1] | ~np.append(False, known[:-1])))
        ends = np.flatnonzero(known & (edge[1:] | ~np.append(known[1:], False))) + 1
        long = ends - starts >= min(phrases.windows)
        starts, sizes = starts[long], (ends - starts)[long] + 1
        if len(starts):
            # Each run is followed by a gap, symbol 1; words begin at 2.
            offsets = np.append(0, np.cumsum(sizes))
            word = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
            symbols = np.append(at, 0)[word] + 2
            symbols[offsets[1:] - 1] = 1
            _mark(Index(symbols, len(phrases.words) + 1), word, words.first, phrases, spans, items)
    return [words.per_row, [[{"first": a, "end": b} for a, b in merge(s)] for s in spans],
            [sorted(phrases.ids[i] for i in found if phrases.ids[i] is not None) for found in items]]


def _mark(index: Index, word: np.ndarray, first: np.ndarray, phrases: Phrases, spans: list[list], items: list[set]) -> None:
    for length, (patterns, owners) in phrases.windows.items():
        low, high = index.search(patterns)
        pattern = np.repeat(np.arange(len(patterns)), high - low)
        if not len(pattern):
            continue
        places = index.locate(np.arange(len(pattern)) + np.repeat(low - np.append(0, np.cumsum(high - low))[:-1], high - low))
        hit = word[places]
        row = np.searchsorted(first, hit, side="right") - 1
        for r, a, p in zip(row.tolist(), (hit - first[row]).tolist(), pattern.tolist()):
            spans[r].append((a, a + length))
            items[r].update(owners[p])


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", keep: list[str] | None = None,
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add n_words, hit_spans, found_items, n_hit (words inside a found window) and contaminated.

    A document is contaminated when at least one word in twenty is hit.
    """
    kept = list(docs.columns if keep is None else keep)
    out, spans, found = docs, [], []
    for i, phrases in enumerate(blocks(items, item_key, item_text)):
        spans.append(f"__spans_{i}")
        found.append(f"__found_{i}")
        out = map_texts(out, lambda column, phrases=phrases: find_windows(column, phrases),
                        f"n_words long, {spans[-1]} array<struct<first:long,end:long>>, {found[-1]} array<string>", text,
                        [c for c in dict.fromkeys([*kept, text, *spans[:-1], *found[:-1]])])
    if not spans:
        out = map_texts(docs, lambda column: [Words(column, ALNUM).per_row], "n_words long", text, kept)
    all_spans = F.concat(*map(F.col, spans)) if spans else F.lit(None).cast("array<struct<first:long,end:long>>")
    all_found = F.concat(*map(F.col, found)) if found else F.lit(None).cast("array<string>")
    added = {"n_words", "hit_spans", "found_items", "n_hit", "contaminated"}
    return (out.withColumn("hit_spans", F.coalesce(all_spans, F.array().cast("array<struct<first:long,end:long>>")))
            .withColumn("found_items", F.array_sort(F.array_distinct(F.coalesce(all_found, F.array().cast("array<string>")))))
            .withColumn("n_hit", covered(F.col("hit_spans")))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
            .select(*[c for c in kept if c not in added], *sorted(added)))


def covered(spans: Column) -> Column:
    """How many positions the spans cover together."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(F.array_sort(spans), start, lambda so_far, span: F.struct(
        (so_far["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["first"], so_far["end"]))).alias("n"),
        F.greatest(so_far["end"], span["end"]).alias("end")), lambda total: total["n"])
