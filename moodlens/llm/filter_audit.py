"""How quality filters act together: what each removes in every order, and what others had removed before.

Five filters look at whole texts; a text fails

    A  with fewer than 100 words,
    B  if fewer than 80% of its words are distinct,
    C  if more than 10% of its characters are capitals A-Z,
    D  if it holds one of # $ % & * |,
    E  if a document with a smaller id has the same text.

One pass over the bytes of a text counts all that A to D need. It is a
transducer with a table: the state says whether a word is open, and each pair of
state and byte has its entry. As the next state depends on the byte alone, the
table is looked up for a whole column of texts at once. The words it finds go
into a hash table that compares bytes, so equal hashes never merge two words.

A null text counts as empty. Rows without an id have no smaller one and pass E;
repeated rows of the same id count each, and pass or fail E together. A null
language is the part with an empty name. An empty table has no parts.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.rows import map_texts
from moodlens.llm.words import Words, text_bytes

FILTERS = "ABCDE"
SYMBOLS = b"#$%&*|"
SPACES = b" \t\n\v\f\r"
COUNTS = "words long, distinct_words long, capitals long, code_points long, symbols long"

#: States before a byte: no open word, an open word, and a word that the end of the text before left open.
GAP, WORD, LEFT_OPEN = range(3)
#: What a byte can report.
CODE_POINT, CAPITAL, SYMBOL, OPENS, CLOSES = 1, 2, 4, 8, 16
#: Words up to this length are compared eight bytes at a time, for all words at once.
SHORT_WORD = 64


def _reports(state: int, byte: int) -> int:
    space = byte in SPACES
    return (CODE_POINT * (byte & 0xC0 != 0x80) | CAPITAL * (0x41 <= byte <= 0x5A) | SYMBOL * (byte in SYMBOLS)
            | OPENS * (not space and state != WORD) | CLOSES * (state == LEFT_OPEN or space and state == WORD))


NEXT = np.array([GAP if b in SPACES else WORD for b in range(256)], np.uint8)
REPORTS = np.array([[_reports(s, b) for b in range(256)] for s in (GAP, WORD, LEFT_OPEN)], np.uint8)


class Scan(Words):
    """The words of a text column and what else the transducer reports."""

    def __init__(self, column: pa.Array):
        self.data, self.row_starts = text_bytes(column)
        data = np.frombuffer(self.data, np.uint8)
        after = NEXT[data]
        before = np.zeros_like(after)
        before[1:] = after[:-1]
        begins = self.row_starts[:-1][np.diff(self.row_starts) > 0]
        before[begins] = np.where(before[begins] == WORD, LEFT_OPEN, GAP)
        self.reports = REPORTS[before, data]
        self.starts = np.flatnonzero(self.reports & OPENS)
        ends = np.flatnonzero(self.reports & CLOSES)
        self.ends = np.append(ends, len(data)) if len(ends) < len(self.starts) else ends
        self.first = np.searchsorted(self.starts, self.row_starts)

    def count(self, report: int) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(self.reports & report), self.row_starts))

    def distinct(self) -> np.ndarray:
        """How many different words each row has."""
        row = np.repeat(np.arange(len(self.first) - 1), self.per_row)
        slots = 1 << (2 * len(row)).bit_length()
        slot = ((self.hashes() + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(slots - 1)).astype(np.int64)
        table = np.full(slots, -1)
        new, left = np.zeros(len(row), bool), np.arange(len(row))
        while len(left):
            free = table[slot[left]] < 0
            table[slot[left[free]]] = left[free]
            holder = table[slot[left]]
            new[left[holder == left]] = True
            # Whoever meets another word in its slot tries the next one.
            left = left[~self._equal(left, holder, row)]
            slot[left] = (slot[left] + 1) & (slots - 1)
        return np.bincount(row[new], minlength=len(self.first) - 1)

    def _equal(self, a: np.ndarray, b: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Whether words a and b are the same bytes of the same row."""
        size = self.ends - self.starts
        same = (a == b) | (row[a] == row[b]) & (size[a] == size[b])
        at = np.flatnonzero(same & (a != b))
        padded = self.data + bytes(8)
        eight = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        for done in range(0, SHORT_WORD, 8):
            at = at[size[a[at]] > done]
            if not len(at):
                return same
            rest = np.minimum(size[a[at]] - done, 8).astype(np.uint64)
            differ = eight[self.starts[a[at]] + done] ^ eight[self.starts[b[at]] + done]
            same[at] = differ << (np.uint64(64) - np.uint64(8) * rest) == 0
            at = at[same[at]]
        for i in at[size[a[at]] > SHORT_WORD]:
            same[i] = self.data[self.starts[a[i]]:self.ends[a[i]]] == self.data[self.starts[b[i]]:self.ends[b[i]]]
        return same


def count_text(column: pa.Array) -> list[np.ndarray]:
    """The COUNTS of each text, in that order."""
    scan = Scan(column)
    return [scan.per_row, scan.distinct(), scan.count(CAPITAL), scan.count(CODE_POINT), scan.count(SYMBOL)]


def failed_filters(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """doc_id, part and fails (the letters of the filters that it fails, in order) of every document.

    Only ids and digests are shuffled. Copies of a text are combined before
    that, so one text in very many documents makes no large group.
    """
    named = docs.select(docs[key].alias("doc_id"), F.coalesce(docs[part], F.lit("")).alias("part"), docs[text].alias("text"),
                        F.unhex(F.sha2(F.coalesce(docs[text], F.lit("")), 256)).alias("digest"))
    alone = F.concat(*[F.when(F.expr(rule), letter).otherwise("") for letter, rule in {
        "A": "words < 100",
        "B": "100 * distinct_words < 80 * words",
        "C": "100 * capitals > 10 * code_points",
        "D": "symbols > 0",
    }.items()])
    seen = map_texts(named, count_text, COUNTS, keep=["doc_id", "part", "digest"]).select(
        "doc_id", "part", "digest", alone.alias("alone")).checkpoint()
    first = seen.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return seen.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "part", F.concat("alone", F.when(copy, "E").otherwise("")).alias("fails"))


def audit(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each place of every order, for each part.

    `failed` comes from failed_filters; `labels` has doc_id, quality and toxic.
    Documents are counted once by the filters they fail; the orders are then
    played through with these few counts.
    """
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    counts = failed.join(known, "doc_id", "left").groupBy("part", "fails").agg(
        F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    orders = F.explode(F.lit(["".join(p) for p in permutations(FILTERS)]))
    places = (counts.select("*", orders.alias("filter_order"))
              .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
              .withColumn("own", F.expr("substr(filter_order, step, 1)"))
              .withColumn("fails_own", F.expr("contains(fails, own)"))
              .withColumn("gone", F.expr("translate(fails, left(filter_order, step - 1), '') <> fails")))

    def total(rows: str, of: str = "n"):
        return F.sum(F.when(F.expr(rows), F.expr(of)).otherwise(0)).cast("long")

    # In all orders together, each of the k filters that a text fails comes first equally often.
    return places.groupBy("part", "filter_order", "step").agg(
        total("NOT gone AND NOT fails_own").alias("kept"), total("NOT gone AND fails_own").alias("removed"),
        total("gone AND fails_own").alias("redundant"), total("fails = own").alias("unique_fails"),
        total("NOT gone AND fails_own", "good").alias("good_lost"), total("NOT gone AND fails_own", "toxic").alias("toxic_lost"),
        total("fails_own", f"n * {len(list(permutations(FILTERS)))} div length(fails)").alias("shapley"))
