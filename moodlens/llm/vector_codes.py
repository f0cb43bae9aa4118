"""Compress vectors to one byte for each quarter, with codebooks learned on all of them.

Every component x becomes the integer floor(1024 * x), and a vector is cut into
PARTS equal runs. Each run has a codebook of up to 256 entries, which starts as
that run of the vectors with the smallest ids. A round assigns each run to its
nearest entry (squared distance, ties to the lower place) and moves each entry to
the floor of its runs' mean.

Most assignments are settled without comparing all entries. Each run keeps its b
closest entries with a lower bound of the distance to each, in ascending order,
and one outer bound for all others. When entries move, bounds fall by as much.
Where the own entry is nearer than every bound, nothing can have changed. Bounds
are rounded down, and every uncertain case is settled in integers: among the b
entries if the outer bound allows it, else among all. After each round b shrinks
to what was needed. It decides the speed, never the result.

Rows without a vector, with an empty one, or with a null or non-finite component, are left out.
Vectors of another length than that of the smallest id can't be compared and are
left out too. Equal ids are ordered by their vectors; a null id comes last. With
fewer than 256 vectors there are as many entries; an empty table gives no row.
A length that 4 doesn't divide is filled up with zeros. Components must be smaller
than 2**17 in size, so that distances stay exact; larger ones raise an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.session import run_dir

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 2 ** 17
#: Closest entries that a run keeps at first, and at least.
CLOSEST, LEAST_CLOSEST = 8, 2
#: Runs whose distances to all entries are computed at a time.
COMPARED = 4096
TYPES = {False: np.int16, True: np.int32}


class Bounds:
    """For each run: its closest entries, lower bounds of their distances and the outer bound of all others."""

    def __init__(self, near: np.ndarray, low: np.ndarray, outer: np.ndarray):
        self.near, self.low, self.outer = near, low, outer

    @classmethod
    def none(cls, rows: int, b: int) -> Bounds:
        """Bounds that settle nothing."""
        return cls(np.zeros((rows, PARTS, b), np.uint8), np.zeros((rows, PARTS, b)), np.full((rows, PARTS), -np.inf))

    @classmethod
    def unpack(cls, column: pa.Array) -> Bounds:
        raw = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), PARTS, -1)
        b = (raw.shape[2] - 2) // 3
        bounds = np.ascontiguousarray(raw[:, :, b:]).view(np.float16).astype(np.float64)
        return cls(raw[:, :, :b].copy(), bounds[:, :, :b], bounds[:, :, b])

    def pack(self, b: int) -> list[bytes]:
        """One value a row, 3 * b + 2 bytes for each part. The outer bound takes in the entries beyond b."""
        outer = np.minimum(self.outer, self.low[:, :, b:].min(axis=2, initial=np.inf))
        bounds = np.concatenate([self.low[:, :, :b], outer[:, :, None]], axis=2)
        # A lower bound may always be lower: what a half float can't hold is rounded down.
        bounds = np.clip(np.floor(bounds * (1 - 2.0 ** -9)), 0, 65504).astype(np.float16)
        rows = np.concatenate([self.near[:, :, :b], np.ascontiguousarray(bounds).view(np.uint8)], axis=2)
        return [r.tobytes() for r in rows]


def distances(runs: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances of every run to every entry."""
    size = max(int(np.abs(runs).max(initial=0)), int(np.abs(book).max(initial=0)))
    # Floats hold these whole numbers exactly as long as they stay below 2**53.
    kind = np.float64 if 4 * size * size * runs.shape[1] < 2 ** 53 else np.int64
    x, y = runs.astype(kind), book.astype(kind)
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ y.T) + (y * y).sum(axis=1)).astype(np.int64)


def assign(runs: np.ndarray, book: np.ndarray, moved: np.ndarray, near: np.ndarray, low: np.ndarray,
           outer: np.ndarray) -> tuple[np.ndarray, int]:
    """Put each run's nearest entry first in `near` and bring the bounds up to date, in place.

    `moved` says how far each entry went since the last call. Returns the exact
    squared distances and how many of the closest entries were needed.
    """
    error = ((runs - book[near[:, 0]]) ** 2).sum(axis=1)
    own = np.sqrt(error.astype(np.float64)) * (1 + 1e-9)
    low -= moved[near]
    outer -= moved.max(initial=0)
    low[:, 0] = own * (1 - 1e-8)
    needed = 1
    unsure = np.flatnonzero(own >= np.minimum(low[:, 1:].min(axis=1, initial=np.inf), outer))
    inside = unsure[own[unsure] < outer[unsure]]
    if len(inside):
        exact = np.stack([((runs[inside] - book[near[inside, i]]) ** 2).sum(axis=1) for i in range(near.shape[1])], axis=1)
        order = np.lexsort((near[inside], exact))
        needed = int(order[:, 0].max()) + 1
        near[inside] = np.take_along_axis(near[inside], order, 1)
        exact = np.take_along_axis(exact, order, 1)
        low[inside], error[inside] = np.sqrt(exact) * (1 - 1e-9), exact[:, 0]
    b = near.shape[1]
    others = np.setdiff1d(unsure, inside)
    for rows in (others[lo:lo + COMPARED] for lo in range(0, len(others), COMPARED)):
        # Places break ties between equal distances.
        exact = distances(runs[rows], book) * ENTRIES + np.arange(len(book))
        if b < len(book):
            exact = np.partition(exact, b, axis=1)[:, :b + 1]
            outer[rows] = np.sqrt(exact.max(axis=1, initial=0) // ENTRIES) * (1 - 1e-9)
            exact = np.sort(exact, axis=1)[:, :b]
        else:
            exact = np.sort(exact, axis=1)
            outer[rows] = np.inf
        near[rows, :exact.shape[1]] = exact % ENTRIES
        exact = exact // ENTRIES
        low[rows, :exact.shape[1]], error[rows] = np.sqrt(exact) * (1 - 1e-9), exact[:, 0]
    return error, needed


def compress_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                     keep: list[str] | None = None) -> tuple[DataFrame, np.ndarray]:
    """The columns `keep` (default: the key) with code and error of every whole vector, and the codebooks.

    A code has two hexadecimal digits for each part; the error is the squared
    distance to the entries. The codebooks are indexed by part, entry and place.
    Each round writes a table to the shared folder and removes the one before.
    """
    spark = vectors.sparkSession
    x = vectors[vector]
    whole = (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    numbers = vectors.where(whole).select(
        F.struct(*[vectors[c] for c in keep or [key]]).alias("row"), vectors[key].alias("key"),
        F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast("long")).alias("numbers"))
    by_id = [F.col("key").asc_nulls_last(), F.col("numbers")]
    length = (numbers.orderBy(*by_id).select(F.size("numbers")).first() or [0])[0]
    numbers = numbers.where(F.size("numbers") == length)
    first = numbers.orderBy(*by_id).select("numbers").limit(ENTRIES).collect()
    largest = numbers.agg(F.max(F.greatest(F.array_max("numbers"), -F.array_min("numbers")))).first()[0] or 0
    if largest > LARGEST * SCALE:
        raise ValueError(f"vector components must be smaller than {LARGEST}")
    width = -(-length // PARTS)
    books = _runs(np.array([r[0] for r in first], np.int64).reshape(len(first), length), width).swapaxes(0, 1)

    kind = TYPES[largest >= 2 ** 15]
    names = "row " + numbers.schema["row"].dataType.simpleString()
    moved, b, out, old = np.zeros(books.shape[:2]), CLOSEST, run_dir(spark, "vector_codes"), None
    now = numbers.select("row", "numbers")
    for turn in range(ROUNDS):
        path = f"{out}/round-{turn}"
        now.mapInArrow(_assign_all(books, moved, b, kind), f"{names}, vector binary, bounds binary, needed int").write.parquet(path)
        if old:
            _remove(spark, old)
        now, old = spark.read.parquet(path), path
        b = max(LEAST_CLOSEST, min(b, (now.agg(F.max("needed")).first()[0] or 0) + 1))
        new = _means(now, books, kind)
        moved, books = np.sqrt(((new - books) ** 2).sum(axis=2)) * (1 + 1e-9), new
    coded = now.mapInArrow(_assign_all(books, moved, b, kind, last=True), f"{names}, code string, error long")
    return coded.select("row.*", "code", "error"), books


def _runs(numbers: np.ndarray, width: int) -> np.ndarray:
    """Vectors cut into parts, filled up with zeros."""
    return np.pad(numbers, ((0, 0), (0, PARTS * width - numbers.shape[1]))).reshape(len(numbers), PARTS, width)


def _assign_all(books: np.ndarray, moved: np.ndarray, b: int, kind: type, last: bool = False):
    width, most = books.shape[2], min(CLOSEST, books.shape[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            if "numbers" in batch.schema.names:
                numbers = _runs(batch.column("numbers").flatten().to_numpy().reshape(len(batch), -1), width)
                packed, state = pa.array([r.tobytes() for r in numbers.astype(kind)], pa.binary()), Bounds.none(len(batch), most)
            else:
                packed, state = batch.column("vector"), Bounds.unpack(batch.column("bounds"))
                numbers = _unpacked(packed, width, kind)
            error, needed = np.zeros(len(batch), np.int64), 1
            for part in range(PARTS):
                found, used = assign(numbers[:, part], books[part], moved[part], state.near[:, part], state.low[:, part],
                                     state.outer[:, part])
                error, needed = error + found, max(needed, used)
            if last:
                codes = [r.tobytes().hex() for r in state.near[:, :, 0]]
                columns = {"row": batch.column("row"), "code": pa.array(codes, pa.string()), "error": pa.array(error)}
            else:
                columns = {"row": batch.column("row"), "vector": packed, "bounds": pa.array(state.pack(min(b, most)), pa.binary()),
                           "needed": pa.array(np.full(len(batch), needed, np.int32))}
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _unpacked(vectors: pa.Array, width: int, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), kind).reshape(-1, PARTS, width).astype(np.int64)


def _means(assigned: DataFrame, books: np.ndarray, kind: type) -> np.ndarray:
    """The codebooks with each entry moved to its runs' mean. A task sends one row for each entry, whatever it reads."""
    entries, width = books.shape[1:]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((PARTS * entries, width + 1), np.int64)
        for batch in filter(len, batches):
            numbers = _unpacked(batch.column("vector"), width, kind)
            near = Bounds.unpack(batch.column("bounds")).near[:, :, 0].astype(np.int64)
            for part in range(PARTS):
                place = near[:, part] + part * entries
                total[:, width] += np.bincount(place, minlength=len(total))
                for i in range(width):
                    total[:, i] += np.bincount(place, numbers[:, part, i], len(total)).astype(np.int64)
        used = np.flatnonzero(total[:, width])
        yield pa.RecordBatch.from_pydict({"entry": pa.array(used), "total": pa.array(list(total[used]), pa.list_(pa.int64()))})

    sums = (assigned.select("vector", "bounds").mapInArrow(add_up, "entry long, total array<long>")
            .select("entry", F.posexplode("total").alias("i", "value"))
            .groupBy("entry", "i").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")))
    total = np.zeros((PARTS * entries, width + 1), object)
    for entry, i, value in sums.collect():
        total[entry, i] = int(value)
    new = books.reshape(PARTS * entries, width).copy()
    for entry in np.flatnonzero(total[:, width]):
        new[entry] = total[entry, :width] // total[entry, width]
    return new.reshape(books.shape)


def describe_codebooks(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, joined by commas, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a table that this run wrote itself."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)
