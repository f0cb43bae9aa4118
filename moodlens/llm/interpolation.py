"""Language-model scores of whole texts by deleted interpolation.

A token's probability given the one before mixes maximum-likelihood estimates:

    p(w | h) = a(h) * c(h, w) / c(h)  +  b(h) * c(w) / N  +  (1 - a(h) - b(h)) / (V + 1)

The weights depend on how often the context h was seen, in buckets of powers of
two. Expectation-maximisation finds them on a deleted part of the training
texts, with the counts of the others.

Counts never meet in one place. Texts form blocks of neighbouring ids. A block
sends the hashes of its distinct words and pairs of words, packed and split by
range, to tasks that add them up over the corpus; those return the bare totals
in the order of the block's hashes. The block then scores its texts.

A text is the words between white space, A-Z in lower case, and one end token.
Null and empty texts are an end token alone. Null ids are blocks like others.
Without any training text, every token has the probability 1 / (V + 1) = 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.llm.words import SPACED, Words, mix, slices_by_bytes

BATCH_BYTES = 8_000_000
BLOCK_BYTES = 8_000_000
ANCHORS = 100
#: Context counts from 2**31 on share a bucket.
BUCKETS = 33
#: Steps per power of ten in which probabilities are told apart when weights are learned.
FINE = 10

HELD_OUT, TRAINED, DELETED = 0, 1, 2
_END, _BEGIN, _NEXT = np.uint64(0x1F83D9ABFB41BD6B), np.uint64(0x5BE0CD19137E2179), np.uint64(0xD6E8FEB86659FD93)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's key, the key of its pair with the token before, and where each text's tokens start.

    Keys are 48-bit hashes: even for words, odd for pairs.
    """
    words = Words(column, SPACED)
    first = words.first + np.arange(len(words.first))
    hashes = np.empty(first[-1], np.uint64)
    ends = np.zeros(len(hashes), bool)
    ends[first[1:] - 1] = True
    hashes[ends], hashes[~ends] = _END, words.hashes()
    before = np.append(_BEGIN, hashes[:-1])
    before[first[:-1]] = _BEGIN
    pairs = mix(before * _NEXT + hashes)
    return (hashes >> np.uint64(17)) << np.uint64(1), (pairs >> np.uint64(17)) << np.uint64(1) | np.uint64(1), first


def _counts(column: pa.Array, roles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of some texts, ascending, and how often each occurs in training texts and in deleted ones."""
    single, pairs, first = tokens(column)
    role = np.tile(np.repeat(roles, np.diff(first)), 2)
    keys, at = np.unique(np.concatenate([single, pairs]), return_inverse=True)
    return keys, np.stack([np.bincount(at[role >= least], minlength=len(keys)) for least in (TRAINED, DELETED)])


def _packed(values: np.ndarray, kind: type) -> bytes:
    """Values in the few bytes of `kind`; its highest one stands for any from there on, which follow behind in 8 bytes."""
    top = np.iinfo(kind).max
    return np.minimum(values, top).astype(kind).tobytes() + values[values >= top].astype(np.uint64).tobytes()


def _unpacked(data: bytes, kind: type, n: int) -> np.ndarray:
    values = np.frombuffer(data, kind, n).astype(np.uint64)
    values[values == np.iinfo(kind).max] = np.frombuffer(data, np.uint64, offset=n * np.dtype(kind).itemsize)
    return values


def add_blocks(docs: DataFrame) -> DataFrame:
    """Add `block`: texts with neighbouring ids, about BLOCK_BYTES together."""
    size = docs.agg(F.sum(F.octet_length("text")), F.percentile_approx("doc_id", [i / ANCHORS for i in range(ANCHORS + 1)])).first()
    n = int((size[0] or 0) // BLOCK_BYTES) + 1
    spread = F.pmod(F.crc32(F.coalesce("text", F.lit(""))), F.lit(n)).cast("long")
    if size[1] is None:
        return docs.withColumn("block", spread)
    # Between two anchors ids are taken as evenly spread; each step between anchors has as many texts.
    anchors = sorted(set(size[1])) + [max(size[1]) + 1]
    bounds = F.array(*[F.lit(a).cast("double") for a in anchors])
    step = F.greatest(F.lit(1), F.least(F.lit(len(anchors) - 1), F.size(F.filter(bounds, lambda a: a <= F.col("doc_id")))))
    low, high = F.element_at(bounds, step), F.element_at(bounds, step + 1)
    place = (step - 1 + (F.col("doc_id") - low) / (high - low)) * n / (len(anchors) - 1)
    return docs.withColumn("block", F.when(F.col("doc_id").isNull(), spread).otherwise(
        F.greatest(F.lit(0), F.least(F.lit(n - 1), F.floor(place)))).cast("long"))


def pack_blocks(docs: DataFrame) -> DataFrame:
    """A block's texts, ids and roles as compressed batches, which take less room in a shuffle than rows."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for part in slices_by_bytes(batches, "text", BATCH_BYTES):
            block, rows = part.column("block").to_numpy(), []
            for one in np.unique(block):
                out = pa.BufferOutputStream()
                with pa.ipc.new_stream(out, part.schema, options=options) as stream:
                    stream.write_batch(part.filter(pa.array(block == one)))
                rows.append((one, out.getvalue().to_pybytes()))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())],
                                             names=["block", "texts"])

    return docs.mapInArrow(pack, "block long, texts binary")


def _texts(packed: pa.Table) -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(batch).read_all() for batch in packed.column("texts").to_pylist()])


def count_corpus(docs: DataFrame, ranges: int) -> DataFrame:
    """For each block and range, how often the training texts hold each of the block's distinct keys, ascending.

    The keys are left out: a block finds them again in its texts. Rows with `deleted` 1 are for the keys of its
    deleted texts, and count the other training texts only. Rows with a null block hold the number of distinct
    trained words and of trained tokens of a range.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(i << 48) // ranges for i in range(ranges + 1)], np.uint64)
        for part in slices_by_bytes(batches, "text", BATCH_BYTES):
            block, rows = part.column("block").to_numpy(), []
            for one in np.unique(block):
                here = part.filter(pa.array(block == one))
                keys, counts = _counts(here.column("text"), here.column("role").to_numpy())
                cuts = np.searchsorted(keys, edges)
                rows += [(i, int(one), int(b - a), _packed(np.diff(keys[a:b], prepend=np.uint64(0)), np.uint32),
                          _packed(counts[:, a:b].ravel(), np.uint8))
                         for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
            yield _batch(rows, ["range", "block", "n", "steps", "counts"])

    def total(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        part, blocks, sizes = table.column("range")[0].as_py(), table.column("block").to_numpy(), table.column("n").to_numpy()
        keys = np.concatenate([np.cumsum(_unpacked(steps.as_py(), np.uint32, n), dtype=np.uint64)
                               for steps, n in zip(table.column("steps"), sizes)])
        counts = np.concatenate([_unpacked(c.as_py(), np.uint8, 2 * n).reshape(2, n)
                                 for c, n in zip(table.column("counts"), sizes)], axis=1)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        new = np.append(True, keys[1:] != keys[:-1])
        starts = np.flatnonzero(new)
        totals = np.add.reduceat(counts[:, order], starts, axis=1)
        words = totals[0][keys[starts] & np.uint64(1) == 0]
        rows = [(None, None, None, int((words > 0).sum()), int(words.sum()), None, None)]
        rank = np.empty(len(keys), np.int64)
        rank[order] = np.cumsum(new) - 1
        ends = np.cumsum(sizes)
        last = np.flatnonzero(np.append(blocks[1:] != blocks[:-1], True))
        for one, lo, hi in zip(blocks[last].tolist(), np.append(0, ends[last][:-1]), ends[last]):
            # A block's texts may have come in several slices.
            for deleted, own in ((0, rank[lo:hi]), (1, rank[lo:hi][counts[1, lo:hi] > 0])):
                own = np.unique(own)
                if len(own):
                    known = totals[0][own] - totals[1][own] if deleted else totals[0][own]
                    rows.append((one, deleted, part, None, None, len(own), _packed(known, np.uint8)))
        return pa.Table.from_batches([_batch(rows, ["block", "deleted", "range", "types", "trained", "n", "counts"])])

    sent = docs.select("block", "role", "text").mapInArrow(send, "range long, block long, n long, steps binary, counts binary")
    return sent.groupBy("range").applyInArrow(
        total, "block long, deleted long, range long, types long, trained long, n long, counts binary")


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.binary() if n in ("steps", "counts") else pa.int64()) for c, n in zip(columns, names)], names=names)


def _estimates(texts: pa.Table, totals: pa.Table, trained: int) -> tuple[np.ndarray, ...]:
    """For each token of a block: its count, c(h, w) / c(h), c(w) / N, the bucket of c(h); and where texts start."""
    single, pairs, first = tokens(texts.column("text").combine_chunks())
    keys, at = np.unique(np.concatenate([single, pairs]), return_inverse=True)
    totals = totals.sort_by("range")
    known = np.concatenate([_unpacked(c.as_py(), np.uint8, n.as_py()) for c, n in zip(totals.column("counts"), totals.column("n"))])
    if len(known) != len(keys):
        raise ValueError("texts or their roles have changed since they were counted")
    count, pair = known.astype(float)[at].reshape(2, -1)
    # A text's first token follows the begin mark, which is as frequent as the end token.
    context = np.append(0.0, count[:-1])
    context[first[:-1]] = count[first[1:] - 1]
    given = np.divide(pair, context, out=np.zeros_like(pair), where=context > 0)
    bucket = np.frexp(np.minimum(context, 2.0 ** 31))[1] * (context > 0)
    return count, given, count / max(trained, 1), bucket, first


def learn_weights(docs: DataFrame, totals: DataFrame, types: int, trained: int) -> np.ndarray:
    """Weights of the three estimates for each bucket of context counts, by EM on the deleted texts."""
    def cells(texts: pa.Table, totals: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return _batch([], ["bucket", "given", "alone", "n"])
        _, given, alone, bucket, _ = _estimates(_texts(texts), totals, trained)
        fine = [np.where(p > 0, np.round(np.log10(np.where(p > 0, p, 1)) * FINE), -1000).astype(np.int64) for p in (given, alone)]
        found, n = np.unique(np.stack([bucket, *fine]), axis=1, return_counts=True)
        return pa.table(dict(zip(("bucket", "given", "alone", "n"), [*found.astype(np.int64), n])))

    counted = (pack_blocks(docs.where(F.col("role") == DELETED)).groupBy("block").cogroup(totals.groupBy("block"))
               .applyInArrow(cells, "bucket long, given long, alone long, n long")
               # At most one row for each bucket and pair of steps, however large the corpus.
               .groupBy("bucket", "given", "alone").agg(F.sum("n").alias("n")).toPandas())
    weights = np.tile([0.4, 0.4, 0.2], (BUCKETS, 1))
    for bucket, rows in counted.groupby("bucket"):
        p = np.column_stack([*(np.where(rows[c] > -1000, 10.0 ** (rows[c] / FINE), 0) for c in ("given", "alone")),
                             np.full(len(rows), 1 / (types + 1))])
        for _ in range(100):
            share = weights[bucket] * p
            share = share / share.sum(axis=1, keepdims=True) * rows["n"].to_numpy()[:, None]
            weights[bucket] = (share.sum(axis=0) + 1e-3) / (share.sum() + 3e-3)
    weights[0] = [0, weights[0, 1] + weights[0, 0], weights[0, 2]]
    return weights


def score_texts(docs: DataFrame, role: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, role, n_tokens, n_known, train_tokens, base_score and score (log10 probabilities) of every text.

    `role` says for each text whether it is HELD_OUT, TRAINED or DELETED (trained on, and used to learn the
    weights). base_score is that of single tokens with one added to each count.
    """
    spark = docs.sparkSession
    docs = add_blocks(docs.select(docs[key].alias("doc_id"), docs[text].alias("text"), role.cast("int").alias("role")))
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                 int(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (2 * BLOCK_BYTES))
    totals = count_corpus(docs, ranges).checkpoint()
    types, trained = (int(x or 0) for x in totals.agg(F.sum("types"), F.sum("trained")).first())
    columns = ["block", "range", "n", "counts"]
    weights = learn_weights(docs, totals.where("deleted = 1").select(columns), types, trained)
    totals = totals.where("deleted = 0").select(columns)

    def score(texts: pa.Table, totals: pa.Table) -> pa.Table:
        names = ["doc_id", "role", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        if not texts.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        texts = _texts(texts)
        count, given, alone, bucket, first = _estimates(texts, totals, trained)
        mixed = (weights[bucket] * np.stack([given, alone, np.full(len(given), 1 / (types + 1))], axis=1)).sum(axis=1)
        base = np.log10((count + 1) / (trained + types + 1))
        add = lambda values: np.add.reduceat(values, first[:-1])
        return pa.table([texts.column("doc_id"), texts.column("role"), pa.array(np.diff(first)), pa.array(add((count > 0).astype(np.int64))),
                         pa.array(np.full(texts.num_rows, trained)), pa.array(add(base)), pa.array(add(np.log10(mixed)))], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return pack_blocks(docs).groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, role int, n_tokens long, n_known long, train_tokens long, base_score double, score double")
