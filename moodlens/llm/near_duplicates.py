"""Link documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

Texts with equal sets are one node. Candidates for the others come from PartEnum
signatures. Sets of a size band can differ in at most k shingles; the domain of
shingles is partitioned into n > k parts, so similar sets agree on all shingles
of at least n - k parts. A signature is the content of one part. A set doesn't
give all n of them: both sets order theirs the same way, rarest first, and the
first k + 1 must have one in common. Parts that hold nothing but a widespread
passage, or nothing at all, come last and are left out without losing a pair.

A signature's sets are first compared with one of them only. Of all that met the
same set, those still in different components are then compared with each other,
and of the links found only those that join two components are returned. So a
large group of near copies gives at most one link for each member, and no link
between components is missed.
Every comparison is exact on the shingle sets.

A null text, or one without words, has no shingle and no link. A null id takes
part like any other, but names no component unless all ids in it are null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.rows import map_texts
from moodlens.llm.words import SPACED, Words, distinct_per_row, mix, shingle_hashes, slices_by_bytes

BATCH_BYTES = 4_000_000
#: Signatures that one task groups at a time.
GROUPED = 2_000_000
#: Shingles known to be widespread. Which ones are listed decides the speed, not the result.
LISTED = 200_000
FILTER_BITS = 21
#: Sets of one meeting that a task compares with as many others, and shingles that they have together.
MEETING, MEETING_SHINGLES = 4096, 4_000_000
#: Sets, and cells of their profiles, that are compared at a time.
COMPARED = 1024

_PART_SEED = np.uint64(0xA0761D6478BD642F)


def similar(both: np.ndarray | int, a: np.ndarray | int, b: np.ndarray | int):
    """Whether sets of a and b shingles, `both` of them shared, are similar enough."""
    return 100 * both >= 75 * (a + b - both)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles, where they start, and a hash of the whole set (0: empty)."""
    words = Words(column, SPACED)
    values, first = distinct_per_row(*shingle_hashes(words.hashes(), words.first))
    total = np.append(np.uint64(0), np.cumsum(mix(values + np.uint64(1))))
    nodes = mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64))
    return values, first, np.where(np.diff(first) > 0, nodes | np.uint64(1), np.uint64(0)).view(np.int64)


def profiles(values: np.ndarray, first: np.ndarray) -> list[bytes]:
    """How many shingles each set has in each of 2**n equal ranges, one or two on average; at most 255."""
    sizes = np.diff(first)
    bits = np.frexp(np.maximum(sizes, 1))[1] - 1
    starts = np.append(0, np.cumsum(1 << bits))
    cells = (values >> np.repeat(52 - bits, sizes).astype(np.uint64)).astype(np.int64) + np.repeat(starts[:-1], sizes)
    counts = np.minimum(np.bincount(cells, minlength=starts[-1]), 255).astype(np.uint8).tobytes()
    return [counts[a:b] for a, b in zip(starts[:-1], starts[1:])]


def may_be_similar(a: bytes, b: bytes) -> bool:
    """False only if the profiles prove that two sets differ in too many shingles."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    if x.max() == 255 or y.max() == 255:
        return True
    x, y = x.astype(np.int64), y.reshape(len(x), -1).sum(axis=1, dtype=np.int64)
    return 7 * int(np.abs(x - y).sum()) <= int(x.sum() + y.sum())


def link_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest id reachable by links) of every document.

    Intermediate tables go to the session's checkpoint folder.
    """
    spark = docs.sparkSession
    docs = docs.select(docs[key].alias("doc_id"), docs[text].alias("text"))

    def describe(column: pa.Array) -> list[np.ndarray]:
        values, first, nodes = shingle_sets(column)
        return [nodes, np.diff(first), pa.array(profiles(values, first), pa.binary())]

    named = map_texts(docs, describe, "node long, n_shingles long, profile binary", keep=["doc_id"]).checkpoint()
    total = named.agg(F.sum("n_shingles")).first()[0] or 0
    groups = _groups(docs, _widespread(docs), max(1, -(-total // 2 // GROUPED), int(spark.conf.get("spark.sql.shuffle.partitions"))))
    groups = groups.checkpoint()

    # First round: each member of a signature against the signature's first.
    stars = groups.select(F.col("members")[0].alias("a"), F.explode(F.slice("members", 2, 2 ** 31 - 1)).alias("b")).distinct().checkpoint()
    links = _verified(docs, _likely(named, stars)).checkpoint()
    found = components(links).checkpoint()

    # Second round: what met the same first member and is still apart. A large meeting is compared in
    # several tasks, each of which gets two of its blocks.
    met = stars.select(F.col("a").alias("hub"), F.explode(F.array("a", "b")).alias("node")).distinct()
    placed = met.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    known = named.groupBy("node").agg(F.first("profile").alias("profile"), F.first("n_shingles").alias("size"))
    # Sets that share a signature have nearly the same size.
    blocks = F.ceil(F.col("n") * F.greatest(F.lit(1 / MEETING), 2 * F.col("size") / MEETING_SHINGLES))
    apart = (placed.groupBy("hub").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("n"))
             .where("lo < hi AND n > 2").join(known.select(F.col("node").alias("hub"), "size"), "hub").select("hub", blocks.alias("blocks")))
    own, other = F.pmod(F.xxhash64("node"), "blocks"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = (placed.join(apart, "hub").select("hub", "node", "component", own.alias("own"), other.alias("other"))
            .join(known, "node")
            .select("hub", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                    "node", "component", "profile"))
    meeting = ["hub", "low", "high"]
    still = left.groupBy(*meeting).applyInArrow(_still_apart, "hub long, low long, high long, node long, component long").checkpoint()
    more = (still.join(_held_sets(docs, still.select("node").distinct()), "node").groupBy(*meeting)
            .applyInArrow(_joining_links, "a long, b long").checkpoint())
    if not more.isEmpty():
        found = components(links.unionByName(more)).checkpoint()

    nodes = named.where("node <> 0").groupBy("node").agg(F.min("doc_id").alias("least"))
    placed = nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = placed.join(least, "component").select("node", "component_id")
    return named.join(ids, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _still_apart(table: pa.Table) -> pa.Table:
    """The members of a meeting whose profile allows a link to another component, compared in blocks."""
    table = table.sort_by("component")
    component = table.column("component").to_numpy()
    counts = [np.frombuffer(p, np.uint8) for p in table.column("profile").to_pylist()]
    # A full cell may stand for more shingles: such a set is never ruled out.
    open_end = np.array([c.max() == 255 for c in counts])
    width = min(map(len, counts))
    sizes = np.array([c.sum(dtype=np.int64) for c in counts])
    kept = np.zeros(len(component), bool)
    for rows, others in _block_pairs(component):
        near = 3 * (sizes[rows, None] + sizes[None, others]) <= 7 * _overlap(counts[rows], counts[others], width)
        near |= open_end[rows, None] | open_end[None, others]
        near &= component[rows, None] != component[None, others]
        kept[rows] |= near.any(axis=1)
        kept[others] |= near.any(axis=0)
    return table.filter(pa.array(kept)).drop_columns("profile")


def _joining_links(table: pa.Table) -> pa.Table:
    """Links between similar sets of a meeting: enough to join all components that any link joins, and no more."""
    table = table.sort_by("component")
    node, component = table.column("node").to_numpy(), table.column("component").to_numpy().copy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
    sizes = np.array([len(x) for x in sets])
    found = [np.zeros((2, 0), np.int64)]
    for rows, others in _block_pairs(component):
        near = similar(_shared(sets[rows], sets[others]), sizes[rows, None], sizes[None, others])
        for x in np.flatnonzero((near & (component[rows, None] != component[None, others])).any(axis=1)):
            partners = others.start + np.flatnonzero(near[x])
            x += rows.start
            names, first = np.unique(component[partners], return_index=True)
            partners = partners[first[names != component[x]]]
            found.append(np.stack([np.full(len(partners), node[x]), node[partners]]))
            component[np.isin(component, names)] = component[x]
    a, b = np.concatenate(found, axis=1)
    return pa.table({"a": a, "b": b})


def _block_pairs(component: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Pairs of blocks that cover all pairs of members, but for those wholly inside one component."""
    blocks = [slice(lo, min(lo + COMPARED, len(component))) for lo in range(0, len(component), COMPARED)]
    for i, rows in enumerate(blocks):
        for others in blocks[i:]:
            if (component[rows] != component[rows.start]).any() or (component[others] != component[rows.start]).any():
                yield rows, others


def _shared(some: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many shingles each of some sets shares with each of the others."""
    values = np.concatenate(some + others)
    owner = np.repeat(np.arange(len(some) + len(others)), [len(x) for x in some + others])
    _, column = np.unique(values, return_inverse=True)
    # A shingle of one side only is shared with nobody.
    here, there = (np.zeros(column.max(initial=0) + 1, bool) for _ in range(2))
    here[column[owner < len(some)]] = there[column[owner >= len(some)]] = True
    both = here & there
    kept = both[column]
    owner, column = owner[kept], (np.cumsum(both) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(some), len(others)), np.float32)
    for lo in range(0, int(both.sum()), COMPARED):
        part = slice(*np.searchsorted(column, [lo, lo + COMPARED]))
        held = np.zeros((len(some) + len(others), COMPARED), np.float32)
        held[owner[part], column[part] - lo] = 1
        total += held[:len(some)] @ held[len(some):].T
    return total.astype(np.int64)


def _overlap(some: list[np.ndarray], others: list[np.ndarray], width: int) -> np.ndarray:
    """The most shingles that each of some sets can share with each of the others, by profiles folded to a width."""
    total = np.zeros((len(some), len(others)))
    for lo in range(0, width, COMPARED):
        x, y = (np.stack([c.reshape(width, -1)[lo:lo + COMPARED].sum(axis=1, dtype=np.int32) for c in side])
                for side in (some, others))
        # The smaller of two counts is the number of levels that both reach.
        for level in range(1, min(x.max(), y.max()) + 1):
            used = np.flatnonzero((x >= level).any(axis=0) & (y >= level).any(axis=0))
            total += (x[:, used] >= level).astype(np.float32) @ (y[:, used] >= level).astype(np.float32).T
    return total


def _widespread(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that most often occur in several different texts of a slice, and how often."""
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices_by_bytes(batches, "text", BATCH_BYTES):
            values, first, nodes = shingle_sets(part.column(0))
            once = np.zeros(len(nodes), bool)
            once[np.unique(nodes, return_index=True)[1]] = True
            shingles, times = np.unique(values[np.repeat(once, np.diff(first))], return_counts=True)
            often = times > 2
            yield pa.RecordBatch.from_arrays([pa.array(shingles[often].astype(np.int64)), pa.array(times[often])], names=["s", "n"])

    rows = (docs.select("text").mapInArrow(repeated, "s long, n long").groupBy("s").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "s").limit(LISTED).toPandas().sort_values("s"))
    return rows["s"].to_numpy(np.uint64), rows["n"].to_numpy(np.int64)


def signatures(values: np.ndarray, first: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of sets, as 48-bit numbers, and the set each belongs to."""
    sizes = np.diff(first)
    level = np.frexp(np.maximum(sizes, 1))[1] - 1
    low = 1 << level
    # A set near the lower end of its band also meets the sets of the band below.
    down = np.flatnonzero((sizes > 1) & (3 * sizes < 4 * (low - 1) + 4))
    own = np.flatnonzero(sizes > 0)
    which = np.concatenate([own, down])
    level = np.concatenate([level[own], level[down] - 1])
    partner = np.concatenate([4 * sizes[own] // 3, low[down] - 1])
    keep = (sizes[which] + partner) // 7 + 1
    parts = 2 << level

    count = sizes[which]
    at = np.arange(count.sum()) + np.repeat(first[which] - (np.cumsum(count) - count), count)
    owner = np.repeat(np.arange(len(which)), count)
    shingle = values[at]
    # Shingles are in ascending order, so each part of the domain is one run.
    part = ((shingle >> np.uint64(24)) * parts[owner].astype(np.uint64)) >> np.uint64(28)
    starts = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (part[1:] != part[:-1]))) if len(owner) else owner
    heat = np.zeros(len(shingle), np.int64)
    if len(common[0]):
        place = np.minimum(np.searchsorted(common[0], shingle), len(common[0]) - 1)
        heat = np.where(common[0][place] == shingle, common[1][place], 0)
    if len(starts):
        owner = owner[starts]
        heat = np.frexp(np.minimum.reduceat(heat, starts).astype(float))[1].astype(np.uint64)
        content = np.add.reduceat(mix(shingle + _PART_SEED), starts)
        found = mix(content + _name(level[owner], part[starts]))
    else:
        found = np.zeros(0, np.uint64)
    missing = keep - np.bincount(owner, minlength=len(which))
    if (missing > 0).any():
        extra = [_empty_parts(int(level[i]), int(parts[i]), set(part[starts][owner == i].tolist()), int(missing[i]))
                 for i in np.flatnonzero(missing > 0)]
        owner = np.concatenate([owner, np.repeat(np.flatnonzero(missing > 0), [len(e) for e in extra])])
        found = np.concatenate([found, *extra])
        heat = np.concatenate([heat, np.full(len(found) - len(heat), 63, np.uint64)])
    order = np.lexsort((found, heat, owner))
    owner, found = owner[order], found[order]
    position = np.arange(len(owner)) - np.searchsorted(owner, owner)
    kept = position < keep[owner]
    return found[kept] >> np.uint64(16), which[owner[kept]]


def _name(level: np.ndarray, part: np.ndarray) -> np.ndarray:
    return mix((level.astype(np.uint64) << np.uint64(40)) + part.astype(np.uint64) + np.uint64(1))


def _empty_parts(level: int, parts: int, full: set[int], missing: int) -> np.ndarray:
    """The first `missing` signatures of parts without a shingle."""
    empty = np.array([p for p in range(parts) if p not in full], np.uint64)
    return np.sort(mix(_name(np.full(len(empty), level), empty)))[:missing]


def _groups(docs: DataFrame, common: tuple[np.ndarray, np.ndarray], buckets: int) -> DataFrame:
    """Nodes that share a signature: group, members (ascending, two or more); equal groups of a task once.

    Signatures travel packed, a few bytes each, in one row for each slice of texts and range of signatures.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices_by_bytes(batches, "text", BATCH_BYTES):
            values, first, nodes = shingle_sets(part.column(0))
            found, owner = signatures(values, first, common)
            order = np.argsort(found)
            found, owner = found[order], owner[order].astype(np.uint16)
            edges = np.searchsorted(found, [(i << 48) // buckets for i in range(buckets + 1)])
            rows = []
            for i in np.flatnonzero(np.diff(edges)):
                here = slice(edges[i], edges[i + 1])
                used, local = np.unique(owner[here], return_inverse=True)
                steps = np.diff(found[here], prepend=np.uint64(0))
                small = len(steps) == 1 or int(steps[1:].max()) < 1 << 32
                rows.append((int(i), int(steps[0]), steps[1:].astype(np.uint32 if small else np.uint64).tobytes(),
                             local.astype(np.uint16).tobytes(), nodes[used].tobytes()))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                names=["bucket", "start", "steps", "owner", "nodes"])

    def gather(table: pa.Table) -> pa.Table:
        found, members = [], []
        for start, steps, owner, nodes in zip(*(table.column(c).to_pylist() for c in ("start", "steps", "owner", "nodes"))):
            local = np.frombuffer(owner, np.uint16)
            wide = np.frombuffer(steps, np.uint32 if len(steps) == 4 * (len(local) - 1) else np.uint64)
            found.append(np.cumsum(np.append(np.uint64(start), wide.astype(np.uint64)), dtype=np.uint64))
            members.append(np.frombuffer(nodes, np.int64)[local])
        signature, node = np.concatenate(found), np.concatenate(members)
        order = np.lexsort((node, signature))
        signature, node = signature[order], node[order]
        new = np.append(True, (signature[1:] != signature[:-1]) | (node[1:] != node[:-1]))
        signature, node = signature[new], node[new]
        starts = np.flatnonzero(np.append(True, signature[1:] != signature[:-1]))
        sizes = np.diff(np.append(starts, len(node)))
        named = mix(np.add.reduceat(mix(node.view(np.uint64)), starts))
        starts, sizes, named = starts[sizes > 1], sizes[sizes > 1], named[sizes > 1]
        named, once = np.unique(named, return_index=True)
        starts, sizes = starts[once], sizes[once]
        offsets = np.append(0, np.cumsum(sizes))
        flat = node[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
        return pa.table({"group": pa.array(named.view(np.int64)),
                         "members": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int64()))})

    packed = docs.select("text").mapInArrow(pack, "bucket int, start long, steps binary, owner binary, nodes binary")
    return packed.groupBy("bucket").applyInArrow(gather, "group long, members array<long>")


def _likely(named: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes that their profiles, a byte or less for each shingle, don't rule out."""
    def rule_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [may_be_similar(x, y) for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    known = named.groupBy("node").agg(F.first("profile").alias("profile"))
    return (pairs.join(known.select(F.col("node").alias("a"), F.col("profile").alias("of_a")), "a")
            .join(known.select(F.col("node").alias("b"), F.col("profile").alias("of_b")), "b")
            .select("a", "b", "of_a", "of_b").mapInArrow(rule_out, "a long, b long").checkpoint())


def _held_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles of the nodes in `wanted`, which names each once, as bytes."""
    # A filter of fixed size keeps most sets that nobody needs out of the shuffle.
    bits = np.zeros(1 << FILTER_BITS, bool)
    bits[wanted.select(F.shiftrightunsigned("node", 64 - FILTER_BITS).alias("bit")).distinct().toPandas()["bit"].to_numpy(np.int64)] = True
    packed_bits = np.packbits(bits).tobytes()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        needed = np.unpackbits(np.frombuffer(packed_bits, np.uint8)).astype(bool)
        for part in slices_by_bytes(batches, "text", BATCH_BYTES):
            values, first, nodes = shingle_sets(part.column(0))
            chosen = np.unique(nodes, return_index=True)[1]
            chosen = chosen[(nodes[chosen] != 0) & needed[nodes[chosen].view(np.uint64) >> np.uint64(64 - FILTER_BITS)]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[chosen]), pa.array([values[first[i]:first[i + 1]].tobytes() for i in chosen], pa.binary())],
                names=["node", "shingles"])

    return docs.select("text").mapInArrow(sets, "node long, shingles binary").join(wanted, "node").groupBy("node").agg(
        F.first("shingles").alias("shingles")).checkpoint()


def _verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes that are similar, by their whole shingle sets."""
    held = _held_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    both = (pairs.join(held.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
            .join(held.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                together = np.sort(np.concatenate([x, y]))
                kept.append(bool(similar(int((together[1:] == together[:-1]).sum()), len(x), len(y))))
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    return both.select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) of every node with a link.

    Large-star and small-star steps take turns: each hooks a node's neighbours
    to the smallest one, until every node hangs directly on its component's.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (edges.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct(F.col("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u <> v").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "node")
        seen = now
