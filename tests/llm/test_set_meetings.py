"""Sets that met: none with a link is ruled out, and the links returned join what all links would."""

import tracemalloc

import numpy as np
import pyarrow as pa

from moodlens.llm import near_duplicates
from moodlens.llm.near_duplicates import _joining_links, _still_apart, profiles, similar
from moodlens.llm.words import slices_by_bytes


def _sets(rng: np.random.Generator) -> list[np.ndarray]:
    """Variants of a few random sets, from nearly equal to less than half alike, of one and two size bands."""
    out = []
    for size in (1, 5, 60, 130, 700):
        base = rng.integers(0, 1 << 52, size, dtype=np.uint64)
        for share in (0.0, 0.02, 0.05, 0.05, 0.1, 0.15, 0.3, 0.6):
            changed = rng.random(size) < share
            out.append(np.unique(np.where(changed, rng.integers(0, 1 << 52, size, dtype=np.uint64), base)))
    return out


def _meeting(sets: list[np.ndarray], component: np.ndarray) -> pa.Table:
    first = np.append(0, np.cumsum([len(s) for s in sets]))
    return pa.table({"node": np.arange(len(sets)), "component": component,
                     "profile": pa.array(profiles(np.concatenate(sets), first), pa.binary()),
                     "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})


def _links(sets: list[np.ndarray], component: np.ndarray) -> set[tuple[int, int]]:
    """All similar pairs of different components, one by one."""
    return {(i, j) for i in range(len(sets)) for j in range(i + 1, len(sets)) if component[i] != component[j]
            and similar(len(np.intersect1d(sets[i], sets[j])), len(sets[i]), len(sets[j]))}


def _joined(component: np.ndarray, links) -> list[int]:
    """Each member's component once the links are added."""
    name = component.tolist()
    for a, b in links:
        name = [name[a] if x == name[b] else x for x in name]
    return [name.index(x) for x in name]


def test_no_member_with_a_link_is_ruled_out(monkeypatch):
    monkeypatch.setattr(near_duplicates, "COMPARED", 7)
    rng = np.random.default_rng(5)
    sets = _sets(rng)
    component = rng.integers(0, 4, len(sets))
    wanted = _links(sets, component)
    assert len(wanted) > 10
    assert {i for pair in wanted for i in pair} <= set(_still_apart(_meeting(sets, component)).column("node").to_pylist())


def test_links_join_what_all_similar_pairs_join(monkeypatch):
    monkeypatch.setattr(near_duplicates, "COMPARED", 7)
    rng = np.random.default_rng(6)
    sets = _sets(rng)
    for component in (rng.integers(0, 9, len(sets)), np.arange(len(sets)), np.zeros(len(sets), int)):
        found = _joining_links(_meeting(sets, component).drop_columns("profile"))
        pairs = list(zip(found["a"].to_pylist(), found["b"].to_pylist()))
        wanted = _links(sets, component)
        assert {tuple(sorted(p)) for p in pairs} <= wanted
        assert _joined(component, pairs) == _joined(component, wanted)
        assert len(pairs) < max(1, len(np.unique(component)))


def test_one_component_needs_no_comparison():
    alike = [np.arange(4, dtype=np.uint64), np.arange(4, 8, dtype=np.uint64)]
    assert _still_apart(_meeting(alike, np.array([1, 1]))).num_rows == 0


def test_many_texts_just_below_the_limit(spark):
    """Variants of one text, made up for the test, of which only neighbours are similar enough."""
    base = [f"w{i}" for i in range(240)]
    texts = [" ".join([f"n{k}x{i}" if k <= i // 11 < k + 3 else w for i, w in enumerate(base)]) for k in range(20)]
    texts += [" ".join([f"v{k}y{i}" if (i + k) % 40 < 2 else w for i, w in enumerate(base)]) for k in range(0, 40, 3)]
    sets = [{tuple(t.split()[i:i + 5]) for i in range(236)} for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 75 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    found = near_duplicates.link_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == least


def test_signatures_of_long_columns_take_little_memory():
    draw = np.random.default_rng(3)
    texts = pa.array([" ".join(map(str, draw.integers(0, 10**6, 500))) for _ in range(4000)])
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    none = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    tracemalloc.start()
    for part in slices_by_bytes(iter([batch]), "text", near_duplicates.BATCH_BYTES):
        values, first, _ = near_duplicates.shingle_sets(part.column(0))
        near_duplicates.signatures(values, first, none)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80_000_000
