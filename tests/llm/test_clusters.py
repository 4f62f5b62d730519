import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from concord.llm.clusters import centroid_clusters, nearest, pivot_distances, pivot_pairs

SCHEMA = "vec_id long, embedding array<float>, cluster int"


def plain(rows, size, clusters, rounds):
    """The same clustering, vector by vector, in whole Python numbers."""
    kept = [(i, v) for i, v, _ in rows if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    kept = [(i, [int(np.floor(64.0 * float(np.float32(x)))) for x in v]) for i, v in kept]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:clusters]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    choose = lambda v: min(range(len(centres)), key=lambda k: (far(v, centres[k]), k))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(choose(v), []).append(v)
        centres = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if k in groups else c for k, c in enumerate(centres)]
    found = [(i, choose(v), far(v, centres[choose(v)])) for i, v in kept]
    total = {k: sum(d for _, c, d in found if c == k) for k in range(len(centres))}
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, k, d, total[k], sum(total.values()), sha[k]) for i, k, d in found)


def test_equals_plain_clustering_on_odd_rows(spark):
    rng = np.random.default_rng(3)
    middle = rng.normal(size=(6, 8))
    rows = [(i, [float(x) for x in middle[i % 6] + rng.normal(scale=0.3, size=8)], i % 3) for i in range(700)]
    rows += [(1000 + i, rows[0][1], 1) for i in range(60)] + [rows[5]] * 3  # equal vectors, repeated rows
    rows += [(2000, None, 1), (2001, [], 1), (2002, [1.0] * 7, 1), (2003, [1.0] * 7 + [None], 1)]
    rows += [(2004, [1.0] * 7 + [float("nan")], 1), (2005, [float("-inf")] + [0.0] * 7, 1), (2006, [1000.0] * 8, 1)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for clusters, rounds in ((7, 3), (1, 1), (2000, 1)):
        got = centroid_clusters(table, size=8, clusters=clusters, rounds=rounds) if clusters < 100 else centroid_clusters(table.where("vec_id < 40"), size=8, clusters=clusters, rounds=rounds)
        want = plain(rows if clusters < 100 else [r for r in rows if r[0] < 40], 8, clusters, rounds)
        assert sorted(tuple(r) for r in got.collect()) == want


@settings(deadline=None, max_examples=200)
@given(st.integers(0, 2**32), st.sampled_from([1, 3, 100, 2**26]))
def test_bounds_never_lose_the_nearest(seed, spread):
    rng = np.random.default_rng(seed)
    vectors, centres = rng.integers(-spread, spread + 1, (60, 4)), rng.integers(-spread, spread + 1, (9, 4))
    pivots = pivot_pairs(centres, 3)
    cluster, distance = nearest(vectors, pivot_distances(vectors, pivots), centres, pivots)
    every = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_empty_tables(spark):
    assert centroid_clusters(spark.createDataFrame([], SCHEMA)).collect() == []
    assert centroid_clusters(spark.createDataFrame([(1, None, 2)], SCHEMA)).collect() == []
