"""Searches over vectors against comparisons of every pair.  All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from jamcast.llm.hard_negatives import mine_negatives
from jamcast.llm.similar_vectors import group_vectors

SCHEMA = "id long, label int, vector array<float>, block int, score string"


def made_up(seed: int, n: int, dims: int = 12) -> list[tuple]:
    """Random directions with near copies, a crowd of them, exact copies and odd rows."""
    pick = np.random.default_rng(seed)
    base = pick.standard_normal((n, dims))
    base[n // 2 : n // 2 + n // 8] = base[0] + 0.05 * pick.standard_normal((n // 8, dims))
    base[3 * n // 4 :] = base[: n - 3 * n // 4] + 0.12 * pick.standard_normal((n - 3 * n // 4, dims))
    base[n // 3 : n // 3 + 9] = base[5]
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    labels = pick.integers(0, 3, n)
    labels[: n // 4] = labels[3 * n // 4 : 3 * n // 4 + n // 4]
    rows = [(int(i), int(c), [float(np.float32(x)) for x in v]) for i, (c, v) in enumerate(zip(labels, base))]
    odd = [None, [], [0.0] * dims, [math.nan] * dims, [math.inf] + [1.0] * (dims - 1), [None] + [1.0] * (dims - 1), [1.0, -0.0], [1.0, 0.0]]
    rows += [(n + i, 1, v) for i, v in enumerate(odd)] + [(n + 20, None, rows[5][2])]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)


def usable(rows):
    return [r for r in rows if r[1] is not None and r[2] and all(x is not None and math.isfinite(x) for x in r[2])]


def linked_groups(rows, least):
    links, root = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    good = [r for r in usable(rows) if any(r[2])]
    for i, a in enumerate(good):
        for b in good[:i]:
            if a[1] == b[1] and len(a[2]) == len(b[2]):
                x, y = np.array(a[2]), np.array(b[2])
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                    links[a[0]] += 1
                    links[b[0]] += 1
                    x, y = sorted((find(a[0]), find(b[0])))
                    root[y] = x
    return {i: (links[i], find(i), find(i) == i) for i in links}


def test_groups_match_all_pairs(spark):
    rows = made_up(1, 400)
    found = {r[0]: tuple(r)[1:] for r in group_vectors(frame(spark, rows), tile=16).collect()}
    want = linked_groups(rows, 0.98)
    assert sum(w[0] > 0 for w in want.values()) > 100
    assert found == want


def test_narrow_windows_find_most_groups_and_no_false_ones(spark):
    rows = made_up(2, 1200)
    found = {r[0]: tuple(r)[1:] for r in group_vectors(frame(spark, rows), window=8).collect()}
    want = linked_groups(rows, 0.98)
    linked = [i for i, w in want.items() if w[0]]
    assert sum(found[i][0] for i in linked) >= 0.9 * sum(want[i][0] for i in linked)
    assert all(found[i][0] <= want[i][0] and found[i][1] >= want[i][1] for i in want)


def mine_plainly(rows, every, k=5, m=3):
    whole = [(i, c, [math.floor(256 * x) for x in v]) for i, c, v in usable(rows)]
    out = []
    for a in whole:
        if a[0] % every == 0:
            scored = [(-sum(x * y for x, y in zip(a[2], b[2])), b[0], b[1]) for b in whole if b[0] != a[0] and len(b[2]) == len(a[2])]
            for s, p, _ in sorted(x for x in scored if x[2] == a[1])[:k]:
                inside = sorted(x for x in scored if x[2] != a[1] and -50 * s <= -100 * x[0] <= -95 * s)
                out += [(a[0], p, r, x[1], -s, -x[0]) for r, x in enumerate(inside[:m], 1)]
    return sorted(out)


@pytest.mark.parametrize("dims,block_rows", [(3, 50), (12, 65_536)])
def test_negatives_match_all_pairs(spark, dims, block_rows):
    rows = made_up(3, 500, dims)
    found = mine_negatives(frame(spark, rows), "id % 10 = 0", block_rows=block_rows)
    want = mine_plainly(rows, 10)
    assert len(want) > 300
    assert sorted(map(tuple, found.collect())) == want


def test_no_vectors(spark):
    assert group_vectors(frame(spark, [])).count() == 0
    assert mine_negatives(frame(spark, []), "id % 10 = 0").count() == 0
