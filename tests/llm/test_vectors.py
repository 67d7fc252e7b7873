"""Codes and links of vectors against plain comparisons of all rows; all vectors are drawn by the tests."""

import math

import numpy as np

from doctally.llm.neighbour_graph import linked_vectors
from doctally.llm.vector_codes import Codebook, compress

VECTORS = "vec_id bigint, embedding array<float>, label int, code string, error string, component string"


def vectors(spark, rows):
    """(vec_id, vector, label) rows, beside columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, g, "x", "y", "z") for i, v, g in rows], VECTORS)


def test_nearest_entry_equals_measuring_all():
    draw = np.random.default_rng(3)
    for entries, width, spread in ((16, 8, 2000), (64, 3, 9), (1, 1, 5), (5, 2, 2)):
        book, x = (draw.integers(-spread, spread, (n, width)) for n in (entries, 3000))
        distances = ((x[:, None, :] - book[None]) ** 2).sum(axis=2)
        entry, distance = Codebook(book).nearest(x)
        assert (entry == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def expected_codes(rows, parts, entries, rounds):
    """By the plain rules, with Python's whole numbers."""
    kept = sorted((i, [math.floor(4096 * x) for x in v], g) for i, v, g in rows)
    w = len(kept[0][1]) // parts
    cut = [[tuple(v[p * w : p * w + w]) for _, v, _ in kept] for p in range(parts)]
    books = [c[:entries] for c in cut]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            near = [nearest(x, books[p])[1] for x in cut[p]]
            groups = [[x for x, k in zip(cut[p], near, strict=True) if k == e] for e in range(len(books[p]))]
            books[p] = [tuple(sum(c) // len(g) for c in zip(*g, strict=True)) if g else b for g, b in zip(groups, books[p], strict=True)]
    found = {}
    for n, (i, _, g) in enumerate(kept):
        best = [nearest(cut[p][n], books[p]) for p in range(parts)]
        found[i] = ("".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best), g)
    totals = {g: sum(e for _, e, h in found.values() if h == g) for _, _, g in found.values()}
    return {i: (c, e, totals[g]) for i, (c, e, g) in found.items()}, books


def test_codes_equal_the_plain_rules(spark):
    draw = np.random.default_rng(5)
    rows = [(int(i), [float(np.float32(x)) for x in draw.normal(size=16)], [None, 1, 2][i % 3]) for i in draw.permutation(400)]
    rows += [(1000 + k, rows[0][1], None) for k in range(30)]
    odd = [(-1, None, 1), (-2, [None] * 16, 1), (-3, [math.nan] * 16, 1), (-4, [math.inf] + [0.0] * 15, 1), (-5, [], 1), (2000, [1.0] * 8, 1)]
    coded, books = compress(vectors(spark, rows + odd).repartition(5), entries=7, rounds=3, parts=4)
    codes, expected = expected_codes(rows, 4, 7, 3)
    assert {r.vec_id: (r.code, r.error, r.group_error) for r in coded.collect()} == codes
    assert [[tuple(e) for e in b] for b in books.tolist()] == expected


def test_codes_of_small_tables(spark):
    coded, books = compress(vectors(spark, [(1, [0.5] * 8, None), (1, [0.25] * 8, None)]))
    assert sorted((r.vec_id, r.error, r.group_error) for r in coded.collect()) == [(1, 0, 0), (1, 0, 0)] and books.shape == (8, 2, 1)
    coded, books = compress(vectors(spark, [(1, None, 2)]))
    assert coded.count() == 0 and books.size == 0


def near(draw, middle, cosine):
    """A vector at a given cosine from another one."""
    middle = middle / np.linalg.norm(middle)
    side = draw.normal(size=len(middle))
    side -= (side @ middle) * middle
    return cosine * middle + math.sqrt(1 - cosine**2) * side / np.linalg.norm(side)


def expected_links(x):
    """(links of each row, smallest row of its group), by comparing all rows."""
    x = np.array(x, dtype=np.float32).astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.9
    np.fill_diagonal(linked, True)
    group = np.arange(len(x))
    while (lower := np.where(linked, group[None], len(x)).min(axis=1)).tolist() != group.tolist():
        group = lower
    return list(zip((linked.sum(axis=1) - 1).tolist(), group.tolist(), strict=True))


def test_links_equal_a_comparison_of_all_rows(spark):
    draw = np.random.default_rng(8)
    x = list(draw.normal(size=(1500, 48)))
    for size, low, high in ((300, 0.99, 1), (200, 0.93, 0.99), (80, 0.9, 0.94), *[(2, 0.9, 0.92)] * 150):
        middle = x[draw.integers(1500)]
        x += [near(draw, middle, draw.uniform(low, high)) * draw.uniform(0.1, 9) for _ in range(size - 1)]
    x += [x[0]] * 40
    expected = expected_links(x)
    found = linked_vectors(vectors(spark, [(i, v.tolist(), 1) for i, v in enumerate(x)]).repartition(6)).collect()
    found = {r.vec_id: (r.n_links, r.component) for r in found}
    assert len(found) == len(x)
    assert all(found[i][0] <= n for i, (n, _) in enumerate(expected))
    assert sum(n for n, _ in found.values()) >= 0.995 * sum(n for n, _ in expected)
    assert sum(found[i] == e for i, e in enumerate(expected)) >= 0.98 * len(x)


def test_odd_vectors_link_with_nothing(spark):
    a, b = [1.0, 0.0, 2.0], [2.0, 0.0, 4.0]
    rows = [(5, a, 1), (3, b, 1), (3, a, 2), (None, a, 1), (7, None, 1), (8, [0.0] * 3, 1), (9, [1.0, None, 2.0], 1), (10, [math.nan, 1.0, 1.0], 1)]
    rows += [(11, [1.0, 0.0], 1), (12, [], 1), (13, [0.0, 1.0, 0.0], None), (14, [-1.0, 0.0, -2.0], 1), (15, [math.inf, 0.0, 1.0], 1)]
    found = sorted((r.vec_id or 0, r.n_links, r.component) for r in linked_vectors(vectors(spark, rows)).collect())
    alone = [(i, 0, i) for i in (7, 8, 9, 10, 11, 12, 13, 14, 15)]
    assert found == [(0, 3, 3), (3, 3, 3), (3, 3, 3), (5, 3, 3), *alone]
    assert linked_vectors(vectors(spark, rows[:0])).count() == 0
