"""Vector operators and graph components against brute force."""

import random

import numpy as np
import pandas as pd
import pytest

from adtally.llm import top_k, vectors
from adtally.llm.components import connected_components
from adtally.llm.staging import Staging

SCHEMA = "vec_id long, embedding array<float>, node int"


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((30, 16))
    points = np.concatenate([centres + 0.08 * draw.standard_normal((30, 16)) for _ in range(8)] + [centres[:1]] * 3)
    out = [(i, [float(np.float32(x)) for x in p], i) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 3, [2.0] * 3]
    return out + [(len(out) + i, v, None) for i, v in enumerate(odd)]


def test_linked_vectors_equal_brute_force(spark, rows):
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), window=64).collect()
    good = {i: np.array(v) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    links = {i: set() for i, _, _ in rows}
    for a, x in good.items():
        for b, y in good.items():
            if a != b and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.9:
                links[a].add(b)
    group = {i: i for i in links}
    for _ in range(20):
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
    assert {r[0]: tuple(r[1:]) for r in found} == {i: (len(links[i]), group[i], group[i] == i) for i in links}


@pytest.mark.parametrize("spread", [0.03, 0.08, 0.11])
def test_links_of_a_group_of_many_windows_are_all_counted(spark, spread):
    draw = np.random.default_rng(4)
    points = draw.standard_normal(16) + spread * 3 * draw.standard_normal((1500, 16))
    rows = [(i, p.tolist(), i) for i, p in enumerate(points)]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, node int"), window=64)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert {r.vec_id: r.n_links for r in found.collect()} == dict(enumerate(want.tolist()))


def test_scattered_pairs_at_the_threshold_are_found_in_a_large_table(spark):
    draw = np.random.default_rng(6)
    a, b = draw.standard_normal((2, 20000, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    points = np.concatenate([a, 0.901 * a + np.sqrt(1 - 0.901**2) * b])
    table = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(points)), "embedding": points.tolist()}))
    found = vectors.near_duplicate_vectors(table, window=32).where("vec_id < 500").collect()
    want = (points[:500] @ points.T >= 0.9).sum(axis=1) - 1
    assert sum(r.n_links for r in found) >= 0.97 * want.sum() and want.sum() >= 500


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vectors.near_duplicate_vectors(none).collect() == []
    table = top_k.quantized(none, "embedding", 64)
    assert top_k.top_k_products(table, table).collect() == []


def test_top_k_equals_brute_force_with_ties(spark, rows):
    table = top_k.quantized(spark.createDataFrame(rows, SCHEMA), "embedding", 2)
    found = top_k.top_k_products(table, table.where("vec_id % 7 = 0"), k=5, block=50, query_block=10).collect()
    whole = {i: np.floor(2 * np.array(v)).astype(int) for i, v, _ in rows if v and None not in v and np.isfinite(v).all()}
    want = []
    for query, x in whole.items():
        if query % 7 == 0:
            scores = sorted((-int(x @ y), i) for i, y in whole.items() if i != query and len(y) == len(x))
            want += [(query, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_components_of_paths_stars_and_loops(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    random.Random(1).shuffle(path)
    edges = spark.createDataFrame(path + [(1, i) for i in range(2, 40)] + [(7, 7), (50, 51), (51, 50)], "a long, b long")
    found = dict(map(tuple, connected_components(edges, Staging(spark, "test")).collect()))
    assert found == {i: 100 for i in range(101, 161)} | {i: 1 for i in range(2, 40)} | {51: 50}
    assert connected_components(edges.limit(0), Staging(spark, "test")).collect() == []
