import math
import random

import numpy as np

from pyspark.sql import functions as F

from sluice.llm import near_vectors, vector_search
from sluice.llm.near_vectors import near_duplicate_vectors
from sluice.llm.vector_search import top_inner_products
from tests.llm.test_near_documents import brute_components


def made_up_vectors(n=400, size=12):
    """Invented vectors: clusters that drift, copies, scaled copies and unusable ones."""
    rng = np.random.default_rng(4)
    rows, base = [], rng.normal(size=size)
    for i in range(n):
        if rng.random() < 0.3:
            base = rng.normal(size=size)
        base = base + rng.normal(size=size) * 0.08
        rows.append((i * 5, [float(np.float32(x)) for x in base]))
    rows += [(3, rows[0][1]), (4, rows[0][1]), (6, [x * 2 for x in rows[0][1]]), (7, [0.0] * size), (8, [0.0] * size), (9, None),
             (11, [float("nan")] + [1.0] * (size - 1)), (12, [float("inf")] + [1.0] * (size - 1)), (13, [None] + [1.0] * (size - 1)),
             (14, []), (16, rows[0][1][:5]), (17, rows[0][1][:5]), (None, rows[0][1])]
    return rows


def fine(v):
    return bool(v) and all(x is not None and math.isfinite(x) for x in v)


def test_links_match_all_pairs(spark, monkeypatch):
    for name, value in (("BLOCK", 40), ("LEAF", 8), ("SPLIT", 3)):
        monkeypatch.setattr(near_vectors, name, value)
    rows = made_up_vectors()
    vectors = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if i is not None and fine(v) and any(v)}
    links = [(a, b) for a in vectors for b in vectors if a < b and len(vectors[a]) == len(vectors[b]) and vectors[a] @ vectors[b] >= 0.95]
    want = brute_components(links, [i for i, _ in rows if i is not None])
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, component int")
    got = near_duplicate_vectors(table).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.vec_id is None:
            assert (r.n_links, r.component_id, r.kept) == (0, None, True)
        else:
            assert r.n_links == sum(r.vec_id in pair for pair in links)
            assert (r.component_id, r.kept) == (want[r.vec_id], want[r.vec_id] == r.vec_id)
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_top_lists_match_all_pairs(spark, monkeypatch):
    for name, value in (("BLOCK", 50), ("TILE", 16), ("FAN_IN", 3)):
        monkeypatch.setattr(vector_search, name, value)
    rng = random.Random(2)
    rows = made_up_vectors() + [(5000 + i, [float(rng.randrange(2)) for _ in range(3)]) for i in range(60)]
    scaled = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and fine(v)}
    want = set()
    for q in (i for i in scaled if i % 50 == 0):
        scores = sorted((-sum(map(int.__mul__, scaled[q], v)), i) for i, v in scaled.items() if i != q and len(v) == len(scaled[q]))
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int")
    got = top_inner_products(table, F.col("vec_id") % 50 == 0, 5)
    assert {tuple(r) for r in got.collect()} == want
    big = spark.createDataFrame([(0, [2.0 ** 20, 1.0]), (1, [2.0 ** 20, 3.0]), (2, [2.0 ** 20, 3.0])], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in top_inner_products(big, F.col("vec_id") == 0, 2).orderBy("rank").collect()] == [1, 2]
    assert top_inner_products(table.limit(0), F.lit(True), 5).count() == 0


def test_repeated_rows_and_huge_components(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [3.0, 0.0]), (2, [2.0, 5.0]), (3, [1e9, 0.0]), (4, [1e17, 1.0])]
    got = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id").isin(0, 3), 9, scale=1.0).collect()
    lists = {q: [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] for q in (0, 3)}
    assert lists[0] == [(4, 10**17), (3, 10**9), (1, 3), (2, 2)]
    assert lists[3] == [(4, 2**63 - 1), (1, 3 * 10**9), (2, 2 * 10**9), (0, 10**9)]
