import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sluice.llm.mixing import mix_sources, source_targets
from sluice.llm.sharding import SLOTS, load_map, rebalance, shard_documents
from tests.llm.texts import ODD_TEXTS


def test_shards(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, "é" * rng.randrange(400)) for i in range(3000)] + [(5000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "a"), (7, "again"), (7, "again")]
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, shard int")
    folder = str(tmp_path / "map")
    got = shard_documents(docs, 16, folder).collect()
    want = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == want
    held, places = Counter(), defaultdict(list)
    for r in got:
        held[r.shard] += r.size
        places[r.shard].append(r.slot)
    assert set(held) == set(range(16)) and max(held.values()) < 1.01 * min(held.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    # a shard more: a new version of the map, in which few slots have moved
    grown = shard_documents(docs, 17, folder)
    assert grown.groupBy("shard").count().count() == 17
    first, second = load_map(spark, folder, 1), load_map(spark, folder)
    assert 0 < sum(first[s] != second[s] for s in range(SLOTS)) < SLOTS / 10
    assert rebalance(second, {}, 17) == second
    # fewer shards: those that stay take the slots of the others
    shrunk = Counter({r.shard: r.bytes for r in shard_documents(docs, 12, folder).groupBy("shard").agg(F.sum("size").alias("bytes")).collect()})
    assert set(shrunk) == set(range(12)) and max(shrunk.values()) < 1.03 * min(shrunk.values())
    third = load_map(spark, folder)
    assert sum(third[s] != second[s] for s in range(SLOTS) if second[s] < 12) < SLOTS / 10
    assert shard_documents(docs.limit(0), 16, str(tmp_path / "none")).count() == 0


def shares(sizes):
    """Targets by resharing until none is above its limit."""
    weights = {s: 1 + i % 3 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, (s or "").encode())))}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        each = rest / max(1, sum(w for s, w in weights.items() if s not in full))
        over = {s for s in sizes if s not in full and weights[s] * each > 3 * sizes[s]}
        if not over:
            return {s: 3 * sizes[s] if s in full else weights[s] * each for s in sizes}
        full |= over


def test_targets(spark):
    rng = random.Random(6)
    for n in (1, 2, 5, 40):
        sizes = {None: 50, "": 0} if n == 2 else {f"s{i}": rng.choice([0, 10, 100, 5000]) for i in range(n)}
        got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        assert {r.source: r.target for r in got} == pytest.approx(shares(sizes))


def test_mix(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "b", "b", "b", "é", None]), "w " * rng.choice([0, 1, 5, 30, 200, 200, 3000 if i % 50 == 0 else 9])) for i in range(3000)]
    rows += [(5000 + i, "odd", t) for i, t in enumerate(ODD_TEXTS)] + [(6000, "tiny", "a b c"), (6001, "none", None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, size int")
    got = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(i for i, *_ in rows)
    sizes, taken, longest = Counter(), Counter(), Counter()
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.copies <= 3 and r.taken == r.copies * r.size
    targets = shares(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    for source in ("a", "b", "é", None):
        assert abs(taken[source] - targets[source]) <= 0.01 * sizes[source] + 1
    assert {tuple(r) for r in mix_sources(docs).collect()} == {tuple(r) for r in got}
    assert mix_sources(docs.limit(0)).count() == 0


def test_expected_copies(spark):
    # many sources alike, so that one run shows what documents get on average, whatever their length
    lengths = [900, 200, 40, 40, 40]
    rows = [(1000 * s + i, f"s{s:04}", "w " * n) for s in range(1600) for i, n in enumerate(lengths)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(8), weights=(3, 5)).collect()
    copies = defaultdict(list)
    for r in got:
        copies[round(r.target / r.source_size, 6), r.size].append(r.copies)
    assert {rate for rate, _ in copies} == {0.75, 1.25}
    for (rate, size), given in copies.items():
        assert sum(given) / len(given) == pytest.approx(rate, abs=0.1)
    assert sum(r.taken for r in got) == pytest.approx(sum(len(t.split()) for _, _, t in rows), rel=0.02)
