import random
import re

import pyarrow as pa
import pyarrow.compute as pc

from sluice.llm import similar_sets
from sluice.llm.components import star_components, union_find
from sluice.llm.near_documents import near_duplicate_documents
from tests.llm.texts import ODD_TEXTS


def brute_components(links, ids):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def made_up_documents():
    """Invented texts: families of copies that drift away from each other, exact copies, odd texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = list(ODD_TEXTS) + ["One two", "one TWO", "one  two\n", "single", "SINGLE"]
    for family in range(12):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([40, 120, 400]))]
        for _ in range(rng.choice([2, 5, 40])):
            words = list(words) if rng.random() < 0.6 else words
            for _ in range(rng.choice([0, 1, 2, len(words) // 20])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


def test_same_groups_as_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "TILE", 8)
    rows = made_up_documents()
    sets = {i: shingle_set(t, 2) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = brute_components(links, sets)
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, key int, component int")
    got = near_duplicate_documents(docs, width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets}
    assert len(got) == len(rows)


def test_members_of_a_large_group_are_compared_a_few_times(spark, monkeypatch):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(400):  # invented copies of one text, each with three words of its own
        copy = list(words)
        for place in rng.sample(range(150), 3):
            copy[place] = f"own{i}"
        rows.append((i, " ".join(copy)))
    compared, verify = [], similar_sets.verify_signatures

    def counted(pairs, texts, how):
        compared.append(pairs.count())
        return verify(pairs, texts, how)

    monkeypatch.setattr(similar_sets, "verify_signatures", counted)
    got = near_duplicate_documents(spark.createDataFrame(rows, "doc_id long, text string"), width=2).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(i, 0) for i in range(400)}
    assert sum(compared) < 3 * len(rows)


def test_three_members_of_a_bucket_all_meet():
    for ids in ([1, 2, 3], [2, 1, 3], [3, 2, 1]):
        rows = pa.RecordBatch.from_pydict({"key": pa.array([5] * 3), "id": pa.array(ids)})
        found = pa.Table.from_batches(similar_sets._neighbours(iter([rows]))).to_pylist()
        met = {frozenset((r["id"], r[other])) for r in found for other in ("previous", "hub")}
        assert {frozenset(pair) for pair in ((1, 2), (1, 3), (2, 3))} <= met


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, None)], "doc_id long, text string")
    assert [(r.component_id, r.kept) for r in near_duplicate_documents(docs).collect()] == [(None, True)] * 2
    assert near_duplicate_documents(docs.limit(0)).count() == 0


def test_marks_only_thin_out_rows(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "MARKS", 128)  # so few that many ids share a bit
    items = spark.createDataFrame([(i % 900 - 450, str(i)) for i in range(1000)] + [(None, "no id")], "id long, text string")
    wanted = spark.createDataFrame([(i,) for i in range(-450, 450, 30)], "id long")
    rows = similar_sets._rows_of(items, wanted)
    assert sorted(map(tuple, rows.collect())) == sorted((i % 900 - 450, str(i)) for i in range(1000) if i % 900 % 30 == 0)


def test_components(spark):
    rng = random.Random(3)
    links = ([(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(501, 540)] + [(7, 7), (9, 8), (8, 9)]
             + [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(70)])
    want = brute_components(links, {i for pair in links for i in pair})
    table = spark.createDataFrame(links, "a long, b long")
    for method in (star_components, union_find):
        got = {r.id: r.component for r in method(table).collect()}
        assert got == {i: c for i, c in want.items() if i in got}
        assert {i for a, b in links if a != b for i in (a, b)} <= set(got)
        assert method(table.limit(0)).count() == 0


def test_later_links_join_whole_components(spark):
    rng = random.Random(4)
    first, later = ([(rng.randrange(60), rng.randrange(60)) for _ in range(n)] for n in (25, 15))
    found = union_find(spark.createDataFrame(first, "a long, b long"))
    for components in (star_components, union_find):
        joined = similar_sets._joined(found, spark.createDataFrame(later, "a long, b long"), components).collect()
        want = brute_components(first + later, range(60))
        assert len({r.id for r in joined}) == len(joined)
        assert all(want[r.id] == r.component for r in joined)
        assert {i for link in first + later if link[0] != link[1] for i in link} <= {r.id for r in joined}


def test_only_keys_of_several_ids_are_left_for_sorting(monkeypatch):
    monkeypatch.setattr(similar_sets, "HELD", 300)  # so few that each key meets others in several rounds
    rng = random.Random(3)
    rows = [(i % 900, [7, rng.randrange(-2**63, 2**63), rng.randrange(400) * 2**53 - 2**62]) for i in range(1000)]  # invented keys; all ids have 7
    rows = [(i, keys if n < 900 else rows[i][1]) for n, (i, keys) in enumerate(rows)]  # the last hundred repeat the first
    signed = [pa.RecordBatch.from_pylist([{"id": i, "near": i, "keys": keys} for i, keys in rows[n:n + 50]],
                                         pa.schema({"id": pa.int64(), "near": pa.int32(), "keys": pa.list_(pa.int64())})) for n in range(0, 1000, 50)]
    bundles = pa.Table.from_batches(similar_sets._bundles(iter(signed)))
    found = [row for b in set(bundles["bundle"].to_pylist())
             for row in similar_sets._shared_keys(bundles.filter(pc.equal(bundles["bundle"], b))).to_pylist()]
    ids = {}
    for i, keys in rows:
        for key in keys:
            ids.setdefault(key, set()).add(i)
    assert {(r["key"], r["id"], r["near"]) for r in found} == {(key, i, i) for key, several in ids.items() if len(several) > 1 for i in several}
    shared = bundles.filter(pc.equal(bundles["bundle"], 0))["key"].to_pylist()
    assert sum(keys.count(7) for keys in shared) == len(shared)  # a common key comes once a round
