import math
import random
import re
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from sluice.llm import lexical_search
from tests.llm.texts import ODD_TEXTS

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, k):
    counts = [(d, Counter(terms_of(t))) for d, t in docs]
    lengths = [sum(c.values()) for _, c in counts]
    n_docs, n_terms = sum(n > 0 for n in lengths), sum(lengths)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for (doc_id, held), n in zip(counts, lengths):
            m = 100 - 90 + 90 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 8 * m))
                        for t in set(terms_of(text)) if t in held)
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def find(docs, items, k=4):
    return sorted(map(tuple, lexical_search.search_documents(docs, items, k, tempfile.mkdtemp(prefix="sluice-tests-")).collect()))


def made_up_texts(n, seed):
    rng = random.Random(seed)
    words = ["Zeta", "zeta.", "alpha", "beta-gamma", "naïve", "x1", "été", "the", "The", "of"] + [f"w{i}" for i in range(80)]
    return [" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.choice((1, 5, 20, 60)))) for _ in range(n)]


def test_top_lists_equal_scores_of_all_documents(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "FIRST_STEP", 1)
    monkeypatch.setattr(lexical_search, "TABLE_TERMS", 30)
    texts = ODD_TEXTS + made_up_texts(500, 1) + ["w3 w4 w5"] * 12  # ties at the end of the list
    ids = random.Random(2).sample(range(-100, 2000), len(texts))
    items = list(enumerate(made_up_texts(25, 3) + ["", None, "unheard-of words", "w3 w4 w5", "café"]))
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").withColumn("score", F.lit("own")).repartition(3)
    assert find(docs, spark.createDataFrame(items, "item_id long, text string")) == plain_search(list(zip(ids, texts)), items, 4)


def test_search_stops_before_it_has_met_all_documents():
    import numpy as np

    # 1000 documents hold both terms; ten of them are far better
    doc = np.tile(np.arange(1000), 2)
    impact = np.where(doc < 10, 1000 - doc, 5)
    lists = lexical_search.ImpactLists(doc, np.repeat([0, 1], 1000), impact, 1000, 2)
    lists.open_table(np.array([0, 1]))
    lists.table[:, 100:] = 10**6  # looking up one of those documents fails
    scores, ids = lists.search(np.array([0, 1]), np.arange(1000), 5, (np.empty(0, np.int64), np.empty(0, np.int64)))
    assert ids.tolist() == [0, 1, 2, 3, 4] and scores.tolist() == [2000, 1998, 1996, 1994, 1992]


def test_several_passes_null_ids_repeated_rows_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEM_CHARACTERS", 5)
    rows = [(None, "red fox"), (1, "red fox"), (1, "red fox"), (2, "blue"), (3, None), (4, "green"), (5, "grey")]
    items = [(7, "fox"), (7, "fox"), (8, "blue sky"), (None, "green")]
    docs, queries = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.search_documents(docs, queries, 5, tempfile.mkdtemp(prefix="sluice-tests-")).collect()
    assert sorted((str(r.item_id), r["rank"], r.doc_id) for r in got) == [("7", 1, 1), ("7", 2, 1), ("8", 1, 2), ("None", 1, 4)]
    assert find(docs.limit(0), queries) == [] and find(docs, queries.limit(0)) == []
