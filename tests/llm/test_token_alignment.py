import hashlib
import os
import random
import tempfile
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from sluice.llm import token_alignment
from sluice.llm.token_alignment import ByteTokenizer, PieceTokenizer, align_tokenizers, token_groups
from tests.llm.texts import ODD_TEXTS


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_alignment(a, b, a_bytes, b_bytes):
    """Groups and links by walking all pairs of tokens."""
    def ranges(ids, table):
        at, out = 0, []
        for i in ids:
            out.append((at, at + len(table[i])))
            at = out[-1][1]
        return out

    a_ranges, b_ranges = ranges(a, a_bytes), ranges(b, b_bytes)
    cuts = sorted({e for _, e in a_ranges} & {e for _, e in b_ranges})
    groups, start = [], 0
    for cut in cuts:
        sides = [",".join(str(i) for i, (_, e) in zip(ids, r) if start < e <= cut) for ids, r in ((a, a_ranges), (b, b_ranges))]
        groups.append("|".join(sides))
        start = cut
    links = [(x, y) for x, (s, e) in zip(a, a_ranges) for y, (t, f) in zip(b, b_ranges) if s < f and t < e]
    return groups, links


def test_alignment_equals_all_pairs_of_tokens(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_CHARACTERS", 400)
    rng = random.Random(5)
    words = "the then weather café naïve 1234 ... Straße don't 日本語 🙂 xyzzy".split()
    texts = [t for t in ODD_TEXTS if len(t or "") < 1000] + [" ".join(rng.choices(words, k=rng.randrange(1, 25))) for _ in range(40)]
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    a_side, b_side = ByteTokenizer(tokenizer("byte_bpe_50k.json")), PieceTokenizer(tokenizer("piece_bpe_32k.model"))
    found = {}
    for i, text in enumerate(texts):
        a = library.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.model.encode(text) if text else []
        whole = b" " + (text or "").encode()
        if b"".join(a_side.bytes[x] for x in a) != whole or b"".join(b_side.bytes[x] for x in b) != whole:
            a, b = [], []
        found[i] = a, b, *plain_alignment(a, b, a_side.bytes, b_side.bytes)
    held = Counter(pair for *_, links in found.values() for pair in set(links))
    most = {}
    for (a, _), n in held.items():
        most[a] = max(n, most.get(a, 0))
    want = {i: (len(a), len(b), len(groups), len(links), sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links),
                hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for i, (a, b, groups, links) in found.items()}
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, block int").repartition(3)
    rows = align_tokenizers(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"),
                            tempfile.mkdtemp(prefix="sluice-tests-") + "/aligned").collect()
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows} == want
    assert len(rows) == len(texts) and sum(not w[0] for w in want.values()) >= 2


def test_groups_end_at_every_shared_end():
    rng = np.random.default_rng(2)
    for n in (1, 2, 3, 10, 500):
        end = 3 * n
        a, b = (np.unique(np.append(rng.integers(1, end + 1, n), end)) for _ in range(2))
        spans = token_groups(a, b, np.array([[0], [len(a)], [0], [len(b)]]))
        shared = np.intersect1d(a, b)
        assert a[spans[1] - 1].tolist() == shared.tolist() == b[spans[3] - 1].tolist()
        assert spans[0, 1:].tolist() == spans[1, :-1].tolist() and spans[2, 1:].tolist() == spans[3, :-1].tolist()


def test_long_runs_null_ids_and_empty_table(spark):
    rows = [(None, "a b"), (3, "a b"), (3, "a b"), (4, "x" * 300_000), (5, " " * 300_000 + "end"), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    run = lambda d: align_tokenizers(d, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"),
                                     tempfile.mkdtemp(prefix="sluice-tests-") + "/aligned").collect()
    got = run(docs)
    assert len(got) == 6 and [r.count_sum for r in got if r.doc_id in (None, 3)] == [6] * 3
    assert all(r.n_links == r.n_a + r.n_b - r.n_groups for r in got)
    assert run(docs.limit(0)) == []
