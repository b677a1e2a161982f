import hashlib
import random
import time

from sluice.llm.near_lines import without_near_lines
from tests.llm.test_near_documents import brute_components
from tests.llm.texts import ODD_TEXTS


def runs(line, width=7):
    return {line[i:i + width] for i in range(max(1, len(line) - width + 1))}


def test_same_lines_stay_as_in_all_pairs(spark):
    rng = random.Random(8)
    base = ["".join(rng.choice("abcdefgh ") for _ in range(n)).strip() + "." for n in (60, 150, 150, 400, 12)]  # invented lines

    def near(line):
        i = rng.randrange(len(line))
        return line[:i] + rng.choice("XYZ") + line[i + 1:] if rng.random() < 0.6 else line

    texts = ODD_TEXTS + ["\n".join(near(rng.choice(base)) for _ in range(rng.randrange(1, 5))) for _ in range(40)]
    rows = [(i * 2, t, "keep", i) for i, t in enumerate(texts)]
    lines = [(i, n, line) for i, t, *_ in rows for n, line in enumerate((t or "").split("\n")) if line.strip(" ")]
    distinct = {line: k for k, (*_, line) in reversed(list(enumerate(lines)))}
    sets = {k: runs(line) for line, k in distinct.items()}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    groups = brute_components(links, sets)
    removed = {(i, n) for k, (i, n, line) in enumerate(lines) if groups[distinct[line]] != k}
    want = {i: t if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if (i, n) not in removed) for i, t, *_ in rows}
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed string, n_lines int")
    got = without_near_lines(docs).collect()
    assert {r.doc_id: r.text for r in got} == want and len(got) == len(rows)
    assert sum(r.n_removed for r in got) == len(removed) and {r.removed for r in got} == {"keep"}


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "one line here\nmore"), (1, "one line here\nmore"), (None, "no id at all"), (2, "more")], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.text) for r in without_near_lines(docs).collect())
    assert got == [("1", "one line here\nmore")] * 2 + [("2", ""), ("None", "no id at all")]
    assert without_near_lines(docs.limit(0)).count() == 0


def test_time_follows_the_lines_of_a_long_document(spark):
    lines = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(50_000)]  # made-up lines, none like another
    docs = spark.createDataFrame([(1, "\n".join(lines + lines[:1]))], "doc_id long, text string")
    start = time.monotonic()
    assert [(r.text, r.n_removed) for r in without_near_lines(docs).collect()] == [("\n".join(lines), 1)]
    assert time.monotonic() - start < 100  # splitting the text again for each line takes several minutes
