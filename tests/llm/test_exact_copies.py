import hashlib
import random
import re
import tempfile

from pyspark.sql import functions as F

from sluice.llm import exact_copies
from tests.llm.texts import ODD_TEXTS


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return sorted((d, min(ids), len(ids), d == min(ids), hashlib.sha256(t.encode()).hexdigest())
                  for t, ids in groups.items() for d in ids)


def find(docs, **options):
    index = exact_copies.write_text_index(docs, tempfile.mkdtemp(prefix="sluice-tests-") + "/index", **options)
    return index, sorted(map(tuple, exact_copies.copies_of_texts(index).collect()), key=str)


def made_up_rows():
    rng = random.Random(3)
    texts = ODD_TEXTS + ["one  hot\ttext"] * 150 + [f"text {rng.randrange(120)} " * rng.randrange(1, 4) for _ in range(300)]
    ids = rng.sample(range(-500, 5000), len(texts))
    return list(zip(ids, texts))


def test_groups_are_those_of_equal_normalised_texts(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("own column")).repartition(7)
    index, got = find(docs, bucket_bytes=300)
    assert got == sorted(expected(rows), key=str)
    assert index.select("bucket").distinct().count() > 10
    assert index.filter("text is not null").count() == len({r[4] for r in got})


def test_texts_that_share_a_key_are_told_apart_by_their_bytes(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "_key", lambda text: F.length(text).cast("long") % 2)
    rows = made_up_rows()
    _, got = find(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert got == sorted(expected(rows), key=str)


def test_directory_splits_overfull_buckets_until_they_fit(spark):
    # all keys lie in the lowest 1/1024 of the range, so one bucket must split again and again
    keys = spark.range(1000).select((F.col("id") * 2**43).alias("key"), F.lit(10).alias("size"))
    starts = exact_copies.build_directory(keys, 1000)
    fill = [0] * len(starts)
    for i in range(1000):
        fill[max(k for k, s in enumerate(starts) if s <= i * 2**43)] += 10
    assert max(fill) <= 1010 and starts[0] == 0 and len(starts) < 100


def test_null_ids_repeated_rows_and_empty_table(spark):
    rows = [(None, "a b"), (None, "a b"), (4, "a\nb"), (4, "a\nb"), (None, "only"), (None, "only"), (7, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    _, got = find(docs)
    assert sorted((str(r[0]), str(r[1]), r[2]) for r in got if r[3]) == [("4", "4", 4), ("6", "6", 2), ("None", "None", 2)]
    assert len(got) == len(rows)
    assert find(docs.limit(0))[1] == []
