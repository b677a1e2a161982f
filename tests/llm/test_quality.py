import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sluice.llm import quality
from sluice.llm.quality import score_documents, train_quality_model
from tests.llm.texts import ODD_TEXTS


def test_held_out_accuracy(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet"))
    seen = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) > 0
    model = train_quality_model(docs, labels.filter(seen))
    got = score_documents(docs, model).join(labels.filter(~seen).select("doc_id", F.col("quality").alias("label")), "doc_id").toPandas()
    right = got.kept == (got.label == 1)
    assert len(got) > 80 and right.mean() > 0.95
    assert right[got.label == 1].mean() > 0.97


def test_odd_rows_and_no_labels(spark):
    rows = [(i, t, None, "s", None, "x") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "en", None, 5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string")
    labels = spark.createDataFrame([(0, 1), (0, 1), (3, None), (None, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        got = score_documents(docs, train_quality_model(docs, known)).collect()
        assert len(got) == len(rows) and all(0 <= r.quality <= 1 for r in got)
        assert all(r.quality == 0 for r in got if not (r.text or "").strip(" "))
    assert score_documents(docs.limit(0), train_quality_model(docs.limit(0), labels)).count() == 0


def test_features_do_not_depend_on_other_documents():
    texts = pa.array(["some words here", "", "ab", None, "other words, and more of them\n", "é"])
    columns = [texts, pa.array(["en"] * 6), pa.array(["web", None] * 3), pa.array([3, None] * 3, pa.int32())]
    together = quality.features(*columns)
    for i in range(len(texts)):
        alone = quality.features(*(c.slice(i, 1) for c in columns))
        assert all((a[0] == b[i]).all() for a, b in zip(alone, together))
