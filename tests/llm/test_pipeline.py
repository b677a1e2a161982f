import pytest

import corpus_pipeline
from corpus_pipeline import COLUMNS, STAGES

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, extra string"


@pytest.fixture
def docs(spark):
    """Invented documents: three equal rows, a near copy, a shared line, empty texts and missing ids."""
    words = [f"word{i}" for i in range(60)]
    long = " ".join(words)
    near = " ".join(words[:-1] + ["other"])
    texts = [(1, long), (1, long), (1, long), (2, near), (3, "a line that two texts share\nand one of its own"),
             (4, "a line that two texts share"), (5, None), (6, " \t\n"), (None, "no id here"), (None, "no id here")]
    return spark.createDataFrame([(i, t, "en", "web" if i != 4 else None, len(t or ""), "x") for i, t in texts], SCHEMA)


def test_line_stage_keeps_each_line_once(spark, docs):
    rows = corpus_pipeline.drop_near_lines(spark, docs, "")
    assert rows.columns == COLUMNS
    texts = {r.doc_id: r for r in rows.collect() if r.doc_id}
    assert set(texts) == {1, 3, 5, 6} and texts[3].text.count("\n") == 1 and texts[5].text is None
    assert all(r.n_chars == len(r.text) for r in texts.values() if r.text)


def test_one_row_of_near_documents_stays(spark, docs):
    rows = corpus_pipeline.keep_one_of_near_documents(spark, docs, "").collect()
    assert sorted(str(r.doc_id) for r in rows) == ["1", "3", "4", "5", "6", "None", "None"]


def test_mix_repeats_or_leaves_out_whole_documents(spark, docs):
    one_each = docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    rows = corpus_pipeline.mix_to_weights(spark, one_each, "")
    assert rows.columns == COLUMNS
    known = {(r.doc_id, r.text) for r in one_each.collect()}
    assert {(r.doc_id, r.text) for r in rows.collect()} <= known and rows.groupBy("doc_id").count().filter("count > 3").isEmpty()


def test_encoding_stage_gives_a_row_per_row(spark, docs):
    rows = corpus_pipeline.encode_documents(spark, docs, "").collect()
    assert len(rows) == 10 and {r.n_tokens for r in rows if r.doc_id == 5} == {1}


def test_whole_pipeline_over_tables_and_an_empty_one(spark, sf_small):
    rows = corpus_pipeline.run(spark, sf_small).collect()
    n_docs = spark.read.parquet(f"{sf_small}/documents.parquet").count()
    assert 0 < len({r.doc_id for r in rows}) < n_docs and all(r.n_tokens == len(r.token_ids) for r in rows)
    nothing = spark.createDataFrame([], SCHEMA)
    assert all(stage(spark, nothing, sf_small).isEmpty() for _, stage in STAGES[1:])
