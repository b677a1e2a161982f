"""From raw documents to token ids, in five stages.

Every stage is a function (spark, docs, tables_dir) that returns a DataFrame.
``docs`` has the columns of the ``documents`` table, and so has what all
stages but the last return. ``run`` applies them in turn and writes each
stage's result to the checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.jobs import tokenizer_file
from sluice.llm.mixing import mix_sources
from sluice.llm.near_documents import near_duplicate_documents
from sluice.llm.near_lines import without_near_lines
from sluice.llm.piece_encoding import encode_pieces
from sluice.llm.quality import score_documents, train_quality_model
from sluice.session import run_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects, null and blank ones among them."""
    model = train_quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_documents(docs, model).filter("kept").select(COLUMNS)


def drop_near_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep each line once; documents of which no line is left go, and n_chars follows the text.

    Null and blank texts that come in stay. Rows that repeat a document keep equal texts.
    """
    cleaned = without_near_lines(docs)
    left = (F.col("n_removed") == 0) | (F.length(F.trim(F.regexp_replace("text", "\n", ""))) > 0)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cleaned.filter(left).withColumn("n_chars", n_chars).select(COLUMNS)


def keep_one_of_near_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays, and one row of each doc_id.

    Documents without words have no duplicates and stay, as do rows without doc_id.
    """
    copies = near_duplicate_documents(docs).filter("not kept").select("doc_id")
    single = docs.filter("doc_id is not null").dropDuplicates(["doc_id"]).join(copies, "doc_id", "left_anti").select(COLUMNS)
    return single.union(docs.filter("doc_id is null").select(COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or up to three times.

    A null source is one of its own; null texts follow their source's rate.
    """
    mix = mix_sources(docs).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies"))
    return (docs.join(mix, F.col("doc_id").eqNullSafe(F.col("id")))
            .withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(COLUMNS))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every row, with counts and digests; a null text gives the end id alone."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model")).drop("decoded")


STAGES = [
    ("keep good documents", keep_good_documents),
    ("drop near lines", drop_near_lines),
    ("keep one of near documents", keep_one_of_near_documents),
    ("mix to weights", mix_to_weights),
    ("encode documents", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
