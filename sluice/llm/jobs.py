"""Ready-made jobs over the Parquet tables of one folder: ``job(spark, tables_dir)``.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality), ``pages`` (page_id, url, html), ``embeddings`` (vec_id,
embedding) and ``benchmark`` (item_id, text). Jobs that write files do so in a fresh folder under the session's
checkpoint folder. Tokenizer files come from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.exact_copies import copies_of_texts, write_text_index
from sluice.llm.lexical_search import search_documents
from sluice.llm.mixing import mix_sources
from sluice.llm.near_documents import near_duplicate_documents
from sluice.llm.near_lines import without_near_lines
from sluice.llm.near_vectors import near_duplicate_vectors
from sluice.llm.piece_encoding import encode_pieces
from sluice.llm.quality import score_documents, train_quality_model
from sluice.llm.sharding import shard_documents
from sluice.llm.token_alignment import align_tokenizers
from sluice.llm.token_records import read_token_records, write_token_records
from sluice.llm.vector_search import top_inner_products
from sluice.llm.web_archive import read_archive, write_archive
from sluice.session import run_folder

END_ID = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as binary records, read them back and report each document's place and checksum."""
    index = write_token_records(_table(spark, tables_dir, "documents"), run_folder(spark, "token-records"),
                                tokenizer_file("word_bpe_49k.json"), END_ID)
    return read_token_records(index, with_ids=False)


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by the word pairs that they share."""
    return near_duplicate_documents(_table(spark, tables_dir, "documents"), width=2)


def piece_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's SentencePiece ids and of the text they decode to."""
    return encode_pieces(_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), with_ids=False)


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model trained on the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    model = train_quality_model(docs, _table(spark, tables_dir, "labels"))
    return score_documents(docs, model).select("doc_id", "quality", "kept")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC bundles, read them back and report each record."""
    index = write_archive(_table(spark, tables_dir, "pages"), run_folder(spark, "page-archive"))
    return read_archive(index, with_payload=False).drop("url")


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that repeat, or nearly repeat, an earlier one."""
    return without_near_lines(_table(spark, tables_dir, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, with their places in the shards."""
    shards = shard_documents(_table(spark, tables_dir, "documents"), 16, f"{run_folder(spark, 'shard-map')}/map")
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix with source weights 1, 2, 3 in turn takes each document."""
    return (mix_sources(_table(spark, tables_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "copies"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products for every fiftieth embedding id."""
    return top_inner_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose texts differ in white space at most."""
    return copies_of_texts(write_text_index(_table(spark, tables_dir, "documents"), run_folder(spark, "text-index")))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model meet in every document."""
    return align_tokenizers(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                            tokenizer_file("piece_bpe_32k.model"), run_folder(spark, "token-alignment"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find leaked test data."""
    return search_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), 10,
                            run_folder(spark, "benchmark-matches"))
