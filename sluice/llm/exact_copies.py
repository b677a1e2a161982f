"""Exact duplicate texts through an extendible-hash index on shared files.

The index is a folder of Parquet files. A directory maps ranges of hash keys to
buckets of about equal size. It starts with as many entries as the bytes of all
distinct keys need. While some bucket is overfull, the directory doubles: keys
count one more bit, and the overfull buckets split in two. Each bucket then has
one owner task, which walks its key range in order, chains entries that share a
key and compares their bytes. So equality never rests on a hash.

Copies that a task reads together become one entry before anything is shuffled,
so a text that fills a third of the table does not fill one bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.word_lists import text_batches
from sluice.session import ship_package

KEY_BITS = 63  # keys are hashes without their lowest bit, so that they are never negative
BUCKET_BYTES = 32 << 20
MOST_BUCKETS = 1 << 20  # beyond so many, buckets grow instead: the directory stays within 16 MB
FOLD_BYTES = 64 << 20  # text whose copies are folded at a time
WHITE = r"[\x20\x09-\x0D]+"
ENTRY = "bucket long, key long, doc_ids array<long>, text string"


def normalized(text: Column) -> Column:
    """The text with every run of white space as one blank; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE, " ")


def _key(text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 1)


def build_directory(keys: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> np.ndarray:
    """First keys of all buckets, ascending, for ``keys`` (key, size) with one row per key.

    A bucket is overfull if it holds more than ``bucket_bytes`` beside its
    largest text, which no split could part. Only the start keys of overfull
    buckets reach this process.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    bucket_bytes = max(bucket_bytes, total // (MOST_BUCKETS // 4))
    depth = max(0, math.ceil(math.log2(max(1, 2 * total / bucket_bytes))))
    starts = [np.arange(1 << depth, dtype=np.int64) << (KEY_BITS - depth)]
    while depth < KEY_BITS:
        width = KEY_BITS - depth
        slot = F.shiftleft(F.shiftright("key", width), width) if depth else F.lit(0).cast("long")
        full = (keys.groupBy(slot.alias("start")).agg((F.sum("size") - F.max("size")).alias("beside"))
                .filter(F.col("beside") > bucket_bytes).select("start"))
        overfull = np.array([r.start for r in full.collect()], np.int64)
        if not len(overfull):
            break
        depth += 1  # the directory doubles; only overfull buckets use the new bit
        starts.append(overfull + (np.int64(1) << np.int64(KEY_BITS - depth)))
    return np.sort(np.concatenate(starts))


def _fold(directory: np.ndarray):
    """Rows of equal text in one batch become one entry with all their ids, smallest first."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_batches(whole, FOLD_BYTES)):
            ids = batch.column("doc_id")
            batch = batch.take(pc.sort_indices(ids, null_placement="at_end"))
            ids, keys = batch.column("doc_id"), batch.column("key").to_numpy()
            text = batch.column("text").cast(pa.large_string())
            number = text.dictionary_encode().indices.to_numpy()  # compares whole texts
            order = np.argsort(number, kind="stable")
            first = np.flatnonzero(np.append(True, np.diff(number[order]) != 0))
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(order)).astype(np.int32)), ids.take(pa.array(order)))
            heads = order[first]
            bucket = directory[np.searchsorted(directory, keys[heads], "right") - 1]
            yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(keys[heads]), lists, batch.column("text").take(pa.array(heads))],
                                             names=["bucket", "key", "doc_ids", "text"])

    return fold


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk entries in key order; each joins the chained text that its bytes equal, or starts one.

    The text stays with the first entry of each chain link only. What is held
    at a time are the different texts of one key: one, but for collisions.
    """
    import hashlib

    current, chain = None, {}
    for batch in batches:
        keys, firsts = batch.column("key").to_pylist(), pc.list_element(batch.column("doc_ids"), 0).to_pylist()
        groups, keeps, digests, heads = [], [], [], []
        for key, first, text in zip(keys, firsts, batch.column("text")):
            if key != current:
                current, chain = key, {}
            text = text.as_py()
            known = chain.get(text)  # a hit means equal bytes
            heads.append(known is None)
            if known is None:
                known = chain[text] = (len(chain), first, hashlib.sha256(text.encode()).hexdigest())
            for column, value in zip((groups, keeps, digests), known):
                column.append(value)
        head = pa.array(heads, pa.bool_())
        text = pc.if_else(head, batch.column("text"), pa.scalar(None, batch.schema.field("text").type))
        yield pa.RecordBatch.from_arrays(
            [batch.column("bucket"), batch.column("key"), pa.array(groups, pa.int32()), pa.array(keeps, pa.int64()),
             pa.array(digests, pa.string()), head, batch.column("doc_ids"), text],
            names=["bucket", "key", "link", "keep_id", "text_sha256", "head", "doc_ids", "text"])


def write_text_index(docs: DataFrame, folder: str, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Index all texts of ``docs`` (doc_id, text) in the shared folder ``folder``, which must be new.

    One row per entry: bucket, key, link (place in the key's chain), keep_id
    (smallest doc_id with that text), text_sha256, head (the chain link's first
    entry, the only one with its text), doc_ids and text. Files are sorted by
    key, so a look-up by bucket and key reads little.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalized(F.col("text")).alias("text"))
    keys = texts.select(_key(F.col("text")).alias("key"), F.octet_length("text").alias("size")).groupBy("key").agg(
        F.max("size").cast("long").alias("size"))
    keys.write.parquet(f"{folder}/keys")
    directory = build_directory(spark.read.parquet(f"{folder}/keys"), bucket_bytes)
    (texts.withColumn("key", _key(F.col("text"))).mapInArrow(_fold(directory), ENTRY)
     .repartition("bucket")
     .sortWithinPartitions("bucket", "key", F.col("doc_ids")[0].asc_nulls_last())
     .mapInArrow(_chain, "bucket long, key long, link int, keep_id long, text_sha256 string, head boolean, "
                         "doc_ids array<long>, text string")
     .write.parquet(f"{folder}/entries"))
    return spark.read.parquet(f"{folder}/entries")


def copies_of_texts(index: DataFrame) -> DataFrame:
    """One row per indexed document: doc_id, keep_id, group_size, kept and text_sha256.

    Exactly one row of each group is kept, the one with the smallest doc_id.
    Of rows that repeat a doc_id and its text, one counts as that row. Rows
    without doc_id stay only if no equal text has one, and then one of them.
    """
    entries = index.select("key", "link", "keep_id", "text_sha256", "head", "doc_ids")
    sizes = entries.groupBy("key", "link").agg(F.sum(F.size("doc_ids")).alias("group_size"))
    return (entries.join(sizes, ["key", "link"])
            .select("keep_id", "group_size", "text_sha256", "head", F.posexplode("doc_ids").alias("at", "doc_id"))
            .select("doc_id", "keep_id", "group_size", (F.col("head") & (F.col("at") == 0)).alias("kept"), "text_sha256"))
