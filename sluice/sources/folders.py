"""A listing made from real folders, with the digest of every file.

Folders are opened level by level: the folders found on one level are dealt to
tasks that list them, which gives the next level. Digests follow in a pass of
their own over the files, so that the work spreads by file and not by folder.
Files are read in pieces and may be larger than memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import run_folder, ship_package
from sluice.sources import files

READ_BYTES = 8 << 20
ENTRIES = "path string, isdir boolean, size long, modification timestamp"


def _list(root_uri: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = files.filesystem(root_uri)
        base = base.rstrip("/")
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = fs.get_file_info(pafs.FileSelector(base + folder, allow_not_found=True))  # a folder may go meanwhile
                kept = [i for i in found if i.type in (pafs.FileType.File, pafs.FileType.Directory)]
                isdir = [i.type == pafs.FileType.Directory for i in kept]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{folder}/{i.base_name}" for i in kept], pa.string()), pa.array(isdir, pa.bool_()),
                     pa.array([None if d else i.size for i, d in zip(kept, isdir)], pa.int64()),
                     pa.array([i.mtime for i in kept], pa.timestamp("us", "UTC"))], names=["path", "isdir", "size", "modification"])
    return run


def list_folders(spark: SparkSession, root_uri: str) -> DataFrame:
    """Every file and folder below ``root_uri``, at any depth: path, isdir, size, modification.

    Paths start at the root with '/' and keep their names byte for byte; size
    is NULL for folders. Entries that vanish while the job runs are left out.
    """
    ship_package(spark)
    work, level = run_folder(spark, "folders"), 0
    frontier = spark.createDataFrame([("",)], "path string")
    while not frontier.isEmpty():
        (frontier.repartition(F.xxhash64("path")).mapInArrow(_list(root_uri), ENTRIES)
         .write.parquet(f"{work}/{level}"))
        frontier = spark.read.schema(ENTRIES).parquet(f"{work}/{level}").filter("isdir").select("path")
        level += 1
    return spark.read.schema(ENTRIES).parquet(*[f"{work}/{i}" for i in range(level)])


def _digest(root_uri: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = files.filesystem(root_uri)
        for batch in batches:
            sizes, digests = [], []
            for path in batch.column("path").to_pylist():
                digest, size = hashlib.sha256(), 0
                with fs.open_input_stream(base.rstrip("/") + path, compression=None) as source:
                    while piece := source.read(READ_BYTES):
                        digest.update(piece)
                        size += len(piece)
                sizes.append(size)
                digests.append(digest.hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
                                             names=["path", "size", "hash"])
    return run


def walk_folders(spark: SparkSession, root_uri: str) -> DataFrame:
    """Every file and folder below ``root_uri`` with its digest: path, isdir, size, hash.

    size and hash are those of the bytes read, and NULL for folders.
    """
    entries = list_folders(spark, root_uri)
    digests = entries.filter("not isdir").select("path").repartition(F.xxhash64("path")).mapInArrow(
        _digest(root_uri), "path string, size long, hash string")
    return digests.select("path", F.lit(False).alias("isdir"), "size", "hash").union(
        entries.filter("isdir").select("path", "isdir", "size", F.lit(None).cast("string")))
