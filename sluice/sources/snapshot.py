"""A current listing that is kept up to date scan by scan, without file bytes.

Rows hold each path's latest metadata, the digest facts of its bytes and the
place of those bytes in the scan's files. They lie in buckets by home folder, so
a job for some homes reads their buckets alone. A merge writes the buckets that
its scan touches anew, in a folder of its own; the newest committed folder of
a bucket is the one that counts. Older folders are no longer read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import schemas
from sluice.functions.columns import path_component
from sluice.sources import files, listing

BUCKETS = 256


def home_of(path: str | Column = "path") -> Column:
    """The home folder (second path component) of a listing row's path."""
    return path_component(path, 2)


def _bucket(path: str | Column = "path") -> Column:
    return F.pmod(F.xxhash64(home_of(path)), F.lit(BUCKETS)).cast("int")


class ListingSnapshot:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _versions(self) -> list[tuple[str, set[int]]]:
        """Committed folders, newest first, with the buckets that each holds."""
        fs, base = files.filesystem(self.folder)
        if fs.get_file_info(base).type == pafs.FileType.NotFound:
            return []
        names = sorted((i.base_name for i in fs.get_file_info(pafs.FileSelector(base))), reverse=True)
        listed = {n: {i.base_name for i in fs.get_file_info(pafs.FileSelector(f"{base}/{n}"))} for n in names}
        return [(n, {int(x.split("=")[1]) for x in inside if x.startswith("bucket=")}) for n, inside in listed.items() if "_SUCCESS" in inside]

    def _read(self, buckets: set[int]) -> DataFrame:
        parts, left = [], set(buckets)
        for name, held in self._versions():
            parts += [f"{self.folder}/{name}/bucket={b}" for b in sorted(held & left)]
            left -= held
        if not parts:
            return self.spark.createDataFrame([], schemas.LISTING_FACTS)
        return self.spark.read.schema(schemas.LISTING_FACTS).parquet(*parts)

    def read(self, homes: DataFrame | None = None) -> DataFrame:
        """The current listing, of all homes or of those in ``homes`` (home)."""
        if homes is None:
            return self._read(set(range(BUCKETS)))
        touched = {r[0] for r in homes.select(F.pmod(F.xxhash64("home"), F.lit(BUCKETS)).cast("int")).distinct().collect()}
        rows = self._read(touched)
        return rows.join(homes.select("home").distinct(), home_of(rows["path"]).eqNullSafe(F.col("home")), "left_semi")

    def merge(self, scanned: DataFrame, scan: str) -> None:
        """Merge listing rows with digest facts (``listing.scan_rows``) of one scan, named in ascending order.

        A scan that was merged before is skipped, so a restarted job can repeat it.
        """
        if any(name.startswith(f"{scan}-") for name, _ in self._versions()):
            return
        touched = {r[0] for r in scanned.select(_bucket()).distinct().collect()}
        rows = self._read(touched).unionByName(scanned.select(*schemas.LISTING_FACTS.fieldNames()))
        (listing.latest_rows(rows).withColumn("bucket", _bucket()).repartition("bucket")
         .write.partitionBy("bucket").parquet(f"{self.folder}/{scan}-{uuid.uuid4().hex[:8]}"))
