"""Append-only tables: a base snapshot plus one Parquet folder per commit.

Appends never rewrite existing rows. A folder becomes visible only when
Spark commits the write job (hidden ``_temporary`` folders are ignored on
read), so a stopped run leaves no partial rows behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import schemas
from sluice.sources import files


class AppendOnlyTable:
    def __init__(self, spark: SparkSession, schema: T.StructType, base_paths: list[str], append_dir: str):
        self.spark = spark
        self.schema = schema
        self.base_paths = list(base_paths)
        self.append_dir = append_dir.rstrip("/")

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        out = reader.parquet(*self.base_paths) if self.base_paths else \
            self.spark.createDataFrame([], self.schema)
        if files.exists(self.append_dir):
            appended = (self.spark.read.schema(self.schema)
                        .option("recursiveFileLookup", "true").parquet(self.append_dir))
            out = out.unionByName(appended)
        return out

    def append(self, rows: DataFrame, batch_id: str | None = None) -> str:
        """Commit ``rows`` as a new append folder and return its path."""
        folder = f"{self.append_dir}/part-{batch_id or uuid.uuid4().hex}"
        rows.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(folder)
        return folder


class OriginCatalog(AppendOnlyTable):
    """The origin catalog in the ``origins`` layout."""

    def __init__(self, spark: SparkSession, base_paths: list[str], append_dir: str):
        super().__init__(spark, schemas.ORIGINS, base_paths, append_dir)


class JurisdictionTable(AppendOnlyTable):
    """The jurisdiction hierarchy in the ``jurisdictions`` layout."""

    def __init__(self, spark: SparkSession, base_paths: list[str], append_dir: str):
        super().__init__(spark, schemas.JURISDICTIONS, base_paths, append_dir)


class ParcelLayer(AppendOnlyTable):
    """The permanent parcel layer."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, schemas.PARCELS, [], folder)


class ClosedOrigins(AppendOnlyTable):
    """Ids of origins whose features are in the parcel layer; the catalog itself is never rewritten."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, schemas.CLOSED_ORIGINS, [], folder)

    def applied_to(self, origins: DataFrame) -> DataFrame:
        """The catalog with these origins closed."""
        closed = self.read().distinct().withColumn("_closed", F.lit(True))
        rows = origins.join(closed, origins["id"] == closed["origin_id"], "left").drop("origin_id")
        return rows.withColumn("is_open", F.col("is_open") & F.col("_closed").isNull()).drop("_closed")
