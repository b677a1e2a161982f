"""Typed readers for the Parquet tables a deployment keeps in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet`` with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the named tables of one folder: ``Tables(spark, d).accounts``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)
