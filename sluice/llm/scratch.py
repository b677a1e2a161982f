"""Intermediate tables of long jobs, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.session import run_folder

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Named tables of one run. Writing a table runs its plan once and cuts its lineage."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder = spark, run_folder(spark, job)

    def save(self, name: str, table: DataFrame) -> DataFrame:
        """Write ``table`` and read it back; shuffle files of its plan are deleted right after the write."""
        conf = self.spark.conf
        before = conf.get(FREE_SHUFFLES)
        conf.set(FREE_SHUFFLES, "true")
        try:
            table.write.parquet(f"{self.folder}/{name}")
        finally:
            conf.set(FREE_SHUFFLES, before)
        return self.spark.read.schema(table.schema).parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote and that nothing reads any more."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
