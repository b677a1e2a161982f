"""The upload area's listing as a stream of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice import schemas

BATCH_BYTES = 4 << 30


def read_listing_stream(spark: SparkSession, source_glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Listing rows as files arrive, in micro-batches of about ``BATCH_BYTES`` or of so many files.

    Each micro-batch has costs of its own, such as opening and committing all
    state, so many small files that wait already are taken together.
    """
    reader = spark.readStream.schema(schemas.UPLOAD_TREE)
    if max_files_per_trigger is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_glob)
