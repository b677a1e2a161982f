"""Continuous intake: validate, publish and register files as listing rows arrive.

Each micro-batch merges its listing rows into a snapshot of the current listing
(see ``sources.snapshot``), which holds metadata and digests but no bytes. A
file's validity depends only on its own user's folder tree and the registry
tables, so the batch intake then runs over the homes that this batch touched,
not the whole upload area; bytes of new files are read from the scan's own
files. The catalog anti-join makes each run add only digests not yet
committed, so replays and restarts add no duplicate origins or store files.
When the same bytes arrive for two users, the first batch to see them
registers them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import schemas
from sluice.operators import catalog as cat
from sluice.plans.catalog import run_intake
from sluice.session import run_folder
from sluice.sources import store
from sluice.sources.catalog_table import AppendOnlyTable, OriginCatalog
from sluice.sources.listing import scan_rows
from sluice.sources.snapshot import ListingSnapshot, home_of
from sluice.streaming.source import read_listing_stream


def start_intake_stream(spark: SparkSession, tables_dir: str, source_glob: str, work_dir: str,
                        checkpoint_dir: str, available_now: bool = True, max_files_per_trigger: int | None = None,
                        staging_db: str = cat.DEFAULT_STAGING_DB):
    snapshot = ListingSnapshot(spark, f"{work_dir}/listing")
    catalog = OriginCatalog(spark, [f"{tables_dir.rstrip('/')}/origins.parquet"], f"{work_dir}/catalog-appends")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        run_id = f"batch-{batch_id:010d}-{uuid.uuid4().hex[:8]}"
        # written once: each use of the batch itself would read all its bytes again
        rows = store.materialize(scan_rows(batch), f"{work_dir}/runs/{run_id}/scanned")
        snapshot.merge(rows, f"{batch_id:010d}")
        listing = store.materialize(snapshot.read(rows.select(home_of().alias("home"))), f"{work_dir}/runs/{run_id}/listing")
        run_intake(spark, tables_dir, work_dir, catalog, staging_db, run_id=run_id,
                   upload=spark.read.schema(schemas.UPLOAD_TREE).parquet(source_glob), listing=listing)

    stream = (read_listing_stream(spark, source_glob, max_files_per_trigger)
              .select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")))
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def registered_by_stream(spark: SparkSession, work_dir: str) -> DataFrame:
    """Origins the stream has appended to the catalog (flat)."""
    appended = AppendOnlyTable(spark, schemas.ORIGINS, [], f"{work_dir}/catalog-appends").read()
    return cat.flatten_origins(appended)


def intake_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run continuous intake over the folder's listing until caught up; return the new origins."""
    work = work_dir or run_folder(spark, "intake-stream")
    query = start_intake_stream(spark, tables_dir, f"{tables_dir.rstrip('/')}/upload_tree*.parquet",
                                work, f"{work}/checkpoint")
    query.awaitTermination()
    return registered_by_stream(spark, work)
