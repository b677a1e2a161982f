"""Streaming upload activity: newly seen files and bytes per home folder and day.

A path counts once, at its first sighting (least ``listed_at``). Per-path
state lives in the streaming state store (RocksDB), keyed by path, so a
row that arrives late with an earlier ``listed_at`` moves the count: the
operator emits a retraction for the old (folder, day) and an addition for
the new one. Deltas are written per micro-batch, idempotently (a replayed
batch whose folder was already committed is skipped), and summed on read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sluice.functions.columns import path_component, path_join
from sluice.streaming.source import read_listing_stream

STATE_SCHEMA = "first_micros long, size long, folder string"
DELTA_SCHEMA = "folder string, day_micros long, d_files long, d_bytes long"
MICROS_PER_DAY = 86_400_000_000


def _first_sightings(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    best = None
    for pdf in batches:
        i = pdf["micros"].idxmin()
        row = (int(pdf.at[i, "micros"]), int(pdf.at[i, "size"]), pdf.at[i, "folder"])
        if best is None or row[0] < best[0]:
            best = row
    out = []
    if state.exists:
        old = state.get
        if best[0] < old[0]:
            out.append((old[2], old[0] // MICROS_PER_DAY * MICROS_PER_DAY, -1, -old[1]))
            out.append((best[2], best[0] // MICROS_PER_DAY * MICROS_PER_DAY, 1, best[1]))
            state.update(best)
    else:
        out.append((best[2], best[0] // MICROS_PER_DAY * MICROS_PER_DAY, 1, best[1]))
        state.update(best)
    yield pd.DataFrame(out, columns=["folder", "day_micros", "d_files", "d_bytes"])


def utc_micros(ts):
    """Microseconds since the epoch of a UTC wall-clock (NTZ) timestamp, whatever
    the session time zone."""
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60
    return (F.unix_date(F.to_date(ts)).cast("long") * F.lit(MICROS_PER_DAY) + seconds.cast("long") * 1_000_000
            + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long"))


def activity_deltas(stream: DataFrame) -> DataFrame:
    """Per-path first-sighting deltas from a stream of listing rows."""
    files = stream.filter(~F.col("isdir")).select(
        path_join("parent", "name").alias("path"),
        path_component(path_join("parent", "name"), 2).alias("folder"),
        utc_micros(F.col("listed_at")).alias("micros"),
        F.coalesce("size", F.lit(0)).alias("size"))
    return files.groupBy("path").applyInPandasWithState(
        _first_sightings, DELTA_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def committed_attempts(folder: str) -> dict[str, str]:
    """For each batch folder under ``folder``, its first write that Spark committed."""
    from pyarrow import fs as pafs

    from sluice.sources import files
    fs, base = files.filesystem(folder)
    found = fs.get_file_info(pafs.FileSelector(base, recursive=True, allow_not_found=True))
    done = sorted(i.path.split("/")[-3:-1] for i in found if i.base_name == "_SUCCESS")
    return {batch: f"{folder}/{batch}/{attempt}" for batch, attempt in reversed(done)}


def write_batch_once(batch: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows unless a committed copy is already there.

    A replayed batch has the same input and state, hence the same rows. Each
    attempt has a folder of its own, so what a stopped attempt left is never
    read along with the next one.
    """
    if f"batch={batch_id}" not in committed_attempts(out_dir):
        batch.write.parquet(f"{out_dir}/batch={batch_id}/attempt={uuid.uuid4().hex}")


def start_activity_stream(spark: SparkSession, source_glob: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream; deltas land in ``{out_dir}/batch=N/attempt=...``."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    stream = read_listing_stream(spark, source_glob, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, out_dir, batch_id)

    writer = (activity_deltas(stream).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def activity_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Sum the written deltas into (folder, day, n_new_files, new_bytes)."""
    paths = list(committed_attempts(out_dir).values())
    deltas = spark.read.schema(DELTA_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], DELTA_SCHEMA)
    day = F.date_from_unix_date((F.col("day_micros") / F.lit(MICROS_PER_DAY)).cast("int"))
    return (deltas.groupBy("folder", day.alias("day"))
            .agg(F.sum("d_files").alias("n_new_files"), F.sum("d_bytes").alias("new_bytes"))
            .filter(F.col("n_new_files") != 0))


def upload_activity_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the activity stream over the folder's listing until caught up; return the totals."""
    from sluice.session import run_folder
    work = work_dir or run_folder(spark, "activity")
    query = start_activity_stream(spark, f"{tables_dir.rstrip('/')}/upload_tree*.parquet",
                                  f"{work}/deltas", f"{work}/checkpoint")
    query.awaitTermination()
    return activity_totals(spark, f"{work}/deltas")
