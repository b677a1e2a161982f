"""The current listing of the upload area.

``upload_tree`` holds every scan of the upload folders: a path may be listed
again later with changed bytes, and some rows repeat exactly. The current
listing keeps, per path, the row with the greatest ``listed_at``, together
with that row's physical id (``_metadata.file_path`` and
``_metadata.row_index`` of the Parquet scan).

The current listing reads no bytes. Digest, byte length and leading-byte
type are computed in the scan, before any shuffle, and joined to the listing
by row id (:func:`attach_digests`). Operators that need the bytes themselves
send the wanted row ids to tasks that read those rows from the files
(:func:`fetch_content`), so file bytes are never shuffled, however many files
are wanted, and exact copies cannot double up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.columns import magic_type, path_join, sha256_hex
from sluice.session import ship_package
from sluice.sources import files

LISTING_COLUMNS = ("path", "parent", "name", "isdir", "size", "modification", "listed_at")

ROW_ID = ("_file", "_row")
STRETCH = 8_192  # rows of a file that one task reads
READ_ROWS = 64  # rows whose bytes are held at a time


def with_row_ids(upload: DataFrame) -> DataFrame | None:
    """The upload rows with their physical id, or None when they do not come
    straight from a file scan."""
    try:
        return upload.select("*", F.col("_metadata.file_path").alias("_file"),
                             F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return None


def _source_and_ids(upload: DataFrame):
    """The upload with row-id columns when available, and those columns (NULL otherwise)."""
    if set(ROW_ID) <= set(upload.columns):
        return upload, [F.col(c) for c in ROW_ID]
    ided = with_row_ids(upload)
    if ided is not None:
        return ided, [F.col(c) for c in ROW_ID]
    return upload, [F.lit(None).cast("string").alias("_file"), F.lit(None).cast("bigint").alias("_row")]


def scan_rows(upload: DataFrame) -> DataFrame:
    """Every listing row with its path and per-row digest facts (no bytes)."""
    content = F.col("content")
    source, ids = _source_and_ids(upload)
    return source.select(
        path_join("parent", "name").alias("path"),
        "parent", "name", "isdir", "size", "modification", "listed_at",
        F.when(~F.col("isdir"), sha256_hex(content)).alias("sha256"),
        F.when(~F.col("isdir"), F.octet_length(content)).cast("bigint").alias("content_len"),
        F.when(~F.col("isdir"), magic_type(content)).alias("magic"),
        *ids,
    )


def latest_rows(rows: DataFrame) -> DataFrame:
    """Keep the row with the greatest ``listed_at`` per path (copies are equal)."""
    order = [F.col("listed_at").desc()] + [F.col(c) for c in ROW_ID if c in rows.columns]
    w = Window.partitionBy("path").orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def metadata_rows(upload: DataFrame) -> DataFrame:
    """Every listing row with its path and physical id; bytes are not read."""
    source, ids = _source_and_ids(upload)
    return source.select(path_join("parent", "name").alias("path"), "parent", "name", "isdir", "size",
                         "modification", "listed_at", *ids)


def current_listing(upload: DataFrame) -> DataFrame:
    """One row per path with its latest metadata and the physical id of that row."""
    return latest_rows(metadata_rows(upload))


def attach_digests(listing: DataFrame, upload: DataFrame) -> DataFrame:
    """Add ``sha256``, ``content_len`` and ``magic`` of each current row's bytes.

    The digest is computed in the scan and matched to the listing by
    physical row id, so only 64-character hashes cross the shuffle. Rows
    that do not come from a file scan fall back to picking the latest
    hashed row per path.
    """
    if with_row_ids(upload) is None or "_file" not in listing.columns:
        digests = latest_rows(scan_rows(upload)).select("path", "sha256", "content_len", "magic")
        return listing.join(digests, "path", "left")
    hashed = scan_rows(upload).filter(~F.col("isdir")).select(*ROW_ID, "sha256", "content_len", "magic")
    return listing.join(hashed, list(ROW_ID), "left")


def current_listing_with_digests(upload: DataFrame) -> DataFrame:
    """The current listing with the digest facts of each file's latest bytes."""
    return attach_digests(current_listing(upload), upload)


def scan_upload_tree(upload: DataFrame) -> DataFrame:
    """The current listing with exactly the published columns."""
    return current_listing(upload).select(*LISTING_COLUMNS)


def current_with_content(upload: DataFrame, name_filter: Column) -> DataFrame:
    """Current rows, with their bytes, of the paths whose name passes ``name_filter``.

    Every row of a path shares its name, so filtering by name before picking
    the latest row gives the same rows as filtering the current listing.
    """
    if can_read_rows(upload):
        return read_rows(current_listing(upload.filter(name_filter)))
    return latest_rows(upload.filter(name_filter).select(
        path_join("parent", "name").alias("path"), "parent", "name", "isdir", "size", "modification", "listed_at", "content"))


def can_read_rows(upload: DataFrame) -> bool:
    """Whether ``upload`` comes straight from files that this library can open itself."""
    if with_row_ids(upload) is None:
        return False
    paths = upload.inputFiles()[:1]
    return not paths or files.can_open(paths[0])


def _rows_of_file(path: str, rows: np.ndarray) -> Iterator[tuple[int, pa.Array]]:
    """(first of ``rows``, their ``content``) in pieces; only row groups with wanted rows are read."""
    fs, name = files.filesystem(path)
    with fs.open_input_file(name) as source:
        table = pq.ParquetFile(source)
        first = 0
        for group in range(table.num_row_groups):
            last = first + table.metadata.row_group(group).num_rows
            if np.searchsorted(rows, first) < np.searchsorted(rows, last):
                for batch in table.iter_batches(READ_ROWS, row_groups=[group], columns=["content"]):
                    start, end = np.searchsorted(rows, [first, first + batch.num_rows])
                    if start < end:
                        yield int(start), batch.column(0).take(pa.array(rows[start:end] - first))
                    first += batch.num_rows
            first = last


def _attach_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths, rows = batch.column("_file").to_pylist(), batch.column("_row").to_numpy(zero_copy_only=False)
        starts = [i for i in range(len(paths)) if not i or paths[i] != paths[i - 1]] + [len(paths)]
        for start, end in zip(starts, starts[1:]):
            part = batch.slice(start, end - start)
            if paths[start] is None:
                yield part.append_column("content", pa.nulls(part.num_rows, pa.binary()))
                continue
            for at, content in _rows_of_file(paths[start], rows[start:end].astype(np.int64)):
                yield part.slice(at, len(content)).append_column("content", content.cast(pa.binary()))


def read_rows(keys: DataFrame) -> DataFrame:
    """Add ``content`` to rows that name their file and row (``_file``, ``_row``).

    Only these keys are shuffled. Each task gets a stretch of rows of a file,
    opens the file and reads their row groups, so bytes go straight from the
    file to the task that uses them. Rows without ``_file`` get NULL.
    """
    ship_package(keys.sparkSession)
    schema = T.StructType(keys.schema.fields + [T.StructField("content", T.BinaryType())])
    # rows without a file spread by their other columns
    stretch = F.coalesce(F.floor(F.col("_row") / STRETCH), F.pmod(F.xxhash64(*[c for c in keys.columns if c not in ROW_ID]), F.lit(STRETCH)))
    return keys.repartition(F.col("_file"), stretch).sortWithinPartitions(*ROW_ID).mapInArrow(_attach_content, schema)


def content_of(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``content`` to ``keys`` that name rows of ``table`` (``_file``, ``_row``); NULL where they name none."""
    if can_read_rows(table):
        return read_rows(keys)
    return keys.join(with_row_ids(table).select(*ROW_ID, "content"), list(ROW_ID), "left")


def row_ids(upload: DataFrame, wanted: DataFrame, listing: DataFrame | None = None, how: str = "inner") -> DataFrame:
    """``wanted`` rows (with ``path``) and the physical id of each path's current file."""
    current = listing if listing is not None and "_file" in listing.columns else current_listing(upload)
    return wanted.join(current.filter(~F.col("isdir") & F.col("_file").isNotNull()).select("path", *ROW_ID), "path", how)


def fetch_content(upload: DataFrame, wanted: DataFrame, name_filter: Column | None = None,
                  listing: DataFrame | None = None) -> DataFrame:
    """Attach the current bytes to ``wanted`` rows keyed by ``path``; paths without a current file drop out.

    Bytes are read by position (:func:`read_rows`). Where the listing's files
    can be opened by Spark alone, or it comes from no file, the latest row is
    picked among rows passing ``name_filter`` (a predicate on the upload's
    ``name``) and the bytes are shuffled.
    """
    if can_read_rows(upload):
        return read_rows(row_ids(upload, wanted, listing)).drop(*ROW_ID)
    latest = current_with_content(upload, name_filter if name_filter is not None else F.lit(True))
    return wanted.join(latest.filter(~F.col("isdir")).select("path", "content"), "path", "inner")


def digests_of_rows(upload: DataFrame, keys: DataFrame) -> DataFrame:
    """Digest facts of the listing rows named by ``keys`` (``_file``, ``_row`` plus any columns to carry)."""
    facts = [sha256_hex("content").alias("sha256"), F.octet_length("content").cast("bigint").alias("content_len")]
    return content_of(upload, keys).select(*keys.columns, *facts)
