"""Zip archives and the shapefile layers inside them.

Archive bytes are read once per task through ``mapInPandas``: members are
streamed through SHA-256 without being held whole, and only the ``.shp`` and
``.dbf`` of a layer are decoded. A damaged archive or member becomes an
error row instead of failing the job.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import posixpath
import struct
import zipfile
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import schemas
from sluice.functions import shapefile

CHUNK = 1 << 20
# What zipfile, its decompressors and the layer decoders raise on damaged bytes.
DAMAGE = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, lzma.LZMAError, struct.error, OSError, ValueError, TypeError,
          IndexError, EOFError, NotImplementedError, RuntimeError)


def _member_rows(fpath, fname, content):
    base = {"fpath": fpath, "fname": fname}
    corrupt = dict(base, member_path=None, member_name=None, member_size=None, member_sha256=None,
                   status="corrupt")
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        infos = archive.infolist()
    except DAMAGE:
        return [corrupt]
    rows = []
    for info in infos:
        if info.is_dir():
            continue
        digest, size = hashlib.sha256(), 0
        try:
            with archive.open(info) as member:
                while chunk := member.read(CHUNK):
                    digest.update(chunk)
                    size += len(chunk)
        except DAMAGE:
            rows.append(dict(corrupt))
            continue
        rows.append(dict(base, member_path=info.filename, member_name=posixpath.basename(info.filename),
                         member_size=size, member_sha256=digest.hexdigest(), status="ok"))
    return rows


def _expand(batches):
    cols = schemas.ARCHIVE_MEMBERS.fieldNames()
    for pdf in batches:
        rows = []
        for fpath, fname, content in zip(pdf["fpath"], pdf["fname"], pdf["content"]):
            rows.extend(_member_rows(fpath, fname, content))
        out = pd.DataFrame(rows, columns=cols)
        out["member_size"] = out["member_size"].astype("Int64")
        yield out


def expand_archives(archives: DataFrame) -> DataFrame:
    """One row per file member of each archive (fpath, fname, content), or error rows."""
    return archives.select("fpath", "fname", "content").mapInPandas(_expand, schemas.ARCHIVE_MEMBERS)


def archive_inventory_summary(members: DataFrame) -> DataFrame:
    """Per archive: readability, members, uncompressed size, shapefile set, name collisions."""
    folder = F.regexp_extract("member_path", r"^(.*)/[^/]*\z", 1)
    m = members.withColumn("_folder", folder)
    stems = (m.filter(F.col("status") == "ok")
             .withColumn("_stem", F.regexp_replace("member_name", r"\.(shp|shx|dbf)\z", ""))
             .withColumn("_kind", F.regexp_extract("member_name", r"\.(shp|shx|dbf)\z", 1))
             .filter(F.col("_kind") != "")
             .groupBy("fpath", "fname", "_folder", "_stem").agg(F.count_distinct("_kind").alias("_k"))
             .groupBy("fpath", "fname").agg(F.max(F.col("_k") == 3).alias("_set")))
    collisions = (m.filter(F.col("status") == "ok")
                  .groupBy("fpath", "fname", "member_name").agg(F.count_distinct("_folder").alias("_nf"))
                  .groupBy("fpath", "fname").agg(F.count_if(F.col("_nf") > 1).alias("_coll")))
    per = m.groupBy("fpath", "fname").agg(
        F.max(F.col("status") == "corrupt").alias("_bad"),
        F.count_if(F.col("status") == "ok").alias("_n"),
        F.sum("member_size").alias("_total"))
    j = per.join(stems, ["fpath", "fname"], "left").join(collisions, ["fpath", "fname"], "left")
    ok = ~F.col("_bad")
    return j.select(
        "fpath", "fname", F.when(F.col("_bad"), "corrupt").otherwise("ok").alias("status"),
        F.when(ok, F.col("_n")).cast("bigint").alias("n_members"),
        F.when(ok, F.coalesce("_total", F.lit(0))).cast("bigint").alias("total_uncompressed"),
        F.when(ok, F.coalesce("_set", F.lit(False))).alias("has_shapefile_set"),
        F.when(ok, F.coalesce("_coll", F.lit(0))).cast("bigint").alias("n_name_collisions"))


def _layer_members(archive: zipfile.ZipFile, stem: str) -> list[tuple[str, str]]:
    """(shp member, dbf member) pairs named after ``stem``, each in its own folder."""
    names = {i.filename for i in archive.infolist() if not i.is_dir()}
    pairs = []
    for name in sorted(names):
        folder, base = posixpath.split(name)
        if base == stem + ".shp":
            dbf = posixpath.join(folder, stem + ".dbf") if folder else stem + ".dbf"
            if dbf in names:
                pairs.append((name, dbf))
    return pairs


def _stem(fname: str) -> str:
    return fname.rsplit(".", 1)[0] if "." in fname else fname


def decode_archive_layers(content: bytes, fname: str):
    """(status, [(member_path, gid, attributes, wkb)]) for one archive.

    Status is ``corrupt`` when the bytes are no readable zip or a member
    fails to decompress (the same archives that expansion reports as
    corrupt), ``no_layer``
    when no ``{stem}.shp`` has a ``{stem}.dbf`` beside it, else ``loaded``.
    Unreadable layers contribute no rows.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        if archive.testzip() is not None:
            return "corrupt", []
        pairs = _layer_members(archive, _stem(fname))
    except DAMAGE:
        return "corrupt", []
    if not pairs:
        return "no_layer", []
    rows = []
    for shp, dbf in pairs:
        try:
            shapes = shapefile.read_shp(archive.read(shp))
            records = shapefile.read_dbf(archive.read(dbf))
        except DAMAGE:
            continue
        for i, wkb in enumerate(shapes):
            attrs = records[i] if i < len(records) else {}
            rows.append((shp, i + 1, attrs, wkb))
    return "loaded", rows


def _load(srid: int):
    def run(batches):
        cols = schemas.FEATURES.fieldNames()
        for pdf in batches:
            out = []
            for fpath, fname, content in zip(pdf["fpath"], pdf["fname"], pdf["content"]):
                _, rows = decode_archive_layers(content, fname)
                for member, gid, attrs, wkb in rows:
                    out.append((fpath, fname, member, gid, attrs, wkb, srid))
            yield pd.DataFrame(out, columns=cols)
    return run


def load_shapefile_layers(archives: DataFrame, srid: int = 31983) -> DataFrame:
    """Feature rows of the layer named after each archive (fpath, fname, content)."""
    return archives.select("fpath", "fname", "content").mapInPandas(_load(srid), schemas.FEATURES)


def shapefile_layer_stats(features: DataFrame) -> DataFrame:
    """Per layer: features, distinct features and the bounding box of all vertices."""
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def bbox(wkbs: pd.Series) -> pd.Series:
        out = []
        for w in wkbs:
            pts = shapefile.wkb_points(bytes(w)) if w is not None else []
            if pts:
                xs, ys = [p[0] for p in pts], [p[1] for p in pts]
                out.append([min(xs), min(ys), max(xs), max(ys)])
            else:
                out.append(None)
        return pd.Series(out)

    f = features.withColumn("_b", bbox("wkb")).withColumn("_key", F.array_sort(F.map_entries("attributes")))
    return f.groupBy("fpath", "fname", "member_path").agg(
        F.count(F.lit(1)).alias("n_features"),
        F.count_distinct(F.struct("_key", "wkb")).alias("n_distinct"),
        F.min(F.col("_b")[0]).alias("min_x"), F.min(F.col("_b")[1]).alias("min_y"),
        F.max(F.col("_b")[2]).alias("max_x"), F.max(F.col("_b")[3]).alias("max_y"))


def dedupe_features(features: DataFrame) -> DataFrame:
    """Features equal in (gid_prefix, attributes, wkb) collapse to the smallest gid."""
    keyed = features.withColumn("_key", F.array_sort(F.map_entries("attributes")))
    return (keyed.groupBy("gid_prefix", "_key", "wkb").agg(F.min("gid").alias("gid"))
            .select("gid_prefix", "gid", F.map_from_entries("_key").alias("attributes"), "wkb"))


def decode_layer_files(layers: DataFrame, srid: int = 31983) -> DataFrame:
    """Feature rows of layers given as file bytes.

    ``layers`` has ``kind`` (polygon, line or point), ``shp``, ``dbf`` and any
    columns that name the layer, which stay. Adds gid (record number from 1),
    attributes, wkb and srid, which is assigned and never reprojected.
    Unreadable layers give no rows.
    """
    names = [c for c in layers.columns if c not in ("shp", "dbf")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (kind, shp, dbf) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("kind", "shp", "dbf")))):
                try:
                    shapes, records = shapefile.read_shp(shp, kind), shapefile.read_dbf(dbf)
                except DAMAGE:
                    continue
                attributes = [list(records[k].items()) if k < len(records) else [] for k in range(len(shapes))]
                rows = batch.select(names).take(pa.array(np.full(len(shapes), i)))
                for name, column in (("gid", pa.array(range(1, len(shapes) + 1), pa.int32())),
                                     ("attributes", pa.array(attributes, pa.map_(pa.string(), pa.string()))),
                                     ("wkb", pa.array(shapes, pa.binary())), ("srid", pa.array([srid] * len(shapes), pa.int32()))):
                    rows = rows.append_column(name, column)
                yield rows

    added = [schemas.FEATURES[c] for c in ("gid", "attributes", "wkb", "srid")]
    return layers.mapInArrow(decode, T.StructType([layers.schema[c] for c in names] + added))


def feature_key() -> Column:
    """A digest that two features share if they have the same geometry and the same attributes in any order."""
    attributes = F.to_json(F.array_sort(F.map_entries("attributes")))
    return F.sha2(F.concat(F.octet_length(attributes).cast("string").cast("binary"), F.lit(b":"), attributes.cast("binary"),
                           F.coalesce("wkb", F.lit(b""))), 256)


def origin_relevance(features: DataFrame) -> DataFrame:
    """Per origin: its features, those that no origin with a smaller id has, and those with a broken ring.

    ``features`` has gid_prefix (the origin's id), attributes and wkb.
    """

    @F.pandas_udf("boolean")
    def broken(wkbs: pd.Series) -> pd.Series:
        return wkbs.map(lambda w: w is not None and shapefile.has_broken_ring(bytes(w)))

    keyed = features.select("gid_prefix", feature_key().alias("key"), broken("wkb").alias("broken"))
    owners = keyed.groupBy("key", "gid_prefix").agg(F.count("*").alias("n"), F.count_if("broken").alias("n_broken"))
    first = owners.groupBy("key").agg(F.min("gid_prefix").alias("first"))
    return (owners.join(first, "key").groupBy(F.col("gid_prefix").alias("origin_id"))
            .agg(F.sum("n").alias("n_features"), F.sum(F.when(F.col("gid_prefix") == F.col("first"), F.col("n")).otherwise(0)).alias("n_new"),
                 F.sum("n_broken").alias("n_broken")))


def first_owners(features: DataFrame) -> DataFrame:
    """Each different feature once, for the smallest gid_prefix that has it and its smallest gid there.

    ``features`` has gid_prefix, gid, attributes and wkb. Adds feature_key.
    """
    order = F.struct("gid_prefix", "gid")
    owned = features.withColumn("feature_key", feature_key()).groupBy("feature_key").agg(
        F.min_by(F.struct("gid_prefix", "gid", "attributes", "wkb"), order).alias("f"))
    return owned.select("f.*", "feature_key")


ZIP_END = b"PK\x05\x06"  # marks the directory that every zip file ends with


def archive_novelty(members: DataFrame, archives: DataFrame, store: DataFrame) -> DataFrame:
    """Per sound archive: its different contents, and those that no store file is or holds.

    ``members`` are the rows of :func:`expand_archives`, ``archives`` has fpath,
    fname and sha256 of the archives themselves, ``store`` has path and content
    of the store files. Only contents count, not names or compression. status is
    stored if the store has the archive itself, repacked if it has all that is
    in it, else new. Archives without members or with damage are left out.
    """
    files = store.select(F.sha2("content", 256).alias("sha256")).distinct()
    zips = store.filter(F.contains("content", F.lit(ZIP_END))).select(F.lit("").alias("fpath"), F.col("path").alias("fname"), "content")
    inside = expand_archives(zips).filter("status = 'ok'").select(F.col("member_sha256").alias("sha256"))
    known = files.union(inside).distinct().select(F.col("sha256").alias("member_sha256"), F.lit(True).alias("known"))

    contents = members.select("fpath", "fname", "status", "member_sha256", "member_size").distinct()
    is_new = F.col("known").isNull()
    counts = contents.join(known, "member_sha256", "left").groupBy("fpath", "fname").agg(
        F.count("*").alias("n_members"), F.count_if(is_new).alias("n_new"),
        F.sum(F.when(is_new, F.col("member_size")).otherwise(0)).alias("new_bytes"), F.bool_and(F.col("status") == "ok").alias("sound"))
    stored = archives.select("fpath", "fname", "sha256").join(files.withColumn("stored", F.lit(True)), "sha256", "left").drop("sha256")
    status = F.when(F.col("stored"), "stored").when(F.col("n_new") == 0, "repacked").otherwise("new")
    return counts.filter("sound").join(stored, ["fpath", "fname"]).select(
        "fpath", "fname", "n_members", "n_new", "new_bytes", status.alias("status"))


def extract_members(content: bytes, area_uri: str) -> int:
    """Write every file member under ``area_uri``, keeping inner paths; return the count.

    Inner paths are kept so that equal names in different folders cannot
    overwrite each other; absolute and parent-relative parts are dropped.
    """
    from sluice.sources import files
    fs, base = files.filesystem(area_uri)
    archive = zipfile.ZipFile(io.BytesIO(content))
    n = 0
    for info in archive.infolist():
        if info.is_dir():
            continue
        parts = [p for p in info.filename.split("/") if p not in ("", ".", "..")]
        if not parts:
            continue
        files.write_atomically(fs, base + "/" + "/".join(parts), archive.read(info))
        n += 1
    return n
