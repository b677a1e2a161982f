"""Staging outcomes on a hand-built catalog and upload area (made-up parcels)."""

import datetime as dt
import os
import struct
import tempfile

import pytest
from pyspark.sql import functions as F

from sluice import schemas
from sluice.functions import shapefile
from sluice.operators import archives
from sluice.plans import staging
from sluice.sources.catalog_table import ClosedOrigins
from tests.shapefiles import dbf_bytes, shp_bytes, zip_bytes

T0 = dt.datetime(2024, 1, 1)
SQUARE = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0)]


def _tables(spark, folder, later=False):
    layer = zip_bytes({"q.shp": shp_bytes([[SQUARE], [SQUARE]]), "q.dbf": dbf_bytes([("ID", 3)], [["1"], ["1"]])})
    other = zip_bytes({"x.shp": shp_bytes([[SQUARE]]), "x.dbf": dbf_bytes([("ID", 3)], [["9"]])})
    base = "/home/ana/_eclusa/BR-SP/_pk1/lotes"
    upload = [(base, "q.zip", False, len(layer), T0, T0, layer),
              (base, "bad.zip", False, 3, T0, T0, b"PK\x03"),
              (base, "r.zip", False, len(other), T0, T0, other)]
    if later:
        both = zip_bytes({"s.shp": shp_bytes([[SQUARE], [SQUARE]]), "s.dbf": dbf_bytes([("ID", 3)], [["1"], ["2"]])})
        upload.append((base, "s.zip", False, len(both), T0, T0, both))
    spark.createDataFrame(upload, schemas.UPLOAD_TREE).write.parquet(f"{folder}/upload_tree.parquet")

    def origin(i, fname, ctype="lotes", is_open=True):
        meta = (base, "ana", "BR-SP", 1, "zip", "sha256sum-bin", T0)
        return (i, 1, 1, "0" * 64, fname, ctype, True, is_open, meta, ("ingest1",), None)
    rows = [origin(1, "q.zip"), origin(2, "bad.zip"), origin(3, "r.zip"), origin(4, "gone.zip"),
            origin(5, "q.zip", "std"), origin(6, "q.zip", is_open=False), origin(7, "q.zip")]
    rows += [origin(8, "s.zip")] if later else []
    spark.createDataFrame(rows, schemas.ORIGINS).write.parquet(f"{folder}/origins.parquet")


def test_staging_outcomes_and_union(spark):
    folder = tempfile.mkdtemp(prefix="staging-tables-")
    _tables(spark, folder)
    work = tempfile.mkdtemp(prefix="staging-work-")
    report = {r.origin_id: (r.status, r.n_features) for r in staging.staging_load(spark, folder, work).collect()}
    assert report == {1: ("loaded", 1), 2: ("corrupt", 0), 3: ("no_layer", 0), 4: ("missing", 0),
                      7: ("loaded", 1)}
    union = spark.table(staging.UNION_VIEW)
    # the two equal parcels of one origin collapse to gid 1; the same parcel in origin 7 stays separate
    assert sorted((r.gid_prefix, r.gid) for r in union.collect()) == [(1, 1), (7, 1)]
    assert os.path.isdir(os.path.join(work, "areas", "orig1"))
    assert os.path.isfile(os.path.join(work, "areas", "orig1", "q.shp"))
    staged = spark.read.parquet(os.path.join(work, "staged"))
    assert sorted(r.staged_table for r in staged.select("staged_table").distinct().collect()) == ["t1_01", "t7_01"]
    again = staging.union_staged_layers(spark, folder)
    assert sorted((r.gid_prefix, r.gid) for r in again.collect()) == [(1, 1), (7, 1)]
    assert again.filter(F.col("gid_prefix") == 1).first().attributes == {"ID": "1"}


def test_ingest_adds_each_parcel_once_and_closes_its_origins(spark, tmp_path, monkeypatch):
    tables, work = tmp_path / "tables", str(tmp_path / "work")
    _tables(spark, tables)

    def run():
        return sorted((r.origin_id, r.gid, r.jurisd_osm_id, r.srid, tuple(r.attributes.items())) for r in staging.ingest_staged_parcels(spark, str(tables), work).collect())

    def open_ids(folder=tables):
        origins = ClosedOrigins(spark, f"{work}/closed-origins").applied_to(spark.read.parquet(f"{folder}/origins.parquet"))
        return {r.id for r in origins.filter("is_open").collect()}

    def stopped(self, rows, batch_id=None):
        raise InterruptedError

    with monkeypatch.context() as m, pytest.raises(InterruptedError):  # the parcels are written, their origins still open
        m.setattr(ClosedOrigins, "append", stopped)
        run()
    assert open_ids() == {1, 2, 3, 4, 5, 7}
    first = run()
    assert first == [(1, 1, 1, 31983, (("ID", "1"),))] and open_ids() == {2, 3, 4, 5}
    assert run() == first and open_ids() == {2, 3, 4, 5}
    # an origin that comes later, with the known parcel and a new one
    tables = tmp_path / "later"
    _tables(spark, tables, later=True)
    assert run() == [*first, (8, 2, 1, 31983, (("ID", "2"),))] and open_ids(tables) == {2, 3, 4, 5}


def test_novelty_of_archives_depends_on_contents_alone(spark):
    """Invented files: the store holds one archive, one loose file and one damaged zip."""
    packed, damaged = zip_bytes({"a.txt": b"one", "b.txt": b"two"}), zip_bytes({"c.txt": b"unseen" * 50})[40:]
    uploads = {"same": packed, "again": zip_bytes({"x/2": b"two", "1": b"one", "copy": b"one"}), "loose": zip_bytes({"l": b"three"}),
               "more": zip_bytes({"a": b"one", "n": b"four!", "m": b"four!", "": b""}), "empty": zip_bytes({}), "bad": b"PK"}
    stored = spark.createDataFrame([("/s/1", packed), ("/s/2", b"three"), ("/s/3", damaged), ("/s/4", b"")], "path string, content binary")
    rows = spark.createDataFrame([("/f", name, data) for name, data in uploads.items()], "fpath string, fname string, content binary")
    digests = rows.select("fpath", "fname", F.sha2("content", 256).alias("sha256"))
    got = {r.fname: tuple(r)[2:] for r in archives.archive_novelty(archives.expand_archives(rows), digests, stored).collect()}
    assert got == {"same": (2, 0, 0, "stored"), "again": (2, 0, 0, "repacked"), "loose": (1, 0, 0, "repacked"), "more": (3, 1, 5, "new")}


def test_relevance_counts_each_feature_for_its_first_origin(spark):
    folder = tempfile.mkdtemp(prefix="staging-tables-")
    _tables(spark, folder)
    report = {r.origin_id: tuple(r)[1:] for r in staging.origin_relevance_report(spark, folder).collect()}
    # origins 1 and 7 hold the same parcel, twice each; the layer of origin 3 is not named after its archive
    assert report == {1: (1, 1, 0), 2: (0, 0, 0), 3: (0, 0, 0), 4: (0, 0, 0), 7: (1, 0, 0)}


def test_features_are_equal_in_any_order_of_attributes(spark):
    """Invented parcels: one closed ring, one open, one too short."""
    square, open_, short = ([(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), *end] for end in ([(0.0, 0.0)], [(1.0, 0.0)], []))
    wkb = {name: shapefile.read_shp(shapefile.write_shp("polygon", [[ring]]))[0] for name, ring in
           (("square", square), ("open", open_), ("short", short))}
    rows = [(5, {"a": "1", "b": "2"}, wkb["square"]), (2, {"b": "2", "a": "1"}, wkb["square"]), (5, {"a": "1"}, wkb["square"]),
            (5, {"a": "1"}, wkb["open"]), (9, {"a": "1"}, wkb["open"]), (9, {}, wkb["short"]), (9, {"a": "1"}, None)]
    features = spark.createDataFrame(rows, "gid_prefix long, attributes map<string,string>, wkb binary")
    report = {r.origin_id: tuple(r)[1:] for r in archives.origin_relevance(features).collect()}
    assert report == {2: (1, 1, 0), 5: (3, 2, 1), 9: (3, 2, 2)}


def test_line_and_point_layers_decode_to_what_was_written(spark):
    """Invented street axes and address points; a shape without points is a null shape."""
    lines = [[[(0.0, 0.0), (1.0, 2.0)], [(5.0, 5.0), (6.0, 6.0), (7.0, 5.0)]], [], [[(3.0, 3.0), (4.0, 4.0)]]]
    points = [[[(1.5, -2.5)]], [], [[(0.0, 9.0)]]]
    table = shapefile.write_dbf([{"NAME": "Rua A", "NO": "1"}, {"NAME": "é"}, {"NO": "33"}])
    layers = [(kind, "x", shapefile.write_shp(kind, shapes), table) for kind, shapes in (("line", lines), ("point", points))]
    layers += [("line", "wrong kind", layers[1][2], table), ("point", "damaged", b"abc", table)]
    rows = archives.decode_layer_files(spark.createDataFrame(layers, "kind string, layer string, shp binary, dbf binary")).collect()
    assert {(r.layer, r.gid, r.srid) for r in rows} == {("x", i, 31983) for i in (1, 2, 3)} and len(rows) == 6
    assert [r.attributes for r in rows[:3]] == [{"NAME": "Rua A", "NO": "1"}, {"NAME": "é", "NO": ""}, {"NAME": "", "NO": "33"}]
    line = struct.pack("<BII", 1, 5, 2) + struct.pack("<BII4d", 1, 2, 2, 0, 0, 1, 2) + struct.pack("<BII6d", 1, 2, 3, 5, 5, 6, 6, 7, 5)
    assert [r.wkb and bytes(r.wkb) for r in rows[:2]] == [line, None]
    assert [r.wkb and bytes(r.wkb) for r in rows[3:]] == [struct.pack("<BIdd", 1, 1, 1.5, -2.5), None, struct.pack("<BIdd", 1, 1, 0, 9)]
