"""Archive expansion and shapefile decoding on hand-built archives and on the
tables, checked against a brute-force pass with ``zipfile``."""

import hashlib
import io
import struct
import zipfile

from pyspark.sql import functions as F

from sluice.functions import shapefile
from sluice.operators import archives as arc
from sluice.plans import staging
from tests.shapefiles import dbf_bytes, shp_bytes, zip_bytes

SQUARE = [(0.0, 0.0), (0.0, 2.0), (2.0, 2.0), (2.0, 0.0), (0.0, 0.0)]
HOLE = [(0.5, 0.5), (1.0, 0.5), (1.0, 1.0), (0.5, 0.5)]
FAR = [(10.0, 10.0), (10.0, 11.0), (11.0, 11.0), (10.0, 10.0)]


def _archives(spark, rows):
    return spark.createDataFrame(rows, "fpath string, fname string, content binary")


def test_shapefile_roundtrip_keeps_rings_in_order():
    data = shp_bytes([[SQUARE, HOLE], [FAR]])
    wkbs = shapefile.read_shp(data)
    assert len(wkbs) == 2
    assert struct.unpack("<BII", wkbs[0][:9]) == (1, 3, 2)
    assert shapefile.wkb_points(wkbs[0]) == SQUARE + HOLE
    rows = shapefile.read_dbf(dbf_bytes([("LOTE", 6), ("NOME", 8)], [["12", " Sé "], ["7", "x"]]))
    assert rows == [{"LOTE": "12", "NOME": "Sé"}, {"LOTE": "7", "NOME": "x"}]


def test_expand_keeps_inner_paths_and_reports_corrupt(spark):
    # made-up archives: two members share a name in different folders; one archive is cut short
    good = zip_bytes({"a/x.shp": b"one", "b/x.shp": b"two", "dir/": b"", "top.csv": b""})
    cut = good[: len(good) // 2]
    df = arc.expand_archives(_archives(spark, [("/p", "good.zip", good), ("/p", "cut.zip", cut),
                                               ("/p", "none.zip", None)]))
    rows = {(r.fname, r.member_path): r for r in df.collect()}
    assert rows[("good.zip", "a/x.shp")].member_sha256 == hashlib.sha256(b"one").hexdigest()
    assert rows[("good.zip", "b/x.shp")].member_name == "x.shp"
    assert rows[("good.zip", "top.csv")].member_size == 0
    assert ("good.zip", "dir/") not in rows
    assert rows[("cut.zip", None)].status == "corrupt"
    assert rows[("none.zip", None)].status == "corrupt"
    summary = {r.fname: r for r in arc.archive_inventory_summary(df).collect()}
    assert summary["good.zip"].n_name_collisions == 1 and summary["good.zip"].n_members == 3
    assert summary["cut.zip"].n_members is None


def test_layers_need_matching_dbf_in_same_folder(spark):
    # made-up parcels: the layer in "in/" has its dBASE table, the one in "other/" does not
    shp = shp_bytes([[SQUARE, HOLE], [FAR], [FAR]])
    dbf = dbf_bytes([("ID", 4)], [["1"], ["2"], ["2"]])
    content = zip_bytes({"in/lotes.shp": shp, "in/lotes.dbf": dbf, "other/lotes.shp": shp})
    feats = arc.load_shapefile_layers(_archives(spark, [("/p/lotes", "lotes.zip", content)]))
    rows = feats.orderBy("gid").collect()
    assert [(r.member_path, r.gid, r.attributes["ID"], r.srid) for r in rows] == [
        ("in/lotes.shp", 1, "1", 31983), ("in/lotes.shp", 2, "2", 31983), ("in/lotes.shp", 3, "2", 31983)]
    deduped = arc.dedupe_features(feats.withColumn("gid_prefix", F.lit(9)))
    assert sorted(r.gid for r in deduped.collect()) == [1, 2]
    stats = arc.shapefile_layer_stats(feats).collect()[0]
    assert (stats.n_features, stats.n_distinct) == (3, 2)
    assert (stats.min_x, stats.min_y, stats.max_x, stats.max_y) == (0.0, 0.0, 11.0, 11.0)


def test_expand_matches_brute_force_on_tables(spark, sf_mid):
    got = [(r.fpath, r.fname, r.member_path, r.member_size, r.member_sha256, r.status)
           for r in staging.expand_archives(spark, sf_mid).collect()]
    zips = (staging.inventoried_zips(staging.IntakeContext(spark, sf_mid))
            .select("fpath", "fname", "content").collect())
    want = []
    for z in zips:
        try:
            archive = zipfile.ZipFile(io.BytesIO(bytes(z.content)))
            members = [i for i in archive.infolist() if not i.is_dir()]
        except zipfile.BadZipFile:
            want.append((z.fpath, z.fname, None, None, None, "corrupt"))
            continue
        for i in members:
            data = archive.read(i)
            want.append((z.fpath, z.fname, i.filename, len(data), hashlib.sha256(data).hexdigest(), "ok"))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_staging_load_reports_every_eligible_origin(spark, sf_mid):
    report = staging.staging_load(spark, sf_mid).collect()
    origins = spark.read.parquet(f"{sf_mid}/origins.parquet").filter("is_open AND is_valid AND ctype = 'lotes'")
    assert sorted(r.origin_id for r in report) == sorted(r.id for r in origins.collect())
    assert {r.status for r in report} <= {"missing", "corrupt", "no_layer", "loaded"}
    union = spark.table(staging.UNION_VIEW).groupBy("gid_prefix").count().collect()
    loaded = {r.origin_id: r.n_features for r in report if r.status == "loaded"}
    assert {r.gid_prefix: r["count"] for r in union} == {k: v for k, v in loaded.items() if v}
