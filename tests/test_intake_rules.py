"""Intake rules on a small hand-built upload area (all names and bytes made up)."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from sluice import schemas
from sluice.functions.columns import ER01, ER03, ER04
from sluice.operators import intake as ops
from sluice.sources import listing as lst
from sluice.sources import manifests as mf

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)
T1 = dt.datetime(2024, 2, 1, 12, 0, 0)


def _tree(spark, entries):
    rows = []
    for path, content, *rest in entries:
        parent, name = path.rsplit("/", 1)
        listed = rest[0] if rest else T0
        isdir = content is None
        rows.append((parent, name, isdir, 4096 if isdir else len(content), T0, listed, content))
    return spark.createDataFrame(rows, schemas.UPLOAD_TREE)


def _digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


MANIFEST = (f"{_digest(b'a')} *a.tar.gz\r\n\r\n   {_digest(b'x')} *ignored.csv\n"
            f"{_digest(b'z')}  my file.zip\n{_digest(b'q')}\n").encode()

ENTRIES = [
    ("/home/ana", None), ("/home/ana/_eclusa", None), ("/home/ana/stray", None),
    ("/home/ana/_eclusa/BR-SP", None), ("/home/ana/_eclusa/br-sp", None),
    ("/home/ana/_eclusa/BR-SP/_pk007", None), ("/home/ana/_eclusa/BR-SP/_pk12x", None),
    ("/home/ana/_eclusa/BR-SP/_pk007/a.tar.gz", b"a"),
    ("/home/ana/_eclusa/BR-SP/_pk007/A.ZIP", b"PK\x05\x06" + b"\x00" * 18),
    ("/home/ana/_eclusa/BR-SP/_pk007/a.shp", b"s"),
    ("/home/ana/_eclusa/BR-SP/_pk007/noext", b""),
    ("/home/ana/_eclusa/BR-SP/_pk007/x.", b"x"),
    ("/home/ana/_eclusa/BR-SP/_pk007/.csv", b"dot"),
    ("/home/ana/_eclusa/BR-SP/_pk007/_x.csv", b""),
    ("/home/ana/_eclusa/BR-SP/_pk007/my file.zip", b"z"),
    ("/home/ana/_eclusa/BR-SP/_pk007/README.md", b"r"),
    ("/home/ana/_eclusa/BR-SP/_pk007/readme.md", b"r"),
    ("/home/ana/_eclusa/BR-SP/_pk007/sha256sum.txt", MANIFEST),
    ("/home/ana/_eclusa/BR-SP/_pk007/lotes", None),
    ("/home/ana/_eclusa/BR-SP/_pk007/lotes/sub", None),
    ("/home/ana/_eclusa/BR-SP/_pk007/lotes/sub/deep.csv", b"d"),
    ("/home/ana/_eclusa/BR-SP/_pk007/lotes/l.csv", b"old", T0),
    ("/home/ana/_eclusa/BR-SP/_pk007/lotes/l.csv", b"new", T1),
    ("/home/ana/_eclusa/BR-SP/_pk12x/f.csv", b"f"),
    ("/home/ana/stray/BR-SP", None),
    ("/home/Bob", None), ("/home/Bob/BR-SP", None), ("/home/Bob/BR-SP/_pk8", None),
    ("/home/Bob/BR-SP/_pk8/b.csv", b"b"),
]


@pytest.fixture(scope="module")
def world(spark):
    upload = _tree(spark, ENTRIES)
    accounts = spark.createDataFrame([("ana", T0), ("Bob", T0), ("carla", T0)], schemas.ACCOUNTS)
    jur = spark.createDataFrame([(1, 76, None, "São Paulo", "BR", "SP", 2, "sp", "BR-SP", 11, None, 4, 5, "Sao Paulo"),
                                 (9, 76, None, "Dup", "BR", "SP", 3, "sp", "BR-SP", None, None, 4, 5, None)],
                                schemas.JURISDICTIONS)
    registry = spark.createDataFrame([(7, 1, "ana", None, "t", None), (8, 1, "someone", None, "t", None)],
                                     schemas.DONATED_PACKS)
    listing = lst.current_listing_with_digests(upload)
    users = ops.valid_users(listing, accounts)
    roots = ops.resolve_user_roots(listing, users)
    packs = ops.discover_packs(listing, roots, jur)
    inv = ops.inventory_files(listing, packs, ops.DIGEST_COLUMNS)
    classified = ops.classify_extensions(inv)
    entries = mf.read_checksum_manifests(upload)
    validated = ops.validate_files(ops.uploaded_digests(classified, entries), registry)
    return {"listing": listing, "users": users, "roots": roots, "packs": packs, "inv": inv,
            "classified": classified, "entries": entries, "validated": validated, "accounts": accounts}


def test_users_and_roots(world):
    assert sorted(r.username for r in world["users"].collect()) == ["Bob", "ana"]
    roots = {r.username: r.user_root for r in world["roots"].collect()}
    assert roots == {"ana": "/home/ana/_eclusa", "Bob": "/home/Bob"}
    recon = {(r.name, r.is_valid): r.message for r in ops.reconcile_users(world["listing"], world["accounts"]).collect()}
    assert recon[("carla", False)] == "no filesys_user for auth_user carla"
    assert recon[("ana", True)] == ""


def test_pack_discovery_rules(world):
    packs = {r.pack_path: (r.pack_id, r.jurisdiction_osmid) for r in world["packs"].collect()}
    # only inside _eclusa; exact label case; _pk12x skipped; _pk007 is 7; smallest osm_id for a shared label
    assert packs == {"/home/ana/_eclusa/BR-SP/_pk007": (7, 1), "/home/Bob/BR-SP/_pk8": (8, 1)}


def test_inventory_and_extensions(world):
    rows = {(r.fpath.rsplit("/", 1)[-1], r.fname): r for r in world["classified"].collect()}
    assert ("_pk007", "README.md") not in rows and ("_pk007", "readme.md") in rows
    assert ("_pk007", "sha256sum.txt") not in rows
    assert rows[("lotes", "sub")].isdir and ("sub", "deep.csv") not in rows
    assert rows[("lotes", "sub")].ctype == "lotes"
    exts = {k[1]: (rows[k].ext, rows[k].is_validext) for k in rows if k[0] == "_pk007"}
    assert exts["a.tar.gz"] == ("gz", True) and exts["A.ZIP"] == ("ZIP", True)
    assert exts["a.shp"] == ("shp", False) and exts["noext"] == (None, False)
    assert exts["x."] == (None, False) and exts[".csv"] == ("csv", True)
    assert rows[("_pk007", "readme.md")].is_valid_err == ER01


def test_latest_scan_wins_and_empty_files_hash(world):
    hashes = {r.fname: r.hash for r in ops.hash_files(world["inv"]).collect()}
    assert hashes["l.csv"] == _digest(b"new")
    assert hashes["_x.csv"] == _digest(b"") and hashes["noext"] == _digest(b"")


def test_manifest_parsing(world):
    entries = {(r.file, r.hashtype) for r in world["entries"].collect()}
    assert entries == {("a.tar.gz", "sha256sum-bin"), ("my file.zip", "sha256sum-text")}


def test_validation_codes(world):
    v = {(r.username, r.fname): r for r in world["validated"].collect()}
    assert v[("ana", "a.tar.gz")].is_valid and v[("ana", "a.tar.gz")].hash == _digest(b"a")
    assert v[("ana", "my file.zip")].is_valid
    assert v[("ana", "a.shp")].is_valid_err == ER01 + ER04
    assert v[("ana", "A.ZIP")].is_valid_err == ER04
    assert v[("Bob", "b.csv")].is_valid_err == ER03 and v[("Bob", "b.csv")].hash is None


def test_numbering_is_dense_per_user(world):
    numbered = ops.number_files(world["inv"].select("username", "pack_id", "ctype", "fpath", "fname")).collect()
    ana = sorted((r.pack_id, r.ctype, r.fname, r.fpath, r.fid) for r in numbered if r.username == "ana")
    assert [r[-1] for r in ana] == list(range(1, len(ana) + 1))
    assert [r[:4] for r in ana] == sorted(r[:4] for r in ana)
