"""Care of the content store, against reference SQL and on the written files."""

import hashlib
import os
import shutil
from datetime import datetime

import pytest

from sluice.plans import store_care, store_care_sql
from tests.oracle import assert_same_rows

CASES = {
    "store_orphan_files": store_care_sql.STORE_ORPHAN_FILES_SQL,
    "repair_content_store": store_care_sql.REPAIR_CONTENT_STORE_SQL,
    "restore_uploads": store_care_sql.RESTORE_UPLOADS_SQL,
    "public_download_index": store_care_sql.PUBLIC_DOWNLOAD_INDEX_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, odd, name):
    assert_same_rows(getattr(store_care, name)(spark, odd), odd, CASES[name])


def digest_of(path):
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


def test_restored_files_hold_their_bytes_and_survive_a_second_run(spark, odd, tmp_path):
    first = store_care.restore_uploads(spark, odd, str(tmp_path)).collect()
    restored = [r for r in first if r.status == "restored"]
    assert restored and all(digest_of(str(tmp_path) + r.path) == r.hash for r in restored)
    found = [os.path.join(d, f) for d, _, files in os.walk(tmp_path) for f in files]
    assert len(found) == len(restored)
    times = {f: os.stat(f).st_mtime_ns for f in found}
    assert sorted(store_care.restore_uploads(spark, odd, str(tmp_path)).collect(), key=str) == sorted(first, key=str)
    assert {f: os.stat(f).st_mtime_ns for f in found} == times


def test_second_repair_finds_lost_digests_only(spark, odd, tmp_path):
    """The repaired store is listed again as a table, as a deployment would do it."""
    store = tmp_path / "store"
    rows = store_care.repair_content_store(spark, odd, str(store)).collect()
    lost = {r.hash for r in rows if r.status == "lost"}
    repaired = {name.split(".")[0]: str(store / name) for name in os.listdir(store)}
    assert set(repaired) == {r.hash for r in rows} - lost and all(digest_of(f) == h for h, f in repaired.items())
    tables = tmp_path / "tables"
    shutil.copytree(odd, tables, ignore=shutil.ignore_patterns("store_listing*"))
    os.chmod(tables, 0o755)
    listed = spark.read.parquet(f"{odd}/store_listing.parquet")
    copies = spark.createDataFrame([(f, os.path.getsize(f), datetime(2020, 1, 1), (store / f).read_bytes()) for f in repaired.values()], listed.schema)
    listed.unionByName(copies).write.parquet(str(tables / "store_listing.parquet"))
    again = store_care.repair_content_store(spark, str(tables)).collect()
    assert {r.hash for r in again} == lost and {r.status for r in again} <= {"lost"}
