"""Intake for chosen users, and the listing snapshot that serves single homes."""

import pytest
from pyspark.sql import functions as F
from sluice.plans.context import IntakeContext
from sluice.sources import listing
from sluice.sources.snapshot import ListingSnapshot
from sluice.sources.tables import read_table
from tests.oracle import spark_rows


def test_snapshot_equals_the_listing_after_each_scan(spark, odd, tmp_path):
    upload = read_table(spark, odd, "upload_tree")
    snapshot = ListingSnapshot(spark, str(tmp_path / "listing"))
    assert snapshot.read().count() == 0
    first = F.xxhash64("name", "listed_at") % 2 == 0
    for scan, rows in (("1", upload.filter(first)), ("2", upload.filter(~first)), ("2", upload)):
        snapshot.merge(listing.scan_rows(rows), scan)
    columns = ["path", "isdir", "size", "modification", "listed_at", "sha256", "content_len", "magic"]
    want = listing.current_listing_with_digests(upload).select(columns)
    assert sorted(spark_rows(snapshot.read().select(columns)), key=repr) == sorted(spark_rows(want), key=repr)
    homes = spark.createDataFrame([("tavrelo",)], "home string")
    one = snapshot.read(homes)
    assert one.count() == want.filter(F.split("path", "/")[2] == "tavrelo").count() > 0
    assert len(one.inputFiles()) < len(snapshot.read().inputFiles())


@pytest.mark.parametrize("name", ["users", "user_roots", "packs"])
def test_folders_are_found_without_ranking_all_files(spark, odd, name):
    whole = IntakeContext(spark, odd)
    assert whole.listing.count() > 4 * IntakeContext(spark, odd).folders.count()
    assert sorted(spark_rows(getattr(whole, name))) == sorted(spark_rows(getattr(IntakeContext(spark, odd), name)))
