"""Jobs that look after the content store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import store_care as care
from sluice.plans.context import IntakeContext
from sluice.session import run_folder
from sluice.sources.listing import ROW_ID, content_of, with_row_ids
from sluice.sources.store import materialize, write_verified
from sluice.sources.tables import Tables


def store_orphan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store against the catalog: files without a catalog row, and digests without a file."""
    t = Tables(spark, tables_dir)
    return care.store_orphan_files(t.store_listing, t.origins)


def repair_content_store(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Replace missing and damaged store files from the upload area; one row per digest that had no sound file.

    Repaired files are written to ``store_dir`` as ``{hash}.{ext}``; without
    one, to a new folder. The repair runs once, eagerly. Digests whose bytes
    no uploaded file holds any more are reported as lost.
    """
    ctx, work = IntakeContext(spark, tables_dir), run_folder(spark, "store-repair")
    plan = materialize(care.plan_repairs(with_row_ids(ctx.tables.store_listing), ctx.tables.origins, ctx.listing_digests), f"{work}/plan")
    rows = content_of(ctx.upload, plan.filter("source_path is not null")).withColumn("target", F.concat("hash", F.lit("."), "ext"))
    done = materialize(write_verified(rows.drop(*ROW_ID), store_dir or f"{work}/store"), f"{work}/repaired").filter("written")
    return plan.join(done.select("hash", "written"), "hash", "left").select(
        "hash", "problem", "source_path", F.when(F.col("written"), "repaired").otherwise("lost").alias("status"))


def restore_uploads(spark: SparkSession, tables_dir: str, root_dir: str | None = None) -> DataFrame:
    """Rebuild every catalogued file at its original path under ``root_dir``, or under a new folder.

    Runs once, eagerly; files that hold their bytes already are left as they
    are, so a stopped run can be repeated. One row per path with its outcome.
    """
    t, work = Tables(spark, tables_dir), run_folder(spark, "restore")
    plan = materialize(care.plan_restores(with_row_ids(t.store_listing), t.origins), f"{work}/plan")
    rows = content_of(t.store_listing, plan.filter("status = 'restored'").withColumn("target", F.col("path")))
    done = materialize(write_verified(rows.drop(*ROW_ID), root_dir or f"{work}/root"), f"{work}/restored")
    refused = done.filter("not written").select("path", F.lit("refused").alias("refused"))
    return plan.join(refused, "path", "left").select(
        "path", "origin_id", "hash", F.when(F.col("refused").isNull(), F.col("size")).alias("size"), F.coalesce("refused", "status").alias("status"))


def public_download_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each file of the download store is and who donated it."""
    t = Tables(spark, tables_dir)
    return care.public_download_index(t.store_listing, t.origins, t.donated_packs, t.donors, t.jurisdictions)
