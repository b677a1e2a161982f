"""Intake jobs: listing, users, packs, inventory, digests, validation and the
per-user file reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import intake as ops
from sluice.plans.context import IntakeContext
from sluice.sources import listing as lst
from sluice.sources import manifests as mf
from sluice.sources.tables import read_table

REPORT_USER = "tavrelo"


def scan_upload_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current listing of the upload area: one row per path, latest scan wins."""
    return lst.scan_upload_tree(read_table(spark, tables_dir, "upload_tree"))


def valid_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that have a home folder; batch intake runs for these users."""
    return IntakeContext(spark, tables_dir).users


def resolve_user_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder under which each valid user's jurisdiction folders are looked for."""
    return IntakeContext(spark, tables_dir).user_roots


def discover_packs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donation packs of every valid user."""
    return IntakeContext(spark, tables_dir).packs


def inventory_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of every pack and one folder down, with content type."""
    return IntakeContext(spark, tables_dir).inventory.select(*ops.INVENTORY_COLUMNS)


def classify_extensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extension check of every inventoried entry, ER01 on failure."""
    return IntakeContext(spark, tables_dir).classified.select(
        "username", "pack_id", "ctype", "fpath", "fname", "isdir", "ext", "is_validext", "is_valid_err")


def number_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user file numbers in a fixed order."""
    inv = IntakeContext(spark, tables_dir).inventory.select("username", "pack_id", "ctype", "fpath", "fname")
    return ops.number_files(inv).select("username", "pack_id", "ctype", "fpath", "fname", "fid")


def hash_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHA-256 of every inventoried file."""
    return ops.hash_files(IntakeContext(spark, tables_dir).inventory_digests)


def read_checksum_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of every uploaded sha256sum.txt."""
    return mf.read_checksum_manifests(read_table(spark, tables_dir, "upload_tree"))


def validate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity and error codes of every inventoried entry, using uploaded manifests."""
    return IntakeContext(spark, tables_dir).validated.select(*ops.VALIDATED_COLUMNS)


def _numbered_user_rows(rows: DataFrame, user: str) -> DataFrame:
    mine = ops.report_files(rows, user)
    return ops.number_files(mine)


def file_report_step1(spark: SparkSession, tables_dir: str, user: str = REPORT_USER,
                      is_valid: bool | None = None) -> DataFrame:
    """One user's files after the extension check (is_valid = extension allowed)."""
    rows = IntakeContext(spark, tables_dir, only_users=[user.lower()]).classified.withColumn("is_valid", F.col("is_validext"))
    out = _numbered_user_rows(rows, user)
    if is_valid is not None:
        out = out.filter(F.col("is_valid") == F.lit(bool(is_valid)))
    return out.select("pack_id", "ctype", "fid", "fname", "fpath", "ext", "is_valid",
                      "is_valid_err").orderBy("pack_id", "ctype", "fname", "fpath")


def file_report_step2(spark: SparkSession, tables_dir: str, user: str = REPORT_USER,
                      is_valid: bool | None = None) -> DataFrame:
    """One user's files after full validation against the uploaded manifests."""
    out = _numbered_user_rows(IntakeContext(spark, tables_dir, only_users=[user.lower()]).validated, user)
    if is_valid is not None:
        out = out.filter(F.col("is_valid") == F.lit(bool(is_valid)))
    return out.select("pack_id", "ctype", "fid", "fname", "fpath", "ext", "is_valid", "hash",
                      "hashtype", "is_valid_err").orderBy("pack_id", "fname", "fpath")


def pack_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered packs of all valid users with donor and acceptance date."""
    ctx = IntakeContext(spark, tables_dir)
    return ops.pack_report(ctx.packs, ctx.tables.donated_packs)


def user_reconcile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home folders versus accounts, with messages for each mismatch."""
    ctx = IntakeContext(spark, tables_dir)
    return ops.reconcile_users(ctx.folders, ctx.tables.accounts, ctx.root)
