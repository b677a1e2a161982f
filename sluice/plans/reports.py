"""Report jobs over the intake, registry, donors and pack descriptors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import reports as rep
from sluice.plans.context import IntakeContext
from sluice.sources.tables import Tables


def verify_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded manifests audited against the bytes."""
    ctx = IntakeContext(spark, tables_dir)
    return rep.verify_checksums(ctx.listing_digests, ctx.manifest_entries)


def tampered_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventoried files whose uploaded digest disagrees with their bytes."""
    ctx = IntakeContext(spark, tables_dir)
    return rep.tampered_uploads(rep.verify_checksums(ctx.listing_digests, ctx.manifest_entries), ctx.inventory)


def manifest_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per inventoried directory: usable, conflicting and missing uploaded digests."""
    ctx = IntakeContext(spark, tables_dir)
    return rep.manifest_coverage(ctx.listing, ctx.inventory, ctx.manifest_entries)


def pack_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status line per discovered pack."""
    ctx = IntakeContext(spark, tables_dir)
    return rep.pack_completeness(ctx.packs, ctx.validated, ctx.listing, ctx.tables.donated_packs)


def registry_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack folders versus the pack registry."""
    ctx = IntakeContext(spark, tables_dir)
    return rep.registry_gaps(ctx.packs, ctx.tables.donated_packs)


def donor_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per donor: packs registered and found, files, valid files and bytes."""
    ctx = IntakeContext(spark, tables_dir)
    return rep.donor_contributions(ctx.packs, ctx.validated, ctx.tables.donated_packs, ctx.tables.donors)


def donor_pack_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs accepted per donor country and month."""
    t = Tables(spark, tables_dir)
    return rep.donor_pack_timeline(t.donated_packs, t.donors)


def rejection_reasons_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: passing files and files carrying each error code."""
    return rep.rejection_reasons_by_user(IntakeContext(spark, tables_dir).validated)


def intake_status_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, valid files and bytes by country and user with subtotals and total."""
    return rep.intake_status_rollup(IntakeContext(spark, tables_dir).validated)


def top_users_by_valid_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users with the most bytes in valid files."""
    return rep.top_users_by_valid_bytes(IntakeContext(spark, tables_dir).validated)


def largest_files_per_jurisdiction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three largest inventoried files under each jurisdiction label."""
    return rep.largest_files_per_jurisdiction(IntakeContext(spark, tables_dir).inventory)


def file_type_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose leading bytes contradict their zip, pdf or gz extension."""
    return rep.file_type_mismatch(IntakeContext(spark, tables_dir).classified_digests)


def duplicate_content_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical non-empty contents across the whole upload area."""
    return rep.duplicate_content_groups(IntakeContext(spark, tables_dir).listing_digests)


def relisted_changed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths that later scans saw with different bytes."""
    return rep.relisted_changed_files(Tables(spark, tables_dir).upload_tree)


def files_changed_after_acceptance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of registered packs modified after their pack's acceptance day."""
    ctx = IntakeContext(spark, tables_dir)
    return rep.files_changed_after_acceptance(ctx.inventory, ctx.tables.donated_packs)


def approx_distinct_contents_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct contents per country."""
    return rep.approx_distinct_contents_by_country(IntakeContext(spark, tables_dir).inventory_digests)


def approx_size_quantiles_by_ext(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate size quantiles per lower-cased extension."""
    return rep.approx_size_quantiles_by_ext(IntakeContext(spark, tables_dir).classified)


def folder_layout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folders of valid users that intake ignores, and why."""
    ctx = IntakeContext(spark, tables_dir)
    return rep.folder_layout_audit(ctx.listing, ctx.user_roots, ctx.tables.jurisdictions)


def flatten_pack_descriptors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack descriptors with defaults applied, one row per declared file."""
    return rep.flatten_pack_descriptors(Tables(spark, tables_dir).pack_descriptors)


def descriptor_vs_tree_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each descriptor's declared files checked against the pack's inventory."""
    ctx = IntakeContext(spark, tables_dir)
    return rep.descriptor_vs_tree_check(ctx.tables.pack_descriptors, ctx.inventory_digests)
