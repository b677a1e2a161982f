"""Shared lazy building blocks of the intake jobs over one tables folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import intake as ops
from sluice.session import checkpoint_root
from sluice.sources import listing as lst
from sluice.sources import manifests as mf
from sluice.sources.tables import Tables


class IntakeContext:
    """The current listing, users, packs and inventory of one upload area.

    Every attribute is a lazy DataFrame; nothing runs until an action.
    ``upload`` replaces the folder's listing table. With ``only_users``, names
    of home folders, no one else's rows are read. ``listing`` is a current
    listing with digest facts that is at hand already.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, root: str = ops.DEFAULT_ROOT,
                 upload: DataFrame | None = None, only_users: Sequence[str] | None = None,
                 listing: DataFrame | None = None):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.root = root
        self._upload = upload
        self.only_users = None if only_users is None else sorted(set(only_users))
        if listing is not None:
            self.listing = self.listing_digests = listing

    @cached_property
    def upload(self) -> DataFrame:
        """All listing rows; the tables folder's ``upload_tree`` unless one was given."""
        rows = self._upload if self._upload is not None else self.tables.upload_tree
        return rows if self.only_users is None else rows.filter(ops.of_users(self.only_users, self.root))

    @cached_property
    def listing(self) -> DataFrame:
        """Current listing (metadata and row ids), computed once per job.

        Every intake branch reads it, so it is checkpointed to the shared
        checkpoint folder rather than recomputing the per-path window in
        each branch.
        """
        checkpoint_root(self.spark)
        return lst.current_listing(self.upload).checkpoint(eager=True)

    @cached_property
    def folders(self) -> DataFrame:
        """Current listing of the rows that can place a pack; the files in packs are not ranked for it."""
        if "listing" in self.__dict__:  # a job that needs all files has it already
            return self.listing
        checkpoint_root(self.spark)
        return lst.current_listing(self.upload.filter(ops.may_place_packs(self.root))).checkpoint(eager=True)

    @cached_property
    def listing_digests(self) -> DataFrame:
        """Current listing with the digest facts of each file's latest bytes."""
        return lst.attach_digests(self.listing, self.upload)

    @cached_property
    def users(self) -> DataFrame:
        return ops.valid_users(self.folders, self.tables.accounts, self.root)

    @cached_property
    def user_roots(self) -> DataFrame:
        return ops.resolve_user_roots(self.folders, self.users, self.root)

    @cached_property
    def packs(self) -> DataFrame:
        return ops.discover_packs(self.folders, self.user_roots, self.tables.jurisdictions)

    @cached_property
    def inventory(self) -> DataFrame:
        return ops.inventory_files(self.listing, self.packs)

    @cached_property
    def inventory_digests(self) -> DataFrame:
        """Inventory with ``sha256``, ``content_len`` and ``magic`` of each file."""
        return ops.inventory_files(self.listing_digests, self.packs, ops.DIGEST_COLUMNS)

    @cached_property
    def classified(self) -> DataFrame:
        return ops.classify_extensions(self.inventory)

    @cached_property
    def classified_digests(self) -> DataFrame:
        return ops.classify_extensions(self.inventory_digests)

    @cached_property
    def manifest_entries(self) -> DataFrame:
        return mf.read_checksum_manifests(self.upload)

    @cached_property
    def validated(self) -> DataFrame:
        """Validation against the uploaded manifests."""
        with_digest = ops.uploaded_digests(self.classified, self.manifest_entries)
        return ops.validate_files(with_digest, self.tables.donated_packs)

    @cached_property
    def validated_fresh(self) -> DataFrame:
        """Validation with every file's own SHA-256 in place of uploaded manifests.

        Catalog jobs read it several times (copy plan, new rows, savings), so
        it is checkpointed once rather than re-joining digests per branch.
        """
        fresh = ops.validate_files(ops.fresh_digests(self.classified_digests), self.tables.donated_packs)
        return fresh.checkpoint(eager=True)
