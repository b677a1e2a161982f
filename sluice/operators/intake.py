"""Intake: from the current listing to validated, numbered, hashed files.

Joins are left to the planner: a side is broadcast only when Spark's size
check passes (the file statistics against ``autoBroadcastJoinThreshold`` at
planning time, or the measured shuffle size under AQE); otherwise the join
shuffles. The large listing is joined only against small folder tables.

Layout of the upload area::

    {root}/{user}[/_eclusa]/{jurisdiction label}/_pk{N}/[{content type}/]{file}

The path carries the metadata: the home folder names the user, a folder
named after a jurisdiction label places the pack, ``_pk{N}`` names pack N and
an optional subfolder gives the content type (``std`` when absent).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.columns import (ER01, ER03, ER04, HASHTYPE_BIN, RESERVED_NAMES,
                                      file_ext, is_allowed_ext, path_join)
from sluice.functions.skew import dense_index
from sluice.sources.manifests import single_digests

DEFAULT_ROOT = "/home"
ECLUSA_FOLDER = "_eclusa"
PACK_PATTERN = r"^_pk[0-9]+\z"


def _root(root: str) -> str:
    return root.rstrip("/") or "/"


def may_place_packs(root: str = DEFAULT_ROOT) -> Column:
    """True for listing rows that can be a home, an intake folder, a jurisdiction folder or a pack folder.

    It depends on the path alone, so it may be applied before the latest row
    of each path is picked; files inside packs are then left out of that.
    """
    home = re.escape(_root(root)) + "/[^/]+"
    return ((F.col("parent") == _root(root)) | (F.col("name") == ECLUSA_FOLDER)
            | F.col("parent").rlike(rf"^{home}(/{ECLUSA_FOLDER})?\z") | F.col("name").rlike(PACK_PATTERN))


def of_users(users: Sequence[str], root: str = DEFAULT_ROOT) -> Column:
    """True for listing rows in the homes of ``users``, the home folders included."""
    homes = [f"{_root(root)}/{user}" for user in users]
    mine = (F.col("parent") == _root(root)) & F.col("name").isin(*users)
    for home in homes:
        mine = mine | (F.col("parent") == home) | F.col("parent").startswith(f"{home}/")
    return mine


def home_folders(listing: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Distinct names of the directories directly under ``root``."""
    return (listing.filter(F.col("isdir") & (F.col("parent") == _root(root)))
            .select(F.col("name").alias("username")).distinct())


def valid_users(listing: DataFrame, accounts: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Accounts that have a home folder (exact, case-sensitive match)."""
    return (accounts.select("username").distinct()
            .join(home_folders(listing, root), "username", "left_semi"))


def resolve_user_roots(listing: DataFrame, users: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """For each user, ``{root}/{user}/_eclusa`` when that folder exists, else the home."""
    base = _root(root)
    homes = users.select("username", F.concat(F.lit(base + "/"), F.col("username")).alias("home"))
    eclusa = (listing.filter(F.col("isdir") & (F.col("name") == ECLUSA_FOLDER))
              .select(F.col("parent").alias("home"), F.lit(True).alias("_has")).distinct())
    joined = homes.join(eclusa, "home", "left")
    return joined.select(
        "username",
        F.when(F.col("_has"), F.concat(F.col("home"), F.lit("/" + ECLUSA_FOLDER)))
        .otherwise(F.col("home")).alias("user_root"))


def jurisdiction_labels(jurisdictions: DataFrame) -> DataFrame:
    """Label -> smallest osm_id among the rows carrying it."""
    return (jurisdictions.groupBy("isolabel_ext")
            .agg(F.min("osm_id").alias("jurisdiction_osmid")))


def jurisdiction_folders(listing: DataFrame, user_roots: DataFrame,
                         jurisdictions: DataFrame) -> DataFrame:
    """Directories directly under a user root named exactly after a known label."""
    dirs = listing.filter(F.col("isdir")).select("parent", "name", "path")
    roots = user_roots.select("username", F.col("user_root").alias("parent"))
    labels = jurisdiction_labels(jurisdictions).withColumnRenamed("isolabel_ext", "name")
    return (dirs.join(roots, "parent").join(labels, "name")
            .select("username", F.col("name").alias("jurisdiction_label"), "jurisdiction_osmid",
                    F.col("path").alias("jurisdiction_path")))


def discover_packs(listing: DataFrame, user_roots: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """``_pk{digits}`` folders inside known-label folders of each user."""
    folders = jurisdiction_folders(listing, user_roots, jurisdictions)
    packs = (listing.filter(F.col("isdir") & F.col("name").rlike(PACK_PATTERN))
             .select(F.col("parent").alias("jurisdiction_path"), "name", "path"))
    return (packs.join(folders, "jurisdiction_path")
            .select("username", "jurisdiction_label", "jurisdiction_osmid",
                    F.col("path").alias("pack_path"),
                    F.expr("try_cast(substring(name, 4) AS BIGINT)").alias("pack_id")))


INVENTORY_COLUMNS = ("username", "jurisdiction_label", "jurisdiction_osmid", "pack_id", "ctype",
                     "fpath", "fname", "isdir", "size", "modification")


def pack_containers(listing: DataFrame, packs: DataFrame) -> DataFrame:
    """Folders whose entries are inventoried: each pack folder (``ctype = 'std'``,
    files only) and each directory directly inside it (``ctype`` = its name,
    files and directories). Small: one row per pack or content-type folder."""
    pack_cols = ["username", "jurisdiction_label", "jurisdiction_osmid", "pack_id"]
    level1 = packs.select(*pack_cols, F.col("pack_path").alias("parent"), F.lit("std").alias("ctype"),
                          F.lit(True).alias("_files_only"))
    subdirs = (listing.filter(F.col("isdir")).select("parent", "name", "path")
               .join(packs.select(*pack_cols, F.col("pack_path").alias("parent")), "parent")
               .select(*pack_cols, F.col("path").alias("parent"), F.col("name").alias("ctype"),
                       F.lit(False).alias("_files_only")))
    return level1.unionByName(subdirs)


DIGEST_COLUMNS = ("sha256", "content_len", "magic")


def inventory_files(listing: DataFrame, packs: DataFrame, extra_cols=()) -> DataFrame:
    """Each pack's files (``ctype = 'std'``) and every entry one folder down
    (``ctype`` = that folder's name), minus the reserved names.

    The listing is joined once, on its parent path, against the small table
    of pack and content-type folders. ``extra_cols`` carries per-file digest
    facts of the listing along; Catalyst drops them when a query does not
    use them.
    """
    containers = pack_containers(listing, packs)
    entries = listing.filter(~F.col("name").isin(*RESERVED_NAMES)).join(containers, "parent")
    return (entries.filter(~(F.col("_files_only") & F.col("isdir")))
            .select("username", "jurisdiction_label", "jurisdiction_osmid", "pack_id", "ctype",
                    F.col("parent").alias("fpath"), F.col("name").alias("fname"),
                    "isdir", "size", "modification", *extra_cols))


def classify_extensions(files: DataFrame) -> DataFrame:
    """Add ``ext`` (case kept), ``is_validext`` and the ER01 message."""
    return (files.withColumn("ext", file_ext("fname"))
            .withColumn("is_validext", is_allowed_ext("ext"))
            .withColumn("is_valid_err", F.when(~F.col("is_validext"), F.lit(ER01))))


def number_files(files: DataFrame) -> DataFrame:
    """``fid``: 1..n per user by pack_id, ctype, fname, fpath (byte order)."""
    return dense_index(files, ["username"], ["pack_id", "ctype", "fname", "fpath"], "fid").withColumn(
        "fid", F.col("fid").cast("int"))


def hash_files(files: DataFrame) -> DataFrame:
    """SHA-256 and byte length of every non-directory inventoried entry."""
    return (files.filter(~F.col("isdir"))
            .select("fpath", "fname", F.col("content_len").alias("size"), F.col("sha256").alias("hash")))


def authorised_packs(registry: DataFrame) -> DataFrame:
    """Distinct (pack_id, user_resp) pairs of the pack registry."""
    return registry.select("pack_id", F.col("user_resp").alias("username")).distinct()


def uploaded_digests(files: DataFrame, manifest_entries: DataFrame) -> DataFrame:
    """Attach the single uploaded digest of each file (or NULL) from manifests."""
    digests = (single_digests(manifest_entries)
               .filter(F.col("n_hashes") == 1)
               .select(F.col("refpath").alias("fpath"), F.col("file").alias("fname"),
                       F.col("hash").alias("_digest"), F.col("hashtype").alias("_digest_type")))
    return files.join(digests, ["fpath", "fname"], "left")


def fresh_digests(files: DataFrame) -> DataFrame:
    """Attach each non-directory file's own SHA-256 as its digest (binary mode)."""
    return (files.withColumn("_digest", F.when(~F.col("isdir"), F.col("sha256")))
            .withColumn("_digest_type", F.when(~F.col("isdir"), F.lit(HASHTYPE_BIN))))


def validate_files(classified_with_digest: DataFrame, registry: DataFrame) -> DataFrame:
    """Validity and error codes from extension, authorisation and digest.

    Input: classified rows carrying ``_digest``/``_digest_type`` (see
    :func:`uploaded_digests` and :func:`fresh_digests`). A user is authorised
    for a pack when the registry names them as its responsible user.
    """
    auth = authorised_packs(registry).withColumn("_auth", F.lit(True))
    rows = classified_with_digest.join(auth, ["pack_id", "username"], "left")
    authorised = F.coalesce(F.col("_auth"), F.lit(False))
    has_digest = F.col("_digest").isNotNull()
    err = F.concat_ws(
        "",
        F.when(~F.col("is_validext"), F.lit(ER01)),
        F.when(~authorised, F.lit(ER03)),
        F.when(authorised & ~has_digest, F.lit(ER04)))
    return (rows
            .withColumn("is_valid", F.col("is_validext") & authorised & has_digest)
            .withColumn("hash", F.when(authorised, F.col("_digest")))
            .withColumn("hashtype", F.when(authorised, F.col("_digest_type")))
            .withColumn("is_valid_err", F.nullif(err, F.lit("")))
            .drop("_auth", "_digest", "_digest_type"))


VALIDATED_COLUMNS = ("username", "pack_id", "ctype", "fpath", "fname", "ext", "is_valid",
                     "hash", "hashtype", "is_valid_err")


def reconcile_users(listing: DataFrame, accounts: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Match home folders against accounts: (is_valid, name, message)."""
    base = _root(root)
    folders = home_folders(listing, root).select(F.col("username").alias("name"), F.lit(True).alias("_f"))
    accts = accounts.select(F.col("username").alias("name")).distinct().withColumn("_a", F.lit(True))
    both = folders.join(accts, "name", "full")
    return both.select(
        (F.col("_f").isNotNull() & F.col("_a").isNotNull()).alias("is_valid"),
        "name",
        F.when(F.col("_f").isNotNull() & F.col("_a").isNotNull(), F.lit(""))
        .when(F.col("_f").isNotNull(), F.concat(F.lit(f"no auth_user for filesys_user {base}/"), F.col("name")))
        .otherwise(F.concat(F.lit("no filesys_user for auth_user "), F.col("name"))).alias("message"))


def report_files(rows: DataFrame, user: str, is_valid: bool | None = None) -> DataFrame:
    """One user's rows (user lower-cased), optionally only valid or invalid ones."""
    out = rows.filter(F.col("username") == F.lower(F.lit(user)))
    if is_valid is not None:
        out = out.filter(F.col("is_valid") == F.lit(bool(is_valid)))
    return out


def pack_report(packs: DataFrame, registry: DataFrame) -> DataFrame:
    """Discovered packs that are registered, with donor, responsible user and date."""
    reg = registry.select("pack_id", "donor_id", "user_resp", "accepted_date").distinct()
    return packs.join(reg, "pack_id", "inner").select(
        "username", "jurisdiction_label", "jurisdiction_osmid", "pack_path", "pack_id",
        "donor_id", "user_resp", "accepted_date")
