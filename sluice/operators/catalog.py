"""The origin catalog: which valid files bring new content, their catalog rows,
load steps and consistency checks.

Catalog rows keep the nested layout of the ``origins`` table (``fmeta`` and
``config`` structs). :func:`flatten_origins` gives the flat reporting view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.columns import path_join, strip_last_ext
from sluice.functions.skew import dense_index

DEFAULT_STAGING_DB = "ingest1"
SHAPEFILE_PROFILE = "shp_sampa1"
DEFAULT_SRID = 31983

FLAT_COLUMNS = ("id", "jurisd_osm_id", "pack_id", "fhash", "fname", "ctype", "is_valid", "is_open",
                "fpath", "username", "jurisdiction_label", "size", "ext", "hashtype", "staging_db")


def flatten_origins(origins: DataFrame) -> DataFrame:
    """Catalog rows with the ``fmeta`` and ``config`` fields as columns."""
    return origins.select(
        "id", "jurisd_osm_id", "pack_id", "fhash", "fname", "ctype", "is_valid", "is_open",
        F.col("fmeta.fpath").alias("fpath"), F.col("fmeta.username").alias("username"),
        F.col("fmeta.jurisdiction_label").alias("jurisdiction_label"),
        F.col("fmeta.size").alias("size"), F.col("fmeta.ext").alias("ext"),
        F.col("fmeta.hashtype").alias("hashtype"), F.col("config.staging_db").alias("staging_db"))


def known_hashes(origins: DataFrame) -> DataFrame:
    """Distinct non-NULL catalog digests."""
    return origins.filter(F.col("fhash").isNotNull()).select(F.col("fhash").alias("hash")).distinct()


def valid_new_files(validated: DataFrame, origins: DataFrame) -> DataFrame:
    """Valid files whose digest the catalog lacks (NULL catalog digests exclude nothing)."""
    return validated.filter(F.col("is_valid")).join(known_hashes(origins), "hash", "left_anti")


def select_new_content(validated: DataFrame, origins: DataFrame) -> DataFrame:
    """Copy plan: distinct (source_path, target_name = hash.ext) of new valid files."""
    return (valid_new_files(validated, origins)
            .select(path_join("fpath", "fname").alias("source_path"),
                    F.concat(F.col("hash"), F.lit("."), F.col("ext")).alias("target_name"),
                    "hash", "ext")
            .distinct())


def store_targets(plan: DataFrame) -> DataFrame:
    """One row per store file: its hash and the byte-smallest source path."""
    return plan.groupBy("target_name").agg(F.min("hash").alias("hash"),
                                          F.min("source_path").alias("source_path"))


def first_file_per_new_hash(validated: DataFrame, origins: DataFrame) -> DataFrame:
    """For each new digest, the first valid file by pack_id, ctype, fname, fpath.

    A min over a struct is a partial (map-side) aggregate, so a digest held by
    very many files (such as the empty file) is combined before the shuffle.
    """
    new = valid_new_files(validated, origins)
    keyed = F.struct("pack_id", "ctype", "fname", "fpath", "username", "jurisdiction_label",
                     "jurisdiction_osmid", "size", "ext", "hashtype", "modification")
    return (new.groupBy("hash").agg(F.min(keyed).alias("f"))
            .select("hash", "f.*"))


def new_origin_rows(validated: DataFrame, origins: DataFrame, staging_db: str = DEFAULT_STAGING_DB) -> DataFrame:
    """Catalog rows (nested layout) for the valid files with new digests.

    ``id`` is the catalog's largest id plus the digest's ascending rank among
    the new digests; the rank is computed without a single-task window.
    """
    max_id = origins.agg(F.max("id")).first()[0] or 0
    firsts = dense_index(first_file_per_new_hash(validated, origins), [], ["hash"], "_rank")
    return firsts.select(
        (F.lit(max_id) + F.col("_rank")).cast("bigint").alias("id"),
        F.col("jurisdiction_osmid").alias("jurisd_osm_id"),
        "pack_id", F.col("hash").alias("fhash"), "fname", "ctype",
        F.lit(True).alias("is_valid"), F.lit(True).alias("is_open"),
        F.struct("fpath", "username", "jurisdiction_label", "size", "ext", "hashtype",
                 "modification").alias("fmeta"),
        F.struct(F.lit(staging_db).alias("staging_db")).alias("config"),
        F.lit(None).cast("int").alias("fversion"))


def origin_status_counts(origins: DataFrame) -> DataFrame:
    """Open origins that are valid and open origins that are defective."""
    return origins.agg(
        F.count_if(F.col("is_open") & F.col("is_valid")).alias("n_open_valid"),
        F.count_if(F.col("is_open") & ~F.col("is_valid")).alias("n_open_invalid"))


def _step(name: str, arg, target=None, srid=None):
    return F.struct(F.lit(name).alias("step"), arg.alias("arg"),
                    (target if target is not None else F.lit(None).cast("string")).alias("target"),
                    (srid if srid is not None else F.lit(None).cast("int")).alias("srid"))


def ingest_steps(profile: str | None = SHAPEFILE_PROFILE, srid: int = DEFAULT_SRID):
    """Array column of the load steps of an origin row, numbered from 1."""
    steps = [
        _step("workarea", F.concat(F.lit("orig"), F.col("id").cast("string"))),
        F.when(F.lower(F.col("fmeta.ext")) == "zip",
               _step("unzip", path_join(F.col("fmeta.fpath"), F.col("fname")))),
    ]
    if profile == SHAPEFILE_PROFILE:
        steps.append(F.when(F.col("ctype") == "lotes", _step(
            "load_shapefile", F.concat(strip_last_ext("fname"), F.lit(".shp")),
            F.concat(F.lit("t"), F.col("id").cast("string"), F.lit("_01")), F.lit(srid).cast("int"))))
    present = F.filter(F.array(*steps), lambda s: s.isNotNull())
    return F.transform(present, lambda s, i: F.struct(
        (i + 1).cast("int").alias("step_no"), s["step"].alias("step"), s["arg"].alias("arg"),
        s["target"].alias("target"), s["srid"].alias("srid")))


def open_valid(origins: DataFrame) -> DataFrame:
    return origins.filter(F.col("is_open") & F.col("is_valid"))


def plan_ingest_steps(origins: DataFrame, profile: str | None = SHAPEFILE_PROFILE) -> DataFrame:
    """One row per (open, valid origin, step)."""
    return (open_valid(origins)
            .select(F.col("id").alias("origin_id"), F.explode(ingest_steps(profile)).alias("s"))
            .select("origin_id", "s.*"))


def open_origin_worklist(origins: DataFrame, profile: str | None = SHAPEFILE_PROFILE) -> DataFrame:
    """Open, valid origins with their ordered steps, in id order."""
    return (open_valid(origins)
            .select("id", "fname", "ctype", ingest_steps(profile).alias("steps"))
            .withColumn("n_steps", F.size("steps").cast("int"))
            .select("id", "fname", "ctype", "n_steps", "steps")
            .orderBy("id"))


def catalog_integrity_check(origins: DataFrame) -> DataFrame:
    """Rows that break the catalog's rules, one per (id, problem)."""
    repeated = (origins.filter(F.col("fhash").isNotNull())
                .groupBy(F.lower("fhash").alias("_h")).count().filter(F.col("count") > 1)
                .select("_h"))
    base = origins.select("id", "fhash", "is_open", "is_valid",
                          (F.col("fmeta").isNull() | F.col("fmeta.fpath").isNull()).alias("_no_path"),
                          F.lower("fhash").alias("_h"))
    none = F.lit(None).cast("string")
    checks = [
        base.filter(F.col("fhash").isNull()).select("id", F.lit("null_hash").alias("problem"), none.alias("detail")),
        base.join(repeated, "_h", "left_semi").select("id", F.lit("repeated_hash"), F.col("fhash")),
        base.filter(F.col("fhash").isNotNull() & ~F.col("fhash").rlike(r"^[0-9A-Fa-f]{64}\z"))
        .select("id", F.lit("bad_hash"), F.col("fhash")),
        base.filter(F.col("is_open") & ~F.col("is_valid")).select("id", F.lit("open_invalid"), none),
        base.filter(F.col("_no_path")).select("id", F.lit("no_path"), none),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.union(c)
    return out


def catalog_gone_files(origins: DataFrame, listing: DataFrame) -> DataFrame:
    """Per catalogued digest, how many current files still hold those bytes."""
    copies = (listing.filter(~F.col("isdir")).groupBy(F.col("sha256").alias("_h"))
              .agg(F.count(F.lit(1)).alias("n_copies")))
    rows = origins.filter(F.col("fhash").isNotNull()).select("id", "fhash", F.lower("fhash").alias("_h"))
    return (rows.join(copies, "_h", "left")
            .select("id", "fhash", F.coalesce("n_copies", F.lit(0)).cast("bigint").alias("n_copies"))
            .withColumn("status", F.when(F.col("n_copies") > 0, "present").otherwise("gone")))


def store_dedup_savings(validated_fresh: DataFrame, origins: DataFrame) -> DataFrame:
    """Per user: valid bytes, bytes new to the store and files already catalogued."""
    valid = validated_fresh.filter(F.col("is_valid"))
    known = known_hashes(origins).withColumn("_known", F.lit(True))
    per_user = (valid.join(known, "hash", "left")
                .groupBy("username")
                .agg(F.count(F.lit(1)).alias("n_valid"), F.sum("size").alias("valid_bytes"),
                     F.count_if(F.col("_known").isNotNull()).alias("n_known")))
    firsts = first_file_per_new_hash(validated_fresh, origins)
    new = firsts.groupBy("username").agg(F.count(F.lit(1)).alias("n_new"), F.sum("size").alias("new_bytes"))
    return (per_user.join(new, "username", "left")
            .select("username", "n_valid", "valid_bytes",
                    F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"),
                    F.coalesce("new_bytes", F.lit(0)).cast("bigint").alias("new_bytes"),
                    "n_known"))


def stale_open_origins(origins: DataFrame, listing: DataFrame) -> DataFrame:
    """Open origins whose uploaded file is gone or now holds other bytes.

    Staging reads the file at ``fmeta.fpath || '/' || fname``; when it has
    disappeared from the current listing (``gone``) or its digest no longer
    equals the catalogued one (``changed``), the origin needs a new review.
    """
    files = listing.filter(~F.col("isdir")).select("path", F.col("sha256").alias("current_hash"),
                                                    F.lit(True).alias("_present"))
    rows = origins.filter(F.col("is_open")).select(
        "id", "fname", F.col("fmeta.fpath").alias("fpath"), "fhash",
        path_join(F.col("fmeta.fpath"), F.col("fname")).alias("path"))
    joined = rows.join(files, "path", "left")
    status = (F.when(F.col("_present").isNull(), "gone")
              .when(~F.coalesce(F.lower("fhash") == F.col("current_hash"), F.lit(False)), "changed"))
    return (joined.withColumn("status", status).filter(F.col("status").isNotNull())
            .select("id", "fpath", "fname", "fhash", "current_hash", "status"))
