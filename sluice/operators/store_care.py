"""Care of the content store: audit, repair, restoring uploads and the public index.

The store is a flat folder of files named ``{SHA-256 of the bytes}.{extension}``.
Names may be in capitals, bytes may be damaged since the copy, and the same
bytes may lie under several extensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.columns import sha256_hex
from sluice.sources.listing import ROW_ID


def named_digest(path: str = "path") -> Column:
    """The digest that a store file's name stands for, in lower case; NULL for names without a dot."""
    return F.lower(F.nullif(F.regexp_extract(path, r"([^/]*)\.[^./]*\z", 1), F.lit("")))


def catalogued_digests(origins: DataFrame) -> DataFrame:
    """Every distinct digest of the catalog: (hash)."""
    return origins.filter("fhash is not null").select(F.lower("fhash").alias("hash")).distinct()


def store_orphan_files(store: DataFrame, origins: DataFrame) -> DataFrame:
    """Store files that no catalog row references, and catalogued digests without a store file."""
    files = store.select("path", "size", named_digest().alias("hash"))
    digests = catalogued_digests(origins)
    unreferenced = files.join(digests, "hash", "left_anti").select(F.lit("unreferenced").alias("problem"), F.col("path").alias("item"), "size")
    absent = digests.join(files, "hash", "left_anti").select(F.lit("no_store_file"), "hash", F.lit(None).cast("long"))
    return unreferenced.union(absent)


def store_state(store: DataFrame) -> DataFrame:
    """Per digest that store files name: ``sound``, the first file with just those bytes, or NULL.

    ``store`` has row ids. Bytes are hashed in the scan; ``sound`` holds path,
    size and row id.
    """
    files = store.select("path", *ROW_ID, named_digest().alias("hash"), sha256_hex("content").alias("sha256"),
                         F.octet_length("content").cast("long").alias("size")).filter("hash is not null")
    return files.groupBy("hash").agg(F.min(F.when(F.col("sha256") == F.col("hash"), F.struct("path", "size", *ROW_ID))).alias("sound"))


def plan_repairs(store: DataFrame, origins: DataFrame, listing: DataFrame) -> DataFrame:
    """Catalogued digests without a sound store file, and the uploaded file that still has their bytes.

    Returns hash, problem (``missing`` or ``corrupt``), ext (of the catalogued
    file, else of the source), source_path and the source's row id. ``listing``
    is the current listing with digest facts; the first path in byte order counts.
    """
    state = store_state(store).withColumn("named", F.lit(True))
    exts = (origins.filter("fhash is not null").groupBy(F.lower("fhash").alias("hash"))
            .agg(F.min_by("fmeta.ext", F.when(F.col("fmeta.ext").isNotNull(), F.col("id"))).alias("ext")))
    broken = (exts.join(state, "hash", "left").filter("sound is null")
              .select("hash", "ext", F.when(F.col("named"), "corrupt").otherwise("missing").alias("problem")))
    held = listing.filter(~F.col("isdir")).select(F.col("sha256").alias("hash"), F.struct("path", *ROW_ID).alias("source"))
    sources = held.join(broken, "hash", "left_semi").groupBy("hash").agg(F.min("source").alias("source"))
    own_ext = F.regexp_extract("source.path", r"\.([^./]+)\z", 1)
    return broken.join(sources, "hash", "left").select(
        "hash", "problem", F.coalesce("ext", F.nullif(own_ext, F.lit("")), F.lit("bin")).alias("ext"),
        F.col("source.path").alias("source_path"), *[F.col(f"source.{c}") for c in ROW_ID])


def plan_restores(store: DataFrame, origins: DataFrame) -> DataFrame:
    """What the store holds for each catalogued path: path, origin_id, hash, size, status and a row id.

    Of origins that share a path, the one with the greatest id counts.
    """
    path = F.concat(F.col("fmeta.fpath"), F.lit("/"), "fname")
    files = (origins.filter("fmeta.fpath is not null").groupBy(path.alias("path"))
             .agg(F.max("id").alias("origin_id"), F.lower(F.max_by("fhash", "id")).alias("hash")))
    found = files.join(store_state(store).withColumn("named", F.lit(True)), "hash", "left")
    status = F.when(F.col("sound").isNotNull(), "restored").when(F.col("named"), "corrupt").otherwise("missing")
    return found.select("path", "origin_id", "hash", F.col("sound.size").alias("size"), status.alias("status"),
                        *[F.col(f"sound.{c}") for c in ROW_ID])


def public_download_index(store: DataFrame, origins: DataFrame, packs: DataFrame, donors: DataFrame,
                          jurisdictions: DataFrame) -> DataFrame:
    """What each store file of a valid origin is, who donated it, under which licence and for which jurisdiction."""
    known = (origins.filter("is_valid and fhash is not null").groupBy(F.lower("fhash").alias("hash"))
             .agg(F.min(F.struct("id", "fname", "ctype", "pack_id", "jurisd_osm_id")).alias("o")).select("hash", "o.*"))
    titles = packs.select("pack_id", "donor_id", "title", "license").dropDuplicates(["pack_id"])
    names = donors.select("donor_id", F.col("name").alias("donor_name"))
    places = jurisdictions.select(F.col("osm_id").alias("jurisd_osm_id"), F.col("isolabel_ext").alias("jurisdiction"),
                                  F.col("name").alias("jurisdiction_name"))
    return (store.select("path", "size", named_digest().alias("hash")).join(known, "hash")
            .join(titles, "pack_id", "left").join(names, "donor_id", "left").join(places, "jurisd_osm_id", "left")
            .select("path", "size", F.col("id").alias("origin_id"), "fname", "ctype", "pack_id", "title", "license",
                    "donor_name", "jurisdiction", "jurisdiction_name"))
