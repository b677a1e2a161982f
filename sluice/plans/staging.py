"""Staging jobs: zip archives, shapefile layers and the staged land-parcel layer."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.columns import path_join
from sluice.operators import archives as arc
from sluice.operators import catalog as cat
from sluice.plans.context import IntakeContext
from sluice.session import run_folder
from sluice.sources import listing as lst
from sluice.sources import store
from sluice.sources.catalog_table import ClosedOrigins, ParcelLayer
from sluice.sources.tables import Tables

LOTES = "lotes"
UNION_VIEW = "staged_lotes_union"


def inventoried_zips(ctx: IntakeContext) -> DataFrame:
    """Inventoried zip files (extension ``zip`` in any case) with their bytes."""
    zips = (ctx.classified.filter(~F.col("isdir") & (F.lower("ext") == "zip"))
            .select("fpath", "fname", "ctype", path_join("fpath", "fname").alias("path")))
    return lst.fetch_content(ctx.upload, zips, F.lower(F.col("name")).endswith(".zip"), ctx.listing)


def expand_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of every inventoried zip; unreadable archives as error rows."""
    return arc.expand_archives(inventoried_zips(IntakeContext(spark, tables_dir)))


def archive_inventory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per inventoried zip: status, members, size, shapefile set, name collisions."""
    return arc.archive_inventory_summary(expand_archives(spark, tables_dir))


def load_shapefile_layers(spark: SparkSession, tables_dir: str, srid: int = cat.DEFAULT_SRID) -> DataFrame:
    """Features of the layer named after each readable land-parcel archive."""
    zips = inventoried_zips(IntakeContext(spark, tables_dir)).filter(F.col("ctype") == LOTES)
    return arc.load_shapefile_layers(zips, srid)


def shapefile_layer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded layer: features, distinct features and bounding box."""
    return arc.shapefile_layer_stats(load_shapefile_layers(spark, tables_dir))


def eligible_origins(origins: DataFrame) -> DataFrame:
    """Open, valid land-parcel origins (the profile gives each a shapefile load step)."""
    steps = cat.plan_ingest_steps(origins, cat.SHAPEFILE_PROFILE).filter(F.col("step") == "load_shapefile")
    rows = origins.filter(F.col("is_open") & F.col("is_valid") & (F.col("ctype") == LOTES))
    return (rows.select(F.col("id").alias("origin_id"), "fname",
                        path_join(F.col("fmeta.fpath"), F.col("fname")).alias("path"))
            .join(steps.select("origin_id", "target", "srid"), "origin_id", "left"))


def origin_archives(upload: DataFrame, eligible: DataFrame) -> DataFrame:
    """Eligible origins with ``exists`` and, for existing files, their current bytes."""
    current = lst.current_listing(upload)
    if lst.can_read_rows(upload):
        found = lst.row_ids(upload, eligible, current, "left")
        return lst.read_rows(found.withColumn("exists", F.col("_file").isNotNull())).drop(*lst.ROW_ID)
    listing = current.filter(~F.col("isdir")).select("path", F.lit(True).alias("exists"))
    with_bytes = lst.fetch_content(upload, eligible.select("origin_id", "path"), listing=current)
    return (eligible.join(listing, "path", "left")
            .join(with_bytes.select("origin_id", "content"), "origin_id", "left")
            .withColumn("exists", F.coalesce("exists", F.lit(False))))


DECODED = ("origin_id bigint, status string, member_path string, gid int, "
           "attributes map<string,string>, wkb binary, srid int, n_extracted int")


def _decode_origins(work_uri: str | None, default_srid: int):
    def run(batches):
        cols = ["origin_id", "status", "member_path", "gid", "attributes", "wkb", "srid", "n_extracted"]
        for pdf in batches:
            out = []
            for oid, fname, exists, content, srid in zip(pdf["origin_id"], pdf["fname"], pdf["exists"],
                                                         pdf["content"], pdf["srid"]):
                srid = default_srid if pd.isna(srid) else int(srid)
                if not exists or content is None:
                    out.append((oid, "missing", None, None, None, None, None, None))
                    continue
                status, rows = arc.decode_archive_layers(bytes(content), fname)
                extracted = None
                if work_uri is not None and status != "corrupt":
                    extracted = arc.extract_members(bytes(content), f"{work_uri}/orig{oid}")
                out.append((oid, status, None, None, None, None, None, extracted))
                out.extend((oid, "feature", m, gid, attrs, wkb, srid, None) for m, gid, attrs, wkb in rows)
            yield pd.DataFrame(out, columns=cols)
    return run


def decode_origins(archives: DataFrame, work_uri: str | None = None, srid: int = cat.DEFAULT_SRID) -> DataFrame:
    """Per eligible origin one status row plus one row per decoded feature."""
    return archives.select("origin_id", "fname", "exists", "content", "srid").mapInPandas(
        _decode_origins(work_uri, srid), DECODED)


def staged_features(decoded: DataFrame) -> DataFrame:
    features = decoded.filter(F.col("status") == "feature").withColumnRenamed("origin_id", "gid_prefix")
    return arc.dedupe_features(features)


def union_staged_layers(spark: SparkSession, tables_dir: str, view_name: str = UNION_VIEW) -> DataFrame:
    """Distinct union of the staged land-parcel features; published as a temporary view."""
    t = Tables(spark, tables_dir)
    decoded = decode_origins(origin_archives(t.upload_tree, eligible_origins(t.origins)))
    union = staged_features(decoded)
    union.createOrReplaceTempView(view_name)
    return union


def origin_relevance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each staged land-parcel origin brought new and apparently consistent features."""
    t = Tables(spark, tables_dir)
    eligible = eligible_origins(t.origins)
    features = staged_features(decode_origins(origin_archives(t.upload_tree, eligible)))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_features", "n_new", "n_broken")]
    return eligible.select("origin_id").join(arc.origin_relevance(features), "origin_id", "left").select("origin_id", *counts)


def ingest_staged_parcels(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Move the staged land parcels into the permanent layer and close their origins; returns the layer.

    ``work_dir`` keeps the layer (``parcels``) and the closed origins
    (``closed-origins``) from run to run; without one, both start empty in a new
    folder. A feature that the layer has already, of whatever origin, isn't added
    again. Origins are closed once their features are written, so after a stop
    the next run adds what is missing and closes them. Origins without staged
    features stay open.
    """
    t, run = Tables(spark, tables_dir), run_folder(spark, "parcels")
    work = work_dir or run
    layer, closed = ParcelLayer(spark, f"{work}/parcels"), ClosedOrigins(spark, f"{work}/closed-origins")
    origins = closed.applied_to(t.origins)
    decoded = decode_origins(origin_archives(t.upload_tree, eligible_origins(origins)))
    staged = store.materialize(staged_features(decoded), f"{run}/staged")
    new = arc.first_owners(staged).withColumnRenamed("gid_prefix", "origin_id").join(layer.read().select("feature_key"), "feature_key", "left_anti")
    owner = origins.select(F.col("id").alias("origin_id"), "jurisd_osm_id")
    layer.append(new.join(owner, "origin_id").withColumn("srid", F.lit(cat.DEFAULT_SRID)))
    closed.append(staged.select(F.col("gid_prefix").alias("origin_id")).distinct())
    return layer.read().drop("feature_key")


def archive_novelty_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which uploaded archives bring content that the store lacks, and which only repack what it holds."""
    ctx = IntakeContext(spark, tables_dir)
    archives = ctx.inventory_digests.filter(~F.col("isdir")).select("fpath", "fname", "sha256")
    return arc.archive_novelty(arc.expand_archives(inventoried_zips(ctx)), archives, ctx.tables.store_listing)


def staging_load(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                 view_name: str = UNION_VIEW) -> DataFrame:
    """Stage every open, valid land-parcel origin and report each one's outcome.

    Each archive is expanded into its own work area ``orig{id}``; decoded
    features are written once, as one staged table per origin
    (``staged/staged_table=t{id}_01``); the union view is published over
    them; corrupt or missing archives are reported as rows.
    """
    t = Tables(spark, tables_dir)
    work = work_dir or run_folder(spark, "staging")
    eligible = eligible_origins(t.origins)
    decoded = store.materialize(decode_origins(origin_archives(t.upload_tree, eligible), f"{work}/areas"),
                                f"{work}/decoded")
    targets = eligible.select(F.col("origin_id").alias("gid_prefix"), F.col("target").alias("staged_table"))
    union = staged_features(decoded)
    union.join(targets, "gid_prefix", "left").write.partitionBy("staged_table").parquet(f"{work}/staged")
    staged_schema = union.schema.add("staged_table", "string")
    staged = spark.read.schema(staged_schema).parquet(f"{work}/staged")
    staged.drop("staged_table").createOrReplaceTempView(view_name)
    counts = staged.groupBy(F.col("gid_prefix").alias("origin_id")).agg(F.count(F.lit(1)).alias("n_features"))
    status = decoded.filter(F.col("status") != "feature").select("origin_id", "status")
    return (eligible.select("origin_id", "fname").join(status, "origin_id", "left").join(counts, "origin_id", "left")
            .select("origin_id", "fname", "status",
                    F.when(F.col("status") == "loaded", F.coalesce("n_features", F.lit(0)))
                    .otherwise(F.lit(0)).cast("bigint").alias("n_features")))
