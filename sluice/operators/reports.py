"""Reports over the intake: audits of uploaded manifests, registry and donor
views, volume rollups, duplicates and approximate statistics.

Aggregations are pre-aggregated map-side by Spark before shuffling; per-group
top-k is salted so that a hot group never lands on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.columns import MANIFEST_NAME, path_component
from sluice.functions.skew import top_k_per_group
from sluice.operators.intake import PACK_PATTERN, jurisdiction_labels
from sluice.sources.manifests import single_digests



def _zero():
    return F.lit(0).cast("bigint")


def _parent_of(col):
    return F.regexp_extract(col, r"^(.*)/[^/]*\z", 1)


def manifest_files(listing: DataFrame) -> DataFrame:
    """Current manifest files (name exactly ``sha256sum.txt``)."""
    return listing.filter(~F.col("isdir") & (F.col("name") == MANIFEST_NAME))


def verify_checksums(listing: DataFrame, entries: DataFrame) -> DataFrame:
    """Each declared or present file of a manifest's directory: ok, mismatch,
    missing_file, unlisted or conflict."""
    dirs = manifest_files(listing).select(F.col("parent").alias("refpath")).distinct()
    declared = (single_digests(entries)
                .select("refpath", F.col("file").alias("fname"), "n_hashes",
                        F.col("hash").alias("declared_hash"), F.lit(True).alias("_declared")))
    present = (listing.filter(~F.col("isdir") & (F.col("name") != MANIFEST_NAME))
               .select(F.col("parent").alias("refpath"), F.col("name").alias("fname"),
                       F.col("sha256").alias("actual_hash"), F.lit(True).alias("_present"))
               .join(dirs, "refpath", "left_semi"))
    both = declared.join(present, ["refpath", "fname"], "full")
    status = (F.when(F.col("n_hashes") > 1, "conflict")
              .when(F.col("_present").isNull(), "missing_file")
              .when(F.col("_declared").isNull(), "unlisted")
              .when(F.lower("declared_hash") == F.col("actual_hash"), "ok")
              .otherwise("mismatch"))
    return both.select("refpath", "fname", "declared_hash", "actual_hash", status.alias("status"))


def tampered_uploads(verified: DataFrame, inventory: DataFrame) -> DataFrame:
    """Inventoried files whose uploaded digest disagrees with their bytes."""
    inv = inventory.select(F.col("fpath").alias("refpath"), "fname", "username", "pack_id")
    return (verified.filter(F.col("status") == "mismatch").join(inv, ["refpath", "fname"])
            .select(F.col("refpath").alias("fpath"), "fname", "username", "pack_id", "declared_hash", "actual_hash"))


def manifest_coverage(listing: DataFrame, inventory: DataFrame, entries: DataFrame) -> DataFrame:
    """Per inventoried directory: files with one digest, conflicting digests or none."""
    digests = single_digests(entries).select(F.col("refpath").alias("fpath"), F.col("file").alias("fname"), "n_hashes")
    files = inventory.filter(~F.col("isdir")).select("fpath", "fname").join(digests, ["fpath", "fname"], "left")
    has = manifest_files(listing).select(F.col("parent").alias("fpath"), F.lit(True).alias("_m")).distinct()
    per = files.groupBy("fpath").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("n_hashes") == 1).alias("n_with_digest"),
        F.count_if(F.col("n_hashes") > 1).alias("n_conflicting"),
        F.count_if(F.col("n_hashes").isNull()).alias("n_without"))
    return per.join(has, "fpath", "left").select(
        "fpath", "n_files", "n_with_digest", "n_conflicting", "n_without",
        F.coalesce("_m", F.lit(False)).alias("has_manifest"))


def pack_completeness(packs: DataFrame, validated: DataFrame, listing: DataFrame, registry: DataFrame) -> DataFrame:
    """One status line per discovered pack."""
    files = validated.filter(~F.col("isdir"))
    pack_of = files.select("fpath", "fname", "ctype", "is_valid", "size",
                           F.when((F.col("ctype") == "std") & ~F.col("fpath").endswith("/std"), F.col("fpath")).otherwise(_parent_of("fpath")).alias("pack_path"))
    per = pack_of.groupBy("pack_path").agg(
        F.count(F.lit(1)).alias("n_files"), F.count_if("is_valid").alias("n_valid"),
        F.sum("size").alias("total_bytes"), F.count_distinct("ctype").alias("n_ctypes"))
    m = manifest_files(listing).select("parent")
    in_pack = m.select(F.col("parent").alias("pack_path"))
    in_sub = m.select(_parent_of("parent").alias("pack_path"))
    manifests = in_pack.union(in_sub).distinct().withColumn("_m", F.lit(True))
    reg = registry.select("pack_id", "donor_id").distinct().withColumn("_r", F.lit(True))
    return (packs.join(per, "pack_path", "left").join(manifests, "pack_path", "left").join(reg, "pack_id", "left")
            .select("pack_path", "pack_id", "username",
                    F.coalesce("n_files", _zero()).alias("n_files"), F.coalesce("n_valid", _zero()).alias("n_valid"),
                    F.coalesce("total_bytes", _zero()).alias("total_bytes"),
                    F.coalesce("n_ctypes", _zero()).alias("n_ctypes"),
                    F.coalesce("_m", F.lit(False)).alias("has_manifest"),
                    F.coalesce("_r", F.lit(False)).alias("registered"), "donor_id"))


def registry_gaps(packs: DataFrame, registry: DataFrame) -> DataFrame:
    """Unregistered folders, registered packs without folder and other responsible users."""
    folders = packs.groupBy("pack_id").agg(F.min("username").alias("folder_user"))
    reg = registry.select("pack_id", "user_resp").distinct()
    reg1 = reg.groupBy("pack_id").agg(F.min("user_resp").alias("user_resp"))
    unregistered = folders.join(reg, "pack_id", "left_anti").select(
        "pack_id", F.lit("unregistered").alias("status"), "folder_user", F.lit(None).cast("string").alias("user_resp"))
    no_folder = reg1.join(folders, "pack_id", "left_anti").select(
        "pack_id", F.lit("no_folder"), F.lit(None).cast("string"), "user_resp")
    # every folder counts: one pack number may stand in the folders of several users
    users = packs.select("pack_id", F.col("username").alias("folder_user")).distinct()
    other = (users.join(reg, "pack_id").filter(F.col("user_resp") != F.col("folder_user"))
             .groupBy("pack_id").agg(F.min(F.struct("folder_user", "user_resp")).alias("first"))
             .select("pack_id", F.lit("other_user"), "first.folder_user", "first.user_resp"))
    return unregistered.union(no_folder).union(other)


def trim_space(col):
    return F.regexp_replace(col, r"^\s+|\s+\z", "")


def donor_contributions(packs: DataFrame, validated: DataFrame, registry: DataFrame, donors: DataFrame) -> DataFrame:
    """Per donor of the registry: packs, packs found, files, valid files, valid bytes."""
    reg = registry.select("pack_id", "donor_id").distinct()
    found = packs.select("pack_id").distinct().withColumn("_found", F.lit(True))
    files = (validated.filter(~F.col("isdir")).groupBy("pack_id")
             .agg(F.count(F.lit(1)).alias("_files"), F.count_if("is_valid").alias("_valid"),
                  F.sum(F.when(F.col("is_valid"), F.col("size"))).alias("_bytes")))
    per_pack = reg.join(found, "pack_id", "left").join(files, "pack_id", "left")
    per = per_pack.groupBy("donor_id").agg(
        F.count_distinct("pack_id").alias("n_packs"),
        F.count_distinct(F.when(F.col("_found").isNotNull(), F.col("pack_id"))).alias("n_found"),
        F.coalesce(F.sum("_files"), _zero()).alias("n_files"),
        F.coalesce(F.sum("_valid"), _zero()).alias("n_valid"),
        F.coalesce(F.sum("_bytes"), _zero()).alias("valid_bytes"))
    names = donors.select("donor_id", trim_space(F.col("name")).alias("donor_name"))
    return per.join(names, "donor_id", "left").select(
        "donor_id", "donor_name", "n_packs", "n_found", "n_files", "n_valid", "valid_bytes")


def donor_pack_timeline(registry: DataFrame, donors: DataFrame) -> DataFrame:
    """Packs accepted per donor country and month."""
    rows = registry.distinct().join(donors.select("donor_id", "country"), "donor_id", "left")
    return (rows.groupBy("country", F.trunc("accepted_date", "month").alias("month"))
            .agg(F.count_distinct("pack_id").alias("n_packs"), F.count_distinct("donor_id").alias("n_donors")))


def rejection_reasons_by_user(validated: DataFrame) -> DataFrame:
    """Per user: files, valid files and files carrying each error code."""
    err = F.coalesce(F.col("is_valid_err"), F.lit(""))
    return validated.groupBy("username").agg(
        F.count(F.lit(1)).alias("n_files"), F.count_if("is_valid").alias("n_valid"),
        F.count_if(err.contains("#ER01")).alias("n_er01"),
        F.count_if(err.contains("#ER03")).alias("n_er03"),
        F.count_if(err.contains("#ER04")).alias("n_er04"))


def intake_status_rollup(validated: DataFrame) -> DataFrame:
    """Files, valid files and bytes by (country, user), by country and overall."""
    rows = validated.filter(~F.col("isdir")).withColumn("country", F.substring("jurisdiction_label", 1, 2))
    agg = rows.rollup("country", "username").agg(
        F.count(F.lit(1)).alias("n_files"), F.count_if("is_valid").alias("n_valid"),
        F.coalesce(F.sum("size"), _zero()).alias("bytes"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0).cast("int")
    return agg.select(level.alias("level"), "country", "username", "n_files", "n_valid", "bytes")


def top_users_by_valid_bytes(validated: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most bytes in valid files.

    ``orderBy().limit(k)`` runs as a distributed top-k (each partition keeps
    its best ``k``), so only ``k`` rows are ranked in the final window.
    """
    per = (validated.filter(~F.col("isdir") & F.col("is_valid")).groupBy("username")
           .agg(F.sum("size").alias("valid_bytes"), F.count(F.lit(1)).alias("n_valid")))
    order = [F.col("valid_bytes").desc(), F.col("username").asc()]
    top = per.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "username", "valid_bytes", "n_valid")


def largest_files_per_jurisdiction(inventory: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest files under each jurisdiction label."""
    files = inventory.filter(~F.col("isdir")).select("jurisdiction_label", "fpath", "fname", "size")
    top = top_k_per_group(files, ["jurisdiction_label"],
                          [F.col("size").desc(), F.col("fpath").asc(), F.col("fname").asc()],
                          k, "pos", ["fpath", "fname"])
    return top.select("jurisdiction_label", F.col("pos").cast("int").alias("pos"), "fpath", "fname", "size")


def file_type_mismatch(classified: DataFrame) -> DataFrame:
    """Files whose leading bytes contradict a zip, pdf or gz extension."""
    ext = F.lower("ext")
    return (classified.filter(~F.col("isdir") & ext.isin("zip", "pdf", "gz"))
            .filter(F.col("magic") != ext)
            .select("fpath", "fname", "ext", F.col("magic").alias("detected"), "size"))


def duplicate_content_groups(listing: DataFrame) -> DataFrame:
    """Identical non-empty contents held by two or more current paths."""
    files = listing.filter(~F.col("isdir") & (F.col("content_len") > 0))
    g = files.groupBy(F.col("sha256").alias("hash")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_distinct(path_component("path", 2)).alias("n_users"),
        F.count_distinct("name").alias("n_names"),
        F.max("content_len").alias("size"))
    return (g.filter(F.col("n_files") >= 2)
            .withColumn("wasted_bytes", F.col("size") * (F.col("n_files") - 1)))


def relisted_changed_files(upload: DataFrame) -> DataFrame:
    """Paths whose scans saw different bytes, with first and last sighting.

    Only paths listed at more than one time can have changed, so they are
    found from metadata first and only their rows are hashed.
    """
    from sluice.sources import listing as lst
    meta = lst.metadata_rows(upload).filter(~F.col("isdir"))
    relisted = meta.groupBy("path").agg(F.count_distinct("listed_at").alias("_n")).filter(F.col("_n") > 1)
    if lst.with_row_ids(upload) is not None:
        keys = (meta.join(relisted.select("path"), "path", "left_semi")
                .select("path", "listed_at", "size", *lst.ROW_ID))
        files = lst.digests_of_rows(upload, keys)
    else:
        files = lst.scan_rows(upload).filter(~F.col("isdir")).join(relisted.select("path"), "path", "left_semi")
    g = files.groupBy("path").agg(
        F.min("listed_at").alias("first_listed_at"), F.max("listed_at").alias("last_listed_at"),
        F.count_distinct("sha256").alias("n_versions"),
        F.min_by(F.struct("sha256", "size"), "listed_at").alias("_first"),
        F.max_by(F.struct("sha256", "size"), "listed_at").alias("_last"))
    return (g.filter(F.col("n_versions") > 1)
            .select("path", "first_listed_at", "last_listed_at", "n_versions",
                    F.col("_first.sha256").alias("first_hash"), F.col("_last.sha256").alias("last_hash"),
                    (F.col("_last.size") - F.col("_first.size")).alias("size_change")))


def files_changed_after_acceptance(inventory: DataFrame, registry: DataFrame) -> DataFrame:
    """Files of registered packs modified after the day their pack was accepted."""
    acc = registry.filter(F.col("accepted_date").isNotNull()).select("pack_id", "accepted_date").distinct()
    rows = inventory.filter(~F.col("isdir")).join(acc, "pack_id")
    start = F.date_add("accepted_date", 1).cast("timestamp_ntz")
    return (rows.filter(F.col("modification") >= start)
            .select("fpath", "fname", "pack_id", "accepted_date", "modification",
                    F.datediff(F.to_date("modification"), F.col("accepted_date")).cast("int").alias("days_after")))


def approx_distinct_contents_by_country(inventory: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct contents per country (HyperLogLog++, ~1% error)."""
    files = inventory.filter(~F.col("isdir") & (F.col("content_len") > 0))
    return files.groupBy(F.substring("jurisdiction_label", 1, 2).alias("country")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.approx_count_distinct("sha256", rsd).cast("double").alias("approx_distinct"))


def approx_size_quantiles_by_ext(classified: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile size per lower-cased extension."""
    files = classified.filter(~F.col("isdir"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    g = files.groupBy(F.lower("ext").alias("ext")).agg(F.count(F.lit(1)).alias("n_files"), q.alias("_q"))
    return g.select("ext", "n_files", *[F.col("_q")[i].cast("bigint").alias(n)
                                        for i, n in enumerate(("p50", "p90", "p99"))])


def folder_layout_audit(listing: DataFrame, user_roots: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Directories of valid users that intake ignores, with the reason."""
    dirs = listing.filter(F.col("isdir")).select("path", "parent", "name")
    roots = user_roots.select("username", "user_root",
                              F.regexp_replace("user_root", r"/_eclusa\z", "").alias("home"),
                              F.col("user_root").endswith("/_eclusa").alias("_in_eclusa"))
    labels = jurisdiction_labels(jurisdictions).select(F.col("isolabel_ext").alias("name"), F.lit(True).alias("_known"))
    hints = jurisdictions.groupBy(F.lower("isolabel_ext").alias("_lname")).agg(F.min("isolabel_ext").alias("label_hint"))
    none = F.lit(None).cast("string")

    outside = (dirs.join(roots.filter("_in_eclusa").select("username", F.col("home").alias("parent")), "parent")
               .filter(F.col("name") != "_eclusa")
               .select("path", "username", F.lit("outside_eclusa").alias("reason"), none.alias("label_hint")))
    under_root = dirs.join(roots.select("username", F.col("user_root").alias("parent")), "parent")
    known = under_root.join(labels, "name", "left")
    unknown = (known.filter(F.col("_known").isNull())
               .join(hints, F.lower(F.col("name")) == F.col("_lname"), "left")
               .select("path", "username", F.lit("unknown_label"), "label_hint"))
    jfolders = known.filter(F.col("_known")).select("username", F.col("path").alias("parent"))
    in_j = dirs.join(jfolders, "parent")
    bad = in_j.filter(~F.col("name").rlike(PACK_PATTERN)).select("path", "username", F.lit("bad_pack_name"), none)
    packs = in_j.filter(F.col("name").rlike(PACK_PATTERN)).select("username", F.col("path").alias("parent"))
    subs = dirs.join(packs, "parent").select("username", F.col("path").alias("parent"))
    deep = dirs.join(subs, "parent").select("path", "username", F.lit("too_deep"), none)
    return outside.union(unknown).union(bad).union(deep)


DESCRIPTOR_FILE = T.StructType([
    T.StructField("p", T.LongType()), T.StructField("file", T.StringType()), T.StructField("size", T.LongType()),
    T.StructField("sha256", T.StringType()), T.StructField("layer", T.StringType())])
DESCRIPTOR = T.StructType([T.StructField("files", T.ArrayType(DESCRIPTOR_FILE))])
JSON_OBJECT = T.MapType(T.StringType(), T.StringType())


def _merged_value(key: str, dtype: str):
    """A top-level value of the descriptor, else of parseable defaults, cast leniently."""
    path = f"$.{key}"
    return F.expr(
        f"try_cast(CASE WHEN coalesce(array_contains(json_object_keys(descriptor), '{key}'), false) "
        f"THEN get_json_object(descriptor, '{path}') "
        f"WHEN from_json(defaults, 'map<string,string>') IS NOT NULL "
        f"THEN get_json_object(defaults, '{path}') END AS {dtype})")


def descriptor_ok(col="descriptor"):
    return F.from_json(col, JSON_OBJECT).isNotNull()


def flatten_pack_descriptors(descriptors: DataFrame) -> DataFrame:
    """One row per declared file, with defaults applied and layer names listed."""
    ok = descriptors.filter(descriptor_ok())
    parsed = ok.select(
        "pack_id", F.from_json("descriptor", DESCRIPTOR).alias("d"),
        _merged_value("srid", "int").alias("srid"), _merged_value("pack_version", "string").alias("pack_version"),
        F.coalesce(F.json_object_keys(F.get_json_object("descriptor", "$.layers")),
                   F.array().cast("array<string>")).alias("layers_keys"))
    return (parsed.select("pack_id", "srid", "pack_version", "layers_keys", F.size("d.files").alias("_n"),
                          F.posexplode("d.files").alias("_i", "f"))
            .select("pack_id", (F.col("_i") + 1).cast("int").alias("pos"), F.col("f.file").alias("file"),
                    F.col("f.layer").alias("layer"), F.col("f.size").alias("size"), F.col("f.sha256").alias("sha256"),
                    (F.col("_i") + 1 == F.col("_n")).alias("is_last"), "srid", "pack_version", "layers_keys"))


def descriptor_vs_tree_check(descriptors: DataFrame, inventory: DataFrame) -> DataFrame:
    """Declared files versus the inventoried files of the same pack."""
    elems = flatten_pack_descriptors(descriptors)
    cands = inventory.filter(~F.col("isdir")).select(
        "pack_id", F.col("fname").alias("file"), F.col("content_len").alias("_size"), F.col("sha256").alias("_sha"))
    j = elems.join(cands, ["pack_id", "file"], "left")
    size_ok = F.col("size").isNull() | (F.col("_size") == F.col("size"))
    sha_ok = F.col("sha256").isNull() | (F.lower("sha256") == F.col("_sha"))
    per = j.groupBy("pack_id", "pos", "file").agg(
        F.count("_sha").alias("_n"),
        F.max(F.col("_sha").isNotNull() & size_ok & sha_ok).alias("_ok"),
        F.max(F.col("_sha").isNotNull() & size_ok).alias("_size_ok"))
    status = (F.when(F.col("_n") == 0, "missing").when(F.col("_ok"), "ok")
              .when(~F.col("_size_ok"), "size_mismatch").otherwise("digest_mismatch"))
    good = per.select("pack_id", "pos", "file", status.alias("status"))
    bad = descriptors.filter(~descriptor_ok()).select(
        "pack_id", F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("file"),
        F.lit("bad_descriptor").alias("status"))
    return good.union(bad)
