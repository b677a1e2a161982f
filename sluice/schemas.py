"""Explicit schemas of every table sluice reads or writes.

Reading with a declared schema keeps jobs from sampling files for types and
makes a drifted source fail loudly. Timestamps are ``TIMESTAMP_NTZ`` holding
UTC wall-clock time, as the sources store them.
"""

from pyspark.sql import types as T

S, L, I, B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS, D, BIN = T.TimestampNTZType(), T.DateType(), T.BinaryType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


UPLOAD_TREE = _struct(("parent", S), ("name", S), ("isdir", B), ("size", L),
                      ("modification", TS), ("listed_at", TS), ("content", BIN))

STORE_LISTING = _struct(("path", S), ("size", L), ("modification", TS), ("content", BIN))

# A listing row without its bytes, but with their digest, length and kind, and their place in a scan's files.
LISTING_FACTS = _struct(("path", S), ("parent", S), ("name", S), ("isdir", B), ("size", L), ("modification", TS),
                        ("listed_at", TS), ("sha256", S), ("content_len", L), ("magic", S), ("_file", S), ("_row", L))

ACCOUNTS = _struct(("username", S), ("created_at", TS))

DONORS = _struct(("donor_id", L), ("name", S), ("kind", S), ("country", S), ("url", S))

DONATED_PACKS = _struct(("pack_id", L), ("donor_id", L), ("user_resp", S),
                        ("accepted_date", D), ("title", S), ("license", S))

FMETA = _struct(("fpath", S), ("username", S), ("jurisdiction_label", S), ("size", L),
                ("ext", S), ("hashtype", S), ("modification", TS))

CONFIG = _struct(("staging_db", S))

ORIGINS = _struct(("id", L), ("jurisd_osm_id", L), ("pack_id", L), ("fhash", S),
                  ("fname", S), ("ctype", S), ("is_valid", B), ("is_open", B),
                  ("fmeta", FMETA), ("config", CONFIG), ("fversion", I))

JURISDICTIONS = _struct(("osm_id", L), ("jurisd_base_id", I), ("jurisd_local_id", L),
                        ("name", S), ("parent_abbrev", S), ("abbrev", S), ("wikidata_id", L),
                        ("lexlabel", S), ("isolabel_ext", S), ("ddd", I), ("info", S),
                        ("admin_level", I), ("parent_id", L), ("name_en", S))

KG_COUNTRIES = _struct(("code", S), ("country_wd_id", S), ("name", S), ("local_prop", S))

KG_TRIPLES = _struct(("subject", S), ("predicate", S), ("object", S), ("lang", S))

PACK_DESCRIPTORS = _struct(("pack_id", L), ("path", S), ("defaults", S), ("descriptor", S))

TABLES = {
    "upload_tree": UPLOAD_TREE,
    "store_listing": STORE_LISTING,
    "accounts": ACCOUNTS,
    "donors": DONORS,
    "donated_packs": DONATED_PACKS,
    "origins": ORIGINS,
    "jurisdictions": JURISDICTIONS,
    "kg_countries": KG_COUNTRIES,
    "kg_triples": KG_TRIPLES,
    "pack_descriptors": PACK_DESCRIPTORS,
}

# Country seed CSV layout (one row per level-2 jurisdiction).
COUNTRY_SEED = _struct(("abbrev", S), ("osm_id", L), ("jurisd_base_id", I), ("name_en", S),
                       ("name", S), ("wikidata_id", L), ("ccc", I), ("status_dataset", S))

# Project list CSV (abbreviation, name, web domain).
PROJECT = _struct(("abbrev", S), ("name", S), ("domain", S))

# Per-country subdivision extract CSV, read by position.
SUBDIVISION_EXTRACT = _struct(("code", S), ("item", S), ("label_en", S), ("label_es", S),
                              ("local_id", S), ("osmid_min", L), ("ldc", S))

# Decoded shapefile features.
FEATURES = T.StructType([
    T.StructField("fpath", S), T.StructField("fname", S), T.StructField("member_path", S),
    T.StructField("gid", I), T.StructField("attributes", T.MapType(S, S)),
    T.StructField("wkb", BIN), T.StructField("srid", I),
])

# The permanent parcel layer; ``feature_key`` tells whether it holds a feature already.
PARCELS = T.StructType([
    T.StructField("origin_id", L), T.StructField("gid", I), T.StructField("jurisd_osm_id", L),
    T.StructField("attributes", T.MapType(S, S)), T.StructField("wkb", BIN), T.StructField("srid", I),
    T.StructField("feature_key", S),
])

CLOSED_ORIGINS = _struct(("origin_id", L))

# One row per archive member, or one error row per unreadable archive/member.
ARCHIVE_MEMBERS = _struct(("fpath", S), ("fname", S), ("member_path", S), ("member_name", S),
                          ("member_size", L), ("member_sha256", S), ("status", S))

STEP = T.StructType([T.StructField("step_no", I), T.StructField("step", S),
                     T.StructField("arg", S), T.StructField("target", S),
                     T.StructField("srid", I)])
