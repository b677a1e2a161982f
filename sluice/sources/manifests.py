"""Checksum manifests (``sha256sum.txt``) uploaded beside the files.

Each line is ``{digest}{white space}[*]{file name}`` as written by
``sha256sum``; a star marks binary mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.columns import MANIFEST_NAME
from sluice.sources.listing import current_with_content

# digest, separator (white space optionally ending in '*'), file name
_LINE = r"(?s)^(\S+)(\s+\*?)(.*)\z"


def parse_manifest_lines(lines: DataFrame, stem: str = "sha256sum") -> DataFrame:
    """Parse ``(refpath, line)`` rows into ``(refpath, file, hash, hashtype)``.

    One trailing CR is removed; empty lines, lines starting with white space,
    lines without a separator and lines with an empty file name are dropped.
    Identical entries count once; conflicting digests stay as separate rows.
    """
    line = F.regexp_replace(F.col("line"), r"\r\z", "")
    parsed = (lines.select("refpath", line.alias("line"))
              .filter((F.col("line") != "") & ~F.col("line").rlike(r"^\s"))
              .filter(F.col("line").rlike(_LINE))
              .select("refpath",
                      F.regexp_extract("line", _LINE, 1).alias("hash"),
                      F.regexp_extract("line", _LINE, 2).alias("sep"),
                      F.regexp_extract("line", _LINE, 3).alias("file")))
    kind = F.when(F.col("sep").contains("*"), F.lit("bin")).otherwise(F.lit("text"))
    return (parsed.filter(F.col("file") != "")
            .select("refpath", "file", "hash", F.concat(F.lit(stem + "-"), kind).alias("hashtype"))
            .distinct())


def manifest_lines(upload: DataFrame, manifest_name: str = MANIFEST_NAME) -> DataFrame:
    """``(refpath, line)`` for every line of every current manifest file.

    The name filter is pushed into the Parquet scan, so only manifest bytes
    are read and shuffled.
    """
    files = current_with_content(upload, F.col("name") == manifest_name).filter(~F.col("isdir"))
    text = F.col("content").cast("string")
    return files.select(F.col("parent").alias("refpath"),
                        F.explode(F.split(text, "\n", -1)).alias("line"))


def read_checksum_manifests(upload: DataFrame, manifest_name: str = MANIFEST_NAME) -> DataFrame:
    """All entries of the current uploaded manifests: refpath, file, hash, hashtype."""
    stem = manifest_name.rsplit(".", 1)[0]
    return parse_manifest_lines(manifest_lines(upload, manifest_name), stem).select(
        "refpath", "file", "hash", "hashtype")


def single_digests(entries: DataFrame) -> DataFrame:
    """Per (refpath, file): the digest when the entries hold exactly one distinct
    hash (with the smallest hashtype), plus the number of distinct hashes."""
    agg = entries.groupBy("refpath", "file").agg(
        F.count_distinct("hash").alias("n_hashes"),
        F.min("hash").alias("hash"),
        F.min("hashtype").alias("hashtype"))
    return agg.select("refpath", "file", "n_hashes",
                      F.when(F.col("n_hashes") == 1, F.col("hash")).alias("hash"),
                      F.when(F.col("n_hashes") == 1, F.col("hashtype")).alias("hashtype"))
