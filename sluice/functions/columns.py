"""Column expressions for paths, extensions, digests and UTC days.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten extensions intake accepts, compared in lower case.
ALLOWED_EXTENSIONS = ("zip", "gz", "rar", "geojson", "json", "csv", "dwg", "pdf", "pbf", "kmz")

# Names that are never inventoried: the checksum manifest and the read-me files.
MANIFEST_NAME = "sha256sum.txt"
RESERVED_NAMES = (MANIFEST_NAME, "README.md", "README.txt")

# Validation messages, each ending in "; " so that they concatenate.
ER01 = "#ER01: file extension unknown; "
ER03 = "#ER03: user not authorized or not select for this pack; "
ER04 = "#ER04: hash not generated; "

HASHTYPE_BIN = "sha256sum-bin"
HASHTYPE_TEXT = "sha256sum-text"

MICROS_PER_DAY = 86_400_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_join(parent, name) -> Column:
    """``parent || '/' || name``."""
    return F.concat(col(parent), F.lit("/"), col(name))


def file_ext(name) -> Column:
    """Text after the last dot when it holds no dot or slash, else NULL."""
    return F.nullif(F.regexp_extract(col(name), r"\.([^./]+)\z", 1), F.lit(""))


def is_allowed_ext(ext) -> Column:
    """True when the extension is one of the ten accepted ones; false for NULL."""
    return F.coalesce(F.lower(col(ext)).isin(*ALLOWED_EXTENSIONS), F.lit(False))


def strip_last_ext(name) -> Column:
    """File name without its last ``.ext``."""
    return F.regexp_replace(col(name), r"\.[^./]+\z", "")


def path_component(path, index: int) -> Column:
    """The ``index``-th component of an absolute path, 1 = first after the root."""
    return F.element_at(F.split(col(path), "/"), index + 1)


def sha256_hex(content) -> Column:
    """Lower-case hex SHA-256 of a binary column."""
    return F.sha2(col(content), 256)


def magic_type(content) -> Column:
    """File type from leading bytes: empty, zip, pdf, gz or other."""
    head = F.hex(F.substring(col(content), 1, 5))
    return (F.when(F.octet_length(col(content)) == 0, F.lit("empty"))
            .when(head.startswith("504B0304") | head.startswith("504B0506"), F.lit("zip"))
            .when(head.startswith("255044462D"), F.lit("pdf"))
            .when(head.startswith("1F8B"), F.lit("gz"))
            .otherwise(F.lit("other")))
