"""CSV sources and sinks: the country seed, per-country subdivision extracts,
uploads read through declared fields, the catalog export and the registry
snapshot.

Every read passes explicit types and takes doubled quotes inside quoted fields
as one; an empty unquoted field reads as NULL.
"""

from __future__ import annotations

import itertools
import re
import time
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import schemas
from sluice.sources import files

EXTRACT_FILE_PATTERN = r"wdquery-(.+)\.csv\z"


# Every text survives a round trip, outer blanks and line breaks included. NULL is an
# empty field without quotes, an empty text one with quotes.
EXACT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_QUOTED_EMPTY = "\ue000empty\ue000"  # stands for "" between the parser and the column


def read_exact(spark: SparkSession, schema: T.StructType, paths: str | Sequence[str]) -> DataFrame:
    """Read headed CSV files that were written with the options ``EXACT``."""
    rows = (spark.read.schema(schema).options(multiLine=True, emptyValue=_QUOTED_EMPTY, **EXACT)
            .csv(paths if isinstance(paths, str) else list(paths)))
    text = lambda c: F.when(F.col(c) == _QUOTED_EMPTY, "").otherwise(F.col(c)).alias(c)
    return rows.select(*[text(f.name) if f.dataType == T.StringType() else f.name for f in schema])


def read_country_seed(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Typed load of the country seed CSV (header row, eight columns)."""
    return read_exact(spark, schemas.COUNTRY_SEED, paths)


def read_projects(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Typed load of the project list CSV (abbrev, name, domain)."""
    return (spark.read.schema(schemas.PROJECT).option("header", True).option("escape", '"')
            .csv(paths if isinstance(paths, str) else list(paths)))


def read_subdivision_extracts(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """All ``wdquery-{country}.csv`` extracts in one load: seven columns by
    position (headers skipped), the country taken from each file's name."""
    df = (spark.read.schema(schemas.SUBDIVISION_EXTRACT)
          .option("header", True).option("enforceSchema", True).option("escape", '"')
          .option("multiLine", True)
          .csv(paths if isinstance(paths, str) else list(paths)))
    country = F.regexp_extract(F.col("_metadata.file_name"), EXTRACT_FILE_PATTERN, 1)
    return df.select(country.alias("country"), *schemas.SUBDIVISION_EXTRACT.fieldNames())


def split_records(data: bytes, sep: bytes = b";") -> Iterator[list[bytes | None]]:
    """Fields of each record of a delimited file; blank lines give none.

    Records end in LF or CRLF. A field in double quotes may hold delimiters,
    line breaks and doubled quotes. Empty fields without quotes are None.
    A quote that never closes is plain text.
    """
    d = re.escape(sep)
    field = re.compile(rb'(?:"((?:[^"]|"")*+)"(?=' + d + rb'|\r?\n|\r?\Z)|([^' + d + rb'\n]*))(' + d + rb'|\r?\n|\r?\Z)')
    at, record = 0, []
    while at < len(data) or record:
        found = field.match(data, at)
        quoted, plain, end = found.groups()
        if quoted is not None:
            record.append(quoted.replace(b'""', b'"'))
        else:
            record.append((plain.removesuffix(b"\r") if end != sep else plain) or None)
        at = found.end()
        if end != sep:
            if len(record) > 1 or (quoted is not None or (record[0] or b"").strip()):
                yield record
            record = []


def read_declared_csv(uploads: DataFrame, fields: Sequence[tuple[str, str]], sep: str = ",") -> DataFrame:
    """Rows of headed, delimited uploads through a caller-given list of column names and types.

    ``uploads`` has source_path and content. Only files whose first line is
    just the declared names count. Fields fill the columns by position: missing
    ones are NULL, surplus ones are dropped, and so is the value of one that
    can't be read as its type. Texts are UTF-8 and keep their blanks. Each
    file is split by the task that holds it.
    """
    header, width = sep.join(name for name, _ in fields).encode(), len(fields)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("source_path"), batch.column("content")):
                first, _, rest = (content.as_py() or b"").partition(b"\n")
                if first.removesuffix(b"\r") != header:
                    continue
                records = ([None if f is None else f.decode("utf-8", "replace") for f in r[:width]] for r in split_records(rest, sep.encode()))
                while part := list(itertools.islice(records, 10_000)):
                    yield pa.RecordBatch.from_pydict({"source_path": [path.as_py()] * len(part), "fields": pa.array(part, pa.list_(pa.string()))})

    rows = uploads.select("source_path", "content").mapInArrow(split, "source_path string, fields array<string>")
    return rows.select("source_path", *[F.get("fields", F.lit(i)).try_cast(t).alias(n) for i, (n, t) in enumerate(fields)])


EXPORT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("jurisd_osm_id", T.LongType()),
    T.StructField("pack_id", T.LongType()), T.StructField("fhash", T.StringType()),
    T.StructField("fname", T.StringType()), T.StructField("ctype", T.StringType()),
    T.StructField("is_valid", T.BooleanType()), T.StructField("is_open", T.BooleanType()),
    T.StructField("fmeta", T.StringType()), T.StructField("config", T.StringType()),
    T.StructField("fversion", T.IntegerType())])

_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def export_origins_csv(origins: DataFrame, path: str) -> str:
    """Write the catalog as headed CSV, every column, structs as JSON text.

    Each task writes its own part file with a header; the folder is the
    export. Quotes inside values are doubled; NULL is an empty field and an
    empty string a quoted one.
    """
    out = origins.select(
        "id", "jurisd_osm_id", "pack_id", "fhash", "fname", "ctype", "is_valid", "is_open",
        F.to_json("fmeta", _JSON_OPTIONS).alias("fmeta"), F.to_json("config", _JSON_OPTIONS).alias("config"),
        "fversion")
    out.write.options(**EXACT).mode("errorifexists").csv(path)
    return path


def read_origins_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog export back with its declared column types."""
    return read_exact(spark, EXPORT_SCHEMA, path)


def current_registry(out_dir: str) -> str | None:
    """The newest fully committed registry snapshot under ``out_dir``."""
    from pyarrow import fs as pafs
    fs, base = files.filesystem(out_dir)
    if fs.get_file_info(base).type == pafs.FileType.NotFound:
        return None
    infos = fs.get_file_info(pafs.FileSelector(base))
    done = sorted(i.base_name for i in infos if i.type == pafs.FileType.Directory
                  and i.base_name.startswith("snapshot-")
                  and all(files.exists(f"{base}/{i.base_name}/{t}/_SUCCESS") for t in ("donated_packs", "donors")))
    return f"{out_dir.rstrip('/')}/{done[-1]}" if done else None


def refresh_registries(packs: DataFrame, donors: DataFrame, out_dir: str) -> DataFrame:
    """Replace the registry snapshot with deduplicated packs and donors.

    Each refresh writes a new, time-ordered snapshot folder; the current
    registry is the newest snapshot whose two tables are both committed, so
    readers see either the old or the new snapshot in full. Nothing is
    merged with, rewritten in or deleted from earlier snapshots. Returns one
    row per pack with its donor's name as stored and whether the donor is
    known.
    """
    spark = packs.sparkSession
    version = f"snapshot-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    folder = f"{out_dir.rstrip('/')}/{version}"
    packs.distinct().write.mode("errorifexists").parquet(f"{folder}/donated_packs")
    donors.distinct().write.mode("errorifexists").parquet(f"{folder}/donors")
    current = current_registry(out_dir)
    p = spark.read.schema(schemas.DONATED_PACKS).parquet(f"{current}/donated_packs")
    d = spark.read.schema(schemas.DONORS).parquet(f"{current}/donors")
    names = d.select("donor_id", F.col("name").alias("donor_name"), F.lit(True).alias("donor_known"))
    return p.join(names, "donor_id", "left").select(
        "pack_id", "donor_id", "user_resp", "accepted_date", "title", "license", "donor_name",
        F.coalesce("donor_known", F.lit(False)).alias("donor_known"))
