"""CSV and registry jobs: the catalog as CSV, uploaded CSV files and a fresh registry snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import run_folder
from sluice.sources import csv_io
from sluice.sources.listing import current_with_content
from sluice.sources.tables import Tables, read_table


def origin_export_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dump the origin catalog as headed CSV and return the export read back."""
    path = out_dir or f"{run_folder(spark, 'export')}/origins-csv"
    csv_io.export_origins_csv(Tables(spark, tables_dir).origins, path)
    return csv_io.read_origins_export(spark, path)


# Reference SQL (DuckDB dialect) stating what registry_refresh returns.
REGISTRY_REFRESH_SQL = """
SELECT p.pack_id, p.donor_id, p.user_resp, p.accepted_date, p.title, p.license, d.name AS donor_name,
       d.donor_id IS NOT NULL AS donor_known
FROM (SELECT DISTINCT * FROM donated_packs) p LEFT JOIN donors d ON d.donor_id = p.donor_id"""


def registry_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reload the donor and pack registries as a fresh snapshot, one row per pack."""
    t = Tables(spark, tables_dir)
    return csv_io.refresh_registries(t.donated_packs, t.donors, out_dir or f"{run_folder(spark, 'registry')}")


UPLOADED_CSV = (("id", "bigint"), ("codigo", "string"), ("nome", "string"), ("valor", "double"))


def read_declared_csv(spark: SparkSession, tables_dir: str, fields: Sequence[tuple[str, str]] = UPLOADED_CSV,
                      sep: str = ";") -> DataFrame:
    """Rows of every uploaded CSV file whose header is just the declared columns."""
    upload = read_table(spark, tables_dir, "upload_tree")
    is_csv = F.lower("name").endswith(".csv")
    files = current_with_content(upload, is_csv).filter(~F.col("isdir"))
    return csv_io.read_declared_csv(files.withColumnRenamed("path", "source_path"), fields, sep)
