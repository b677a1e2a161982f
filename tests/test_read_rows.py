"""File bytes are read by row position and never cross a shuffle."""

import re

import pytest
from pyspark.sql import functions as F
from sluice.plans.context import IntakeContext
from sluice.sources import listing


def moved_columns(df) -> set[str]:
    """Columns that the plan's exchanges put out."""
    formatted = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    blocks = [b for b in formatted.split("\n\n") if re.match(r"\(\d+\) \w*Exchange", b.strip())]
    assert blocks
    return {name for b in blocks for name in re.findall(r"(\w+)#\d+", b.split("\n", 1)[1])}


@pytest.fixture
def upload(spark, tmp_path):
    """Made-up listing over several files with many small row groups, in a folder with a blank in its name."""
    rows = spark.range(3000).select(
        F.lit("/home/u").alias("parent"), F.format_string("f%d.bin", F.col("id") % 1500).alias("name"), F.lit(False).alias("isdir"),
        F.lit(1).cast("long").alias("size"), F.timestamp_micros("id").cast("timestamp_ntz").alias("modification"),
        F.timestamp_micros("id").cast("timestamp_ntz").alias("listed_at"),
        F.when(F.col("id") % 7 != 0, F.concat(F.lit("bytes of "), F.col("id").cast("string")).cast("binary")).alias("content"))
    folder = str(tmp_path / "a b")
    rows.repartition(3).write.option("parquet.block.size", 4096).parquet(folder)
    return spark.read.parquet(folder)


def test_bytes_are_those_of_the_latest_row(spark, upload, monkeypatch):
    monkeypatch.setattr(listing, "STRETCH", 100)
    monkeypatch.setattr(listing, "READ_ROWS", 7)
    wanted = spark.createDataFrame([(f"/home/u/f{i}.bin", i) for i in (*range(0, 1500, 9), 3, 3, 99999)], "path string, k int")
    got = listing.fetch_content(upload, wanted)
    assert "content" not in moved_columns(got)
    rows = sorted((r.k, r.content and bytes(r.content).decode()) for r in got.collect())
    assert rows == sorted((i, None if (i + 1500) % 7 == 0 else f"bytes of {i + 1500}") for i in (*range(0, 1500, 9), 3, 3))
