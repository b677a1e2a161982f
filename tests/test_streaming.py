"""The activity stream converges to the batch answer, with late rows and a restart."""

import os
import tempfile

from pyspark.sql import functions as F
from sluice.streaming import activity
from sluice.streaming.activity_sql import UPLOAD_ACTIVITY_STREAM_SQL
from tests.oracle import assert_same_rows


def test_stream_equals_batch(spark, odd):
    assert_same_rows(activity.upload_activity_stream(spark, odd), odd, UPLOAD_ACTIVITY_STREAM_SQL)


def in_five_files(spark, tables):
    """A folder with the same tables, the listing in five files."""
    folder = tempfile.mkdtemp(prefix="listing-parts-")
    for table in os.listdir(tables):
        if table != "upload_tree.parquet":
            os.symlink(os.path.join(tables, table), os.path.join(folder, table))
    spark.read.parquet(f"{tables}/upload_tree.parquet").repartition(5).write.parquet(f"{folder}/upload_tree.parquet")
    return folder


def test_waiting_files_are_counted_in_one_batch(spark, odd):
    folder = in_five_files(spark, odd)
    assert_same_rows(activity.upload_activity_stream(spark, folder, f"{folder}/work"), odd, UPLOAD_ACTIVITY_STREAM_SQL)
    assert len(activity.committed_attempts(f"{folder}/work/deltas")) == 1


def test_late_rows_and_restart(spark, odd):
    source = tempfile.mkdtemp(prefix="activity-src-")
    work = tempfile.mkdtemp(prefix="activity-work-")
    rows = spark.read.parquet(f"{odd}/upload_tree.parquet")
    # newest scans arrive first, the oldest ones last (out of order)
    cut = rows.agg(F.percentile_approx("listed_at", 0.5)).first()[0]
    rows.filter(F.col("listed_at") >= cut).write.parquet(os.path.join(source, "a"))
    activity.start_activity_stream(spark, f"{source}/*/*.parquet", f"{work}/deltas", f"{work}/ckpt").awaitTermination()
    rows.filter(F.col("listed_at") < cut).write.parquet(os.path.join(source, "b"))
    activity.start_activity_stream(spark, f"{source}/*/*.parquet", f"{work}/deltas", f"{work}/ckpt").awaitTermination()
    assert_same_rows(activity.activity_totals(spark, f"{work}/deltas"), odd, UPLOAD_ACTIVITY_STREAM_SQL)
