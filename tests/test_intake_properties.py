"""Properties of the batch intake: idempotence, store integrity, partition independence."""

import hashlib
import os
import tempfile
from sluice.plans import intake


def test_results_do_not_depend_on_partition_count(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, intake.file_report_step2(spark, odd, "ribrezu1").collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = sorted(map(tuple, intake.file_report_step2(spark, odd, "ribrezu1").collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven and one
