"""Session helpers: the package reaches the Python workers, once per application."""

from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sluice.session import ship_package


def test_ship_package_is_idempotent_and_workers_import_the_package(spark):
    ship_package(spark)
    ship_package(spark)

    @pandas_udf("string")
    def module_of(names):
        import sluice.functions.columns as columns
        return names.map(lambda _: columns.__name__)

    got = spark.range(3).select(module_of(F.col("id").cast("string")).alias("m")).distinct().collect()
    assert [r.m for r in got] == ["sluice.functions.columns"]
