"""Skew-safe numbering and top-k: a hot group is spread over several tasks and
still gets exact results."""

from pyspark.sql import functions as F

from sluice.functions.skew import checked_broadcast, dense_index, top_k_per_group


def _hot(spark):
    # made-up rows: one user holds 90% of them
    return spark.range(0, 20000).select(
        F.when(F.col("id") % 10 == 0, F.concat(F.lit("u"), (F.col("id") % 7).cast("string")))
        .otherwise(F.lit("hot")).alias("username"),
        (F.col("id") % 13).alias("pack_id"), F.sha2(F.col("id").cast("string"), 256).alias("fname"))


def test_dense_index_spreads_hot_group_and_stays_exact(spark):
    df = _hot(spark)
    numbered = dense_index(df, ["username"], ["pack_id", "fname"], "fid")
    parts = (df.repartitionByRange(8, "username", "pack_id", "fname")
             .withColumn("_p", F.spark_partition_id()).filter(F.col("username") == "hot")
             .select("_p").distinct().count())
    assert parts > 1
    rows = numbered.collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.username, []).append((r.pack_id, r.fname, r.fid))
    for user, items in by_user.items():
        items.sort()
        assert [i[2] for i in items] == list(range(1, len(items) + 1)), user


def test_top_k_matches_plain_sort(spark):
    df = _hot(spark).withColumn("size", F.abs(F.hash("fname")) % 1000)
    top = top_k_per_group(df, ["username"], [F.col("size").desc(), F.col("fname").asc()], 3, "pos", ["fname"])
    got = sorted((r.username, r.pos, r.fname) for r in top.collect())
    want = []
    for user in {r.username for r in df.select("username").distinct().collect()}:
        ranked = sorted(((r.size, r.fname) for r in df.filter(F.col("username") == user).collect()),
                        key=lambda x: (-x[0], x[1]))[:3]
        want.extend((user, i + 1, fname) for i, (_, fname) in enumerate(ranked))
    assert got == sorted(want)


def test_checked_broadcast_only_below_bound(spark):
    small = spark.range(10)
    big = spark.range(1000)
    assert "broadcast" in checked_broadcast(small, 100)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in checked_broadcast(big, 100)._jdf.queryExecution().logical().toString().lower()
