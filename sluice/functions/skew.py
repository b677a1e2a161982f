"""Skew-safe building blocks.

One key may hold a third of all rows, so nothing here sends a whole group to
one task: numbering uses range partitioning over the full sort key, top-k
runs in two salted rounds, and broadcasts happen only behind a row-count
check with a shuffle join as the fallback.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import checkpoint_root

# Largest side, in rows, that is shipped to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it has at most ``max_rows`` rows.

    The probe reads at most ``max_rows + 1`` rows. Larger inputs are returned
    unmarked and Spark plans a shuffle join (and AQE may still switch to a
    broadcast from measured sizes).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def _cols(cols: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def dense_index(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence,
                out_col: str) -> DataFrame:
    """Number rows 1..n within each group, in ``order_cols`` order, without gaps.

    Unlike ``row_number()`` over a window, a hot group is spread over many
    tasks: rows are range-partitioned on the full key, sorted in place and
    given monotonically increasing ids; per-partition counts (a table of at
    most partitions x groups rows) yield each partition's offset. The ordered
    rows are checkpointed so that ids cannot change when a task is retried.
    ``order_cols`` must make the order total within a group.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = _cols(list(group_cols) + list(order_cols))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = (df.repartitionByRange(parts, *keys)
               .sortWithinPartitions(*keys)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mono", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    counts = (ordered.groupBy("_pid", *group_cols)
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")))
    w = Window.partitionBy(*group_cols).orderBy("_pid")
    offsets = counts.withColumn("_offset", F.sum("_n").over(w) - F.col("_n")).drop("_n")
    joined = ordered.join(checked_broadcast(offsets), ["_pid", *group_cols], "inner")
    return (joined.withColumn(out_col, (F.col("_mono") - F.col("_first") + F.col("_offset") + 1))
            .drop("_pid", "_mono", "_first", "_offset"))


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence,
                    k: int, out_col: str, salt_cols: Sequence[str], buckets: int = 64) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_cols`` order, numbered 1..k.

    Round one ranks inside (group, salt) buckets, so a hot group is split
    ``buckets`` ways; round two ranks the at most ``k * buckets`` survivors
    of each group. ``order_cols`` must make the order total.
    """
    order = _cols(order_cols)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(buckets))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    first = (df.withColumn("_salt", salt)
             .withColumn("_r1", F.row_number().over(w1))
             .filter(F.col("_r1") <= k).drop("_r1", "_salt"))
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return first.withColumn(out_col, F.row_number().over(w2)).filter(F.col(out_col) <= k)
