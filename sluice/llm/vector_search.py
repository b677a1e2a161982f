"""Exact search for the vectors with the greatest integer inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import checkpoint_root, ship_package

BLOCK = 32_768  # queries, or vectors of a shard, that meet in one task
TILE = 4_096  # vectors of one matrix product
LIMIT = 2**63 - 1  # the greatest score, and with a minus the smallest
FITS = 2.0**63 * (1 - 1e-9)
FAN_IN = 8  # lists merged at a time


def usable(vector: Column) -> Column:
    """True for vectors that are neither null nor hold null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _tile_top(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple:
    """The best ``k`` of one tile for each query; ``ids`` ascend. Returns (query position, id, score)."""
    largest = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1]
    width = len(ids)
    if largest * (width + 1) < 2**52:  # then doubles hold scores and ranks exactly
        scores = queries @ vectors.T
        keys = scores * width - np.arange(width)
        keys[query_ids[:, None] == ids[None, :]] = -np.inf
        best = np.argpartition(-keys, min(k, width) - 1, axis=1)[:, :k]
    else:
        # 64-bit products wrap around, and back for every score that fits; others stop at the limit
        with np.errstate(all="ignore"):
            scores = queries.astype(np.int64) @ vectors.astype(np.int64).T
            about = np.nan_to_num(queries @ vectors.T)
        scores = np.where(np.abs(about) < FITS, scores, np.where(about > 0, LIMIT, -LIMIT))
        own = query_ids[:, None] == ids[None, :]
        best = np.lexsort((np.broadcast_to(np.arange(width), scores.shape), -scores, own), axis=1)[:, :k]
    rows = np.repeat(np.arange(len(queries)), best.shape[1])
    best = best.ravel()
    other = query_ids[rows] != ids[best]
    return rows[other], ids[best][other], scores[rows, best][other].astype(np.int64)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, scale: float = 256.0) -> DataFrame:
    """For each query the ``k`` other vectors with the greatest inner product.

    ``vectors`` has vec_id and embedding; components x become floor(scale * x)
    in double precision. Queries meet shards of all vectors in tasks of bounded
    size; each task multiplies tile by tile and keeps its best, and the lists
    of all shards merge in a tree. Returns query_id, rank (from 1), vec_id and
    score; equal scores go by the smaller vec_id. Vectors that are null or
    empty or hold null or non-finite components take no part, nor do rows
    without vec_id; vectors of different lengths do not meet. Rows of one
    vec_id count once, with the smallest vector. Scores beyond 64 bits count as
    the limit.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    good = (vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
            .select(F.col("vec_id").cast("long").alias("vec_id"), is_query.alias("asks"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"))
            .groupBy("vec_id").agg(F.max("asks").alias("asks"), F.min("v").alias("v")))
    n, asking = good.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, -(-n // BLOCK)), max(1, -(-asking // BLOCK))
    shards = max(shards, min(n // 1_000 + 1, spark.sparkContext.defaultParallelism))
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    queries = good.filter("asks").select("vec_id", "v", F.lit(True).alias("asks"), own(blocks).alias("block"), every(shards).alias("shard"))
    others = good.select("vec_id", "v", F.lit(False).alias("asks"), every(blocks).alias("block"), own(shards).alias("shard"))

    def search(group: pa.Table) -> pa.Table:
        asks = group.column("asks").to_numpy()
        ids, lists = group.column("vec_id").to_numpy(), group.column("v").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        found = []
        for size in np.unique(sizes):
            left, right = np.flatnonzero(asks & (sizes == size)), np.flatnonzero(~asks & (sizes == size))
            right = right[np.argsort(ids[right], kind="stable")]
            take = lambda rows: lists.take(pa.array(rows)).flatten().to_numpy().reshape(-1, size)
            for a in range(0, len(left), 1_024):
                some = left[a:a + 1_024]
                q = take(some)
                for b in range(0, len(right), TILE):
                    tile = right[b:b + TILE]
                    rows, hits, scores = _tile_top(q, ids[some], take(tile), ids[tile], k)
                    found.append((ids[some][rows], hits, scores))
        query, hit, score = (np.concatenate([np.empty(0, np.int64), *x]) for x in zip(*found)) if found else [np.empty(0, np.int64)] * 3
        # merge the tiles' lists of each query
        order = np.lexsort((hit, -score, query))
        query, hit, score = query[order], hit[order], score[order]
        firsts = np.searchsorted(query, query)
        keep = np.arange(len(query)) - firsts < k
        shard = np.full(int(keep.sum()), group.column("shard")[0].as_py(), np.int32)
        return pa.table({"query_id": query[keep], "part": shard, "vec_id": hit[keep], "score": score[keep]})

    lists = (queries.union(others).groupBy("block", "shard")
             .applyInArrow(search, "query_id long, part int, vec_id long, score long")
             .groupBy("query_id", "part").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id"))).alias("best")))
    while shards > 1:
        shards = -(-shards // FAN_IN)
        lists = (lists.groupBy("query_id", F.floor(F.col("part") / FAN_IN).cast("int").alias("part"))
                 .agg(F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best")))
    return (lists.select("query_id", F.posexplode("best").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.below")).alias("score")))
