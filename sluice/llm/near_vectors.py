"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least t lie at most eps = sqrt(2 - 2t) apart,
and so do their projections on any directions. Vectors are sorted by the cells
of an eps-wide grid on their leading principal directions and cut into a
sequence of blocks. Intervals of the sequence are then joined recursively: two
intervals whose bounding boxes are more than eps apart are dropped with all
they hold, others are split until single blocks meet, and blocks go on in the
same way inside a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.skew import dense_index
from sluice.llm.components import star_components
from sluice.llm.vector_search import usable
from sluice.session import checkpoint_root, ship_package

DIRECTIONS = 8
BLOCK = 8_192  # vectors of one block
LEAF = 256  # vectors of one matrix product's side
SPLIT = 8  # intervals that one interval is split into
SAMPLE = 4_096  # vectors that the directions are fitted on; they steer speed, not results


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _directions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Leading principal directions for each vector length, from a bounded sample."""
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("v").collect()
    by_size: dict[int, list] = {}
    for (v,) in sample:
        by_size.setdefault(len(v), []).append(v)
    found = {}
    for size, rows in by_size.items():
        units = _units(np.array(rows))
        spread = units - units.mean(axis=0)
        found[size] = np.linalg.eigh(spread.T @ spread)[1][:, ::-1][:, :DIRECTIONS]
    return found


def _project(units: np.ndarray, directions: dict[int, np.ndarray]) -> np.ndarray:
    """Coordinates on the leading directions; a length that the sample lacks uses its first axes."""
    axes = directions.get(units.shape[1], np.eye(units.shape[1])[:, :DIRECTIONS])
    out = np.zeros((len(units), DIRECTIONS))
    out[:, :axes.shape[1]] = units @ axes
    return out


def _apart(lo_a: Column, hi_a: Column, lo_b: Column, hi_b: Column) -> Column:
    """Squared distance between two boxes given as arrays of lower and upper bounds."""
    gaps = F.zip_with(F.zip_with(lo_a, hi_b, lambda x, y: x - y), F.zip_with(lo_b, hi_a, lambda x, y: x - y),
                      lambda x, y: F.greatest(x, y, F.lit(0.0)))
    return F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)


def _near_blocks(boxes: DataFrame, count: int, reach: float) -> DataFrame:
    """Pairs (a, b), a <= b, of blocks whose boxes (block, size_lo, size_hi, lo, hi) are within reach."""
    depth = 0
    while SPLIT ** depth < count:
        depth += 1
    pairs = None
    for level in range(depth, -1, -1):
        width = SPLIT ** level
        level_boxes = boxes.groupBy(F.floor(F.col("block") / width).alias("at")).agg(
            F.min("size_lo").alias("size_lo"), F.max("size_hi").alias("size_hi"),
            F.array(*[F.min(F.col("lo")[i]) for i in range(DIRECTIONS)]).alias("lo"),
            F.array(*[F.max(F.col("hi")[i]) for i in range(DIRECTIONS)]).alias("hi"))
        if pairs is None:
            pairs = level_boxes.select(F.col("at").alias("a"), F.col("at").alias("b"))
            continue
        child = lambda side: level_boxes.select(F.floor(F.col("at") / SPLIT).alias(side), *[F.col(c).alias(f"{c}_{side}") for c in level_boxes.columns])
        pairs = (pairs.join(child("a"), "a").join(child("b"), "b").filter("at_a <= at_b")
                 .filter((F.col("size_lo_a") != F.col("size_hi_a")) | (F.col("size_lo_b") != F.col("size_hi_b"))
                         | ((F.col("size_lo_a") == F.col("size_lo_b"))
                            & (_apart(F.col("lo_a"), F.col("hi_a"), F.col("lo_b"), F.col("hi_b")) <= reach ** 2)))
                 .select(F.col("at_a").alias("a"), F.col("at_b").alias("b")).checkpoint())
    return pairs


def _labels(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest node number reachable from each of ``n`` nodes over links i-j."""
    labels = np.arange(n)
    while len(i):
        least = np.minimum(labels[i], labels[j])
        new = labels.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == labels).all():
            break
        labels = new
    return labels


def _join(a: dict, b: dict, same: bool, least: float, reach: float) -> tuple:
    """Links between two blocks: (weight linked to each of a, to each of b, node links i, j; b's nodes follow a's)."""
    weight_a, weight_b = np.zeros(len(a["ids"]), np.int64), np.zeros(len(b["ids"]), np.int64)
    from_i, to_j = [], []

    def meet(a0: int, a1: int, b0: int, b1: int) -> None:
        pa_, pb = a["at"][a0:a1], b["at"][b0:b1]
        gaps = np.maximum(0, np.maximum(pa_.min(0) - pb.max(0), pb.min(0) - pa_.max(0)))
        if (gaps * gaps).sum() > reach * reach or same and b1 <= a0:
            return
        if a1 - a0 > LEAF or b1 - b0 > LEAF:
            if a1 - a0 >= b1 - b0:
                middle = (a0 + a1) // 2
                meet(a0, middle, b0, b1)
                meet(middle, a1, b0, b1)
            else:
                middle = (b0 + b1) // 2
                meet(a0, a1, b0, middle)
                meet(a0, a1, middle, b1)
            return
        i, j = np.nonzero(a["units"][a0:a1] @ b["units"][b0:b1].T >= least)
        i, j = i + a0, j + b0
        if same:
            i, j = i[i < j], j[i < j]
        if len(i):
            np.add.at(weight_a, i, b["copies"][j])
            np.add.at(weight_b, j, a["copies"][i])
            nodes, at = np.unique(np.concatenate([i, j + (0 if same else len(a["ids"]))]), return_inverse=True)
            labels = _labels(len(nodes), at[:len(i)], at[len(i):])
            from_i.append(nodes)
            to_j.append(nodes[labels])

    if len(a["ids"]) and len(b["ids"]):
        meet(0, len(a["ids"]), 0, len(b["ids"]))
    empty = [np.empty(0, np.int64)]
    return weight_a, weight_b, np.concatenate(from_i or empty), np.concatenate(to_j or empty)


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Link vectors whose cosine in double precision is at least ``least``.

    ``vectors`` has vec_id and embedding. Returns one row per row: vec_id,
    n_links (other vectors linked directly), component_id (smallest vec_id that
    links reach) and kept (true for that one). Equal vectors are compared once
    and counted as often as they occur. Vectors that are null, empty or zero,
    or hold null or non-finite components, link with nothing, nor do vectors of
    different lengths or rows without vec_id.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    reach = (2 - 2 * least) ** 0.5 + 1e-9
    ids = F.col("vec_id").cast("long").alias("vec_id")
    rows = vectors.select(ids, F.col("embedding").cast("array<double>").alias("v"))
    good = rows.filter(usable(F.col("v")) & F.col("vec_id").isNotNull() & F.exists("v", lambda x: x != 0))
    classes = good.groupBy("v").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).checkpoint()
    directions = _directions(classes)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("v")
            sizes = np.diff(lists.offsets.to_numpy())
            at = np.zeros((len(sizes), DIRECTIONS))
            for size in np.unique(sizes):
                same = np.flatnonzero(sizes == size)
                at[same] = _project(_units(lists.take(pa.array(same)).flatten().to_numpy().reshape(-1, size)), directions)
            grid = np.floor(at / reach).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("copies"), lists, pa.array(sizes.astype(np.int32)),
                 pa.array(list(grid), pa.list_(pa.int32()))], names=["vec_id", "copies", "v", "size", "cell"])

    ordered = dense_index(classes.select("vec_id", "copies", "v").mapInArrow(
        cells, "vec_id long, copies long, v array<double>, size int, cell array<int>"), [], ["size", "cell", "vec_id"], "place")

    def pack(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        lists, sizes = block.column("v").combine_chunks(), block.column("size").to_numpy()
        lo, hi = np.full(DIRECTIONS, np.inf), np.full(DIRECTIONS, -np.inf)
        for size in np.unique(sizes):
            at = _project(_units(lists.take(pa.array(np.flatnonzero(sizes == size))).flatten().to_numpy().reshape(-1, size)), directions)
            lo, hi = np.minimum(lo, at.min(0)), np.maximum(hi, at.max(0))
        return pa.table({"block": block.column("block")[:1], "size_lo": [int(sizes.min())], "size_hi": [int(sizes.max())],
                         "lo": [lo.tolist()], "hi": [hi.tolist()], "ids": [block.column("vec_id").to_pylist()],
                         "copies": [block.column("copies").to_pylist()], "sizes": [sizes.tolist()],
                         "data": [lists.flatten().to_numpy().tobytes()]},
                        schema=pa.schema([("block", pa.int64()), ("size_lo", pa.int32()), ("size_hi", pa.int32()),
                                          ("lo", pa.list_(pa.float64())), ("hi", pa.list_(pa.float64())),
                                          ("ids", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())),
                                          ("sizes", pa.list_(pa.int32())), ("data", pa.binary())]))

    blocks = (ordered.withColumn("block", F.floor((F.col("place") - 1) / BLOCK)).groupBy("block")
              .applyInArrow(pack, "block long, size_lo int, size_hi int, lo array<double>, hi array<double>, ids array<long>, "
                                  "copies array<long>, sizes array<int>, data binary").checkpoint())
    count = blocks.count()
    pairs = _near_blocks(blocks, count, reach) if count else None

    def unpack(row: dict, side: str) -> dict[int, dict]:
        ids, copies, sizes = (np.array(row[f"{c}_{side}"]) for c in ("ids", "copies", "sizes"))
        data = np.frombuffer(row[f"data_{side}"], np.float64)
        starts = np.cumsum(sizes) - sizes
        out = {}
        for size in np.unique(sizes).tolist():
            same = sizes == size
            first = starts[same][0]  # blocks are sorted by length
            units = _units(data[first:first + size * int(same.sum())].reshape(-1, size))
            out[size] = {"ids": ids[same], "copies": copies[same], "units": units, "at": _project(units, directions)}
        return out

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                left, right, same = unpack(row, "a"), unpack(row, "b"), row["a"] == row["b"]
                for size in left.keys() & right.keys():
                    a, b = left[size], right[size]
                    weight_a, weight_b, i, j = _join(a, b, same, least, reach)
                    nodes = a["ids"] if same else np.concatenate([a["ids"], b["ids"]])
                    weights = weight_a + weight_b if same else np.concatenate([weight_a, weight_b])
                    linked = np.flatnonzero(weights)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate([nodes[linked], nodes[i]])), pa.array(np.concatenate([nodes[linked], nodes[j]])),
                         pa.array(np.concatenate([weights[linked], np.zeros(len(i), np.int64)]))], names=["a", "b", "n"])

    side = lambda s: blocks.select(F.col("block").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("ids", "copies", "sizes", "data")])
    if pairs is None:
        links = spark.createDataFrame([], "a long, b long, n long")
    else:
        links = (pairs.repartition("a", "b").join(side("a"), "a").join(side("b"), "b")
                 .mapInArrow(compare, "a long, b long, n long").checkpoint())
    components = star_components(links)
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    known = (classes.withColumnRenamed("vec_id", "id").join(counts, "id", "left").join(components, "id", "left")
             .select("v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")))
    rest = rows.join(known, rows.v.eqNullSafe(known.v) & rows.vec_id.isNotNull(), "left")
    component = F.coalesce("component", "vec_id")
    return rest.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                       F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
