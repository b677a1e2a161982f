"""Sharding through a fixed number of virtual slots.

Rows are hashed into slots once and for all; a small versioned table says which
shard holds each slot. Shards are balanced by giving slots, not rows, to
shards, and when sizes drift or a shard is added, a new version of the map
moves only as many slots as needed.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4_096

Map = dict[int, int]


def assign_slots(sizes: dict[int, int], shards: int) -> Map:
    """A first map: the largest slots go first, each to the shard that holds least."""
    heap = [(0, shard) for shard in range(shards)]
    slots: Map = {}
    for slot in sorted(range(SLOTS), key=lambda s: (-sizes.get(s, 0), s)):
        held, shard = heapq.heappop(heap)
        slots[slot] = shard
        heapq.heappush(heap, (held + sizes.get(slot, 0), shard))
    return slots


def rebalance(slots: Map, sizes: dict[int, int], shards: int, tolerance: float = 0.01) -> Map:
    """An edited map whose shards differ from their mean by ``tolerance`` at most, if slots allow it.

    If there are fewer shards than before, the slots of those that went move to
    the emptiest ones, largest first. Then slots move one at a time from the
    fullest to the emptiest shard, always the one that evens out the two best;
    all others stay where they are.
    """
    slots = dict(slots)
    held = [0] * shards
    members: list[set[int]] = [set() for _ in range(shards)]
    homeless = sorted((s for s, shard in slots.items() if shard >= shards), key=lambda s: (-sizes.get(s, 0), s))
    for slot, shard in slots.items():
        if shard < shards:
            held[shard] += sizes.get(slot, 0)
    for slot in homeless:
        slots[slot] = min(range(shards), key=lambda shard: (held[shard], shard))
        held[slots[slot]] += sizes.get(slot, 0)
    for slot, shard in slots.items():
        members[shard].add(slot)
    mean = sum(held) / shards
    while True:
        full, empty = max(range(shards), key=held.__getitem__), min(range(shards), key=held.__getitem__)
        gap = held[full] - held[empty]
        movable = [s for s in members[full] if 0 < sizes.get(s, 0) < gap]
        if max(held[full] - mean, mean - held[empty]) <= tolerance * mean or not movable:
            return slots
        slot = min(movable, key=lambda s: (abs(gap / 2 - sizes[s]), s))
        members[full].remove(slot)
        members[empty].add(slot)
        held[full] -= sizes[slot]
        held[empty] += sizes[slot]
        slots[slot] = empty


def store_map(spark: SparkSession, slots: Map, folder: str, version: int) -> None:
    """Add one version of the map to the table in ``folder``; earlier versions stay."""
    rows = spark.createDataFrame(sorted(slots.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> Map:
    """The given version of the map, or the latest."""
    table = spark.read.parquet(folder)
    version = table.agg(F.max("version")).first()[0] if version is None else version
    return {r.virtual_slot: r.shard for r in table.filter(F.col("version") == version).collect()}


def sized_rows(docs: DataFrame) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot) per row; size is the text's UTF-8 bytes plus 1.

    Null texts count as empty. Rows without doc_id take their slot from the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text).cast("long") + 1).alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64(F.coalesce("doc_id", "text_crc32")), F.lit(SLOTS)).cast("int"))


def slot_sizes(rows: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot: at most SLOTS rows reach the driver."""
    totals = rows.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    return {r.virtual_slot: (r.size, r.n) for r in totals}


def shard_documents(docs: DataFrame, shards: int, map_folder: str) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into one of ``shards`` shards of nearly equal bytes.

    A stored map in ``map_folder`` is the base if there is one and its next
    version holds the edits; else a first version is made. Returns doc_id,
    size, text_crc32, shard, slot (the row's place in its shard, gapless from
    0) and virtual_slot.
    """
    spark = docs.sparkSession
    rows = sized_rows(docs)
    totals = slot_sizes(rows)
    sizes = {slot: size for slot, (size, _) in totals.items()}
    folder = spark._jvm.org.apache.hadoop.fs.Path(map_folder)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        version = spark.read.parquet(map_folder).agg(F.max("version")).first()[0]
        old = load_map(spark, map_folder, version)
        slots = rebalance(old, sizes, shards)
        if slots != old:
            store_map(spark, slots, map_folder, version + 1)
    else:
        slots = assign_slots(sizes, shards)
        store_map(spark, slots, map_folder, 1)
    firsts, filled = [], [0] * shards
    for slot in sorted(slots):
        firsts.append((slot, slots[slot], filled[slots[slot]]))
        filled[slots[slot]] += totals.get(slot, (0, 0))[1]
    places = spark.createDataFrame(firsts, "virtual_slot int, shard int, first long")
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    return (rows.withColumn("within", within).join(F.broadcast(places), "virtual_slot")  # SLOTS rows
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("within")).alias("slot"), "virtual_slot"))
