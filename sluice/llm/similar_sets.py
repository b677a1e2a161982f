"""Finds texts whose shingle sets are similar, in tables of any size.

Every set gets many universal hash minima. Groups of ``rows`` minima form band
keys; two sets of similarity s share one band with probability s ** rows.

1. Band keys travel in bundles of many, and those that only one set has drop
   out: nearly all of them.
2. The (band key, id) rows that are left are range-partitioned and sorted, so a
   bucket with a large share of all rows spreads over many tasks. Each row
   becomes a candidate with the row before it and with the bucket's smallest id,
   which much the same sets have in common: a number of pairs that grows with
   the rows, not with their square.
3. Candidates whose hash minima agree are confirmed on the full sets, and links
   give components. Each text first meets the smallest id among its candidates.
   That connects most of a large group, and only pairs still apart come next.
4. Buckets whose members still lie in several components are the ones where a
   link could be missing. Their members outside the main component meet all
   the others in tiles of bounded size, which pass on confirmed links alone.

So no two texts that share a band are left unlinked unless their sets differ
or one of them already hangs together with the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import star_components
from sluice.llm.scratch import Scratch
from sluice.llm.word_lists import gather_lists, split_words, sums_between, text_batches
from sluice.session import ship_package

MIX = np.uint64(0x9E3779B97F4A7C15)
CHUNK = 65_536  # elements hashed at a time, so that they stay in the processor's cache
PIECE = 250_000  # bytes of text whose sets are built at a time, for the same reason
TILE = 512  # members of one side of a tile
MARKS = 1 << 25  # bits that mark ids before a join
BUNDLES = 2048  # ranges of band keys that are looked through one at a time
HELD = 1 << 20  # band keys that a task sorts into bundles at a time


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a splitmix64 step)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _runs(offsets: np.ndarray, units: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` units of each text; a shorter text is one run."""
    counts = np.diff(offsets)
    ends = np.cumsum(np.where(counts >= width, counts - width + 1, np.minimum(counts, 1)))
    # hash the run at every place of the joined texts, then leave out those that cross an end
    places = max(0, len(units) - width + 1)
    values = units[:places].copy()
    for i in range(1, width):
        values *= MIX
        values += units[i:places + i]
    inside = np.ones(places, bool)
    for i in range(1, width):
        crossing = offsets[1:] - i
        inside[crossing[(crossing >= 0) & (crossing < places)]] = False
    values = values[inside] + np.uint64(width)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for i in range(width - 1):
            here = counts[short] > i
            whole[here] = whole[here] * MIX + units[offsets[:-1][short[here]] + i]
        at = ends[short] - 1
        values = np.insert(values, at - np.arange(len(at)), whole + counts[short].astype(np.uint64))
    return np.concatenate([[0], ends]), mix(values)


def word_shingles(width: int) -> Callable:
    """Runs of ``width`` words, A-Z in lower case; shorter texts are one run of all their words."""

    def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        from xxhash import xxh3_64_intdigest

        offsets, numbers, words = split_words(pc.ascii_lower(texts))
        hashes = np.fromiter(map(xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))
        return _runs(offsets, hashes[numbers], width)

    return shingles


@cache
def _character_hashes() -> np.ndarray:
    return mix(np.arange(1, 0x110001, dtype=np.uint64))


def character_shingles(width: int) -> Callable:
    """Runs of ``width`` characters; shorter texts are one run."""

    def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.fill_null(texts, "")
        lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        joined = "".join(texts.to_pylist())
        points = np.frombuffer(joined.encode(), np.uint8) if joined.isascii() else np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        return _runs(np.concatenate([[0], np.cumsum(lengths)]), _character_hashes()[points], width)

    return shingles


@dataclass(frozen=True)
class Similarity:
    """How texts become sets, and which sets count as similar.

    ``shingles`` maps an Arrow array of texts to (offsets, 64-bit shingle
    hashes); repeats within a text are allowed. ``percent`` is the least
    intersection in percent of the union.
    """

    shingles: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    rows: int
    bands: int
    percent: int = 80
    seed: int = 7

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's distinct shingles in ascending order: (offsets, hashes)."""
        offsets, values = self.shingles(texts)
        values = values.copy()
        bounds = offsets.tolist()
        for start, end in zip(bounds, bounds[1:]):
            values[start:end].sort()
        new = np.ones(len(values), bool)
        new[1:] = values[1:] != values[:-1]
        new[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        sizes = sums_between(new, offsets)
        return np.concatenate([[0], np.cumsum(sizes)]), values[new]

    @property
    def least_agreement(self) -> float:
        """Hash minima that must agree; of similar pairs, fewer agree once in tens of millions."""
        n, p = self.rows * self.bands, self.percent / 100
        return n * (p - 5.5 * (p * (1 - p) / n) ** 0.5)

    def minima(self, offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Hash minima of non-empty sets, one row per set. Repeated values change nothing."""
        rng = np.random.default_rng(self.seed)
        n = self.rows * self.bands
        factors = rng.integers(0, 2**32, n, np.uint32) | np.uint32(1)
        shifts = rng.integers(0, 2**32, n, np.uint32)
        out = np.empty((n, len(offsets) - 1), np.uint32)
        folded = (values >> np.uint64(32)).astype(np.uint32)
        first = 0
        while first < len(offsets) - 1:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1)
            x, starts = folded[offsets[first]:offsets[last]], offsets[first:last] - offsets[first]
            hashed = np.empty_like(x)
            for i in range(n):
                np.multiply(x, factors[i], out=hashed)
                np.add(hashed, shifts[i], out=hashed)
                out[i, first:last] = np.minimum.reduceat(hashed, starts)
            first = last
        return out.T

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """One 64-bit key per set and band."""
        grouped = minima.reshape(len(minima), self.bands, self.rows).astype(np.uint64)
        keys = np.broadcast_to(np.arange(1, self.bands + 1, dtype=np.uint64) * MIX, grouped.shape[:2])
        for i in range(self.rows):
            keys = mix((keys ^ grouped[:, :, i]) * MIX + np.uint64(i))
        return keys.view(np.int64)


def _signer(how: Similarity, once: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns batches (id, text) into (id, n_elements, near, keys); an empty set has no keys.

    ``near`` sorts similar sets close to each other within a bucket. With
    ``once``, rows of one id that arrive together are signed once, and
    ``n_elements`` counts repeated shingles too, which saves sorting them.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            if once:
                whole = whole.take(pa.array(np.sort(np.unique(whole.column("id").to_numpy(), return_index=True)[1])))
            for batch in text_batches(whole, PIECE):
                offsets, values = (how.shingles if once else how.sets)(batch.column("text"))
                sizes = np.diff(offsets)
                full = sizes > 0
                minima = how.minima(np.append(offsets[:-1][full], offsets[-1]), values)
                near = np.zeros(len(sizes), np.int32)
                near[full] = minima[:, 0].astype(np.int32)
                ends = np.concatenate([[0], np.cumsum(full * how.bands)]).astype(np.int32)
                keys = pa.ListArray.from_arrays(pa.array(ends), pa.array(how.band_keys(minima).ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int32()), pa.array(near), keys],
                                                 names=["id", "n_elements", "near", "keys"])

    return sign


def _several(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each key in sorted ``keys``: where it starts, how often it comes, and whether more than one id has it."""
    same = np.append(False, keys[1:] == keys[:-1])
    starts = np.flatnonzero(~same)
    other = same & np.append(False, ids[1:] != ids[:-1])
    return starts, np.diff(np.append(starts, len(keys))), np.logical_or.reduceat(other, starts)


def _bundles(signed: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Band keys of signed sets, many to a row: (bundle, key, id, near, met), all but the first as lists.

    Ids that meet under a key here already go to a bundle of their own, from
    ``BUNDLES / 2`` on. One of them, marked ``met``, stands for them all where
    the key meets those of other tasks, so a common key does not fill its bundle.
    """

    def pack(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        keys, ids, near = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(keys)
        keys, ids, near = keys[order], ids[order], near[order]
        starts, counts, several = _several(keys, ids)
        met = np.repeat(several, counts)
        stays = ~met
        stays[starts] = True
        rows = np.concatenate([np.flatnonzero(stays), np.flatnonzero(met)])
        bundle = keys[stays] >> (64 - BUNDLES.bit_length() + 1)
        firsts = np.flatnonzero(np.append(True, bundle[1:] != bundle[:-1]))
        ends = pa.array(np.concatenate([firsts, [len(bundle), len(rows)]]), pa.int32())
        names = np.append(bundle[firsts], BUNDLES // 2 + keys[0] % BUNDLES)
        lists = [pa.ListArray.from_arrays(ends, pa.array(x[rows])) for x in (keys, ids, near, met)]
        return pa.RecordBatch.from_arrays([pa.array(names), *lists], names=["bundle", "key", "id", "near", "met"])

    parts, n = [], 0
    for batch in signed:
        counts = np.diff(batch.column("keys").offsets.to_numpy())
        ids, near = (np.repeat(batch.column(c).to_numpy(), counts) for c in ("id", "near"))
        if len(ids):
            parts.append((batch.column("keys").flatten().to_numpy(), ids, near))
            n += len(ids)
        if n >= HELD:
            yield pack(parts)
            parts, n = [], 0
    if parts:
        yield pack(parts)


def _shared_keys(bundle: pa.Table) -> pa.Table:
    """Rows (key, id, near) of the keys in a bundle that more than one id has."""
    columns = [pc.list_flatten(bundle.column(c)).to_numpy() for c in ("key", "id", "near", "met")]
    if len(columns[0]) and bundle.column("bundle")[0].as_py() < BUNDLES // 2:
        order = np.argsort(columns[0])
        keys, ids, _, met = columns = [c[order] for c in columns]
        starts, counts, several = _several(keys, ids)
        keep = np.repeat(several | np.logical_or.reduceat(met, starts), counts) & ~met
        columns = [c[keep] for c in columns]
    return pa.table(columns[:3], names=["key", "id", "near"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of buckets with several members, with the member before and the bucket's smallest id.

    A row right behind the smallest id has the bucket's first member instead,
    so that three members all meet.
    Repeated rows of one id lie next to each other and count once. The buckets
    at either end of a batch may go on elsewhere: they are marked ``cut`` and
    kept even with one member.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, ids = batch.column("key").to_numpy(), batch.column("id").to_numpy()
        new = np.append(True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1]))
        keys, ids = keys[new], ids[new]
        starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
        lengths = np.diff(np.append(starts, len(keys)))
        cut = np.zeros(len(starts), bool)
        cut[[0, -1]] = True
        keep = np.repeat((lengths > 1) | cut, lengths)
        previous = np.concatenate([ids[:1], ids[:-1]])
        previous[starts] = ids[starts]
        least = np.repeat(np.minimum.reduceat(ids, starts), lengths)
        hub = np.where(least == previous, np.repeat(ids[starts], lengths), least)
        columns = [keys, ids, previous, hub, np.repeat(cut, lengths)]
        yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in columns], names=["key", "id", "previous", "hub", "cut"])


def _rows_of(items: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``items`` whose id is in ``wanted``.

    Most other rows drop out before the join shuffles the texts: each wanted
    id sets one of ``MARKS`` bits, in a table that stays small enough to be
    broadcast, whatever the number of ids.
    """
    mark = F.pmod(F.xxhash64("id"), F.lit(MARKS))
    word, bit = F.shiftright(mark, 6), (mark % 64).cast("int")
    marks = wanted.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bits")).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    marked = items.withColumn("_word", word).withColumn("_bit", bit)
    found = marked.join(F.broadcast(marks), (F.col("_word") == F.col("word")) & (F.getbit("bits", F.col("_bit")) == 1), "left_semi")
    return found.drop("_word", "_bit").join(wanted, "id", "left_semi")


def _sketched_texts(items: DataFrame, wanted: DataFrame, how: Similarity) -> DataFrame:
    """(id, text, sketch) of the wanted ids, once per id; the sketch holds the hash minima.

    Texts are shipped rather than their sets, which are several times larger.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_batches(whole, PIECE)):
            minima = np.ascontiguousarray(how.minima(*how.shingles(batch.column("text"))))
            rows = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * minima.shape[1]), len(minima), [None, pa.py_buffer(minima)])
            yield batch.append_column("sketch", rows.cast(pa.binary()))

    texts = _rows_of(items.select(F.col("id").cast("long").alias("id"), "text"), wanted).dropDuplicates(["id"])
    return texts.mapInArrow(sketch, "id long, text string, sketch binary")


def _minima(sketches: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(x, np.uint32) for x in sketches.to_pylist()])


def _with_both(pairs: DataFrame, texts: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b) with the ``column`` of both ids.

    Many pairs may share one ``a``. It comes last, when rows are large enough
    for Spark to see and split such a group.
    """
    left, right = (texts.select(F.col("id").alias(end), F.col(column).alias(f"{column}_{end}")) for end in "ab")
    return pairs.select("a", "b").join(right, "b").join(left, "a")


def verify_signatures(pairs: DataFrame, texts: DataFrame, how: Similarity) -> DataFrame:
    """The pairs (a, b) of which enough hash minima agree. ``texts`` has each of their ids once."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                agree = (_minima(batch.column("sketch_a")) == _minima(batch.column("sketch_b"))).sum(axis=1)
                yield batch.select(["a", "b"]).filter(pa.array(agree >= how.least_agreement))

    return _with_both(pairs, texts, "sketch").mapInArrow(compare, "a long, b long")


def confirm(pairs: DataFrame, texts: DataFrame, how: Similarity) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough. ``texts`` has each of their ids once."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_batches(whole.rename_columns(["text" if c == "text_a" else c for c in whole.schema.names]), PIECE):
                (starts_a, values_a), (starts_b, values_b) = how.sets(batch.column("text")), how.sets(batch.column("text_b"))
                good = []
                for i in range(batch.num_rows):
                    x, y = values_a[starts_a[i]:starts_a[i + 1]], values_b[starts_b[i]:starts_b[i + 1]]
                    common = int((x[np.searchsorted(x, y) % len(x)] == y).sum()) if len(x) else 0
                    good.append(common > 0 and 100 * common >= how.percent * (len(x) + len(y) - common))
                yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return _with_both(pairs, texts, "text").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _open_families(buckets: DataFrame, components: DataFrame, scratch: Scratch) -> DataFrame:
    """Members (family, id, component, n, minor) of buckets that may still hide a link.

    A bucket belongs to the family of its largest component; ``n`` counts the
    family's members and ``minor`` those outside that component. Buckets of one
    family hold much the same members, which so meet once and not in each.
    """
    members = (buckets.select("key", "id", "cut").join(components, "id", "left")
               .select("key", "id", "cut", F.coalesce("component", "id").alias("component")))
    parts = members.groupBy("key", "component").agg(F.countDistinct("id").alias("n"), F.max("cut").alias("cut"))
    # up to three uncut members have all met or hang together
    open_keys = (parts.groupBy("key").agg(
        F.sum("n").alias("n"), F.max("n").alias("most"), F.max_by("component", F.struct("n", "component")).alias("family"),
        F.max("cut").alias("cut")).filter("n > most and (n > 3 or cut)").select("key", "family"))
    found = scratch.save("open", members.join(open_keys, "key").select("family", "id", "component").distinct())
    sizes = found.groupBy("family").agg(F.count("*").alias("n"), F.count_if(F.col("component") != F.col("family")).alias("minor"))
    return found.join(sizes, "family")


def _remaining_links(members: DataFrame, texts: DataFrame, how: Similarity, scratch: Scratch) -> DataFrame:
    """Links (a, b) between members outside their family's main component and all others of the family.

    Members meet in tiles, at first with their hash minima alone. Only those
    that agree with a member of another component come back with their texts,
    to have their full sets compared. One link to each other component is enough.
    """

    def looks(tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """Rows of the left side, each with the rows on the right that it agrees with."""
        is_left, parts = tile.column("side").to_numpy(), tile.column("component").to_numpy()
        minima, right = _minima(tile.column("sketch")), np.flatnonzero(~is_left)
        others, right_parts = minima[right], parts[right]
        for i in np.flatnonzero(is_left):
            look = right[(right_parts != parts[i]) & ((others == minima[i]).sum(axis=1) >= how.least_agreement)]
            if len(look):
                yield i, look

    def sift(tile: pa.Table) -> pa.Table:
        hit = np.zeros(tile.num_rows, bool)
        for i, look in looks(tile):
            hit[i] = hit[look] = True
        return tile.drop_columns(["sketch"]).filter(pa.array(hit))

    def compare(tile: pa.Table) -> pa.Table:
        ids, parts = tile.column("id").to_numpy(), tile.column("component").to_numpy()
        offsets, values = how.sets(tile.column("text").combine_chunks())
        sizes = np.diff(offsets)
        links = []
        for i, look in looks(tile):
            own = values[offsets[i]:offsets[i + 1]]
            counts, others = gather_lists(offsets, values, look)
            common = sums_between(own[np.searchsorted(own, others) % len(own)] == others, np.concatenate([[0], np.cumsum(counts)]))
            hits = look[100 * common >= how.percent * (sizes[i] + sizes[look] - common)]
            links += [(ids[i], ids[hits[k]]) for k in np.unique(parts[hits], return_index=True)[1]]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    block = lambda size: F.pmod(F.xxhash64("id"), F.ceil(F.col(size) / TILE)).cast("int")
    blocks = lambda size: F.explode(F.sequence(F.lit(0), (F.ceil(F.col(size) / TILE) - 1).cast("int")))
    left = members.filter("component != family").select(
        "family", "id", "component", F.lit(True).alias("side"), block("minor").alias("i"), blocks("n").alias("j"))
    right = members.select("family", "id", "component", F.lit(False).alias("side"), blocks("minor").alias("i"), block("n").alias("j"))
    tiles = left.union(right)
    schema = "family long, id long, component long, side boolean, i int, j int"
    sifted = scratch.save("sifted", tiles.join(texts.select("id", "sketch"), "id")
                          .select("family", "id", "component", "side", "i", "j", "sketch")
                          .groupBy("family", "i", "j").applyInArrow(sift, schema))
    return sifted.join(texts, "id").groupBy("family", "i", "j").applyInArrow(compare, "a long, b long")


def _apart(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """The pairs (a, b) whose ends do not lie in one component of ``found``."""
    for end in ("a", "b"):
        pairs = pairs.join(found.select(F.col("id").alias(end), F.col("component").alias(f"of_{end}")), end, "left")
    return pairs.filter(~F.col("of_a").eqNullSafe(F.col("of_b")) | F.col("of_a").isNull()).select("a", "b")


def _joined(found: DataFrame, links: DataFrame, components: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components ``found`` after more ``links``, worked out between whole components and not between all ids again."""
    for end in ("a", "b"):
        of = found.select(F.col("id").alias(end), F.col("component").alias("of"))
        links = links.join(of, end, "left").withColumn(end, F.coalesce("of", end)).drop("of")
    merged = components(links)
    moved = merged.select(F.col("id").alias("component"), F.col("component").alias("to"))
    return (found.join(moved, "component", "left").select("id", F.coalesce("to", "component").alias("component"))
            .union(merged.join(found, "id", "left_anti").select("id", "component")))


class SimilarTexts(NamedTuple):
    """Sizes (id, n_elements) of every row if asked for, components (id, component) of the linked ids, and the compared texts (id, text)."""

    sizes: DataFrame | None
    components: DataFrame
    texts: DataFrame


def similar_components(items: DataFrame, how: Similarity, components: Callable[[DataFrame], DataFrame] = star_components,
                       once: bool = False) -> SimilarTexts:
    """Find the similar texts in ``items`` (id, text) and what their links connect.

    A component is named by the smallest id that links reach. Rows of one id
    must have one text; where they often repeat, ``once`` saves work and leaves
    the sizes out. Null ids and empty sets link with nothing.
    """
    spark = items.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "similar-sets")
    sign, texts = _signer(how, once), items.select(F.col("id").cast("long").alias("id"), "text")
    bundled = "bundle long, key array<long>, id array<long>, near array<int>, met array<boolean>"
    if once:
        sizes, bundles = None, texts.filter("id is not null").mapInArrow(lambda batches: _bundles(sign(batches)), bundled)
    else:
        signed = scratch.save("signed", texts.mapInArrow(sign, "id long, n_elements int, near int, keys array<long>"))
        sizes, bundles = signed.select("id", "n_elements"), signed.filter("id is not null").mapInArrow(_bundles, bundled)
    shared = scratch.save("shared", bundles.groupBy("bundle").applyInArrow(_shared_keys, "key long, id long, near int"))
    if not once:
        sizes = scratch.save("sizes", sizes)
        scratch.drop("signed")
    order = ["key", "near", "id"]
    buckets = scratch.save("buckets", shared.repartitionByRange(*order).sortWithinPartitions(*order).select("key", "id")
                           .mapInArrow(_neighbours, "key long, id long, previous long, hub long, cut boolean"))
    scratch.drop("shared")
    pairs = scratch.save("pairs", buckets.select("id", F.explode(F.array("previous", "hub")).alias("other")).filter("id != other")
                         .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())
    # whatever may be compared later too: the ids of pairs, and those whose bucket may go on in another batch
    compared = pairs.select(F.explode(F.array("a", "b")).alias("id")).union(buckets.filter("cut").select("id"))
    # a table of its own, so that its size is known before the join: texts are not shuffled to meet a few ids
    wanted = scratch.save("compared", compared.distinct())
    texts = scratch.save("texts", _sketched_texts(items, wanted, how))
    # not the most similar candidate: copies would form long chains, which take many turns to connect
    likely = scratch.save("likely", verify_signatures(pairs.groupBy("b").agg(F.min("a").alias("a")), texts, how))
    first = components(confirm(likely, texts, how))
    others = scratch.save("others", verify_signatures(_apart(pairs, first), texts, how))
    found = scratch.save("found", _joined(first, confirm(others, texts, how), components))
    members = scratch.save("members", _open_families(buckets, found, scratch))
    scratch.drop("buckets", "pairs", "likely", "others", "open")
    if not members.isEmpty():
        more = scratch.save("more", _remaining_links(members, texts, how, scratch))
        if not more.isEmpty():
            found = scratch.save("joined", _joined(found, more, components))
    return SimilarTexts(sizes, found, texts.select("id", "text"))
