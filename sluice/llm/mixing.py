"""Mixing of sources to target weights by pivotal dependent rounding.

A source's rate (target size over present size) says how many copies each of
its documents should get on average, for instance 1.3. The whole part is taken
as it is; the rest is a copy probability that must become 0 or 1. Two documents
with open probabilities exchange words at random, so that neither's expected
copies change and the sum of words stays as it was, until one of them is
settled. The other goes on to the next document. Buckets of documents do so in
parallel and pass their one open document up a tree.

The last open document of a source makes its sum miss the target, so long ones
come first: those over a hundredth of their source, fewer than a hundred,
exchange words with all shorter documents together, by the same rule, while
these can still make up for them. Every document gets its expected copies.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import checkpoint_root

BUCKET = 64  # documents that one fold settles
LONG_SHARE = 100  # documents over 1 / LONG_SHARE of their source are settled first
OPEN = "struct<doc_id:bigint,size:bigint,open:double>"
DONE = "array<struct<doc_id:bigint,size:bigint,extra:int>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def _uniform(*keys: Column) -> Column:
    """A number from 0 to 1 that depends on the keys alone."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / float(1 << 52)


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Target size of each source: (source, source_size, target).

    ``sizes`` has source and source_size. Sources in code-point order, null
    last, take the weights in turn and share the sum of all sizes by them. No
    target exceeds ``most`` times its source's size; what is over goes to the
    others by weight. The tables have one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    given = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    rows = sizes.select("source", "source_size", given.cast("double").alias("weight"))
    # Sources reach their limit in the order of limit / weight. The level is what a weight of 1 gets
    # once all that reach theirs have it: the greatest of the levels that each prefix would leave.
    full = most * F.col("source_size") / F.col("weight")
    before = Window.orderBy("full", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    taken = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - taken(most * F.col("source_size"))) / (F.sum("weight").over(everything) - taken("weight"))
    return (rows.withColumn("full", full).withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(most * F.col("source_size"), F.col("weight") * F.col("level")).alias("target")))


def _moved(up: Column, down: Column, *keys: Column) -> Column:
    """Words that a party gains, ``up``, or loses, ``down``: at random, and nothing on average."""
    return F.when(_uniform(*keys) * (up + down) < down, up).otherwise(-down)


def _near(p: Column) -> Column:
    """A probability without the rounding error that keeps it from 0 or 1."""
    return F.when(p < 1e-9, 0.0).when(p > 1 - 1e-9, 1.0).otherwise(p)


def _exchange(a: Column, b: Column, seed: int) -> Column:
    """Let two open documents exchange words until one is settled: struct(a's, b's new probability)."""
    gives = lambda x: x["open"] * x["size"]
    takes = lambda x: (1 - x["open"]) * x["size"]
    amounts = F.struct(F.least(takes(a), gives(b)).alias("up"), F.least(gives(a), takes(b)).alias("down"))
    moved = _let(amounts, lambda m: _moved(m["up"], m["down"], F.lit(seed), a["doc_id"], b["doc_id"]))
    return _let(moved, lambda words: F.struct(_near(a["open"] + words / a["size"]).alias("a"), _near(b["open"] - words / b["size"]).alias("b")))


def _settle(docs: Column, seed: int) -> Column:
    """Fold open documents: struct(last, done), where at most ``last`` is still open."""
    with_open = lambda x, p: F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"), p.alias("open"))
    settled = lambda x, p: F.array(F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"), F.round(p).cast("int").alias("extra")))

    def step(state: Column, doc: Column) -> Column:
        last = state["last"]
        met = _let(_exchange(last, doc, seed), lambda p: F.when(
            (p["b"] == 0) | (p["b"] == 1),
            F.struct(with_open(last, p["a"]).alias("last"), F.concat(state["done"], settled(doc, p["b"])).alias("done")))
            .otherwise(F.struct(with_open(doc, p["b"]).alias("last"), F.concat(state["done"], settled(last, p["a"])).alias("done"))))
        return (F.when(last.isNull(), F.struct(doc.alias("last"), state["done"].alias("done")))
                .when((last["open"] == 0) | (last["open"] == 1),
                      F.struct(doc.alias("last"), F.concat(state["done"], settled(last, last["open"])).alias("done")))
                .otherwise(met))

    start = F.struct(F.lit(None).cast(OPEN).alias("last"), F.array().cast(DONE).alias("done"))
    return F.aggregate(docs, start, step)


def _settle_long(docs: Column, rate: Column, size: Column, most: int, seed: int) -> Column:
    """Settle a source's long documents, longest first, each against all that come after it.

    Those after it form one party of the exchange. They share a rate, which the
    words they give or take move between 0 and ``most``. At either end they are
    all settled, and a document still open then is drawn by its probability.
    Returns struct(rate, size, done) with the rate that is left for the short ones.
    """

    def step(state: Column, doc: Column) -> Column:
        rest = state["size"] - doc["size"]
        opened = state["rate"] - F.floor(state["rate"])
        amounts = F.struct(F.least((1 - opened) * doc["size"], state["rate"] * rest).alias("up"),
                           F.least(opened * doc["size"], (most - state["rate"]) * rest).alias("down"))
        moved = _let(amounts, lambda m: _moved(m["up"], m["down"], F.lit(seed), doc["doc_id"], doc["size"]))

        def after(words: Column) -> Column:
            extra = _uniform(F.lit(seed), doc["doc_id"]) < _near(opened + words / doc["size"])
            copies = (F.floor(state["rate"]) + extra.cast("int")).cast("int")
            left = F.when(rest > 0, state["rate"] - words / F.greatest(rest, F.lit(1.0))).otherwise(state["rate"])
            return F.struct(F.greatest(F.lit(0.0), F.least(F.lit(float(most)), left)).alias("rate"), rest.alias("size"), F.concat(
                state["done"], F.array(F.struct(doc["doc_id"].alias("doc_id"), doc["size"].alias("size"), copies.alias("extra")))).alias("done"))

        return _let(moved, after)

    return F.aggregate(docs, F.struct(rate.alias("rate"), size.alias("size"), F.array().cast(DONE).alias("done")), step)


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3, seed: int = 11) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, source, text).

    Returns doc_id, source, size (words of the text), source_size, target (of
    its source), copies and taken (copies times size). Each source's taken
    words miss its target by about one short document, or by part of a long one
    that all shorter ones together can't make up for. A document gets target /
    source_size copies on average over the seeds, and never more than ``most``. The same table gives the same mix. Null
    texts have size 0; documents without words follow their source's rate. A
    null source is a source of its own, and sources without words have target
    0. doc_id is what tells documents apart.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")).checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most).checkpoint()
    known = targets.withColumnRenamed("source", "_source")
    rows = sized.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    is_long = F.col("size") * LONG_SHARE > F.col("source_size")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    long_docs = (rows.filter(is_long).groupBy("source", "source_size", "target")
                 .agg(F.sort_array(F.collect_list(F.struct("size", "doc_id")), asc=False).alias("docs"))
                 .withColumn("state", _settle_long(F.col("docs"), rate, F.col("source_size").cast("double"), most, seed))
                 .select("source", "source_size", "target", "state").checkpoint())
    rates = (known.join(long_docs.select(F.col("source").alias("_s"), "state"), F.col("_source").eqNullSafe(F.col("_s")), "left")
             .select("_source", F.coalesce("state.rate", rate).alias("rate")))
    short = (rows.filter(~is_long).join(rates, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("whole", F.floor("rate")).withColumn("open", F.col("rate") - F.col("whole")))
    keys = ["source", "source_size", "target", "whole"]
    empty = short.filter("size = 0").select(*keys, "doc_id", "size", F.round("open").cast("int").alias("extra"))
    level = short.filter("size > 0").select(*keys, "doc_id", "size", "open")

    buckets = -(-(level.groupBy("source").count().agg(F.max("count")).first()[0] or 0) // BUCKET)
    done = [empty, long_docs.select("source", "source_size", "target", F.lit(0).cast("long").alias("whole"), F.inline("state.done"))]
    while buckets:
        folded = (level.groupBy(*keys, F.pmod(F.xxhash64(F.lit(seed + buckets), "doc_id"), F.lit(buckets)).alias("bucket"))
                  .agg(F.sort_array(F.collect_list(F.struct("doc_id", "size", "open"))).alias("docs"))
                  .select(*keys, _settle(F.col("docs"), seed + buckets).alias("state")).checkpoint())
        done.append(folded.select(*keys, F.inline("state.done")))
        level = folded.select(*keys, "state.last.*")
        buckets = -(-buckets // BUCKET) if buckets > 1 else 0
    # one open document of each source is left: a last draw settles it
    done.append(level.select(*keys, "doc_id", "size", (_uniform(F.lit(seed), "doc_id") < F.col("open")).cast("int").alias("extra")))
    result = done[0]
    for part in done[1:]:
        result = result.union(part)
    copies = (F.col("whole") + F.col("extra")).cast("int")
    return result.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
