"""Removal of repeated and nearly repeated lines across documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import union_find
from sluice.llm.scratch import Scratch
from sluice.llm.similar_sets import Similarity, character_shingles, similar_components


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def without_near_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Keep one line of each group of similar lines in the whole table.

    ``docs`` has doc_id, text and any other columns, which stay as they are.
    Lines are similar if their runs of seven characters overlap by at least
    ``percent`` of the union; groups are what such links connect. The line that
    comes first by doc_id and place stays. Two more columns follow: n_lines
    and n_removed (existing columns of these names are replaced). Blank lines
    always stay; null texts stay null. Equal rows get equal texts.

    64 hash minima in 16 bands leave out a pair at exactly 80 % with
    probability 2e-4 and one at 90 % with 7e-8. Lines are told apart by two
    64-bit hashes of their text.
    """
    # line ids and places are narrow, so texts themselves are shuffled only once, at the end
    places = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(_lines(F.col("text"))).alias("line_no", "line"))
    lines = places.filter(F.length(F.trim("line")) > 0).withColumn("id", F.xxhash64("line"))
    check = lambda line: F.xxhash64(F.lit(1), line)
    how = Similarity(character_shingles(7), rows=4, bands=16, percent=percent)
    similar = similar_components(lines.select("id", F.col("line").alias("text")), how, union_find, once=True)
    # a line joins a component only if both of its hashes are those of the text compared
    linked = similar.components.join(similar.texts.select("id", check(F.col("text")).alias("check")), "id")

    place = F.struct("doc_id", "version", "line_no")
    found = Scratch(docs.sparkSession, "near-lines").save("places", lines.select("id", check(F.col("line")).alias("check"), place.alias("place"))
            .join(linked, ["id", "check"], "left")
            .select(F.coalesce("component", "id").alias("component"), F.when(F.col("component").isNull(), F.col("check")).otherwise(0).alias("alone"), "place"))
    firsts = (found.groupBy("component", "alone").agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .filter("n > 1").drop("n"))
    removed = (found.join(firsts, ["component", "alone"]).filter("place != first").groupBy("place.doc_id", "place.version")
               .agg(F.collect_set("place.line_no").alias("removed")))

    all_lines = F.col("_lines")  # a column of its own, so that a text is split once and not again for each line
    numbers = F.sequence(F.lit(0), F.size(all_lines) - 1)
    n_removed = F.coalesce(F.size("removed"), F.lit(0))
    kept = F.array_join(F.transform(F.array_except(numbers, "removed"), lambda i: F.get(all_lines, i)), "\n")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_version"))
    joined = rows.join(removed, rows._id.eqNullSafe(removed.doc_id) & (rows._version == removed.version), "left")
    joined = joined.withColumn("_lines", _lines(F.col("row.text")))
    others = [F.col(f"row.`{c}`") if c != "text" else F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(kept).alias("text")
              for c in docs.columns if c not in ("n_lines", "n_removed")]
    return joined.select(*others, F.size(all_lines).alias("n_lines"), F.greatest(n_removed, F.lit(0)).alias("n_removed"))
