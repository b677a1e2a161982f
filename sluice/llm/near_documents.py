"""Near-duplicate documents by MinHash over word shingles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.similar_sets import Similarity, similar_components, word_shingles


def near_duplicate_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets overlap by at least ``percent`` of their union.

    ``docs`` has doc_id and text. Returns one row per row of ``docs``: doc_id,
    n_shingles, component_id (smallest doc_id that links reach) and kept (true
    for that one). 200 hash minima in 40 bands leave a pair at exactly 80 % out
    with probability 1.3e-7; links are confirmed on the full sets. Null or
    blank texts have an empty set and stay alone, as do rows without doc_id,
    whose component is null. Rows with one doc_id count as one document.
    """
    how = Similarity(word_shingles(width), rows=5, bands=40, percent=percent)
    sizes, components, _ = similar_components(docs.select(F.col("doc_id").alias("id"), "text"), how)
    component = F.coalesce("component", "id")
    return (sizes.join(components, "id", "left")
            .select(F.col("id").alias("doc_id"), F.col("n_elements").cast("long").alias("n_shingles"),
                    component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))
