"""Ranked search for texts by the words that they share, with exact top lists.

Each block of documents keeps one list per query term, sorted by impact, that is
by what the term adds to a document's score. A query reads its terms' lists from
the top down. Every document met is looked up in the query's other lists at
once (direct access), which gives its whole score and its position in each
list. The best position of a list is the end of its unbroken run of positions
seen so far, no matter how they were seen. No document still unseen can score
more than the sum of the impacts at the best positions. Once that sum is
strictly below the k-th best score, the search of the block ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.word_lists import split_words, text_batches
from sluice.session import ship_package

PIECE = 8_000_000  # bytes of text parted into terms at a time
ITEM_CHARACTERS = 8_000_000  # text of the queries that share one pass over the documents
TABLE_TERMS = 2_048  # terms whose positions are looked up in one table
FIRST_STEP = 16  # list entries read at first; each further step doubles it
MERGE_GROUPS = 256  # groups in which the lists of all tasks merge at first

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z change case.
_SPELLING = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
_SPELLING[65:91] += 32


def split_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Terms of every text: (offsets per text, term numbers, distinct terms)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if data is None:
        return split_words(texts)
    spelled = pa.py_buffer(_SPELLING[np.frombuffer(data, np.uint8)])
    return split_words(pa.LargeStringArray.from_buffers(len(texts), offsets, spelled, offset=texts.offset))


def _postings(vocabulary: pa.Array):
    """Per document its number of terms, and which terms of the vocabulary it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_batches(whole, PIECE)):
            offsets, numbers, terms = split_terms(batch.column("text"))
            known = pc.fill_null(pc.index_in(terms, value_set=vocabulary.cast(terms.type)), -1).to_numpy(zero_copy_only=False)
            number = known[numbers] if len(known) else numbers
            of = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            width = max(1, len(vocabulary))
            keys, times = np.unique(of[number >= 0] * width + number[number >= 0], return_counts=True)
            of, number = np.divmod(keys, width)
            ends = pa.array(np.searchsorted(of, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(ends, pa.array(number.astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))], names=["doc_id", "n", "terms", "times"])

    return count


class ImpactLists:
    """Postings of one block of documents as lists by falling impact, with direct access."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int, n_terms: int):
        order = np.lexsort((-impact, term))
        self.doc, self.impact, self.n_docs = doc[order], impact[order], n_docs
        self.bounds = np.searchsorted(term[order], np.arange(n_terms + 1))

    def open_table(self, terms: np.ndarray) -> None:
        """Make positions in the lists of ``terms`` accessible by document."""
        self.row = {t: i for i, t in enumerate(terms.tolist())}
        self.table = np.full((len(terms), self.n_docs), -1, np.int32)
        for i, t in enumerate(terms.tolist()):
            start, end = self.bounds[t:t + 2]
            self.table[i, self.doc[start:end]] = np.arange(end - start)

    def search(self, terms: np.ndarray, ids: np.ndarray, k: int, best: tuple) -> tuple:
        """The k best (scores, ids) of this block and of the list ``best`` together."""
        starts, lengths = self.bounds[terms], self.bounds[terms + 1] - self.bounds[terms]
        terms, starts, lengths = terms[lengths > 0], starts[lengths > 0], lengths[lengths > 0]
        if not len(terms):
            return best
        rows = np.array([self.row[t] for t in terms.tolist()])
        met = np.zeros(self.n_docs, bool)
        seen = np.zeros((len(terms), int(lengths.max()) + 1), bool)
        lists = np.arange(len(terms))
        depth, step = 0, FIRST_STEP
        while depth < lengths.max():
            # sorted access to the next entries of each list
            new = np.concatenate([self.doc[s + depth:s + min(depth + step, n)] for s, n in zip(starts.tolist(), lengths.tolist())])
            fresh = np.zeros(self.n_docs, bool)
            fresh[new] = True
            new = np.flatnonzero(fresh & ~met)
            met[new] = True
            # direct access to their places in all lists
            at = self.table[rows[:, None], new]
            held = at >= 0
            scores = np.where(held, self.impact[starts[:, None] + at], 0).sum(axis=0)
            seen[np.nonzero(held)[0], at[held]] = True
            least = best[0][-1] if len(best[0]) == k else 1
            good = scores >= least
            if good.any():
                values, hits = np.concatenate([best[0], scores[good]]), np.concatenate([best[1], ids[new[good]]])
                order = np.lexsort((hits, -values))[:k]
                best = values[order], hits[order]
            unbroken = seen.argmin(axis=1)
            limit = self.impact[starts + unbroken - 1][unbroken < lengths].sum()
            if len(best[0]) == k and limit < best[0][-1]:
                break
            depth, step = depth + step, 2 * step
        return best


def _term_tables(items: list[np.ndarray]) -> Iterator[tuple[np.ndarray, list[int]]]:
    """Groups of items with so few terms together that one table holds them (or single items)."""
    terms: set[int] = set()
    group: list[int] = []
    for i, own in enumerate(items):
        if group and len(terms | set(own.tolist())) > TABLE_TERMS:
            yield np.array(sorted(terms)), group
            terms, group = set(), []
        terms |= set(own.tolist())
        group.append(i)
    if group:
        yield np.array(sorted(terms), np.int64), group


def _search(items: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    tables = list(_term_tables(items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # what earlier blocks of this task found raises the bar for the later ones
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(items)
        for batch in batches:
            ends = batch.column("terms").offsets.to_numpy()
            of = np.repeat(np.arange(batch.num_rows), np.diff(ends))
            term, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            length = 100 - 90 + 90 * batch.column("n").to_numpy() * n_docs // n_terms
            impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[of]))
            lists = ImpactLists(of, term, impact, batch.num_rows, len(weights))
            ids = batch.column("doc_id").to_numpy()
            for terms, group in tables:
                lists.open_table(terms)
                for i in group:
                    best[i] = lists.search(items[i], ids, k, best[i])
        item = np.repeat(np.arange(len(items)), [len(b[0]) for b in best])
        score, doc = (np.concatenate([np.empty(0, np.int64), *(b[i] for b in best)]) for i in (0, 1))
        part = np.full(len(item), TaskContext.get().partitionId() % MERGE_GROUPS)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (item, part, doc, score)], names=["item", "part", "doc_id", "score"])

    return search


def _item_blocks(items: DataFrame) -> Iterator[list]:
    """The queries in blocks of bounded size."""
    block, size = [], 0
    for row in items.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator():
        if block and size + len(row.text or "") > ITEM_CHARACTERS:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row.text or "")
    yield block


def search_documents(docs: DataFrame, items: DataFrame, k: int, folder: str) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that match each text of ``items`` (item_id, text) best.

    A document's score sums w * (10^9 tf div (1000 tf + 8 m)) over the item's
    distinct terms, in whole numbers: tf counts the term in the document, w is
    floor(1000 ln((2N + 2) / (2 df + 1))) and m is 10 + 90 times the document's
    length over the mean one. Returns item_id, rank (from 1), doc_id and score,
    equal scores by ascending doc_id; scores of 0 are left out.

    Null texts have no terms. Rows without doc_id count in N, df and the mean
    length but are not listed. Other rows count each, repeated or not, and so
    do items, of which only equal rows count once. Every 8 MB of items take one
    more pass over the documents; ``folder`` is a new shared folder for what the passes note.
    """
    spark = docs.sparkSession
    ship_package(spark)
    found = None
    for number, block in enumerate(_item_blocks(items)):
        offsets, numbers, vocabulary = split_terms(pa.array([r.text for r in block], pa.string()))
        wanted = [np.unique(numbers[s:e]).astype(np.int64) for s, e in zip(offsets, offsets[1:])]
        path = f"{folder}/{number}"
        (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
         .mapInArrow(_postings(vocabulary), "doc_id long, n long, terms array<int>, times array<int>")
         .filter("n > 0").write.parquet(path))
        postings = spark.read.parquet(path)
        n_docs, n_terms = postings.agg(F.count("*"), F.sum("n")).first()
        weights = np.zeros(len(vocabulary), np.int64)
        for term, df in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the items' terms
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        wanted = [w[weights[w] > 0] for w in wanted]
        best = postings.filter("doc_id is not null").mapInArrow(
            _search(wanted, weights, n_docs, n_terms or 1, k), "item long, part long, doc_id long, score long")
        for keys in (["item", "part"], ["item"]):
            order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
            best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(block)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        best = best.join(names, "item").select("item_id", "rank", "doc_id", "score")
        found = best if found is None else found.union(best)
    return found
