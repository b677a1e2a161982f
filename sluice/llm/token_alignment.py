"""Alignment of two tokenizers' tokens over the same bytes.

Both token sequences of a text cover the same bytes, so each token has a byte
range. Where a token of either tokenizer ends at one byte, the text can be cut
without parting a token. The cuts are found by divide and conquer: bisect for a
shared end near the middle of an interval, then go on with both halves; an
interval without a shared end is a group. All intervals of a block of documents
take each step together.

How often two ids meet is counted over the whole corpus. Blocks of documents
number their own id pairs, so that only each block's list of pairs is shuffled
to be counted, and not the pairs of every document.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.word_lists import sums_between, text_batches
from sluice.session import ship_package

BLOCK_CHARACTERS = 3_000_000  # text of one block, or one longer document
# How byte-level BPE vocabularies of this kind part a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Byte-level BPE from a tokenizer file; special tokens' strings are plain text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        # printable bytes stand for themselves, the others for characters from 256 on
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
        ranks = {bytes(map(letters.__getitem__, entry)): i for entry, i in model["vocab"].items() if all(c in letters for c in entry)}
        parts = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        merged = [model["vocab"][a + b] for a, b in parts]
        if merged != sorted(merged):
            raise ValueError("ids must follow the order of merges")
        made = set(merged)
        self.encoding = tiktoken.Encoding("from file", pat_str=WORDS, special_tokens={},
                                          mergeable_ranks={b: i for b, i in ranks.items() if len(b) == 1 or i in made})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for b, i in ranks.items():
            self.bytes[i] = b

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(text)


class PieceTokenizer:
    """A SentencePiece model, which puts a blank before the text by itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        self.bytes = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
                      for i, piece in ((i, model.id_to_piece(i)) for i in range(model.vocab_size()))]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


def _cuts(a_ends: np.ndarray, b_ends: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each span the tokens (of A, of B) that share an end near its middle; -1 if none do."""
    first_a, end_a = spans[0], spans[1]
    cut_a = np.full(len(first_a), -1)
    cut_b = cut_a.copy()
    middle = (first_a + end_a - 1) // 2
    for start, stop in ((middle, end_a - 1), (first_a, middle)):
        open_ = np.flatnonzero(cut_a < 0)
        at = start[open_]
        while True:
            inside = at < stop[open_]
            open_, at = open_[inside], at[inside]
            if not len(open_):
                break
            b = np.searchsorted(b_ends, a_ends[at])
            hit = b_ends[b] == a_ends[at]
            cut_a[open_[hit]], cut_b[open_[hit]] = at[hit], b[hit]
            # otherwise leap to the first end of A that is not before that end of B
            open_, at = open_[~hit], np.searchsorted(a_ends, b_ends[b[~hit]])
    return cut_a, cut_b


def token_groups(a_ends: np.ndarray, b_ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Split spans at all shared ends.

    ``a_ends`` and ``b_ends`` are ascending byte offsets. A span is a column
    (first A token, one past the last, first B token, one past the last) whose
    outer ends are shared. Returns the spans of all groups, in order.
    """
    groups = []
    while spans.shape[1]:
        whole = (spans[1] - spans[0] == 1) | (spans[3] - spans[2] == 1)
        groups.append(spans[:, whole])
        spans = spans[:, ~whole]
        a, b = _cuts(a_ends, b_ends, spans)
        groups.append(spans[:, a < 0])
        spans, a, b = spans[:, a >= 0], a[a >= 0] + 1, b[a >= 0] + 1
        left, right = np.array([spans[0], a, spans[2], b]), np.array([a, spans[1], b, spans[3]])
        spans = np.stack([left, right], axis=2).reshape(4, -1)
    found = np.concatenate(groups, axis=1) if groups else spans
    return found[:, np.argsort(found[0])]


def _pack(numbers: np.ndarray, times: np.ndarray) -> bytes:
    """Ascending pair numbers (as steps) and how often each occurs, in as few bytes as fit all."""
    both = np.concatenate([np.diff(numbers, prepend=0), times])
    width = 1 if both.max(initial=0) < 1 << 8 else 2 if both.max() < 1 << 16 else 4
    return bytes([width]) + both.astype(f"<u{width}").tobytes()


def _unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.int64)
    return np.cumsum(both[:len(both) // 2]), both[len(both) // 2:]


class Aligner:
    """Aligns blocks of texts; one per task."""

    def __init__(self, byte_path: str, piece_path: str):
        self.a, self.b = ByteTokenizer(byte_path), PieceTokenizer(piece_path)
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in t.bytes]) for t in (self.a, self.b))
        a_names, b_names = ([b"%d" % i for i in range(len(t.bytes))] for t in (self.a, self.b))
        # ids as decimals with what follows them: "," in a group, "|" between its sides, ";" after it
        self.spelled = ([n + b"," for n in a_names] + [n + b"|" for n in a_names] + [n + b"," for n in b_names]
                        + [n + b";" for n in b_names])

    def tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both, or none where their bytes are not those of the text behind a blank."""
        if not text:
            return [], []
        a, b, whole = self.a.encode(" " + text), self.b.encode(text), b" " + text.encode()
        if b"".join(map(self.a.bytes.__getitem__, a)) != whole or b"".join(map(self.b.bytes.__getitem__, b)) != whole:
            return [], []
        return a, b

    def block(self, texts: pa.Array) -> dict:
        """Columns per text, and the block's distinct id pairs with the number of texts that hold each."""
        found = [tuple(np.array(x, np.int64) for x in self.tokens(t.as_py())) for t in texts]
        n_a, n_b = (np.array([len(f[i]) for f in found], np.int64) for i in (0, 1))
        a, b = (np.concatenate([np.empty(0, np.int64), *(f[i] for f in found)]) for i in (0, 1))
        del found
        to_a, to_b = (np.concatenate([[0], np.cumsum(n)]) for n in (n_a, n_b))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        full = n_a > 0
        first_a, end_a, first_b, end_b = token_groups(
            a_ends, b_ends, np.array([to_a[:-1][full], to_a[1:][full], to_b[:-1][full], to_b[1:][full]]))

        # spell the groups: A's tokens move behind B's of earlier groups, B's behind A's of their own
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[end_a - 1] = last_b[end_b - 1] = 1
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + np.repeat(first_b, end_a - first_a)] = a + last_a * len(self.a_sizes)
        codes[np.arange(len(b)) + np.repeat(end_a, end_b - first_b)] = b + last_b * len(self.b_sizes) + 2 * len(self.a_sizes)
        to_both, digests = to_a + to_b, []
        for start, end in zip(to_both.tolist(), to_both[1:].tolist()):
            spelled = b"".join(map(self.spelled.__getitem__, codes[start:end].tolist()))[:-1]
            digests.append(hashlib.sha256(spelled).hexdigest() if spelled else "")
        del codes

        # two tokens overlap in one stretch, which ends where one of them does: one link per distinct end
        alone = np.flatnonzero(last_b == 0)
        ends_b = np.searchsorted(a_ends, b_ends[alone])
        pairs = np.concatenate([a * len(self.b_sizes) + b[np.searchsorted(b_ends, a_ends)], a[ends_b] * len(self.b_sizes) + b[alone]])
        of = np.concatenate([np.repeat(np.arange(len(n_a)), n_a), np.repeat(np.arange(len(n_b)), n_b)[alone]])
        distinct, numbers = np.unique(pairs, return_inverse=True)
        keys, times = np.unique(of * max(1, len(distinct)) + numbers, return_counts=True)
        of, numbers = np.divmod(keys, max(1, len(distinct)))
        bounds = np.searchsorted(of, np.arange(len(n_a) + 1))
        n_groups = np.bincount(np.searchsorted(to_a, first_a, "right") - 1, minlength=len(n_a))
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": sums_between(times, bounds), "groups_sha256": digests,
                "links": [_pack(numbers[s:e], times[s:e]) for s, e in zip(bounds, bounds[1:])],
                "pairs": distinct, "held_by": np.bincount(numbers, minlength=len(distinct))}


def _block_totals(docs: pa.Table, totals: pa.Table) -> pa.Table:
    """n_best and count_sum of a block's documents from the corpus-wide counts of its pairs."""
    order = np.argsort(totals.column("at").to_numpy())
    count, best = totals.column("count").to_numpy()[order], totals.column("best").to_numpy()[order]
    n_best, count_sum = [], []
    for links in docs.column("links").to_pylist():
        numbers, times = _unpack(links)
        n_best.append(int(times[best[numbers]].sum()) if len(numbers) else 0)
        count_sum.append(int((times * count[numbers]).sum()) if len(numbers) else 0)
    return (docs.drop_columns(["block", "links"]).append_column("n_best", pa.array(n_best, pa.int64()))
            .append_column("count_sum", pa.array(count_sum, pa.int64())))


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str, folder: str) -> DataFrame:
    """Align the tokens of two tokenizers over every whole text of ``docs`` (doc_id, text).

    ``byte_path`` names a byte-level BPE file (A), which encodes the text behind
    a blank; ``piece_path`` a SentencePiece model (B). ``folder`` is a new
    shared folder for the first pass. Returns per row: doc_id, n_a and n_b
    (tokens), n_groups (between shared ends), n_links (overlapping pairs of
    tokens), n_best (links whose id pair is held by as many rows as any pair
    of that A id), count_sum (rows that hold the pair, summed over the links)
    and groups_sha256 (of ``a1,a2|b1;a3|b2``).

    Texts that are null, empty or not given back by both tokenizers have no
    tokens: zeros and an empty digest. Repeated rows count each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    for path in (byte_path, piece_path):
        spark.sparkContext.addFile(path)
    names = [os.path.basename(path) for path in (byte_path, piece_path)]
    n_pieces = len(PieceTokenizer(piece_path).bytes)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = None, TaskContext.get().partitionId() << 32
        for whole in batches:
            for batch in text_batches(whole, BLOCK_CHARACTERS):
                aligner = aligner or Aligner(*map(SparkFiles.get, names))
                found = aligner.block(batch.column("text"))
                # the block's first row carries its list of pairs
                ends = np.full(batch.num_rows + 1, len(found["pairs"]), np.int32)
                ends[0] = 0
                for name in ("pairs", "held_by"):
                    found[name] = pa.ListArray.from_arrays(pa.array(ends), pa.array(found[name].astype(np.int64)))
                block = pa.array(np.full(batch.num_rows, number))
                number += 1
                yield pa.RecordBatch.from_pydict({"block": block, "doc_id": batch.column("doc_id")} | {k: pa.array(v) for k, v in found.items()})

    columns = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .mapInArrow(align, f"block long, {columns}, links binary, pairs array<long>, held_by array<long>")
     .write.parquet(folder))

    listed = (spark.read.parquet(folder).filter(F.size("pairs") > 0).select("block", F.posexplode(F.arrays_zip("pairs", "held_by")).alias("at", "pair"))
              .select("block", "at", "pair.pairs", "pair.held_by"))
    of_same_a = Window.partitionBy(F.floor(F.col("pairs") / n_pieces))  # at most as many rows as B has ids
    totals = (listed.groupBy("pairs").agg(F.sum("held_by").alias("count"))
              .withColumn("best", F.col("count") == F.max("count").over(of_same_a)))
    return (spark.read.parquet(folder).drop("pairs", "held_by").groupBy("block")
            .cogroup(listed.join(totals, "pairs").select("block", "at", "count", "best").groupBy("block"))
            .applyInArrow(_block_totals, f"{columns}, n_best long, count_sum long"))
