"""Token ids in length-delimited binary record files with a separate offset index.

Each record of a data file is

    length    8 bytes, little endian: bytes of the payload
    check     4 bytes: masked CRC-32 of the length field
    payload   one byte with the width of an id, 2 or 4 bytes, whichever is enough
              for all ids of the document, then the ids as little-endian integers
    check     4 bytes: masked CRC-32 of the payload

A masked checksum is the CRC rotated right by 15 bits plus a constant, so that
a checksum over data which itself holds checksums stays useful.

The index is a Parquet table with one row per record (document id, file,
offset, length). It is what makes a data file part of the data set: a task
writes its file under a name of its own attempt, and only the attempt that
Spark commits has its rows in the index. Lost executors or repeated attempts
leave files that nothing refers to. Readers that want a random order shuffle
the index and read single records by offset.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.word_lists import gather_lists, split_words, sums_between
from sluice.session import ship_package
from sluice.sources.files import filesystem

MASK_DELTA = 0xA282EAD8
HEADER = struct.Struct("<QI")
CHECK = struct.Struct("<I")
# Words whose ids a worker remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 400_000
# Neighbouring records are read together up to so many bytes.
READ_BYTES = 32 << 20

INDEX_SCHEMA = ("doc_id long, file string, file_no int, offset long, length long, "
                "tokens_before long, n_tokens long")


def masked_crc(data) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def serialize(ids: np.ndarray) -> bytes:
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    return bytes([width]) + ids.astype(f"<u{width}").tobytes()


def deserialize(payload) -> np.ndarray:
    """The ids as unsigned 32-bit integers."""
    return np.frombuffer(payload, f"<u{payload[0]}", offset=1).astype("<u4")


def frame(payload: bytes) -> bytes:
    """One record: length, its check, payload, its check."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, CHECK.pack(masked_crc(length)), payload, CHECK.pack(masked_crc(payload))))


def unframe(record) -> bytes:
    """The payload of one record; ValueError if a length or checksum is wrong."""
    length, check = HEADER.unpack_from(record)
    if masked_crc(record[:8]) != check or len(record) != length + HEADER.size + CHECK.size:
        raise ValueError("damaged record length")
    payload = record[HEADER.size:HEADER.size + length]
    if masked_crc(payload) != CHECK.unpack_from(record, HEADER.size + length)[0]:
        raise ValueError("damaged record payload")
    return payload


class WordTokenizer:
    """Encodes batches of texts with a tokenizer file that drops white space.

    Such a tokenizer never joins text across white space, so each distinct
    word is encoded once and remembered. Words of Latin letters are one
    pre-token and go straight to the library's BPE model; every other word
    goes through the library's whole pipeline.
    """

    # Latin letters that lower-case one to one, with optional marks behind them
    PLAIN = r"([a-zß-öø-ÿ]+)([.,;:!?]*)"

    def __init__(self, path: str):
        import re

        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.plain = re.compile(self.PLAIN)
        self.known: dict[str, tuple[int, ...]] = {}
        self.stems: dict[str, tuple[int, ...]] = {}
        # byte-level alphabet: bytes without a printable character of their own are shifted past 255
        odd = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]
        self.byte_letters = {b: 256 + i for i, b in enumerate(odd)}

    def _part(self, part: str, letters: bool) -> tuple[int, ...]:
        ids = self.stems.get(part)
        if ids is None:
            if letters:
                spelled = part if part.isascii() else part.encode().decode("latin-1").translate(self.byte_letters)
                ids = tuple(t.id for t in self.model.tokenize(spelled))
            else:
                ids = tuple(self.tokenizer.encode(part, add_special_tokens=False).ids)
            self.stems[part] = ids
        return ids

    def word_ids(self, words: list[str]) -> list[tuple[int, ...]]:
        if len(self.known) + len(self.stems) > REMEMBERED_WORDS:
            self.known, self.stems = {}, {}
        out, other = [()] * len(words), []
        for i, word in enumerate(words):
            m = self.plain.fullmatch(word.lower())
            if m:
                out[i] = self._part(m[1], True) + self._part(m[2], False) if m[2] else self._part(m[1], True)
            elif (ids := self.known.get(word)) is not None:
                out[i] = ids
            else:
                other.append(i)
        if other:
            encoded = self.tokenizer.encode_batch_fast([words[i] for i in other], add_special_tokens=False)
            for i, e in zip(other, encoded):
                out[i] = self.known[words[i]] = tuple(e.ids)
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and each text's number of ids."""
        offsets, numbers, words = split_words(texts)
        ids = self.word_ids(words.to_pylist())
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        starts = np.concatenate([[0], np.cumsum(lengths)])
        flat = np.fromiter((i for word in ids for i in word), np.uint32, int(starts[-1]))
        counts, values = gather_lists(starts, flat, numbers)
        return values, sums_between(counts, offsets)


def write_token_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) and write record files in ascending doc_id order.

    ``folder`` is a shared folder; data files go to ``folder/data`` and the
    index to ``folder/index``, which is returned as a DataFrame. A null text
    counts as empty and gets the end id alone. A null doc_id sorts first;
    rows with one doc_id are all written, in an order that their texts fix.
    An empty table gives an empty index.
    """
    ship_package(docs.sparkSession)
    data = f"{folder}/data"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, out = None, None
        number = TaskContext.get().partitionId()
        path = f"{data}/{number:06d}-{uuid.uuid4().hex}.records"
        offset = before = 0
        try:
            for batch in batches:
                if not batch.num_rows:
                    continue
                if out is None:
                    tokenizer = WordTokenizer(tokenizer_path)
                    fs, place = filesystem(path)
                    fs.create_dir(place.rpartition("/")[0], recursive=True)
                    out = fs.open_output_stream(place, compression=None)
                ids, counts = tokenizer.encode(batch.column("text"))
                ends = np.cumsum(counts)
                rows = []
                for doc, end, n in zip(batch.column("doc_id").to_pylist(), ends.tolist(), counts.tolist()):
                    record = frame(serialize(np.append(ids[end - n:end], np.uint32(end_id))))
                    out.write(record)
                    rows.append((doc, offset, len(record), before, n + 1))
                    offset += len(record)
                    before += n + 1
                cols = list(zip(*rows))
                size = len(rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cols[0], pa.int64()), pa.array([path] * size), pa.array([number] * size, pa.int32()),
                     *(pa.array(c, pa.int64()) for c in cols[1:])],
                    names=["doc_id", "file", "file_no", "offset", "length", "tokens_before", "n_tokens"])
        finally:
            if out is not None:
                out.close()

    tie = F.xxhash64("text")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
     .mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index"))
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def _records(fs, place: str, offsets: list[int], lengths: list[int]) -> Iterator[bytes]:
    """Records at the given offsets of one file; neighbours come with one read."""
    with fs.open_input_file(place) as f:
        i = 0
        while i < len(offsets):
            j, end = i + 1, offsets[i] + lengths[i]
            while j < len(offsets) and offsets[j] == end and end + lengths[j] - offsets[i] <= READ_BYTES:
                end += lengths[j]
                j += 1
            block = memoryview(f.read_at(end - offsets[i], offsets[i]))
            for k in range(i, j):
                at = offsets[k] - offsets[i]
                yield block[at:at + lengths[k]]
            i = j


def read_token_records(index: DataFrame, with_ids: bool = True) -> DataFrame:
    """Read every record that ``index`` names.

    Returns doc_id, start (ids of all documents before it in the data set),
    n_tokens, ids_crc32 (unsigned, over the
    ids as little-endian unsigned 32-bit integers) and, unless
    ``with_ids`` is false, token_ids. A damaged record raises ValueError.
    """
    ship_package(index.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = batch.column("file").to_pylist()
            offsets, lengths = batch.column("offset").to_pylist(), batch.column("length").to_pylist()
            crcs, sequences, i = [], [], 0
            while i < len(files):
                j = i + 1
                while j < len(files) and files[j] == files[i]:
                    j += 1
                fs, place = filesystem(files[i])
                for record in _records(fs, place, offsets[i:j], lengths[i:j]):
                    sequences.append(deserialize(unframe(record)))
                    crcs.append(zlib.crc32(sequences[-1]))
                i = j
            sizes = np.array([len(s) for s in sequences], np.int64)
            columns = {"doc_id": batch.column("doc_id"), "file_no": batch.column("file_no"),
                       "tokens_before": batch.column("tokens_before"), "n_tokens": pa.array(sizes),
                       "ids_crc32": pa.array(crcs, pa.int64())}
            if with_ids:
                values = np.concatenate([np.empty(0, "<u4"), *sequences]).astype(np.int64)
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                columns["token_ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
            yield pa.RecordBatch.from_pydict(columns)

    # one row per data file, so both the window and the broadcast are small
    files = index.groupBy("file_no").agg(F.sum("n_tokens").alias("_n"))
    bases = files.select("file_no", (F.sum("_n").over(Window.orderBy("file_no")) - F.col("_n")).alias("_base"))
    rows = index.mapInArrow(read, "doc_id long, file_no int, tokens_before long, n_tokens long, ids_crc32 long"
                                  + (", token_ids array<long>" if with_ids else ""))
    return (rows.join(F.broadcast(bases), "file_no")
            .withColumn("start", F.col("_base") + F.col("tokens_before"))
            .select("doc_id", "start", "n_tokens", "ids_crc32", *(["token_ids"] if with_ids else [])))
