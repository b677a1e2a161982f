"""Vectorised handling of the words of whole Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What counts as white space between words: blank and the controls 9 to 13.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Words of every text as (offsets per text, word numbers, distinct words).

    A null text has no words. ``word numbers`` index ``distinct words``.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    # splitting "" or outer blanks leaves empty strings, which are no words
    words = lists.flatten()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    if not real.all():
        before = np.concatenate([[0], np.cumsum(real)])
        offsets = before[offsets]
        words = words.filter(pa.array(real))
    encoded = words.dictionary_encode()
    return offsets, encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary


def text_batches(batch: pa.RecordBatch, characters: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most so many bytes of ``text`` each, or one longer row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = int(ends[start - 1]) if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + characters, "right")))
        yield batch.slice(start, end - start)
        start = end


def gather_lists(offsets: np.ndarray, values: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate lists ``picks`` of a ragged table: (their lengths, their values)."""
    lengths = (offsets[1:] - offsets[:-1])[picks]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    within = np.arange(total) - np.repeat(ends - lengths, lengths)
    return lengths, values[np.repeat(offsets[:-1][picks], lengths) + within]


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each span of ``offsets``; 0 for empty spans."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]
