"""Byte-pair encoding with a SentencePiece model through a table of prefixes.

Merging pairs one by one is what defines the encoding; this module gets the
same ids without merging. Every prefix of a text has an encoding of its own,
and that encoding has one last token. A token that ends at some position can
be the last one only if it fits behind the last token of the prefix before it:
two tokens fit if encoding their joined text gives back the two. So one walk
over an Aho-Corasick automaton's matches fills a table with each prefix's last
token, and the ids are read off the table from the end backwards. The work
grows with the length of the text, however long it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from sluice.session import limit_text_batches, ship_package

SPACE = "▁"  # stands for a blank inside pieces
LETTER = r"[^\W\d_¹²³]"
MARKS = ".,;:!?)'\"-%*$&#\n"
# Text parts and token pairs that a worker remembers; beyond it, those not
# seen for a while go first.
REMEMBERED_PARTS = 300_000
REMEMBERED_PAIRS = 1_000_000


class PieceEncoder:
    """Encodes like the library for merge models without a normalisation map."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.library = lib = SentencePieceProcessor(model_file=path)
        ids = range(lib.vocab_size())
        self.end_id = lib.eos_id()
        self.bytes = {int(lib.id_to_piece(i)[3:5], 16): i for i in ids if lib.is_byte(i)}
        self.pieces = {lib.id_to_piece(i): i for i in ids
                       if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))}
        self.scores = {piece: lib.get_score(i) for piece, i in self.pieces.items()}
        self.texts = {i: piece for piece, i in self.pieces.items()}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.pieces.items():
            if self.merged(piece) == [piece]:  # others never come out of merging
                self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            raise ValueError("the model has pieces that run across words")
        # No piece goes on from a letter to these marks, so a text can be parted there for good.
        joined = {piece[i] for piece in self.pieces for i in range(1, len(piece)) if re.match(LETTER, piece[i - 1])}
        marks = re.escape("".join(m for m in MARKS if m not in joined))
        self.parts = re.compile(f"{SPACE}*{LETTER}+(?![^{SPACE}{marks}])|{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.decimals = [str(i) for i in ids]

    def merged(self, text: str) -> list[str]:
        """Plain merging, best score first and leftmost among equals; for short texts only."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fit(self, left: int, right: int) -> bool:
        """Whether token ``right`` can follow ``left``; remembered for the next time."""
        a, b = self.texts[left], self.texts[right]
        fit = self.fits[left, right] = self.merged(a + b) == [a, b]
        return fit

    def run(self, text: str) -> list[int]:
        """Ids of a text whose characters are all pieces."""
        last, starts, fits = [-1] * len(text), [0] * len(text), self.fits
        for end, (length, token) in self.automaton.iter(text):
            if last[end] >= 0:
                continue
            before = end - length
            if before >= 0:
                left = last[before]
                fit = fits.get((left, token))
                if not (self.fit(left, token) if fit is None else fit):
                    continue
            last[end], starts[end] = token, before
        ids, at = [], len(text) - 1
        while at >= 0:
            ids.append(last[at])
            at = starts[at]
        return ids[::-1]

    def part_ids(self, part: str) -> list[int]:
        """Ids of one part; characters without a piece become bytes."""
        pieces, ids, start = self.pieces, [], 0
        for i, char in enumerate(part):
            if char not in pieces:
                ids += self.run(part[start:i]) if i > start else []
                ids += [self.bytes[b] for b in char.encode()]
                start = i + 1
        return ids + (self.run(part[start:]) if start < len(part) else [])

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text with the end id."""
        ids: list[int] = []
        if text:
            known = self.known
            for part in self.parts.findall(SPACE + text.replace(" ", SPACE)):
                found = known.get(part)
                if found is None:
                    found = self.older.get(part) or tuple(self.part_ids(part))
                    if len(part) < 100:
                        known[part] = found
                ids += found
            if len(known) > REMEMBERED_PARTS:
                self.known, self.older = {}, known
            if len(self.fits) > REMEMBERED_PAIRS:
                self.fits.clear()
        ids.append(self.end_id)
        return ids

    def spelled(self, ids: list[int]) -> str:
        """The ids as decimals joined by one blank."""
        return " ".join(map(self.decimals.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


def encode_pieces(docs: DataFrame, model_path: str, with_ids: bool = True) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) with an end id, and decode the ids again.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one
    blank), decoded_sha256 (of the decoded text in UTF-8) and, unless
    ``with_ids`` is false, token_ids and decoded. A null text counts as empty
    and gives the end id alone; repeated rows each give a row. No shuffle is
    needed: every text is encoded where it is read.
    """
    ship_package(docs.sparkSession)
    limit_text_batches(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or PieceEncoder(model_path)
            counts, ids_sha, text_sha, all_ids, decoded = [], [], [], [], []
            for text in batch.column("text"):
                ids = encoder.encode(text.as_py())
                back = encoder.decode(ids)
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(encoder.spelled(ids).encode()).hexdigest())
                text_sha.append(hashlib.sha256(back.encode()).hexdigest())
                if with_ids:
                    all_ids.append(ids)
                    decoded.append(back)
            columns = {"doc_id": batch.column("doc_id"), "n_tokens": pa.array(counts, pa.int64()),
                       "ids_sha256": pa.array(ids_sha, pa.string()), "decoded_sha256": pa.array(text_sha, pa.string())}
            if with_ids:
                columns |= {"token_ids": pa.array(all_ids, pa.list_(pa.int32())), "decoded": pa.array(decoded, pa.string())}
            yield pa.RecordBatch.from_pydict(columns)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
                + (", token_ids array<int>, decoded string" if with_ids else ""))
