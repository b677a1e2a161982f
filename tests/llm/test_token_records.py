import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sluice.llm.token_records import deserialize, frame, read_token_records, serialize, unframe, write_token_records
from tests.llm.texts import ODD_TEXTS

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_records_match_the_library(spark, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS * 2)] + [(None, "no id", "x"), (3, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string")
    index = write_token_records(docs, str(tmp_path / "set"), TOKENIZER, 2)
    got = read_token_records(index).collect()
    library = Tokenizer.from_file(TOKENIZER)
    want = sorted((-1 if d is None else d, library.encode(t or "", add_special_tokens=False).ids + [2]) for d, t, _ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.token_ids) for r in got) == want
    start = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == start and r.n_tokens == len(r.token_ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.token_ids, "<u4").tobytes())
        start += r.n_tokens
    ids = [-1 if r.doc_id is None else r.doc_id for r in sorted(got, key=lambda r: r.start)]
    assert ids == sorted(ids)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_records(write_token_records(docs, str(tmp_path / "set"), TOKENIZER, 2)).count() == 0


def test_widths():
    for ids in ([], [1, 65535], [65536, 3]):
        assert deserialize(serialize(np.array(ids, np.uint32))).tolist() == ids


def test_damage_is_noticed():
    record = frame(b"payload")
    assert unframe(record) == b"payload"
    for i in range(len(record)):
        with pytest.raises(ValueError):
            unframe(record[:i] + bytes([record[i] ^ 1]) + record[i + 1:])
