import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.llm.piece_encoding import PieceEncoder, encode_pieces
from tests.llm.texts import ODD_TEXTS

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(MODEL)


@settings(max_examples=400, deadline=None)
@given(text=st.one_of(st.text(), st.text(alphabet="abdeinorst ▁.,'-%\n", max_size=300), st.text(alphabet=" a.", max_size=80)))
def test_same_ids_as_the_library(encoder, text):
    assert encoder.encode(text) == encoder.library.encode(text, add_eos=True)


def test_table_of_texts(spark, encoder):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD_TEXTS)] * 2, "doc_id long, text string, n_tokens int")
    got = encode_pieces(docs, MODEL).collect()
    assert len(got) == 2 * len(ODD_TEXTS)
    for row in got:
        ids = encoder.library.encode(ODD_TEXTS[row.doc_id] or "", add_eos=True)
        assert row.token_ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded == encoder.library.decode(ids)
        assert row.decoded_sha256 == hashlib.sha256(row.decoded.encode()).hexdigest()
    assert encode_pieces(docs.limit(0), MODEL).count() == 0
