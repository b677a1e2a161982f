"""Damaged archives give rows or nothing, never a failed job. All archives are made up and damaged on purpose."""

import io
import zipfile

from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.operators.archives import _member_rows, decode_archive_layers


def _archive(method):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", method) as z:
        z.writestr("lots.shp", b"\x00\x00\x27\x0a" + bytes(200))
        z.writestr("lots.dbf", b"\x03" + bytes(3) + (5).to_bytes(4, "little") + (65).to_bytes(2, "little") + (9).to_bytes(2, "little"))
        z.writestr("notes.txt", b"some text " * 50)
    return out.getvalue()


@settings(max_examples=150, deadline=None)
@given(method=st.sampled_from([zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_LZMA, zipfile.ZIP_BZIP2]),
       cut=st.integers(0, 900), flips=st.lists(st.tuples(st.integers(0, 900), st.integers(1, 255)), max_size=4))
def test_cut_and_flipped_bytes(method, cut, flips):
    data = bytearray(_archive(method))
    for at, change in flips:
        data[at % len(data)] ^= change
    for damaged in (bytes(data), bytes(data[:cut])):
        assert {r["status"] for r in _member_rows("/p", "lots.zip", damaged)} <= {"ok", "corrupt"}
        assert decode_archive_layers(damaged, "lots.zip")[0] in ("corrupt", "no_layer", "loaded")
