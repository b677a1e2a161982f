import hashlib
import io

import pyarrow.parquet as pq
import zstandard

from sluice.llm import web_archive
from sluice.llm.web_archive import parse_record, read_archive, write_archive


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "FRAME_BYTES", 500)
    long, short = "<p>é" * 90, "<p>short</p>"
    rows = [(9, "http://a.example/ü x\r\ny", long), (4, None, long), (5, "http://b.example", short), (6, "", short), (7, "u", None),
            (8, "u", ""), (4, None, long), (10, "u", long + "\r\n\r\n"), (None, "u", long), (11, "u", "x" * 100), (12, "u", "x" * 100)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, refers_to int")
    index = write_archive(pages, str(tmp_path / "archive"))
    got = read_archive(index).collect()
    assert len(got) == len(rows)
    refers = {9: 4, 12: 11}
    want = sorted((str(i), len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(), "revisit" if i in refers else "response",
                   str(refers.get(i)), str(None if i in refers else h or "")) for i, _, h in rows)
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, str(r.refers_to), str(r.payload)) for r in got) == want
    # any Zstandard reader gets the records in a row
    for place in {r.file for r in index.collect()}:
        whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(open(place, "rb").read()), read_across_frames=True).read()
        assert whole.startswith(b"WARC/1.1\r\n") and whole.endswith(b"\r\n\r\n")
    assert read_archive(write_archive(pages.limit(0), str(tmp_path / "none"))).count() == 0
