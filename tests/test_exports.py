"""Catalog CSV export round trip and the registry snapshot."""

import csv
import io
import json
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.plans import exports
from sluice.plans.exports import REGISTRY_REFRESH_SQL
from sluice.sources import csv_io
from sluice.sources.listing import current_with_content
from sluice.sources.tables import read_table
from tests.oracle import assert_same_rows

def test_export_reads_back_unchanged(spark, odd):
    back = {r.id: r for r in exports.origin_export_csv(spark, odd).collect()}
    origins = spark.read.parquet(f"{odd}/origins.parquet").collect()
    assert sorted(back) == sorted(r.id for r in origins)
    for o in origins:
        b = back[o.id]
        for c in ("jurisd_osm_id", "pack_id", "fhash", "fname", "ctype", "is_valid", "is_open", "fversion"):
            assert getattr(b, c) == getattr(o, c), (o.id, c)
        if o.fmeta is None:
            assert b.fmeta is None
        else:
            meta = json.loads(b.fmeta)
            for k, v in o.fmeta.asDict().items():
                want = v.isoformat() if hasattr(v, "isoformat") else v
                got = meta.get(k)
                assert (got == want) or (want is not None and str(got).startswith(str(want)[:19])), (o.id, k)
        assert (b.config is None) == (o.config is None)


def test_registry_refresh_matches_sql(spark, odd):
    assert_same_rows(exports.registry_refresh(spark, odd), odd, REGISTRY_REFRESH_SQL)


def test_every_text_survives_the_export(spark, tmp_path):
    """Invented names with outer blanks, quotes, line breaks and null look-alikes."""
    names = ["", " padded ", "\\N", "NULL", 'a "b", c', "two\nlines", "\\", '"', "é"]
    origins = spark.createDataFrame(
        [(i, n) for i, n in enumerate(names)], "id long, fname string").selectExpr(
        "id", "1L jurisd_osm_id", "1L pack_id", "cast(null as string) fhash", "fname", "'' ctype", "true is_valid", "true is_open",
        "cast(null as struct<fpath:string>) fmeta", "cast(null as struct<staging_db:string>) config", "1 fversion")
    csv_io.export_origins_csv(origins, str(tmp_path / "out"))
    rows = csv_io.read_origins_export(spark, str(tmp_path / "out")).orderBy("id").collect()
    assert [(r.fname, r.ctype, r.fhash, r.fmeta) for r in rows] == [(n, "", None, None) for n in names]


@given(st.lists(st.lists(st.text("ab;\"\r\n ", max_size=6), min_size=2, max_size=4), max_size=5), st.sampled_from(["\n", "\r\n"]))
def test_split_records_undoes_a_csv_writer(records, end):
    out = io.StringIO()
    csv.writer(out, delimiter=";", lineterminator=end, quoting=csv.QUOTE_ALL).writerows(records)
    assert [[f.decode() for f in r] for r in csv_io.split_records(out.getvalue().encode())] == records


def test_declared_fields_of_made_up_uploads(spark):
    good = b'a;b;c\r\n1;x;2.5\r\n\r\n;;\n 7; kept ;"1"\n8\n9;"q"";\n";3;surplus\nnine;"";no number\n1;last;"open'
    uploads = [("/good.csv", good), ("/other.csv", b"a;b\n1;2"), ("/longer.csv", b"a;b;c;d\n1;2;3;4"), ("/empty.csv", b""), ("/null.csv", None)]
    rows = csv_io.read_declared_csv(spark.createDataFrame(uploads, "source_path string, content binary"),
                                    (("a", "bigint"), ("b", "string"), ("c", "double")), ";").collect()
    assert [tuple(r)[1:] for r in rows] == [(1, "x", 2.5), (None, None, None), (7, " kept ", 1.0), (8, None, None), (9, 'q";\n', 3.0),
                                            (None, "", None), (1, "last", None)]
    assert {r.source_path for r in rows} == {"/good.csv"}


def test_declared_csv_reads_all_current_uploads(spark, odd):
    files = current_with_content(read_table(spark, odd, "upload_tree"), F.lower("name").endswith(".csv")).filter("not isdir").collect()
    want = Counter()
    for f in files:
        header, *lines = (f.content or b"").decode("utf-8", "replace").replace("\r\n", "\n").split("\n")
        if header == "id;codigo;nome;valor":
            want[f.path] += sum(bool(line.strip()) for line in lines)
    got = exports.read_declared_csv(spark, odd)
    assert got.columns == ["source_path", "id", "codigo", "nome", "valor"]
    assert Counter(r.source_path for r in got.collect()) == +want and want.total() > 0
