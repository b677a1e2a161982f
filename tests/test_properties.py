"""Property tests: column rules against plain-Python statements of the same rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.functions.columns import ALLOWED_EXTENSIONS, file_ext, is_allowed_ext
from sluice.sources import csv_io
from sluice.sources.manifests import parse_manifest_lines

NAME_CHARS = st.sampled_from(list("abcXYZ._- /é*") + ["\t", "\r"])
names = st.lists(st.text(NAME_CHARS, max_size=12), min_size=1, max_size=40)


def python_ext(name):
    if "." not in name:
        return None
    tail = name.rsplit(".", 1)[1]
    return tail if tail and "/" not in tail else None


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(names)
def test_extension_rule(spark, batch):
    df = spark.createDataFrame([(n,) for n in batch], "fname string")
    got = {r.fname: (r.ext, r.ok) for r in df.select("fname", file_ext("fname").alias("ext"),
                                                      is_allowed_ext(file_ext("fname")).alias("ok")).collect()}
    for n in batch:
        ext = python_ext(n)
        assert got[n] == (ext, ext is not None and ext.lower() in ALLOWED_EXTENSIONS), n


def python_parse(line):
    line = line[:-1] if line.endswith("\r") else line
    if not line or line[0].isspace():
        return None
    m = re.match(r"(\S+)(\s+\*?)(.*)\Z", line, re.S)
    if not m or not m.group(3):
        return None
    return m.group(1), m.group(3), "sha256sum-bin" if "*" in m.group(2) else "sha256sum-text"


LINE_TOKENS = st.sampled_from(list("ab0f *") + ["  ", "\t", "\r", "é"])
lines_strategy = st.lists(st.lists(LINE_TOKENS, max_size=16).map("".join), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines_strategy)
def test_manifest_line_rule(spark, lines):
    df = spark.createDataFrame([("/d", ln) for ln in lines], "refpath string, line string")
    got = {(r.hash, r.file, r.hashtype) for r in parse_manifest_lines(df).collect()}
    want = {p for p in map(python_parse, lines) if p is not None}
    assert got == want


def test_project_list_round_trip(spark, tmp_path):
    # made-up projects, with a quoted comma and a doubled quote
    path = tmp_path / "project.csv"
    path.write_text('abbrev,name,domain\nab,"Atlas, Base","a.example.org"\ncd,"Say ""hi""",\n', encoding="utf-8")
    rows = csv_io.read_projects(spark, str(path)).orderBy("abbrev").collect()
    assert [tuple(r) for r in rows] == [("ab", "Atlas, Base", "a.example.org"), ("cd", 'Say "hi"', None)]
