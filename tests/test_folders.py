"""Listing of real folders that the test builds."""

import hashlib
import os

from sluice.sources import folders


def test_walk_equals_the_local_tree(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "READ_BYTES", 5)
    root = tmp_path / "up load"
    contents = {"home/u/a b.csv": b"1;2", "home/u/.hidden": b"", "home/u/_pk1/é%20x.zip": b"some longer bytes" * 9, "top": b"x",
                "home/v/deep/er/and/deeper/" + "n" * 250: b"long name"}
    for name, data in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(data)
    (root / "home/empty").mkdir()
    want = {(f"/{n}", False, len(d), hashlib.sha256(d).hexdigest()) for n, d in contents.items()}
    want |= {("/" + os.path.relpath(os.path.join(d, s), root), True, None, None) for d, subs, _ in os.walk(root) for s in subs}
    rows = folders.walk_folders(spark, str(root)).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_sparse_file_over_two_gigabytes(spark, tmp_path):
    with open(tmp_path / "large.bin", "wb") as f:
        f.truncate((2 << 30) + 5)
    row = folders.walk_folders(spark, str(tmp_path)).first()
    digest, zeros = hashlib.sha256(), bytes(1 << 20)
    for _ in range(2048):
        digest.update(zeros)
    digest.update(bytes(5))
    assert (row.path, row["size"], row.hash) == ("/large.bin", (2 << 30) + 5, digest.hexdigest())


def test_empty_root(spark, tmp_path):
    assert folders.walk_folders(spark, str(tmp_path)).count() == 0
