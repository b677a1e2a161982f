"""File-system access for executors and the driver through ``pyarrow.fs``,
so the same code writes to a local, HDFS or object-store folder."""

from __future__ import annotations

import hashlib
import uuid
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs as pafs


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path for a plain path, a ``file:`` path or a URI."""
    if uri.startswith("file:"):
        path = uri[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return pafs.LocalFileSystem(), unquote(path)
    if uri.startswith(("s3a://", "s3n://")):  # Hadoop's names for what pyarrow calls s3
        uri = f"s3://{uri[6:]}"
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), uri


def can_open(uri: str) -> bool:
    """Whether the file can be opened here, and not by Spark's own readers alone."""
    try:
        return exists(uri)
    except (OSError, ValueError, pa.ArrowException):
        return False


def exists(uri: str) -> bool:
    fs, path = filesystem(uri)
    return fs.get_file_info(path).type != pafs.FileType.NotFound


def read_bytes(fs: pafs.FileSystem, path: str) -> bytes | None:
    if fs.get_file_info(path).type != pafs.FileType.File:
        return None
    with fs.open_input_stream(path, compression=None) as f:
        return f.read()


class NewFile:
    """A file written piece by piece under a hidden temporary name in its folder.

    A reader never sees a partly written file under its final name, and a
    retried task writes a new temporary file.
    """

    def __init__(self, fs: pafs.FileSystem, path: str):
        self.fs, self.path, self.size = fs, path, 0
        folder = path.rpartition("/")[0]
        if folder:
            fs.create_dir(folder, recursive=True)
        self._part = f"{folder}/.{uuid.uuid4().hex}.part"  # without the name, which may be as long as names can be
        self._out, self._sha256 = fs.open_output_stream(self._part, compression=None), hashlib.sha256()

    def write(self, data: bytes) -> None:
        self._out.write(data)
        self._sha256.update(data)
        self.size += len(data)

    def commit(self) -> None:
        """Give the file its final name."""
        self._out.close()
        self.fs.move(self._part, self.path)

    def commit_if_changed(self) -> str:
        """Commit unless the final name holds the same bytes: ``written``, ``replaced`` or ``same``."""
        there = self.fs.get_file_info(self.path)
        if there.type != pafs.FileType.File:
            self.commit()
            return "written"
        if there.size == self.size and digest(self.fs, self.path) == self._sha256.hexdigest():
            self._out.close()
            self.fs.delete_file(self._part)
            return "same"
        self.commit()
        return "replaced"


def digest(fs: pafs.FileSystem, path: str) -> str:
    """SHA-256 of a file, read in pieces."""
    sha256 = hashlib.sha256()
    with fs.open_input_stream(path, compression=None) as f:
        while piece := f.read(1 << 20):
            sha256.update(piece)
    return sha256.hexdigest()


def write_atomically(fs: pafs.FileSystem, path: str, data: bytes) -> None:
    """Write a whole file at once, as :class:`NewFile` does it.

    Callers check beforehand that the final name is free or holds the same bytes.
    """
    new = NewFile(fs, path)
    new.write(data)
    new.commit()
