"""Plain files in shared storage, written and read by tasks through Arrow's file systems."""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
from pyarrow import fs

from fragledger.llm.runtime import ship

ship(__name__)


def system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    return fs.FileSystem.from_uri(path)


def create(folder: str, kind: str) -> tuple[str, pa.NativeFile]:
    """(path, stream) of a new file. Every attempt of a task gets a file of its own, so what a
    failed attempt leaves behind is never read."""
    path = f"{folder}/{kind}-{uuid.uuid4().hex}"
    where, inner = system(path)
    where.create_dir(os.path.dirname(inner))
    return path, where.open_output_stream(inner)


def open_file(path: str) -> pa.NativeFile:
    where, inner = system(path)
    return where.open_input_file(inner)


def memory_map(path: str) -> pa.NativeFile:
    """The file mapped into memory. One in remote storage is read into memory instead, so no
    copy is left on this machine."""
    where, inner = system(path)
    if isinstance(where, fs.LocalFileSystem):
        return pa.memory_map(inner)
    with where.open_input_file(inner) as file:
        return pa.BufferReader(file.read_buffer())
