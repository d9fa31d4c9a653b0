"""Numpy arrays and record files in the shared folder, read and written by tasks.

Paths are those that Spark uses (``file:``, ``s3:``, ``hdfs:`` ...).  A file gets its name only when it
is complete, so a task that runs twice or is lost half-way leaves no part of one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


class SharedFile:
    """A new file to write; ``with`` gives it its name at the end."""

    def __init__(self, path: str):
        self.system, self.path = _located(path)
        self.own = f"{self.path}.{uuid.uuid4().hex}"

    def __enter__(self):
        self.system.create_dir(os.path.dirname(self.path), recursive=True)
        self.stream = self.system.open_output_stream(self.own)
        return self.stream

    def __exit__(self, kind, *_):
        self.stream.close()
        if kind is None:
            self.system.move(self.own, self.path)
        else:
            self.system.delete_file(self.own)


def open_file(path: str):
    system, path = _located(path)
    return system.open_input_file(path)


def save_array(path: str, values: np.ndarray) -> None:
    with SharedFile(path) as out:
        out.write(np.ascontiguousarray(values))


def map_array(path: str, kind: str) -> np.ndarray:
    """The array in a file, memory-mapped: workers on one machine share its pages.

    A file that is not on a mounted disk is copied to one first; the copy has no name and goes with
    the process.
    """
    system, at = _located(path)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(at, kind, "r") if os.path.getsize(at) else np.zeros(0, kind)
    with tempfile.TemporaryFile() as copy, system.open_input_stream(at) as source:
        while part := source.read(8 << 20):
            copy.write(part)
        copy.flush()
        return np.memmap(copy, kind, "r") if copy.tell() else np.zeros(0, kind)
