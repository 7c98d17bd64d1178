"""Binary files that tasks write to and read from the shared folder.

A task writes under a name of its own and returns it, so the table of names that
Spark keeps lists only files of tasks that succeeded. What a lost or repeated task
has written is never read.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession

from shopseg.session import scratch_path


def new_folder(spark: SparkSession, label: str) -> str:
    return scratch_path(spark, label)


@contextmanager
def new_file(folder: str, suffix: str):
    """A file to write, and its full name."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with store.open_output_stream(f"{path}/{name}", compression=None) as file:
        yield file, f"{folder}/{name}"


def read_file(name: str, start: int = 0, length: int | None = None) -> bytes:
    store, path = fs.FileSystem.from_uri(name)
    with store.open_input_file(path) as file:
        file.seek(start)
        return file.read(length)
