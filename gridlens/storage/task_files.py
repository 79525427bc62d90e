"""Files that tasks read or write themselves, on a shared mount, HDFS or an object store."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

from gridlens.functions.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and path for an absolute address as Hadoop writes it."""
    if address.startswith("file:"):
        return fs.LocalFileSystem(), "/" + address.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", address), safe=":/@"))


@contextmanager
def whole_file(files: fs.FileSystem, folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name, and give it its own name once it is complete.

    Readers skip hidden files, so a lost task leaves nothing half written in sight, and a retried
    one replaces the file.
    """
    draft = f"{folder}/.{uuid4().hex}"
    with files.open_output_stream(draft, compression=None, buffer_size=1 << 20) as file:
        yield file
    files.move(draft, f"{folder}/{name}")
