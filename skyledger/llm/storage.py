"""Streaming binary file I/O for tasks that read from and write to a shared folder."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from skyledger.files import Folder

_WRITE_BUFFER_BYTES = 1024 * 1024

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def create_output_folder(spark: SparkSession, path: str) -> Folder:
    """Create the output folder. Raises ``FileExistsError`` if it is not empty, so nothing is overwritten."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty.")
    folder.create()
    return folder


def open_file(uri: str) -> pa.NativeFile:
    """Open the file as a seekable input stream."""
    fs, path = _resolve(uri)
    return fs.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file that is moved to ``uri`` on success, so tasks can safely fail or run twice."""
    fs, path = _resolve(uri)
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _resolve(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
