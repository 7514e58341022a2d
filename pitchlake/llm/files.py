"""Direct file writes and byte-range reads from Spark tasks, on storage shared by all executors."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from pitchlake.sources.storage import Location

_BUFFER_BYTES = 2**20


@dataclass(frozen=True)
class Folder:
    """A folder on a file system that Arrow can open: a shared mount, HDFS, S3, GCS or Azure."""

    uri: str

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success, so a failed task leaves no partial file at ``name``."""
        fs, root = FileSystem.from_uri(self.uri)
        parent = f"{root}/{name}".rpartition("/")[0]
        fs.create_dir(parent)
        temp_path = f"{parent}/_pending-{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            yield stream
        fs.move(temp_path, f"{root}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        fs, root = FileSystem.from_uri(self.uri)
        return fs.open_input_file(f"{root}/{name}")

    def read(self, name: str) -> bytes:
        """Read an entire small file into memory."""
        with self.open(name) as file:
            return file.read()


def resolve_folder(spark: SparkSession, path: str) -> Folder:
    """Resolve ``path`` to a folder the way Spark does, including paths without a URI scheme."""
    return Folder(Location(spark, path).uri().replace("s3a://", "s3://", 1))


def resolve_output_folder(spark: SparkSession, path: str) -> Folder:
    """Like ``resolve_folder``, for output. Nothing is ever overwritten, so the folder must be empty or absent."""
    if Location(spark, path).names():
        raise FileExistsError(f"{path} is not empty")
    return resolve_folder(spark, path)


class RangeReader:
    """Reads byte ranges from a folder's files, keeping the most recently read file open."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._name = None
        self._file = pa.BufferReader(b"")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file.close()

    def read(self, name: str, offset: int, length: int) -> bytes:
        """Read exactly ``length`` bytes from a file, starting at ``offset``."""
        if name != self._name:
            self._file.close()
            self._name, self._file = name, self._folder.open(name)
        data = self._file.read_at(length, offset)
        if len(data) != length:
            raise EOFError(f"{name} ends before byte {offset + length}")
        return data
