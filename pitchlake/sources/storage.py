"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import re
import uuid
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession

_NUMBER_BYTES = 8


def uri_to_literal_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape glob characters so that readers match only that file."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri))


class Location:
    """A path to a file or directory that may or may not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_same_as(self, other: "Location") -> bool:
        """Return whether both locations resolve to the same fully qualified path."""
        return self._files.makeQualified(self._path).equals(
            other._files.makeQualified(other._path)
        )

    def uri(self) -> str:
        """Return the fully qualified URI, using the default file system if the path has no scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """List a directory's entry names, or a file's own name. Return an empty list if the path does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def touch(self) -> None:
        """Create an empty file and any missing parent directories."""
        self._files.create(self._path, True).close()

    def write_number(self, number: int) -> None:
        """Overwrite the file with a single 64-bit integer."""
        with closing(self._files.create(self._path, True)) as stream:
            stream.writeLong(number)

    def read_number(self, default: int) -> int:
        """Read the integer stored by ``write_number``, or return ``default`` if the file is missing or incomplete."""
        if not self.exists() or self.size() != _NUMBER_BYTES:
            return default
        with closing(self._files.open(self._path)) as stream:
            return stream.readLong()


class ManagedFolder(Location):
    """A uniquely named directory under ``parent``. This is the only kind of location that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path, True)
