"""File operations missing from the DataFrame API, for any file system Spark supports."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

from pollweave.execution import get_checkpoint_dir

# Represents an empty name. This is unambiguous because escaping never produces a lone percent sign.
EMPTY_NAME_PLACEHOLDER = "%"
# Matches characters invalid in file names or Hadoop paths, the escape character, and Spark's hidden-file prefixes.
_UNSAFE_PATH_CHARS = re.compile(r"[\x00-\x1f\x7f/:%]|^[._]")
_scratch_roots: dict[str, object] = {}


def file_name(name: str) -> str:
    """Minimally escape ``name`` so that it is a valid file name that Spark includes in directory listings."""
    return (
        _UNSAFE_PATH_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", name)
        or EMPTY_NAME_PLACEHOLDER
    )


def safe_name(name: str) -> str:
    """Percent-encode ``name`` as ASCII so that it is safe in any locale and in paths Spark treats as glob patterns."""
    escaped = quote(name, safe=" '")
    if escaped.startswith((".", "_")):
        return f"%{ord(escaped[0]):02X}{escaped[1:]}"
    return escaped or EMPTY_NAME_PLACEHOLDER


def task_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and path, for use in Python code on executors."""
    return fs.FileSystem.from_uri(quote(uri, safe="/:@").replace("s3a://", "s3://"))


class Folder:
    """A directory on HDFS, an object store or a local disk. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._hadoop_path(self._root, name)

    def uri(self) -> str:
        return self._file_system.makeQualified(self._root).toString()

    def create(self) -> None:
        self._file_system.mkdirs(self._root)

    def exists(self, name: str = ".") -> bool:
        return self._file_system.exists(self._path(name))

    def size(self, name: str) -> int:
        """Return the total size of a file or subdirectory in bytes."""
        return self._file_system.getContentSummary(self._path(name)).getLength()

    def has_match(self, pattern: str) -> bool:
        return self.count_matches(pattern) > 0

    def count_matches(self, pattern: str) -> int:
        return len(self._file_system.globStatus(self._path(pattern)) or ())

    def entries(self, name: str = ".") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path(name))
        )

    def read_text(self, name: str) -> str:
        return self.read_file(name).decode()

    def read_file(self, name: str) -> bytes:
        stream = self._file_system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file that does not already exist."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._file_system.rename(
            temp_path, self._path(name)
        ):
            raise FileExistsError(f"{self._path(name)} was created by another writer")

    def create_own_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory and return its name. Delete it with :meth:`remove_own_folder`."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._file_system.mkdirs(self._path(name))
        _scratch_roots[name] = self._path(name)
        return name

    def remove_own_folder(self, name: str) -> bool:
        """Delete a subdirectory only if :meth:`create_own_folder` created it in this process. Return True if deleted."""
        return name in _scratch_roots and self._file_system.delete(
            _scratch_roots.pop(name), True
        )

    def create_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        path = self._path(f"{prefix}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(path)
        self._file_system.deleteOnExit(path)
        return path.toString()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory under the cluster's shared checkpoint directory. It is deleted on application exit."""
    return Folder(spark, get_checkpoint_dir(spark)).create_temporary_folder(prefix)
