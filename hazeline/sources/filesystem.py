"""Lightweight metadata operations on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256
from itertools import islice

from pyspark.sql import SparkSession

_UNSAFE_CHARS_PATTERN = "[^A-Za-z0-9]+"
_MAX_PREFIX_LENGTH = 40
_DIGEST_LENGTH = 16


def sanitize_name(text: str) -> str:
    """Convert any string to a readable directory or column name, with a hash suffix to avoid collisions."""
    prefix = (
        re.sub(_UNSAFE_CHARS_PATTERN, "_", text).strip("_").lower()[:_MAX_PREFIX_LENGTH]
    )
    return f"{prefix}_{sha256(text.encode()).hexdigest()[:_DIGEST_LENGTH]}".lstrip("_")


def sanitize_name_expr(expr: str) -> str:
    """Build the SQL expression equivalent to :func:`sanitize_name`."""
    prefix = f"left(lower(btrim(regexp_replace({expr}, '{_UNSAFE_CHARS_PATTERN}', '_'), '_')), {_MAX_PREFIX_LENGTH})"
    return f"trim(LEADING '_' FROM concat({prefix}, '_', left(sha2({expr}, 256), {_DIGEST_LENGTH})))"


class Folder:
    """A directory on local disk, HDFS or an object store, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(str(path))
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._new_path(self._root, name)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
        return self._fs.makeQualified(self._root).toString()

    def create(self, name: str = ".") -> None:
        """Create the directory or one of its subdirectories."""
        self._fs.mkdirs(self._child(name))

    def create_temporary(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted on application exit, and return its path."""
        temp_dir = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def borrowed_subfolder(self) -> Iterator[str]:
        """Yield the path of a temporary subdirectory that is deleted when the context exits."""
        temp_dir = self._child(uuid.uuid4().hex)
        self._fs.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._fs.delete(temp_dir, True)

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._fs.exists(self._child(name))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._fs.getFileStatus(self._root).isFile()

    def is_occupied(self, name: str = ".") -> bool:
        """Return whether ``name`` is an existing file or a non-empty directory."""
        return self.has(name) and len(self._fs.listStatus(self._child(name))) > 0

    def glob(self, pattern: str, limit: int | None = None) -> list[str]:
        """Return the sorted full paths that match a glob pattern, up to an optional ``limit``."""
        statuses = self._fs.globStatus(self._child(pattern)) or ()
        return [status.getPath().toString() for status in islice(statuses, limit)]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
        if self.has(name):
            raise FileExistsError(f"{self.qualified()}/{name}")
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._child(name)):
            raise OSError(f"could not publish {self.qualified()}/{name}")
