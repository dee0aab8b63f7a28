"""Path utilities for any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from uuid import uuid4

from pyspark import SparkContext


class Location:
    """A file or folder path, for listings and small control files. Spark handles all data I/O."""

    def __init__(self, context: SparkContext, url: str) -> None:
        self._context = context
        self.url = url.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self._context, f"{self.url}/{name}")

    @cached_property
    def _path(self):
        return getattr(self._context._jvm, "org.apache.hadoop.fs.Path")(self.url)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self._context._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        return sorted(self.entries("*"))

    def entries(self, pattern: str, files_only: bool = False) -> Iterator[str]:
        """Yield this folder's entry names, or this file's name, filtered by glob in the JVM."""
        if self.exists():
            glob_filter = getattr(
                self._context._jvm, "org.apache.hadoop.fs.GlobFilter"
            )(pattern)
            for status in self._file_system.listStatus(self._path, glob_filter):
                if not files_only or status.isFile():
                    yield status.getPath().getName()

    def qualified_url(self) -> str:
        """Return the percent-encoded absolute URL, including the scheme."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def absolute_path(self) -> str:
        """Return the absolute path without the scheme or host."""
        return self._file_system.makeQualified(self._path).toUri().getPath()

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Create a small file atomically. Raises ``FileExistsError`` if it already exists."""
        folder, _, name = self.url.rpartition("/")
        temp_file = Location(self._context, f"{folder}/.{name}.{uuid4().hex}")
        temp_file.overwrite_text(text)
        if self.exists() or not self._file_system.rename(temp_file._path, self._path):
            raise FileExistsError(self.url)

    def overwrite_text(self, text: str) -> None:
        """Overwrite a small file in place. Not atomic: readers may see a partial write."""
        with closing(self._file_system.create(self._path, True)) as stream:
            stream.write(text.encode())

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths the caller created in the same run."""
        self._file_system.delete(self._path, True)

    def make_temporary_child(self, prefix: str) -> Location:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid4().hex}"
        self._file_system.mkdirs(child._path)
        self._file_system.deleteOnExit(child._path)
        return child

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Location]:
        """Create a uniquely named subfolder that is deleted when the ``with`` block exits."""
        child = self.make_temporary_child(prefix)
        try:
            yield child
        finally:
            child.remove()
            self._file_system.cancelDeleteOnExit(child._path)
