"""Hadoop FileSystem operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class StorageUsage(NamedTuple):
    """The file count and total size of a folder."""

    files: int
    bytes: int


class Folder:
    """A folder that may not exist yet. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(path)
        self._files = root.getFileSystem(self._settings)
        self.path: str = self._files.makeQualified(root).toString()

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the given path within it, exists."""
        return self._files.exists(self._at(name))

    def children(self, name: str = "") -> list[str]:
        """Return the sorted names of a folder's immediate children."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(name))
        )

    def usage(self, name: str = "") -> StorageUsage:
        """Return the file count and total size of a folder, including subfolders."""
        summary = self._files.getContentSummary(self._at(name))
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def read_text(self, name: str) -> str:
        """Return the content of a small text file."""
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a text file, failing if it already exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        with closing(self._files.create(self._at(name), False)) as stream:
            stream.write(content)

    def parquet_layout(self, name: str) -> str:
        """Return the schema in a Parquet file's footer as a string."""
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        footer = reader.readFooter(self._settings, self._at(name))
        return footer.getFileMetaData().getSchema().toString()

    def _fresh_child(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._at(name))
        return name

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Create a uniquely named staging folder and delete it on exit unless it was committed."""
        name = self._fresh_child("_draft")
        try:
            yield name
        finally:
            self._files.delete(self._at(name), True)

    def draft_until_exit(self) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = self._fresh_child("_interim")
        self._files.deleteOnExit(self._at(name))
        return name

    def claim(self, staging_dir: str, name: str) -> bool:
        """Atomically rename ``staging_dir`` to ``name``; return False if ``name`` exists."""
        if self.exists(name) or not self._files.rename(
            self._at(staging_dir), self._at(name)
        ):
            return False
        # Hadoop moves the source inside a concurrently created target and still reports success.
        return not self.exists(f"{name}/{staging_dir}")
