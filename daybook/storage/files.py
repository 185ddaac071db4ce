"""File operations that Spark's readers and writers lack, for any Hadoop file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Folders allocated and written by this process. Nothing outside them is ever deleted.
_owned_folders: set[str] = set()


def escape_glob(path: str) -> str:
    """Escape glob characters so that Hadoop and Spark treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def allocate_folder(parent: str, prefix: str) -> str:
    """Generate a unique folder path under ``parent`` and register it as owned by this process."""
    path = f"{parent}/{prefix}{uuid.uuid4().hex}"
    _owned_folders.add(path)
    return path


def list_owned_folders(parent: str) -> list[str]:
    """List the folders registered by ``allocate_folder`` at any depth under ``parent``."""
    return sorted(
        path for path in list(_owned_folders) if path.startswith(f"{parent}/")
    )


class FileSystem:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._apache = spark.sparkContext._jvm.org.apache
        self._path = self._apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.root: str = self._fs.makeQualified(self._path(root)).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``. The pattern and paths are relative to the root."""
        statuses = self._fs.globStatus(
            self._path(f"{escape_glob(self.root)}/{pattern}")
        )
        return sorted(
            status.getPath().toString().removeprefix(f"{self.root}/")
            for status in statuses or ()
        )

    def listing(self) -> Iterator[tuple[str, int, int]]:
        """Yield the name, modification time in milliseconds and size of each file directly under the root."""
        for status in self._fs.listStatus(self._path(self.root)):
            if status.isFile():
                yield status.getPath().getName(), status.getModificationTime(), status.getLen()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(f"{self.root}/{name}"))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(f"{self.root}/{name}"))
        try:
            return self._apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        target_path = self._path(f"{self.root}/{name}")
        temp_path = self._path(f"{self.root}/{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.root}/{name} was written by another run")

    def split_own(self, folder: str, part: str, prefix: str) -> str:
        """Move the subpath ``part`` of a folder owned by this process to a new sibling folder, and return its path."""
        if folder not in _owned_folders:
            raise PermissionError(f"{folder} was not made by this run")
        target_path = allocate_folder(folder.rpartition("/")[0], prefix)
        if not self._fs.rename(self._path(f"{folder}/{part}"), self._path(target_path)):
            raise OSError(f"{folder}/{part} could not be renamed")
        return target_path

    def remove_own(self, folder: str, part: str = "") -> None:
        """Delete a folder registered by ``allocate_folder`` in this process, or only its subpath ``part``."""
        if folder not in _owned_folders or ".." in part.split("/"):
            raise PermissionError(f"{folder}/{part} was not made by this run")
        self._fs.delete(self._path(f"{folder}/{part}"), True)
        if not part:
            _owned_folders.difference_update([folder, *list_owned_folders(folder)])
