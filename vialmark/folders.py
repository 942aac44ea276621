"""Folder utilities for any file system in the cluster's Hadoop configuration."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers don't offer."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self, pattern: str) -> list[str]:
        """List the entry names that match a glob pattern, in alphabetical order."""
        statuses = self._files.globStatus(self._entry(pattern))
        return [status.getPath().getName() for status in statuses]

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically, without overwriting an existing file."""
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        target = self._entry(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._link(temp_path, target):
            self._files.delete(temp_path, False)
        elif self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(target.toString())

    def _link(self, source, target) -> bool:
        """Try a hard link on local disk, where rename would replace a concurrently created file."""
        if self._files.getScheme() != "file":
            return False
        try:
            os.link(
                *(
                    self._files.makeQualified(path).toUri().getPath()
                    for path in (source, target)
                )
            )
        except OSError:
            return False
        return True

    def _entry(self, name: str):
        return self._path.suffix(f"/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named subfolder, deleted on application exit unless removed earlier.

    These are the only folders that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
