"""File operations for any file system that Spark supports."""

from __future__ import annotations

import hashlib
import re
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


class HadoopPath:
    """A path accessed through the Hadoop FileSystem API, so HDFS and object stores work too."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        return self._files.isFile(self._handle)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._handle)

    def uri(self) -> str:
        """Return the fully qualified URI, which is identical for equivalent paths."""
        return self._files.makeQualified(self._handle).toString()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if this is not a folder."""
        if not self.is_folder():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._handle)
        )

    def fingerprint(self) -> str:
        """Return a hash that changes if files at or below this path are added, removed or modified."""
        if not self.exists():
            raise FileNotFoundError(self.path)
        statuses = self._files.listFiles(self._handle, True)
        file_metadata = []
        while statuses.hasNext():
            status = statuses.next()
            file_metadata.append(
                f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"
            )
        return hashlib.sha256("\n".join(sorted(file_metadata)).encode()).hexdigest()[
            :16
        ]

    def holds_only(self, pattern: str) -> bool:
        """Return whether this is a folder whose non-hidden entries all match a glob pattern."""
        visible_names = (
            name for name in self.names() if not name.startswith(("_", "."))
        )
        return self.is_folder() and all(
            fnmatchcase(name, pattern) for name in visible_names
        )

    def check_replaceable(self, pattern: str) -> None:
        """Raise if the path holds anything but previous output, so a wrong path loses no data."""
        if self.exists() and not self.holds_only(pattern):
            raise FileExistsError(
                f"not overwriting {self.path}: it is not a folder of {pattern}"
            )

    def as_pattern(self) -> str:
        """Return a glob pattern that matches only this path."""
        parent, _, name = escape_glob(self.uri()).rpartition("/")
        return f"{parent}/{{{name}}}"

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def touch(self) -> None:
        self._files.create(self._handle, True).close()

    def rename_to(self, target: HadoopPath) -> None:
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not rename {self.path} to {target.path}")


class OwnedFolder(HadoopPath):
    """A folder created by this process. This is the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()

    def remove(self) -> None:
        self._files.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._handle)
