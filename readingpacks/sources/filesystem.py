"""Directory operations missing from the DataFrame API, for any file system Spark is configured to use."""

import re
import uuid
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A local, HDFS or object store path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def as_pattern(self) -> str:
        """Return the path with glob characters escaped, so that Spark's readers treat it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def n_bytes(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def made(self) -> str:
        """Create this directory if it does not exist and return its fully qualified URI."""
        self._files.mkdirs(self._path)
        return self._files.makeQualified(self._path).toString()

    def touch(self) -> None:
        """Create an empty file at this path, failing if one already exists."""
        self._files.create(self._path, False).close()


class ManagedFolder(Location):
    """A uniquely named directory. This is the only kind of path that the library deletes."""

    def __init__(self, parent: Location) -> None:
        super().__init__(parent.spark, f"{parent.path}/readingpacks-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits. It must already exist when this is called."""
        self._files.deleteOnExit(self._path)
