"""Helpers for small metadata files on any Hadoop file system: local, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed by relative path. An instance can only delete paths that it reserved."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(str(location))
        self._files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._reserved: set[str] = set()
        self.location = self._files.makeQualified(path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the fully qualified paths that match a glob pattern."""
        statuses = self._files.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temp file. The target must not exist yet.

        On local disks and object stores a rename can overwrite the target, so two concurrent
        writers may both succeed.
        """
        temp_name = self.reserve(f"{name}.draft")
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(
            self._path(temp_name), self._path(name)
        ):
            self.discard(temp_name)
            raise FileExistsError(self / name)
        self.keep(temp_name)

    def reserve(self, prefix: str) -> str:
        """Reserve and return a unique name with the given prefix."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._reserved.add(name)
        return name

    def keep(self, reserved_name: str) -> None:
        """Release a reservation so that this instance can no longer delete the path."""
        self._reserved.remove(reserved_name)

    def discard(self, reserved_name: str) -> None:
        self._reserved.remove(reserved_name)
        self._files.delete(self._path(reserved_name), True)

    def discard_on_exit(self, reserved_name: str) -> None:
        """Create a reserved directory and mark it for deletion when the application exits."""
        self._reserved.remove(reserved_name)
        self._files.mkdirs(self._path(reserved_name))
        self._files.deleteOnExit(self._path(reserved_name))

    def _path(self, name: str):
        return self._new_path(self / name)
