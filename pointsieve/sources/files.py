"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._system = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """List entry names in ascending order, excluding those that start with ``_`` or ``.``."""
        if not self._system.exists(self._locate()):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._locate())
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._system.open(self._locate(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._locate(f"_{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        target_path = self._locate(name)
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Use only on entries the caller created in this run."""
        self._system.delete(self._locate(name), True)

    def _locate(self, name: str = ""):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
