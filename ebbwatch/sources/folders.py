"""File utilities for any Hadoop-compatible file system."""

import json
import time
from typing import Any

from pyspark.sql import SparkSession

_CLOCK_POLL_SECONDS = 0.005


class Folder:
    """A folder on HDFS, an object store or a local disk. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_single_file(self) -> bool:
        return self._fs.getFileStatus(self._at("")).isFile()

    def create(self) -> None:
        self._fs.mkdirs(self._at(""))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted basenames of the entries that match a glob."""
        matches = self._fs.globStatus(self._at(pattern)) or []
        return sorted(status.getPath().getName() for status in matches)

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        stream = self._fs.create(self._at(name), True)
        try:
            stream.write(json.dumps(value, indent=2).encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"could not rename {self / name} to {self / new_name}")

    def await_later_clock(self) -> None:
        """Block until a new file would get a later modification time than any written so far."""
        initial_mtime = current_mtime = self._stamp()
        while current_mtime <= initial_mtime:
            time.sleep(_CLOCK_POLL_SECONDS)
            current_mtime = self._stamp()

    def remove(self, name: str = "") -> None:
        """Delete an entry or the whole folder. Use only on paths the caller created in this run."""
        self._fs.cancelDeleteOnExit(self._at(name))
        self._fs.delete(self._at(name), True)

    def remove_at_exit(self) -> None:
        """Delete this folder when Spark exits. Use only on a folder the caller just created."""
        self._fs.deleteOnExit(self._at(""))

    def _stamp(self) -> int:
        self.write_json("_clock", None)
        return self._fs.getFileStatus(self._at("_clock")).getModificationTime()

    def _at(self, name: str) -> Any:
        return self._hadoop_path(self / name)
