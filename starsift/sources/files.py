"""Directory listing and I/O for small metadata files on any file system Spark is configured to access."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def beside(self, suffix: str) -> "Location":
        """Return the hidden sibling path `_<name>.<suffix>`, which readers of the parent folder ignore."""
        parent = self._fs.makeQualified(self._path).getParent().toString().rstrip("/")
        return Location(self._spark, f"{parent}/_{self._path.getName()}.{suffix}")

    def rename(self, target: "Location") -> None:
        """Move this file or folder to a path that does not exist yet."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot rename {self} to {target}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """List the names of the entries in this folder."""
        if not self.exists():
            raise FileNotFoundError(str(self))
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def usage(self) -> tuple[int, int]:
        """Return the count and total size in bytes of the files at or under this path."""
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    @contextmanager
    def temporary_folder(self) -> Iterator["Location"]:
        """Yield a unique temporary path in this folder and delete it recursively on exit."""
        temp_dir = self / f"temporary-{uuid.uuid4().hex}"
        try:
            yield temp_dir
        finally:
            temp_dir._fs.delete(temp_dir._path, True)

    def create_json(self, value: Any) -> None:
        self.create(json.dumps(value).encode())

    def create(self, content: bytes) -> None:
        """Create this file atomically. It must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(str(self))
