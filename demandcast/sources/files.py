"""Small-file I/O and directory renames on any Hadoop-compatible file system (local, HDFS, S3)."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._handle).toString()

    def sibling(self, suffix: str) -> HadoopPath:
        """Return a hidden sibling path, which Spark skips when reading the parent directory."""
        parent, _, name = self.qualified().rpartition("/")
        return HadoopPath(self.spark, f"{parent}/.{name}.{suffix}")

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_file(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._handle).isFile()

    def make_folder(self) -> None:
        self._system.mkdirs(self._handle)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName()
            for status in self._system.listStatus(self._handle)
        )
        return sorted(name for name in entries if not name.startswith((".", "_")))

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._handle, target._handle):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_json(self) -> Any:
        stream = self._system.open(self._handle)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Atomically create a JSON file at this path, failing if it already exists."""
        with self.sibling("draft").staging() as temp_file:
            stream = self._system.create(temp_file._handle, False)
            try:
                stream.write(json.dumps(content).encode())
            finally:
                stream.close()
            temp_file.move_to(self)

    @contextmanager
    def staging(self) -> Iterator[HadoopPath]:
        """Yield a unique staging path prefixed with this one, and delete it if the block raises."""
        staging_path = HadoopPath(self.spark, f"{self.path}-{uuid.uuid4().hex}")
        try:
            yield staging_path
        except Exception:
            self._system.delete(staging_path._handle, True)
            raise
