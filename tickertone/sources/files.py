"""Folder operations for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path with basic metadata operations. Caller-supplied paths are never deleted."""

    spark: SparkSession = field(repr=False)
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified path, including scheme and host."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator["Folder"]:
        """Create a uniquely named subfolder and delete it recursively on exit."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child.create()
        try:
            yield child
        finally:
            self._file_system.delete(child._hadoop_path, True)

    def contains(self, name: str) -> bool:
        return self._file_system.exists((self / name)._hadoop_path)

    def children(self, pattern: str) -> list["Folder"]:
        """Return the entries whose names match a glob pattern, in sorted order."""
        matches = self._file_system.globStatus((self / pattern)._hadoop_path)
        return [self / match.getPath().getName() for match in matches or []]

    def last_child(self, pattern: str) -> "Folder | None":
        """Return the last matching entry without fetching the others from the JVM."""
        matches = self._file_system.globStatus((self / pattern)._hadoop_path)
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def move_to(self, target: "Folder") -> None:
        """Rename this entry, failing if `target` already exists."""
        target_exists = self._file_system.exists(target._hadoop_path)
        if target_exists or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically."""
        self._draft(content).move_to(self / name)

    def write_json(self, name: str, value: Any) -> None:
        self.write_bytes(name, json.dumps(value).encode())

    def update_json(self, name: str, value: Any) -> None:
        """Overwrite a small JSON file with a single rename, so readers never see a partial write."""
        temp_file = self._draft(json.dumps(value, indent=1).encode())
        target = self / name
        if not self._file_system.rename(temp_file._hadoop_path, target._hadoop_path):
            # Some file systems only support overwriting on rename through the FileContext API.
            hadoop = self.spark._jvm.org.apache.hadoop.fs
            options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            fs = self._file_system
            file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
            file_context.rename(temp_file._hadoop_path, target._hadoop_path, options)

    def read_json(self, name: str) -> Any:
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def remember(self, name: str, default_factory: Callable[[], Any]) -> Any:
        """Return the value stored under `name`, first writing `default_factory()` if it is missing."""
        if not self.contains(name):
            self.write_json(name, default_factory())
        return self.read_json(name)

    def _draft(self, content: bytes) -> "Folder":
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return temp_file

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
