"""Manage small metadata files on any file system that Spark writes to: local, HDFS or an object store."""

import json
from collections.abc import Iterator
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory whose contents are addressed by relative path.

    An instance deletes only paths that it allocated through :meth:`new_name` or wrote itself.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()
        self._made: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def new_name(self, parent: str) -> str:
        """Allocate a unique relative path under ``parent`` for the caller to write to."""
        name = f"{parent}/{uuid4().hex}"
        self._made.add(name)
        return name

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def children(self, name: str = "") -> list[str]:
        """List the direct children of ``name`` in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(
            child for child in names if "=" in child or not child.startswith(("_", "."))
        )

    def data_files(self, name: str) -> Iterator[str]:
        """Yield data file paths relative to ``name``, recursing into ``key=value`` partition directories."""
        for child in self.children(name):
            if "=" in child:
                yield from (
                    f"{child}/{file}" for file in self.data_files(f"{name}/{child}")
                )
            else:
                yield child

    def read_note(self, name: str) -> Any:
        """Return the parsed content of a small JSON file, or None if it does not exist."""
        if not self.exists(name):
            return None
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def newest(self, parent: str) -> int:
        """Return the highest numeric file name in ``parent``, or -1 if there are no files."""
        return max(map(int, self.children(parent)), default=-1)

    def read_newest(self, parent: str) -> Any:
        return self.read_note(f"{parent}/{self.newest(parent)}")

    def write_note(self, name: str, content: Any) -> None:
        """Atomically create a small JSON file. Raise ``FileExistsError`` if it already exists."""
        if self.exists(name):
            raise FileExistsError(
                f"{self / name} exists; is another job writing to this folder?"
            )
        temp_name = f"_drafts/{uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_name, name)
        self._made.add(name)

    def move(self, source: str, target: str) -> None:
        destination = self._at(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._at(source), destination):
            raise OSError(f"could not move {self / source} to {self / target}")

    def discard(self, name: str) -> None:
        """Delete ``name`` only if this instance created it or its parent directory."""
        parent = name.rpartition("/")[0]
        if name in self._made or parent in self._made:
            self._fs.delete(self._at(name), True)
            self._made.discard(name)
        if parent in self._made and not self.children(parent):
            self.discard(parent)

    def _at(self, name: str) -> Any:
        return self._path_class(self / name)
