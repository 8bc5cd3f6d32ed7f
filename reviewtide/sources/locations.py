"""Path utilities for any Hadoop-compatible file system configured on the cluster."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reviewtide.functions.conversions import is_full_match

_SAFE_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9_.-]{0,127}"


def folder_name(name: str) -> str:
    """Return ``name`` if it is path-safe, otherwise a directory name derived from its SHA-256 digest."""
    return (
        name
        if re.fullmatch(_SAFE_NAME_PATTERN, name)
        else "-" + hashlib.sha256(name.encode()).hexdigest()
    )


def folder_name_column(name: Column) -> Column:
    """Return the column expression equivalent of :func:`folder_name`."""
    return F.when(is_full_match(name, _SAFE_NAME_PATTERN), name).otherwise(
        F.concat(F.lit("-"), F.sha2(name, 256))
    )


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed through the same Hadoop file system that Spark uses."""

    spark: SparkSession
    path: str

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{child}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def encoded_uri(self) -> str:
        """The percent-encoded URI, for non-Hadoop readers."""
        origin, path = re.fullmatch(r"(?s)([^:/]+:(?://[^/]*)?)(.*)", self.uri).groups()
        return origin + quote(path)

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def make_folder(self) -> Location:
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def move_to(self, target: Location) -> None:
        """Rename this file or directory, creating the target's parent directory if needed."""
        if not self._file_system.exists(parent := target._hadoop_path.getParent()):
            self._file_system.mkdirs(parent)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file in this directory."""
        with closing(self._file_system.open((self / name)._hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json_once(self, name: str, content: Any) -> Any:
        """Write a small JSON file in this directory if it does not exist, and return the stored content.

        The write is atomic.
        """
        file = self / name
        if not file.exists():
            with self.staging() as temp_file:
                with closing(
                    self._file_system.create(temp_file._hadoop_path)
                ) as stream:
                    stream.write(json.dumps(content).encode())
                if self._file_system.rename(temp_file._hadoop_path, file._hadoop_path):
                    return content
        return self.read_json(name)

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a temporary child path that Spark readers ignore. Anything left there is deleted on exit."""
        staging = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging
        finally:
            self._file_system.delete(staging._hadoop_path, True)

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedPaths:
    """Tracks the files and directories created by this run, and restricts deletion to those paths."""

    def __init__(self) -> None:
        self._made: dict[str, Location] = {}

    @contextmanager
    def making(self, location: Location) -> Iterator[None]:
        """Track ``location`` as owned by this run if it is created inside the block."""
        is_new = not location.exists()
        yield
        if is_new and location.exists():
            self._made[location.path] = location

    def remove(self, locations: Iterable[Location]) -> None:
        """Delete the given paths, skipping any that this run did not create."""
        for location in locations:
            if owned_path := self._made.pop(location.path, None):
                owned_path._file_system.delete(owned_path._hadoop_path, True)

    def remove_all_but_newest(self) -> None:
        self.remove(list(self._made.values())[:-1])
