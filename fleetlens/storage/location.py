"""File and folder operations on any file system accessible to Spark.

Outputs are written to a hidden staging path and renamed on completion, so partial output is never
visible. Nothing is ever overwritten. This requires a file system with atomic folder renames.
"""

import json
import os
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from functools import cached_property
from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession

_JOB_METADATA_FILE = "_job.json"


class FolderInUseError(ValueError):
    """An output folder is already claimed by a different job."""


class Location:
    """A ``pathlib``-style path, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: "PathLike"):
        self.spark = spark
        self._text = str(path)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self._text.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of how the path was specified."""
        return self._files.makeQualified(self._path).toString()

    @property
    def parent(self) -> Self:
        return type(self)(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark's readers treat it literally."""
        return "".join("\\" + char if char in "*?[]{}" else char for char in self._text)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self} already exists")

    def size(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def modified(self) -> int:
        return self._files.getFileStatus(self._path).getModificationTime()

    def glob(self, pattern: str) -> list[Self]:
        """Return this folder's matching entries sorted by name, or an empty list if the folder is missing."""
        return [
            self / name
            for name in sorted(
                status.getPath().getName() for status in self._matches(pattern)
            )
        ]

    def find(self, pattern: str) -> list[str]:
        """Return matching URIs at any depth below this folder, fetched as one string to avoid a JVM call per path."""
        if not (statuses := self._matches(pattern)):
            return []
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        return (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def _matches(self, pattern: str):
        return (
            self._files.globStatus(
                (type(self)(self.spark, self.pattern) / pattern)._path
            )
            or []
        )

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def read_start(self, size: int) -> bytes:
        with closing(self._files.open(self._path)) as stream:
            return stream.readNBytes(size)

    def read_end(self, size: int) -> bytes:
        with closing(self._files.open(self._path)) as stream:
            stream.seek(max(self.size() - size, 0))
            return stream.readAllBytes()

    def has_same_content(self, other: "Location") -> bool:
        """Return whether two files are byte-identical, or two folders have identical contents recursively."""
        if self._files.isFile(self._path) and other._files.isFile(other._path):
            io_utils = getattr(self.spark._jvm, "org.apache.commons.io.IOUtils")
            with closing(self._files.open(self._path)) as stream, closing(
                other._files.open(other._path)
            ) as other_stream:
                return io_utils.contentEquals(stream, other_stream)
        names = [entry.name for entry in self.glob("*")]
        return (
            self._files.isDirectory(self._path) == other._files.isDirectory(other._path)
            and names == [entry.name for entry in other.glob("*")]
            and all((self / name).has_same_content(other / name) for name in names)
        )

    def write_text(self, text: str) -> None:
        """Atomically write a new UTF-8 file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Atomically write a new file."""
        with self.publishing() as staging_path, closing(
            staging_path._files.create(staging_path._path, False)
        ) as stream:
            stream.write(content)

    def copy_to(self, target: "Location") -> None:
        """Atomically create a byte-for-byte copy of this file or folder at ``target``."""
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        with target.publishing() as staging_path:
            file_util.copy(
                self._files,
                self._path,
                staging_path._files,
                staging_path._path,
                False,
                self._files.getConf(),
            )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def rename_to(self, target: "Location") -> None:
        target.require_absent()
        target.parent.make_folder()
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    @contextmanager
    def drafting(self) -> Iterator[Self]:
        """Yield a new hidden staging path in this folder, and delete anything left at that path on exit."""
        staging_path = self / f"_draft-{uuid4().hex}"
        try:
            yield staging_path
        finally:
            staging_path._files.delete(staging_path._path, True)

    @contextmanager
    def publishing(self) -> Iterator[Self]:
        """Yield a hidden staging path to write to, and rename it to this path if the block succeeds."""
        self.require_absent()
        with self.parent.drafting() as staging_path:
            yield staging_path
            staging_path.rename_to(self)

    def temporary_folder(self) -> Self:
        """Create a temporary subfolder that is deleted when the application exits."""
        folder = self / f"fleetlens-{uuid4().hex}"
        folder.make_folder()
        folder._files.deleteOnExit(folder._path)
        return folder

    def claim(self, job: Mapping[str, object]) -> Self:
        """Reserve this folder for one job, so that a restart can safely reuse its contents."""
        job_metadata = {key: str(value) for key, value in job.items()}
        metadata_file = self / _JOB_METADATA_FILE
        if not metadata_file.exists():
            metadata_file.write_text(json.dumps(job_metadata, indent=2))
        elif (
            existing_metadata := json.loads(metadata_file.read_text())
        ) != job_metadata:
            raise FolderInUseError(
                f"{self} holds the output of {existing_metadata}; it cannot also take {job_metadata}"
            )
        return self


PathLike = str | os.PathLike | Location
