"""File utilities backed by the Hadoop file system that Spark uses for a given path."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool
    modified_millis: int


class FileSystem:
    """Lists and moves files and handles metadata files. All row I/O goes through Spark."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def locate(self, path: str):
        """Resolve a path to its Hadoop ``FileSystem`` and ``Path`` objects."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def is_mounted(self, path: str) -> bool:
        """Return whether the path is local or mounted, rather than on HDFS or an object store."""
        fs, _ = self.locate(path)
        return fs.getUri().getScheme() == "file"

    def list(self, folder: str, with_hidden: bool = False) -> list[FileEntry]:
        """Return a directory's entries sorted by name, or an empty list if it does not exist."""
        fs, hadoop_path = self.locate(folder)
        if not fs.exists(hadoop_path):
            return []
        statuses = (
            (status.getPath().getName(), status)
            for status in fs.listStatus(hadoop_path)
        )
        return sorted(
            FileEntry(name, status.isDirectory(), status.getModificationTime())
            for name, status in statuses
            if with_hidden or not is_hidden(name)
        )

    def make_folder(self, folder: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self.locate(folder)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        fs, target_path = self.locate(target)
        if fs.exists(target_path):
            raise FileExistsError(f"Could not move {source}, because {target} exists")
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")

    def merge(self, source: str, target: str) -> None:
        """Recursively move files from ``source`` into ``target``, preserving relative paths."""
        if not self.exists(target):
            self.move(source, target)
            return
        for entry in self.list(source):
            move = self.merge if entry.is_folder else self.move
            move(f"{source}/{entry.name}", f"{target}/{entry.name}")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self.locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        parent, _, name = path.rpartition("/")
        temp_path = f"{parent}/_{name}.{uuid.uuid4().hex}"
        fs, hadoop_path = self.locate(temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        self.move(temp_path, path)


class TempFolder:
    """A new, randomly named directory. These are the only directories the library deletes."""

    def __init__(self, fs: FileSystem, parent: str, prefix: str = "") -> None:
        self.name = prefix + uuid.uuid4().hex
        self.path = f"{parent}/{self.name}"
        self._system, self._location = fs.locate(self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or directory with this name."""
    return name.startswith(("_", "."))


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def escape_partition_value(value: str) -> str:
    """Escape a value the way Spark does in partition directory names."""
    special_chars = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
    return re.sub(special_chars, lambda match: f"%{ord(match[0]):02X}", value)
