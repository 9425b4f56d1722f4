"""Hadoop FileSystem helpers for folders and small control files. Not used to read or write table data."""

import contextlib
import copy
import os
import uuid
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# File systems with atomic folder renames. Object stores copy each file instead.
_RENAMING_SCHEMES = ("abfs", "abfss", "file", "hdfs", "viewfs")
_CONDITIONAL_CREATE_OPTION = "fs.option.create.conditional.overwrite"


class FileMetadata(NamedTuple):
    name: str
    size: int
    modified_at: int


class Location:
    """A path such as `/data/lake`, `hdfs://host/lake` or `s3a://bucket/lake`."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return self._at(self._new_path(self._path, name))

    def _at(self, path) -> "Location":
        location = copy.copy(self)
        location._path = path
        return location

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def scheme(self) -> str:
        return self._system.getUri().getScheme()

    @property
    def moves_folders(self) -> bool:
        """Whether this file system supports atomic folder renames."""
        return self.scheme in _RENAMING_SCHEMES

    @property
    def parent(self) -> "Location":
        return self._at(self._system.makeQualified(self._path).getParent())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def modified_at(self) -> float:
        """Return the modification time in seconds since the epoch."""
        return self._system.getFileStatus(self._path).getModificationTime() / 1000

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        return sorted(status.getPath().getName() for status in self._statuses())

    def file_stamps(self) -> list[FileMetadata]:
        """Return metadata for this file, or for each entry in this folder."""
        return sorted(
            FileMetadata(
                status.getPath().getName(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in self._statuses()
        )

    def size(self) -> int:
        """Return the total size of this file or folder in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def _statuses(self) -> list:
        return list(self._system.listStatus(self._path)) if self.exists() else []

    def numbered(self, number: int) -> "Location":
        """Return the child path whose name is the zero-padded `number`."""
        return self / f"{number:08d}"

    def last_number(self) -> int:
        """Return the highest number among this folder's `numbered` entries, or 0 if there are none."""
        return max((int(name) for name in self.names() if name.isdigit()), default=0)

    def read_text(self) -> str:
        with contextlib.closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str = "") -> None:
        with contextlib.closing(self._system.create(self._path, True)) as stream:
            stream.write(text.encode())

    def claim(self, text: str = "") -> bool:
        """Create this file with `text` if absent, returning True on success. Only one concurrent writer succeeds.

        This is atomic on HDFS and local disks, and on object stores whose connector supports conditional writes.
        """
        if not self.moves_folders:
            return self._put_if_absent(text)
        temp_file = self.parent / f".draft-{uuid.uuid4().hex}"
        temp_file.write_text(text)
        try:
            if self.scheme != "file":
                return not self.exists() and self._system.rename(
                    temp_file._path, self._path
                )
            # A local rename would overwrite a concurrent writer's file, but a hard link fails if the target exists.
            os.link(temp_file._local_path(), self._local_path())
            return True
        except FileExistsError:
            return False
        finally:
            self._system.delete(temp_file._path, False)

    def _put_if_absent(self, text: str) -> bool:
        """Write conditionally. The store commits the object atomically on close and can reject it if one exists."""
        if self.exists():
            return False
        builder = (
            self._system.createFile(self._path)
            .recursive()
            .overwrite(False)
            .opt(_CONDITIONAL_CREATE_OPTION, "true")
        )
        try:
            with contextlib.closing(builder.build()) as stream:
                stream.write(text.encode())
        except Py4JJavaError:
            if self.exists():
                return False
            raise
        return True

    def _local_path(self) -> str:
        return self._system.makeQualified(self._path).toUri().getPath()

    def move(self, target: "Location") -> None:
        """Move this file or folder to `target`, which must not already exist."""
        self._system.mkdirs(target.parent._path)
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subfolder."""
        return OwnFolder(self / f"{prefix}-{uuid.uuid4().hex}")


class OwnFolder:
    """A folder created and owned by this run. The library never deletes any other folder."""

    def __init__(self, location: Location):
        if location.exists() or not location._system.mkdirs(location._path):
            raise FileExistsError(f"cannot make a new folder at {location}")
        self.location = location

    def remove(self) -> None:
        self.location._system.delete(self.location._path, True)

    def remove_at_exit(self) -> None:
        self.location._system.deleteOnExit(self.location._path)
