"""File operations built on the Hadoop FileSystem API, so they work wherever Spark can write.

PySpark has no public wrapper for that API; this is the only module that accesses the JVM directly.
"""

import json
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession

from gapwright.errors import UnsafeOverwriteError

# Spark creates this file in an output directory after all part files have been committed.
SUCCESS_MARKER = "_SUCCESS"

# Prefixes of the auxiliary files that Spark writers and Hadoop committers leave beside part files.
_WRITER_FILES = (
    SUCCESS_MARKER,
    "._SUCCESS",
    ".part-",
    "_temporary",
    "__magic",
    ".spark-staging",
)


class Location:
    """A file or directory, accessed with credentials from the session's Hadoop configuration."""

    def __init__(
        self, spark: SparkSession, path: str, file_system: JavaObject | None = None
    ):
        self.spark = spark
        self.path = str(path)
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(self.path)
        if file_system is None:
            hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
            file_system = self._path.getFileSystem(hadoop_conf)
        self._fs = file_system

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, posixpath.join(self.path, name), self._fs)

    def parent(self) -> "Location":
        """Return the parent directory."""
        parent_path = self._fs.makeQualified(self._path).getParent()
        return Location(self.spark, parent_path.toString(), self._fs)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_complete(self) -> bool:
        """Return whether this directory has a ``_SUCCESS`` marker."""
        return (self / SUCCESS_MARKER).exists()

    def mark_complete(self) -> None:
        """Write a ``_SUCCESS`` marker to this directory."""
        self._fs.create((self / SUCCESS_MARKER)._path).close()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the path is missing."""
        return [name for name in self._all_names() if not name.startswith((".", "_"))]

    def require_replaceable(
        self, extension: str, partition_by: str | None = None
    ) -> None:
        """Raise ``UnsafeOverwriteError`` if this path holds anything but output in this format."""
        for name in self._all_names():
            is_part_file = name.startswith("part-") and extension in name.split(".")
            if partition_by and name.startswith(f"{partition_by}="):
                (self / name).require_replaceable(extension)
            elif not is_part_file and not name.startswith(_WRITER_FILES):
                raise UnsafeOverwriteError(
                    f"will not replace {self.path}, which holds {name}"
                )

    def fingerprint(self) -> str:
        """Return a string that changes when files at this path are added, removed or replaced."""
        summary = self._fs.getContentSummary(self._path)
        modified_at = self._fs.getFileStatus(self._path).getModificationTime()
        return (
            f"{self.path}|{summary.getFileCount()}|{summary.getLength()}|{modified_at}"
        )

    def read_json(self) -> Any:
        """Read a small JSON document."""
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        """Atomically write a small JSON document. The path must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_file = self.parent() / f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._path)
        try:
            stream.write(json.dumps(document, indent=2).encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this file to ``target``."""
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def can_concatenate(self) -> bool:
        """Return whether the file system supports native concat, as HDFS does without copying."""
        return self._unchecksummed().hasPathCapability(
            self._path, "fs.capability.paths.concat"
        )

    def concatenate(self, names: Sequence[str], output_name: str) -> "Location":
        """Concatenate the named files in this directory, in order, into a new file."""
        paths = [self._path_class(self._path, name) for name in names]
        non_empty_paths = [
            path for path in paths if self._fs.getFileStatus(path).getLen()
        ]
        sources = self.spark.sparkContext._gateway.new_array(
            self._path_class, len(non_empty_paths)
        )
        for index, path in enumerate(non_empty_paths):
            sources[index] = path
        output_file = self / output_name
        file_system = self._unchecksummed()
        file_system.create(output_file._path).close()
        file_system.concat(output_file._path, sources)
        return output_file

    def _unchecksummed(self) -> JavaObject:
        """Return the raw file system, since the checksum wrapper on local disks cannot concat."""
        wrapper_class = "org.apache.hadoop.fs.ChecksumFileSystem"
        is_wrapped = is_instance_of(
            self.spark.sparkContext._gateway, self._fs, wrapper_class
        )
        return self._fs.getRawFileSystem() if is_wrapped else self._fs

    @contextmanager
    def staging_folder(self) -> Iterator["Location"]:
        """Create a hidden, uniquely named staging subdirectory and delete it on exit."""
        staging_dir = self._new_subfolder("_staging")
        try:
            yield staging_dir
        finally:
            self._fs.delete(staging_dir._path, True)

    def _all_names(self) -> list[str]:
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def _new_subfolder(self, prefix: str) -> "Location":
        subdir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(subdir._path)
        return subdir


class ScratchFolder(Location):
    """A temporary directory for intermediate tables, deleted when the application exits."""

    def __init__(self, parent: Location):
        super().__init__(
            parent.spark, parent._new_subfolder("scratch").path, parent._fs
        )
        self._fs.deleteOnExit(self._path)

    def table_path(self, table_id: uuid.UUID) -> str:
        """Return the path of the table with this ID."""
        return posixpath.join(self.path, table_id.hex)

    def remove_table(self, table_id: uuid.UUID) -> None:
        """Delete the files of the table with this ID."""
        self._fs.delete((self / table_id.hex)._path, True)
