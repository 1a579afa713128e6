"""Path utilities for the session's Hadoop file systems (HDFS, object stores, local disk)."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Location = str | PathLike

# Spark's readers skip files and directories whose names start with these prefixes.
HIDDEN_PREFIXES = ("_", ".")

# Reader and writer options for many plain files on a mounted disk. Spark would otherwise pair each
# with a hidden checksum file, which is slow and fails for names with a colon.
NO_CHECKSUM_SETTINGS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class SharedPath(PathLike):
    """A ``pathlib``-like wrapper for the Hadoop FileSystem API, for metadata and small files."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self._uri = self._path.toString()

    def __str__(self) -> str:
        return self._uri

    def __fspath__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._uri}/{name}")

    def as_pattern(self) -> str:
        """Return the URI with glob characters escaped, as Spark's readers treat paths as globs."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._uri)

    def unique_sibling(self) -> SharedPath:
        """Return a unique staging path in the same directory, to be renamed to this path later."""
        return SharedPath(self.spark, f"{self._uri}.unfinished-{uuid.uuid4().hex[:12]}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def require_existing(self) -> SharedPath:
        """Return this path, or raise ``FileNotFoundError`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"no such file or folder: {self}")
        return self

    def require_unused(self) -> SharedPath:
        """Return this path, or raise ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(f"output already exists: {self}")
        return self

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def find(self, glob: str) -> Iterator[tuple[str, int]]:
        """Recursively yield the URI and size of each file whose name matches ``glob``.

        Hidden subdirectories are skipped. If a directory matches, all its non-hidden files are
        included. Names are matched in the JVM, so scanning a large flat directory takes only a
        few calls.
        """
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(glob)
        for status in self._fs.listStatus(self._path, glob_filter):
            if status.isFile():
                yield status.getPath().toString(), status.getLen()
        if self._fs.getContentSummary(self._path).getDirectoryCount() <= 1:
            return
        for subdir in (
            x.getPath() for x in self._fs.listStatus(self._path) if x.isDirectory()
        ):
            if not (name := subdir.getName()).startswith(HIDDEN_PREFIXES):
                yield from (self / name).find(
                    "[!_.]*" if glob_filter.accept(subdir) else glob
                )

    def total_bytes(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        if not self._fs.mkdirs(self._path):
            raise OSError(f"could not create folder {self}")

    def move_to(self, target: SharedPath) -> None:
        """Rename to ``target``, which must not exist."""
        target.require_unused()
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def supersede(self, target: SharedPath) -> None:
        """Rename this file to overwrite ``target``, atomically if the file system supports it."""
        gateway = self.spark.sparkContext._gateway
        hadoop_fs = gateway.jvm.org.apache.hadoop.fs
        options = gateway.new_array(hadoop_fs.Options.Rename, 1)
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        hadoop_fs.FileUtil.rename(self._fs, self._path, target._path, options)

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        staging_path = self.unique_sibling()
        stream = self._fs.create(staging_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_path.move_to(self)


class OwnedFolder(SharedPath):
    """A directory created by this process. The library never deletes any other directory."""

    def __init__(self, path: SharedPath):
        super().__init__(path.spark, path.require_unused())
        self.make_folder()

    def remove(self) -> None:
        """Recursively delete the directory if it still exists."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._fs.deleteOnExit(self._path)


def read_parquet(
    spark: SparkSession, location: Location, schema: StructType | str | None = None
) -> DataFrame:
    """Read the Parquet file or directory at ``location`` without glob expansion."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(SharedPath(spark, location).as_pattern())
