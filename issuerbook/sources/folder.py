"""File system utilities for any Hadoop-compatible storage that Spark can write to."""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64


@dataclass(frozen=True)
class HadoopFolder:
    """A directory on a Hadoop file system. All names and patterns are relative to `root`."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def is_folder(self, name: str) -> bool:
        return (
            self.exists(name)
            and self._files.getFileStatus(self._at(name)).isDirectory()
        )

    def entries(self, name: str) -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._at(pattern)) or ()
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under the root."""
        return (
            self._files.getContentSummary(self._at("")).getLength()
            if self.exists("")
            else 0
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last file matching a glob pattern, without fetching the others from the JVM."""
        matches = self._files.globStatus(self._at(pattern))
        return matches[-1].getPath().getName() if matches else None

    def fingerprint(self, names: Iterable[str]) -> str | None:
        """Hash the file metadata under `names` to detect added, removed or rewritten files without opening them."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load([self.path(name) for name in names])
        return files_df.select(
            F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
        ).first()[0]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a hidden temporary file and renaming it."""
        parent, _, file_name = name.rpartition("/")
        temp_path = self._at(f"{parent}/.{file_name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._at(name)):
            raise FileExistsError(self.path(name))

    def _at(self, name: str):
        return self._path_class(self.path(name))

    @cached_property
    def _path_class(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path

    @cached_property
    def _files(self):
        return self._path_class(self.root).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )
