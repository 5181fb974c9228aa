"""File utilities for any Hadoop-compatible file system accessible to Spark."""

import re
from copy import copy
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder path in the format used by Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.address = path.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.address)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child.address, child._path = f"{self.address}/{name}", self._path.suffix(
            f"/{name}"
        )
        return child

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries unaware of Spark's default file system."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def modified(self) -> datetime:
        millis = self._files.getFileStatus(self._path).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC)

    def names(self, pattern: str) -> list[str]:
        """List the names of this folder's direct children that fully match a regular expression."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if re.fullmatch(pattern, name))

    def numbers(self, prefix: str = "", suffix: str = "") -> list[int]:
        """List the numbers of the entries named `<prefix><number><suffix>`, in ascending order."""
        names = self.names(f"{re.escape(prefix)}[0-9]+{re.escape(suffix)}")
        return sorted(
            int(name.removeprefix(prefix).removesuffix(suffix)) for name in names
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Atomically create this file with the given text. Return False if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists() and self._files.rename(temp_path, self._path):
            return True
        self._files.delete(temp_path, False)
        if not self.exists():
            raise OSError(f"could not create {self.address}")
        return False


class ManagedFolder(Location):
    """A new, uniquely named folder. Only managed folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.name = f"{prefix}{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)


class ScratchFolder(ManagedFolder):
    """A folder for intermediate results, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "step-")
        self.make_folder()
        self._files.deleteOnExit(self._path)
