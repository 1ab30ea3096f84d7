"""File system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop file system the session can access. Names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        path = self._path_class(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(path)
        self.location = self._root.toString()

    def names(self, folder: str) -> list[str]:
        """List the entries in a subfolder, or return an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(folder))
        ]

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._path(name)):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.location}/{name}")

    def _path(self, name: str):
        return self._path_class(self._root, name)


class SubfolderAllocator:
    """Allocates unique subfolder names and tracks them so cleanup deletes only those subfolders."""

    def __init__(self, parent: Folder):
        self._parent = parent
        self._names: list[str] = []

    def add(self, prefix: str) -> str:
        name = f"{prefix}{uuid.uuid4().hex}"
        self._names.append(name)
        return name

    def discard(self) -> None:
        for name in self._names:
            self._parent._files.delete(self._parent._path(name), True)
