"""File utilities backed by the Hadoop file system that Spark resolves for a path."""

import json
import re
import uuid
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class DataFile(NamedTuple):
    """A file version, identified by its URI, modification time and size."""

    address: str
    modified: int
    size: int


class Folder:
    """A directory on HDFS, an object store or the local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._fs.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of the file or directory ``name``."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the matching paths, sorted and relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._child(pattern)) or []
        paths = [status.getPath().toString() for status in statuses]
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def first_file(self, name: str) -> DataFile | None:
        """Return the first data file at or under ``name``, if any, without a full listing."""
        root = self._fs.makeQualified(self._child(name))
        statuses = self._fs.listFiles(root, True)
        prefix = root.toString()
        while statuses.hasNext():
            status = statuses.next()
            uri = status.getPath().toString()
            # Spark treats names starting with "_" or "." as hidden.
            if not re.search("/[_.]", uri.removeprefix(prefix)):
                return DataFile(uri, status.getModificationTime(), status.getLen())
        return None

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a small JSON file. Never overwrites an existing file."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def setdefault_json(self, name: str, default: Any) -> Any:
        """Read a JSON file, first creating it with ``default`` if it does not exist."""
        if not self.exists(name):
            self.create_json(name, default)
        return self.read_json(name)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
