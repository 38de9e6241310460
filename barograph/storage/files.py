"""Read and write small control files on any file system that Spark can access."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def qualified_path(self) -> str:
        """Return the absolute path with its file system scheme, so it resolves the same way on every machine."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has_match(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches anything."""
        return bool(self._files.globStatus(self._path))

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> list[int]:
        """Return the file count and total bytes at or below this path."""
        if not self.exists():
            return [0, 0]
        summary = self._files.getContentSummary(self._path)
        return [summary.getFileCount(), summary.getLength()]

    def modified_at(self) -> int:
        return self._files.getFileStatus(self._path).getModificationTime()

    def read_json(self) -> Any:
        """Return the parsed JSON, or ``None`` if the file is missing, truncated or malformed."""
        if not self.exists():
            return None
        stream = self._files.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def publish_json(self, content: Any) -> None:
        """Create this file atomically by renaming a temporary file. The target must not exist yet."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        temp_file.write_json(content)
        temp_file.move_to(self)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this path, atomically if the file system supports it. An existing target is never overwritten."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"Could not move {self.path} to {target.path}.")
