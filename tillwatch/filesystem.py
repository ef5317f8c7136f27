"""Wrappers around the Hadoop FileSystem API that support any path Spark can read."""

from contextlib import closing
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession


class Location:
    """A directory on local disk, HDFS or an object store, depending on its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, relative_path: str = ".") -> bool:
        """Return whether the directory, or the given path inside it, exists."""
        return self._files.exists(self._inside(relative_path))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it doesn't exist."""
        return [path.rpartition("/")[2] for path in self.matches(f"{subdir}/*")]

    def read_text(self, relative_path: str) -> str | None:
        """Return the contents of a small file, or None if it doesn't exist."""
        if not self.exists(relative_path):
            return None
        with closing(self._files.open(self._inside(relative_path))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, relative_path: str, text: str = "") -> None:
        """Write a small file, creating parent directories as needed. Fails if the file exists."""
        with closing(self._files.create(self._inside(relative_path), False)) as stream:
            stream.write(text.encode())

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted full paths inside the directory that match a glob pattern."""
        statuses = self._files.globStatus(self._to_path(self._path, pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def has_match(self, pattern: str) -> bool:
        """Return whether any path inside the directory matches a glob pattern."""
        return bool(self._files.globStatus(self._to_path(self._path, pattern)))

    def size_bytes(self) -> int:
        """Return the total size of all files in the directory, including subdirectories."""
        return self._files.getContentSummary(self._path).getLength()

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI for non-Hadoop readers and writers."""
        uri = self._files.makeQualified(self._path).toUri()
        return (
            f"{uri.getScheme()}://{uri.getRawAuthority() or ''}{quote(uri.getPath())}"
        )

    def make_folder(self) -> None:
        """Create the directory and its parents, if missing."""
        self._files.mkdirs(self._path)

    def _inside(self, relative_path: str) -> Any:
        return self._to_path(self._path, f"./{relative_path}")


class TemporaryFolder(Location):
    """A newly created directory that is deleted on ``release`` or when the process exits."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def move(self, source: str, target: str) -> None:
        """Move a file or subdirectory. Both paths are relative to this directory."""
        self._files.mkdirs(self._inside(target).getParent())
        if not self._files.rename(self._inside(source), self._inside(target)):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    def release(self) -> None:
        """Delete the directory immediately."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
