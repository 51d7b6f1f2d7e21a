"""Directory listing and small metadata file I/O on any file system Spark is configured to use."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession


def path_segment(text: str) -> str:
    """Percent-encode `text` as a path segment with no separators or wildcards."""
    return quote(text, safe="")


class Files:
    """Wrapper for the Hadoop FileSystem operations that have no DataFrame API equivalent."""

    def __init__(self, spark: SparkSession):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()
        self._own: set[str] = set()

    def _locate(self, path: str):
        hadoop_path = self._hadoop_path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, so that any job can resolve it."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        fs, hadoop_path = self._locate(pattern)
        return sorted(
            match.getPath().toString() for match in fs.globStatus(hadoop_path) or []
        )

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def new_path(self, parent: str, prefix: str) -> str:
        """Generate and track a unique path under `parent`."""
        path = f"{parent}/{prefix}-{uuid4().hex}"
        self._own.add(path)
        return path

    def own_paths(self) -> list[str]:
        """Return the paths generated by `new_path` that have not been removed."""
        return sorted(self._own)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        path = self.new_path(parent, prefix)
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named directory and delete it when the `with` block exits."""
        path = self.make_temporary_folder(parent, prefix)
        try:
            yield path
        finally:
            self.remove(path)

    def remove(self, folder: str) -> None:
        """Delete a directory from this instance's `new_path`. Any other path raises KeyError."""
        self._own.remove(folder)
        fs, hadoop_path = self._locate(folder)
        fs.delete(hadoop_path, True)

    def move(self, source: str, target: str) -> None:
        fs, hadoop_path = self._locate(source)
        if not fs.rename(hadoop_path, self._hadoop_path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing a hidden temporary file and renaming it."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/.{name}.{uuid4().hex}"
        self.write(temp_path, content)
        self.move(temp_path, path)

    def write(self, path: str, content: bytes) -> None:
        """Write a file in place. This is not atomic, so readers may see a partial file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()
