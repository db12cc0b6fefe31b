"""Basic file operations for any file system that Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def url(self, path: str) -> str:
        """Return the fully qualified URL. Paths without a scheme use Spark's default file system."""
        return (
            self._fs.makeQualified(self._path(path)).toUri().toASCIIString().rstrip("/")
        )

    def url_path(self, path: str) -> str:
        """Return the URL-encoded absolute path, without scheme or host."""
        return self._fs.makeQualified(self._path(path)).toUri().getRawPath().rstrip("/")

    def names_in(self, directory: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        ]

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, path: str, data: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(data)
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Write a temporary file and rename it so readers never see partial text. Return False if `path` exists."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        self.write_bytes(temp_path, text.encode())
        return not self.exists(path) and self._fs.rename(
            self._path(temp_path), self._path(path)
        )

    def make_temporary_folder(self, parent: str) -> "TemporaryFolder":
        """Create a randomly named directory that is deleted when the application exits."""
        location = f"{parent.rstrip('/')}/offblock-{uuid4().hex}"
        path = self._path(location)
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)
        return TemporaryFolder(location, self._fs, path)


class TemporaryFolder:
    """A temporary directory created by this run. No other paths are ever deleted."""

    def __init__(self, location: str, file_system, path) -> None:
        self.location = location
        self._fs, self._path = file_system, path

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
