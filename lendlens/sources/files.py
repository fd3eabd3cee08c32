"""File utilities for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def stored_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate in bytes for a file-backed DataFrame, based on its file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


class Folder:
    """A folder on a Hadoop file system. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        sc = spark.sparkContext
        self._new_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._new_path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def path(self, name: str) -> str:
        """Return the full path of `name`."""
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._fs.exists(self._resolve(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._resolve(pattern))
        paths = (match.getPath().toString() for match in matches)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes = "") -> None:
        """Create a small file atomically. Raise `FileExistsError` if it already exists."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder without overwriting. Raise `FileExistsError` if `new_name` exists."""
        if self.exists(new_name) or not self._fs.rename(
            *map(self._resolve, (name, new_name))
        ):
            error_type = FileExistsError if self.exists(new_name) else OSError
            raise error_type(f"cannot rename {self.path(name)} to {new_name}")

    def make_folder(self, name: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._fs.mkdirs(self._resolve(name))

    def _resolve(self, name: str):
        return self._new_path(self.path(name))


class TemporaryFolder(Folder):
    """A uniquely named folder that is deleted by `discard` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/lendlens-{uuid4().hex}")
        self._itself = self._new_path(self.location)
        self._fs.mkdirs(self._itself)
        self._fs.deleteOnExit(self._itself)

    def discard(self) -> None:
        """Delete the folder and its contents immediately."""
        if self._fs.delete(self._itself, True):
            self._fs.cancelDeleteOnExit(self._itself)
