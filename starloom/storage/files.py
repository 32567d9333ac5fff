"""Path operations on the cluster's configured Hadoop file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def uri(self) -> str:
        """Return the fully qualified URI, using the default file system if there is no scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        fs, path = self._resolve()
        return fs.isFile(path)

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def glob(self, pattern: str) -> Iterator["Location"]:
        """Yield the matches of a Hadoop glob under this directory, in descending path order."""
        fs, path = (self / pattern)._resolve()
        matches = fs.globStatus(path) or []
        for index in reversed(range(len(matches))):
            yield Location(self.spark, matches[index].getPath().toString())

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        fs, path = self._resolve()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file; an existing file is never overwritten."""
        fs, path = self._resolve()
        with closing(fs.create(path, False)) as stream:
            stream.write(text.encode())

    def rename(self, target: "Location") -> bool:
        """Rename this path to ``target``. Return False if the target exists or the rename fails."""
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            return False
        # If a concurrent writer just created the target, Hadoop moved this directory inside it.
        nested = target / self.name
        if nested.exists():
            fs.rename(nested._resolve()[1], path)
            return False
        return True

    def remove_on_exit(self) -> None:
        """Mark a directory created by this application for deletion on exit."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)

    @contextmanager
    def draft(self) -> Iterator["Location"]:
        """Yield a hidden child path for staging, deleted on context exit unless it was renamed."""
        staging_path = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_path
        finally:
            fs, path = staging_path._resolve()
            fs.delete(path, True)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
