"""File utilities for Hadoop-compatible file systems (HDFS, object stores, local)."""

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A path resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def children(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def last_match(self) -> str | None:
        """Expand the path as a glob and return the last file name in sort order, if any."""
        matches = self._fs.globStatus(self._path)
        return matches[-1].getPath().getName() if matches else None

    def matches(self) -> list[str]:
        """Expand the path as a glob and return all matching paths."""
        return [
            match.getPath().toString()
            for match in self._fs.globStatus(self._path) or ()
        ]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return self._spark._jvm.org.apache.commons.io.IOUtils.toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: str) -> None:
        """Rename the file, failing if ``target`` already exists."""
        destination = HadoopPath(self._spark, target)
        if destination.exists() or not self._fs.rename(self._path, destination._path):
            raise FileExistsError(target)


class TempDirectory(HadoopPath):
    """A randomly named directory under ``parent``, deleted on exit unless removed earlier.

    Temporary directories are the only paths this package deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self.path = self.qualified()
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
