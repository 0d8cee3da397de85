"""A thin Hadoop FileSystem wrapper with the operations a store needs, for any file system Spark can write to."""

import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a pattern."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(pattern)
    matches = (
        path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    )
    return sorted(match.getPath().toString() for match in matches)


class Folder:
    """File system operations on paths relative to a root folder. No operation deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.url: str = self._files.makeQualified(root).toString()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = glob_paths(self._spark, f"{escape_glob(self.url)}/{pattern}")
        return [match.removeprefix(f"{self.url}/") for match in matches]

    def entries(self) -> Iterator[tuple[str, str, int]]:
        """Yield ``(name, type, size)`` for each direct child. HDFS and object store listings are paginated."""
        listing = self._files.listStatusIterator(self._hadoop_path(self.url))
        while listing.hasNext():
            entry = listing.next()
            yield entry.getPath().getName(), (
                "file" if entry.isFile() else "dir"
            ), entry.getLen()

    def stamp(self, name: str) -> tuple[int, int]:
        """Return the modification time and total size in bytes of a file or folder."""
        path = self._locate(name)
        return (
            self._files.getFileStatus(path).getModificationTime(),
            self._files.getContentSummary(path).getLength(),
        )

    def exists(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def make_folder(self, name: str) -> None:
        self._files.mkdirs(self._locate(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder. The destination must not exist."""
        destination = self._locate(new_name)
        self._files.mkdirs(destination.getParent())
        if self._files.exists(destination) or not self._files.rename(
            self._locate(name), destination
        ):
            raise FileExistsError(
                f"Cannot create {self.url}/{new_name}; has another job written it?"
            )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._locate(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _locate(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.url}/{name}")
