"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path, self._jvm = path, spark._jvm
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._new_path(path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, so non-Spark readers resolve the same location."""
        return self._file_system.makeQualified(self._location).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._file_system.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        if not self._file_system.exists(self._location):
            return []
        # Join the paths in the JVM to make one Py4J round trip instead of three per entry.
        statuses = self._file_system.listStatus(self._location)
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def create(self, name: str, text: str = "") -> None:
        """Create a small file, failing if it already exists."""
        with closing(
            self._file_system.create(self._new_path(self._location, name), False)
        ) as file:
            file.write(text.encode())

    def read(self, name: str) -> str:
        """Read a small file as text."""
        with closing(
            self._file_system.open(self._new_path(self._location, name))
        ) as file:
            return file.readAllBytes().decode()
