"""Read and write small control files on any file system Spark is configured for: local, HDFS or an object store."""

from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory accessed using the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme, so it is interpreted the same way on every node."""
        return self._files.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        """Check whether the directory, or the named entry in it, exists."""
        return self._files.exists(self._at(name))

    def create(self) -> None:
        """Create the directory if its path does not already exist."""
        if not self.exists():
            self._files.mkdirs(self._at(""))

    def names(self, subdir: str = "") -> list[str]:
        """List the entry names in the directory or one of its subdirectories, in sorted order."""
        if not self.exists(subdir):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(subdir))
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def add_text(self, name: str, text: str) -> None:
        """Write a new file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_name = f".draft-{uuid4().hex}"
        with closing(self._files.create(self._at(temp_name), False)) as stream:
            stream.write(text.encode())
        self.rename(temp_name, name)

    def rename(self, src: str, dst: str) -> None:
        """Rename a newly written file or directory to its final name, which must not already exist."""
        # If a directory is created at dst concurrently, Hadoop moves src into it and reports success.
        nested_path = f"{dst}/{src.rpartition('/')[2]}"
        if self.exists(dst) or not self._files.rename(self._at(src), self._at(dst)):
            raise FileExistsError(f"{self.path}/{dst}")
        if self._files.getFileStatus(self._at(dst)).isDirectory() and self.exists(
            nested_path
        ):
            self._files.rename(self._at(nested_path), self._at(src))
            raise FileExistsError(f"{self.path}/{dst}")

    def _at(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A randomly named directory created on construction. No other kind of ``Folder`` is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")
        self._files.mkdirs(self._at(""))
        self._files.deleteOnExit(self._at(""))

    def discard(self) -> None:
        """Delete the directory now instead of on application exit."""
        self._files.delete(self._at(""), True)
        self._files.cancelDeleteOnExit(self._at(""))
