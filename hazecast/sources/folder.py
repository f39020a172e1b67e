"""Basic directory operations on whichever Hadoop file system Spark is configured to use."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this folder."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        fs, path = self.hadoop()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self.hadoop()
        return fs.isFile(path)

    def create(self) -> None:
        fs, path = self.hadoop()
        fs.mkdirs(path)

    def touch(self, name: str) -> None:
        """Create an empty file in the folder."""
        fs, path = (self / name).hadoop()
        fs.createNewFile(path)

    def names(self) -> list[str]:
        """List the names of the folder's entries, non-recursively."""
        fs, path = self.hadoop()
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path))
        # Join the paths in the JVM: one Py4J call per entry would take far longer than the listing itself.
        joined_paths = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return [entry.rpartition("/")[2] for entry in joined_paths.split("\0") if entry]

    def write_text(self, name: str, text: str) -> None:
        """Write a new small text file to the folder."""
        fs, path = (self / name).hadoop()
        with closing(fs.create(path, False)) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        fs, path = (self / name).hadoop()
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode()
