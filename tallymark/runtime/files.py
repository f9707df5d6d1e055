"""File operations that the DataFrame API does not provide, for any file system Spark supports."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, count, xxhash64, zeroifnull

from tallymark.errors import OutputError


class StoragePath:
    """A file or folder on local disk, HDFS or an object store, resolved as Spark would resolve it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._parse = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._parse(path)
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> StoragePath:
        # Reuse the parent's FileSystem, since resolving it again would cost more than most operations on the path.
        child = StoragePath.__new__(StoragePath)
        vars(child).update(vars(self), _path=self._parse(f"{self}/{name}"))
        return child

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._files.isFile(self._path)

    def holds(self, other: StoragePath) -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return f"{other}/".startswith(str(self).rstrip("/") + "/")

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        jvm = self._spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path)
        )
        # Join the paths in the JVM to fetch them all in a single Py4J call.
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, creating parent folders as needed."""
        stream = self._files.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Like ``write_text``, but create the file atomically and fail if it already exists."""
        temp_path = StoragePath(self._spark, f"{self}.draft")
        temp_path.write_text(text)
        if self.exists() or not self._files.rename(temp_path._path, self._path):
            raise OutputError(f"{self} has been written by another job meanwhile")


class ManagedFolder(StoragePath):
    """A uniquely named temporary folder owned by this application, and therefore the only kind it ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder now instead of on application exit."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


def compute_files_digest(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of every data file under ``paths``, without opening any of them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    metadata_hash = F.hex(
        zeroifnull(bit_xor(xxhash64("path", "length", "modificationTime")))
    )
    return files_df.agg(
        concat_ws("-", count("*").cast("string"), metadata_hash)
    ).first()[0]
