"""Folder and small-file operations on any Hadoop-compatible file system configured for Spark."""

from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def file_fingerprint() -> Column:
    """Return a hash of the source file's metadata that changes on rewrite. Use it directly on a file scan."""
    return F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def is_local(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def has(self, name: str) -> bool:
        return self._system.exists(self._new_path(self._path, name))

    def names(self) -> list[str]:
        if not self._system.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def bytes_in(self, name: str) -> int:
        return self._system.getContentSummary(
            self._new_path(self._path, name)
        ).getLength()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def make_until_exit(self) -> None:
        """Create the folder and register it for recursive deletion when the application exits."""
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def put_in_place(self, temp_path: str, name: str) -> None:
        """Atomically rename `temp_path` to `name`, overwriting any existing file. Both must share a file system."""
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        self._system.mkdirs(self._path)
        context = hadoop_fs.FileContext.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        context.rename(
            self._new_path(temp_path), self._new_path(self._path, name), options
        )

    def read(self, name: str) -> str:
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes) -> None:
        """Create a file atomically. Raises FileExistsError if it already exists."""
        temp_name = f"draft-{uuid4().hex}"
        stream = self._system.create(self._new_path(self._path, temp_name), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        self.finish(temp_name, name)

    def finish(self, temp_name: str, name: str) -> None:
        """Rename a temporary file or subfolder to its final name. Raises FileExistsError if that already exists."""
        if self.has(name) or not self._system.rename(
            *(self._new_path(self._path, child) for child in (temp_name, name))
        ):
            raise FileExistsError(f"{self.path}/{name}")
