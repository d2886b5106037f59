"""File operations that the DataFrame API lacks, on any Hadoop-compatible file system."""

import os
from collections.abc import Callable

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``FileStore.qualified`` URI to an Arrow file system and path, so that a Python worker can open it."""
    scheme, _, remainder = uri.partition(":")
    return FileSystem.from_uri(
        {"file": remainder, "s3a": f"s3:{remainder}"}.get(scheme, uri)
    )


class FileStore:
    """Manages small files and directories on the Hadoop file system of ``location``. Never overwrites a path."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._parquet = getattr(
            spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path (with scheme and authority), which resolves identically in every process."""
        return self._system.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        statuses = (
            self._system.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return [status.getPath().getName() for status in statuses]

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def fill_own_folder(self, path: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` to create a new directory, and track it so that ``remove_own_folder`` can delete it."""
        if self.exists(path):
            raise FileExistsError(f"{path} exists already")
        write_fn(path)
        self._own.add(path)

    def remove_own_folder(self, path: str) -> None:
        """Delete a directory created by this instance. Raise ``PermissionError`` for any other path."""
        if path not in self._own:
            raise PermissionError(f"{path} was not made by this job")
        self._system.delete(self._path(path), True)
        self._own.remove(path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if ``target`` already exists."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"could not move {source} to {target}")

    def claim(self, source: str, target: str) -> None:
        """Atomically publish a complete file at ``target``. If two writers race, one gets ``FileExistsError``.

        This relies on rename never overwriting, as on HDFS. A local rename does overwrite, so a hard link is used.
        """
        if self._system.getScheme() == "file":
            os.link(
                *(
                    self.qualified(path).removeprefix("file:")
                    for path in (source, target)
                )
            )
        else:
            self.move(source, target)

    def parquet_columns(self, path: str) -> list[str]:
        """Read the column names from a Parquet file's footer."""
        schema = (
            self._parquet.readFooter(self._system.getConf(), self._path(path))
            .getFileMetaData()
            .getSchema()
        )
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
