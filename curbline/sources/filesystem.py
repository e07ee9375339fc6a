"""File metadata operations on any Spark-supported storage (``file:``, ``hdfs:``, ``s3a:``, etc.).

This is the only module that calls Hadoop through the JVM gateway. It does not process row data.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

# Spark ships with Hive's local file system implementation, whose rename cannot overwrite a file.
_LOCAL_FS_CONFIG = {
    "fs.file.impl": "org.apache.hadoop.fs.LocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


# Spark stores its own schema in the footer under this key, and prefers it to the Parquet types.
_SPARK_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"


class FileStatus(NamedTuple):
    path: str
    size: int
    modified: int


class ParquetFooter(NamedTuple):
    """Parquet footer metadata. Files with the same ``layout`` have the same schema."""

    rows: int
    layout: str


class PublishError(OSError):
    """Raised when a staged file cannot be moved to its target. The data remains in ``staging``."""

    def __init__(self, target: str, staging_dir: str):
        super().__init__(
            f"Could not publish {target}; the new data is kept in {staging_dir}"
        )
        self.staging = staging_dir


def join_path(directory: str, *segments: str) -> str:
    """Append path segments to a directory or URI; an empty string means the working directory."""
    parts = [directory.rstrip("/")] if directory else []
    return "/".join(parts + [segment.strip("/") for segment in segments if segment])


class Storage:
    """Wrapper around the Hadoop file system for ``path``, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._path = self._hadoop("Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        for key, value in _LOCAL_FS_CONFIG.items():
            self._settings.set(key, value)
        self._fs = self._path(path).getFileSystem(self._settings)

    def _hadoop(self, class_name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{class_name}")

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def leaf_files(self, path: str, extension: str) -> Iterator[FileStatus]:
        """Recursively yield files with ``extension`` at or under ``path``, skipping hidden paths."""
        for child in self._fs.listStatus(
            self._path(path), self._hadoop("GlobFilter")("[!_.]*")
        ):
            child_path = child.getPath().toString()
            if child.isDirectory():
                yield from self.leaf_files(child_path, extension)
            elif child_path.endswith(extension):
                yield FileStatus(
                    child_path, child.getLen(), child.getModificationTime()
                )

    def parquet_footer(self, path: str) -> ParquetFooter | None:
        """Read a Parquet footer without running a Spark job; return ``None`` if it is unreadable."""
        parquet = self._gateway.jvm.org.apache.parquet.hadoop
        try:
            input_file = parquet.util.HadoopInputFile.fromPath(
                self._path(path), self._settings
            )
            reader = parquet.ParquetFileReader.open(input_file)
        except (Py4JJavaError, PySparkException):
            return None
        try:
            metadata = reader.getFileMetaData()
            spark_schema = metadata.getKeyValueMetaData().get(_SPARK_SCHEMA_KEY)
            return ParquetFooter(
                reader.getRecordCount(), f"{metadata.getSchema()}{spark_schema}"
            )
        finally:
            reader.close()

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted full paths of the direct children of ``directory`` matching a glob."""
        if not self.is_folder(directory):
            return []
        children = self._fs.listStatus(
            self._path(directory), self._hadoop("GlobFilter")(pattern)
        )
        return sorted(child.getPath().toString() for child in children)

    def replace_file(self, target: str, write_fn: Callable[[str], None]) -> None:
        """Stage a single part file with ``write_fn``, then rename it to ``target``.

        An existing file is kept until the new one is complete, and the rename is atomic except on
        object stores. The staging directory has a fixed name next to the target, so interrupted
        runs do not accumulate directories. Only that directory is deleted, and only on success.
        """
        directory, separator, name = target.rpartition("/")
        staging_dir = f"{directory}{separator}_{name}.staging"
        write_fn(staging_dir)
        self._put_in_place(staging_dir, target)
        self._fs.delete(self._path(staging_dir), True)

    def replace_files(self, directory: str, write_fn: Callable[[str], None]) -> None:
        """Like ``replace_file``, but ``write_fn`` writes a ``<column>=<name>`` partition per file."""
        staging_dir = join_path(directory, "_staging")
        write_fn(staging_dir)
        for subdir in self.find(staging_dir, "*=*"):
            self._put_in_place(
                subdir, join_path(directory, unquote(subdir.rpartition("=")[2]))
            )
        self._fs.delete(self._path(staging_dir), True)

    def retire(self, directory: str, names: Iterable[str]) -> None:
        """Archive published files by moving them to a new subdirectory of ``_retired``.

        Readers ignore that directory. The files are retained so a bad publish can be rolled back.
        """
        archive_dir = join_path(directory, "_retired", uuid.uuid4().hex)
        for name in names:
            self.move(join_path(directory, name), join_path(archive_dir, name))

    def move(self, source: str, target: str) -> None:
        """Rename a file, creating the target's parent directory if needed."""
        self._fs.mkdirs(self._fs.makeQualified(self._path(target)).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def _put_in_place(self, staging_dir: str, target: str) -> None:
        try:
            (part_file,) = self.find(staging_dir, "part-*")
            # Delete the local file system's checksum sidecar so it is not moved to the target too.
            self._fs.delete(
                self._path(staging_dir, f".{part_file.rpartition('/')[2]}.crc"), False
            )
            if self.is_folder(target):
                raise IsADirectoryError(target)
            if self._fs.getScheme() != "file" and self.exists(target):
                self._swap(part_file, target, backup=join_path(staging_dir, "previous"))
            else:
                self.move(part_file, target)
        except (OSError, Py4JJavaError) as error:
            raise PublishError(target, staging_dir) from error

    def _swap(self, source: str, target: str, backup: str) -> None:
        """Rename over ``target``, with a backup for rollback because some stores delete it first."""
        copy_args = self._fs, self._path(target), self._fs, self._path(backup)
        self._hadoop("FileUtil").copy(*copy_args, False, self._settings)
        try:
            self._rename_over(source, target)
        finally:
            if not self.exists(target):
                self.move(backup, target)

    def _rename_over(self, source: str, target: str) -> None:
        rename_enum = self._hadoop("Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop("FileContext").getFileContext(
            self._fs.getUri(), self._settings
        )
        context.rename(self._path(source), self._path(target), options)
