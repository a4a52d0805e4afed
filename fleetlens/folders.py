"""Folder utilities for the file systems that Spark reads and writes."""

import uuid

from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import SparkSession

from fleetlens.session import register_pickle_by_value

register_pickle_by_value(__name__)


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def resolved(self) -> str:
        """Return the path with any mount points resolved. The folder must exist."""
        return self._system.resolvePath(self._path).toString()

    def is_local(self) -> bool:
        """Return whether the folder is on the local file system, accessible without Hadoop."""
        return self.qualified().startswith("file:")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def holds(self, name: str) -> bool:
        return self._system.exists(self._new_path(self._path, name))

    def names(self, pattern: str) -> list[str]:
        """List the paths that match a glob pattern, relative to this folder."""
        statuses = self._system.globStatus(self._new_path(self._path, pattern)) or []
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def move(self, name: str, new_name: str) -> None:
        """Rename a file, overwriting the destination if it exists."""
        src, dst = (
            self._new_path(self._path, file_name) for file_name in (name, new_name)
        )
        if self._system.exists(dst) or not self._system.rename(src, dst):
            options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            self._hadoop.FileUtil.rename(self._system, src, dst, options)

    def read_note(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file atomically; raise ``FileExistsError`` if it already exists."""
        if self.holds(name):
            raise FileExistsError(
                f"Another writer has put {name} into {self.qualified()}"
            )
        temp_name = f".{uuid.uuid4().hex}.part"
        stream = self._system.create(self._new_path(self._path, temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)


def get_read_error(spark: SparkSession, path: str) -> str | None:
    """Try to read a file's first byte and return the error message, or ``None`` on success."""
    file = HadoopFolder(spark, path)
    try:
        stream = file._system.open(file._path)
        try:
            stream.read()
        finally:
            stream.close()
    except Py4JJavaError as error:
        return error.java_exception.toString()
    return None


def resolve_arrow_filesystem(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path for use in Python tasks."""
    scheme, _, path = qualified_path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else qualified_path)
