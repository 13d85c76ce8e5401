"""Hadoop FileSystem helpers that work with local, HDFS and object storage paths."""

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, path = _resolve(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of all files at or under a path or glob pattern."""
    file_system, path = _resolve(spark, location)
    matches = file_system.globStatus(path) or []
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def fingerprint(spark: SparkSession, location: str) -> str:
    """Fingerprint the data files under a location by path, size and modification time."""
    files_df = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    file_hash = F.xxhash64("path", "length", "modificationTime")
    return "{}:{}".format(*files_df.agg(F.count("*"), F.bit_xor(file_hash)).first())


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file or directory, creating parent directories. Fail if the destination exists."""
    file_system, path = _resolve(spark, location)
    _, new_path = _resolve(spark, new_location)
    file_system.mkdirs(new_path.getParent())
    if file_system.exists(new_path) or not file_system.rename(path, new_path):
        raise FileExistsError(f"Cannot rename {location} to {new_location}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _resolve(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
    temp_location = f"{location}.{uuid.uuid4().hex}.draft"
    file_system, path = _resolve(spark, temp_location)
    stream = file_system.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_location, location)


class TempFolder:
    """A uniquely named temporary directory, deleted on ``remove`` or application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.location = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._path = _resolve(spark, self.location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)

    def __enter__(self) -> str:
        return self.location

    def __exit__(self, *_: object) -> None:
        self.remove()
