"""Hadoop FileSystem helpers for small control files such as commit records and model metadata."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI that resolves to the same location on every node."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a folder. Raise FileNotFoundError if it does not exist."""
    if not exists(spark, location):
        raise FileNotFoundError(location)
    fs, path = _get_fs_and_path(spark, location)
    return fs.getFileStatus(path).isDirectory()


def iterate_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Yield each top-level file's name and modification time (ms) from a paginated listing."""
    fs, path = _get_fs_and_path(spark, folder)
    entries = fs.listStatusIterator(path)
    while entries.hasNext():
        entry = entries.next()
        if entry.isFile():
            yield entry.getPath().getName(), entry.getModificationTime()


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a control folder, or an empty list if it is missing."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(path))


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raise FileExistsError if the target already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Create a text file atomically. Raise FileExistsError if it already exists."""
    temp_location = f"{location}.{uuid.uuid4().hex}.draft"
    fs, path = _get_fs_and_path(spark, temp_location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_location, location)


class ManagedFolder:
    """A uniquely named folder under `parent`. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.location = f"{parent}/{self.name}"

    def remove(self) -> None:
        fs, path = _get_fs_and_path(self._spark, self.location)
        fs.delete(path, True)
