"""Hadoop FileSystem helpers for operations that DataFrame readers and writers do not provide."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI. The catalog resolves relative paths differently from readers."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, folder = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(folder)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    file_system, folder = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(folder)
    file_system.deleteOnExit(folder)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Immediately delete a folder created by `make_temporary_folder` in this application. Other paths are ignored."""
    file_system, folder = _get_filesystem_and_path(spark, path)
    if file_system.cancelDeleteOnExit(folder):
        file_system.delete(folder, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, file = _get_filesystem_and_path(spark, path)
    file_system.create(file, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, file = _get_filesystem_and_path(spark, path)
    with closing(file_system.create(file, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, file = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(file)) as stream:
        return stream.readAllBytes().decode()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, raising ``OSError`` if the file system rejects the rename."""
    file_system, file = _get_filesystem_and_path(spark, path)
    if not file_system.rename(file, _get_filesystem_and_path(spark, new_path)[1]):
        raise OSError(f"{path} could not be renamed to {new_path}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, folder = _get_filesystem_and_path(spark, path)
    if not file_system.exists(folder):
        return []
    return sorted(entry.getPath().getName() for entry in file_system.listStatus(folder))
