"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any supported storage."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, as reported by ``DataFrame.inputFiles``."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toUri().toString()


def reads_from(df: DataFrame, location: str) -> bool:
    """Check whether a DataFrame scans a file at or under a location, comparing normalized URIs."""
    prefix = urlsplit(qualify_path(df.sparkSession, location)).geturl() + "/"
    return any(
        f"{urlsplit(file).geturl()}/".startswith(prefix) for file in df.inputFiles()
    )


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file. This is atomic, even on object stores."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.create(path, False).close()


def write_note(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file, or an empty string if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.exists(path):
        return ""
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move_staged_files(spark: SparkSession, staging_dir: str, table_dir: str) -> None:
    """Move Parquet files from ``staging_dir`` to ``table_dir``, preserving partition directories.

    Spark's output file names are unique, so nothing is overwritten. Retrying an interrupted move
    picks up the remaining files.
    """
    fs, table_path = _get_filesystem_and_path(spark, table_dir)
    fs.mkdirs(table_path)
    for name in list_child_names(spark, staging_dir):
        if name.endswith(".parquet"):
            (_, src), (_, dst) = (
                _get_filesystem_and_path(spark, f"{directory}/{name}")
                for directory in (staging_dir, table_dir)
            )
            if not fs.exists(dst) and not fs.rename(src, dst):
                raise OSError(f"cannot move {staging_dir}/{name} to {table_dir}")
        elif "=" in name:
            move_staged_files(spark, f"{staging_dir}/{name}", f"{table_dir}/{name}")


@contextmanager
def work_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a new working directory, deleted on success and kept for a later run on failure."""
    directory = _create_folder(spark, parent, label)
    yield directory
    fs, path = _get_filesystem_and_path(spark, directory)
    fs.delete(path, True)


def create_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted on application exit."""
    directory = _create_folder(spark, parent, label)
    fs, path = _get_filesystem_and_path(spark, directory)
    fs.deleteOnExit(path)
    return directory


def remove_temporary_folder(spark: SparkSession, directory: str) -> None:
    """Delete a directory from :func:`create_temporary_folder` early. No-op for any other path."""
    fs, path = _get_filesystem_and_path(spark, directory)
    if fs.cancelDeleteOnExit(path):
        fs.delete(path, True)


def keep_temporary_folder(spark: SparkSession, directory: str) -> None:
    """Cancel delete-on-exit for a directory from :func:`create_temporary_folder`."""
    fs, path = _get_filesystem_and_path(spark, directory)
    fs.cancelDeleteOnExit(path)


def _create_folder(spark: SparkSession, parent: str, label: str) -> str:
    directory = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, path = _get_filesystem_and_path(spark, directory)
    if fs.exists(path) or not fs.mkdirs(path):
        raise OSError(f"cannot create a new folder at {directory}")
    return directory


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
