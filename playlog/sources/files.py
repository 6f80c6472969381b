"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def _entries(spark: SparkSession, folder: str):
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )


def list_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the entry names in a folder, or an empty set if it does not exist."""
    return {entry.getPath().getName() for entry in _entries(spark, folder)}


def list_modification_times(spark: SparkSession, folder: str) -> dict[str, float]:
    """Map each entry name to its modification time in Unix seconds; empty if the folder does not exist."""
    entries = _entries(spark, folder)
    return {
        entry.getPath().getName(): entry.getModificationTime() / 1000
        for entry in entries
    }


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to an unused path in an existing folder on the same file system."""
    file_system, source = resolve_hadoop_path(spark, path)
    if not file_system.rename(source, resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"{path} could not be moved to {new_path}")


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file. Return ``False`` if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    try:
        return file_system.createNewFile(hadoop_path)
    except Py4JJavaError:
        if file_system.exists(hadoop_path):
            return False
        raise


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a file written by `write_text_file`, or return ``None`` if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()
