"""Helpers for marker files, moves and temporary folders on any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme, resolving a relative path against the working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_uncommitted_write(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder containing an uncommitted Spark write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path) and exists(spark, f"{path}/_temporary")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, or return an empty string if it does not exist."""
    if not exists(spark, path):
        return ""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent folders as needed."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, creating parent folders as needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base name of every path that matches a glob pattern."""
    fs, glob_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(glob_path) or ()]


def move_matching(spark: SparkSession, source: str, pattern: str, target: str) -> None:
    """Move files matching a glob pattern from ``source`` to ``target``, keeping relative paths."""
    fs, glob_path = _get_fs_and_path(spark, f"{source}/{pattern}")
    depth = pattern.count("/") + 1
    for status in fs.globStatus(glob_path) or ():
        source_path = status.getPath()
        relative_path = "/".join(source_path.toString().split("/")[-depth:])
        target_path = spark._jvm.org.apache.hadoop.fs.Path(f"{target}/{relative_path}")
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path):
            raise OSError(f"could not move {relative_path} from {source} to {target}")


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder created by ``make_temporary_folder`` before exit. Other paths are ignored."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)
