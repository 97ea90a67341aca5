"""Utilities for any file system that Spark supports: HDFS, object stores or local disk."""

import re
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default, the file stream source ignores files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"


def join_path(base_dir: str, *parts: str) -> str:
    """Join path segments onto `base_dir`, which may be a URI."""
    return "/".join((str(base_dir).rstrip("/"), *parts))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_relative_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the relative paths under `base_dir` that match a glob pattern."""
    depth = pattern.count("/") + 1
    return [
        "/".join(status.getPath().toString().split("/")[-depth:])
        for status in _glob(spark, base_dir, pattern)
    ]


def get_file_sizes(spark: SparkSession, base_dir: str, pattern: str) -> list[int]:
    """Return the size in bytes of each file under `base_dir` that matches a glob pattern."""
    return [status.getLen() for status in _glob(spark, base_dir, pattern)]


def files_fit_within_size(
    spark: SparkSession, file_uris: Iterable[str], byte_budget: int
) -> bool:
    """Return whether the files, given as `DataFrame.inputFiles` URIs, total at most `byte_budget` bytes."""
    for uri in file_uris:
        file_system, hadoop_path = _resolve_fs_and_path(spark, unquote(uri))
        byte_budget -= file_system.getFileStatus(hadoop_path).getLen()
        if byte_budget < 0:
            return False
    return True


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its file system scheme."""
    file_system, hadoop_path = _resolve_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. Raise `FileExistsError` if the path exists."""
    file_system, hadoop_path = _resolve_fs_and_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating the target's parents. Raise `FileExistsError` if the target exists."""
    file_system, hadoop_path = _resolve_fs_and_path(spark, target)
    if file_system.exists(hadoop_path):
        raise FileExistsError(target)
    file_system.mkdirs(hadoop_path.getParent())
    if not file_system.rename(_hadoop_path(spark, source), hadoop_path):
        raise OSError(f"could not move {source} to {target}")


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on uniquely named ones the caller created and populated in this run."""
    file_system, hadoop_path = _resolve_fs_and_path(spark, path)
    file_system.delete(hadoop_path, True)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
    moved_to: Sequence[str] = (),
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new files in a directory and its subdirectories.

    Each micro-batch reads all pending files, or about `max_batch_bytes` of them. `moved_to` lists glob patterns for
    hidden subdirectories that files may be moved to. If set, files are tracked by name and read once even if moved.
    """
    reader = spark.readStream.schema(schema)
    reader = reader.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE, fileNameOnly=bool(moved_to)
    )
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    # A literal path must be an existing directory; a glob may also match a single file, or nothing yet.
    parent, slash, name = escape_glob(str(path).rstrip("/")).rpartition("/")
    glob_alternatives = ",".join(
        [name, *(join_path(name, pattern) for pattern in moved_to)]
    )
    return reader.parquet(f"{parent}{slash}{{{glob_alternatives}}}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def _glob(spark: SparkSession, base_dir: str, pattern: str) -> Iterable[JavaObject]:
    file_system, hadoop_path = _resolve_fs_and_path(
        spark, join_path(escape_glob(base_dir), pattern)
    )
    return file_system.globStatus(hadoop_path) or ()


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    # Looking up the fully qualified class name takes one Py4J call instead of one per package segment.
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve_fs_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
