"""File operations using the Hadoop FileSystem API, so they support any path that Spark can read."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from typing import Any
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


def find(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``base_dir`` that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(base_dir)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent_dir: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{parent_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def input_files(df: DataFrame) -> list[str]:
    """Return the sorted paths of a DataFrame's input files."""
    return sorted(map(unquote, df.inputFiles()))


def row_group_count(spark: SparkSession, path: str) -> int:
    """Read the number of row groups from a Parquet file's footer."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(
        _get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(
            fs.getConf(), hadoop_path
        )
    ) as reader:
        return len(reader.getRowGroups())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file, such as a model's settings."""
    write_bytes(spark, path, json.dumps(value, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    return json.loads(read_bytes(spark, path))


@contextmanager
def drafted(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a file or directory atomically.

    Yields a hidden staging path in the same directory, which is renamed to ``path`` if the block succeeds. Like
    streaming checkpoints, this relies on atomic renames. Raises ``FileExistsError`` if ``path`` already exists.
    """
    fs, target_path = _resolve_hadoop_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(f"{path} exists already; choose a new location")
    staging_path = f"{fs.makeQualified(target_path).getParent().toString()}/_draft-{uuid.uuid4().hex}"
    yield staging_path
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, staging_path)[1], target_path
    ):
        raise OSError(f"could not rename {staging_path} to {path}")


def write_once(
    spark: SparkSession, path: str, write_fn: Callable[[str], object]
) -> bool:
    """Write ``path`` atomically with ``write_fn``; skip the write and return False if it already exists."""
    if exists(spark, path):
        return False
    with drafted(spark, path) as staging_path:
        write_fn(staging_path)
    return True


class RollingPaths:
    """Retention for successive versions of a file or directory. Only deletes paths written by this instance."""

    def __init__(self):
        self._written: list[str] = []

    def write_once(
        self, spark: SparkSession, path: str, write_fn: Callable[[str], object]
    ) -> bool:
        """Call the module-level ``write_once`` and track ``path`` for cleanup if it was written."""
        is_new = write_once(spark, path, write_fn)
        if is_new:
            self._written.append(path)
        return is_new

    def remove_oldest(self, spark: SparkSession, keep: int) -> None:
        """Delete all but the ``keep`` most recently written paths."""
        while len(self._written) > keep:
            fs, hadoop_path = _resolve_hadoop_path(spark, self._written.pop(0))
            fs.delete(hadoop_path, True)
