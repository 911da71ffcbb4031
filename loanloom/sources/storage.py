"""Path utilities and I/O for small JSON documents, using the same Hadoop FileSystem API as Spark."""

import hashlib
import json
import re
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths under `base_dir` that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, f"{escape_glob(base_dir)}/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def compute_files_digest(spark: SparkSession, path: str) -> str:
    """Compute a SHA-256 digest of the paths, sizes and modification times of all files at or under `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    files = file_system.listFiles(hadoop_path, True)
    file_metadata = []
    while files.hasNext():
        status = files.next()
        file_metadata.append(
            (status.getPath().toString(), status.getLen(), status.getModificationTime())
        )
    return hashlib.sha256(json.dumps(sorted(file_metadata)).encode()).hexdigest()


def write_json_document(
    spark: SparkSession, path: str, content: Any, indent: int | None = 2
) -> None:
    """Write a report or fitted state as a single JSON file, overwriting any existing file."""
    encoded = (json.dumps(content, indent=indent, default=str) + "\n").encode()
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(encoded)
    finally:
        stream.close()


def read_json_document(spark: SparkSession, path: str) -> Any:
    """Read and parse a single JSON file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
