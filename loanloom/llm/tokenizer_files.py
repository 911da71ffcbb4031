"""Locate and read tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of `file_name` in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise ValueError(
            f"Name the folder that holds {file_name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return f"{tokenizer_dir}/{file_name}"


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer from a local path or any URL that Spark supports. Executors need no access to a local file."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    return Path(path).read_bytes()
