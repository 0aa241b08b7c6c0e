"""Vocabulary files are read once and broadcast, so executors don't need a local copy."""

import os
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from accesslake.sources.storage import Location

MAX_VOCABULARY_BYTES = 64 * 1024 * 1024


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{directory.rstrip('/')}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """Read a vocabulary file as text. A path without a URI scheme is treated as local."""
    uri = path if urlparse(path).scheme else f"file://{os.path.abspath(path)}"
    text = Location(spark, uri).read_text()
    if len(text) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    return text
