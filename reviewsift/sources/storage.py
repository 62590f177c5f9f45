"""Read and write small files, such as settings and model parameters, on any Hadoop-compatible file system."""

from __future__ import annotations

import io
import json
import re
from contextlib import closing
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

# Entries Spark writes to a table directory: part files, partition directories, checksums and commit markers.
TABLE_ENTRY_PATTERN = re.compile(
    r"part-\d+-.*|\w+=.*|\..*\.crc|_SUCCESS|_temporary|\.spark-staging-.*"
)


class MissingArtifactError(FileNotFoundError):
    """Raised when a saved model is missing an artifact required for scoring."""


def locate(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = locate(spark, location)
    return file_system.exists(path)


def require_artifact(spark: SparkSession, location: str, artifact_name: str) -> str:
    """Return the location if it exists, otherwise raise :class:`MissingArtifactError` naming the artifact."""
    if not exists(spark, location):
        raise MissingArtifactError(
            f"The {artifact_name} is missing: nothing is saved at {location}"
        )
    return location


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory if it does not exist."""
    file_system, path = locate(spark, location)
    file_system.mkdirs(path)


def list_folder(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, path = locate(spark, location)
    entries = file_system.listStatus(path) if file_system.exists(path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def check_safe_to_overwrite(spark: SparkSession, location: str) -> str:
    """Return the location, or raise if overwriting it would delete anything other than Spark table output."""
    if unexpected := [
        name
        for name in list_folder(spark, location)
        if not TABLE_ENTRY_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"Refusing to replace {location}: {unexpected[0]} is not part of an earlier result"
        )
    return location


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Move a file or directory written by this job. The destination must not exist."""
    (file_system, path), (_, new_path) = locate(spark, location), locate(
        spark, new_location
    )
    if not file_system.rename(path, new_path):
        raise OSError(f"Could not move {location} to {new_location}")


def remove_on_exit(spark: SparkSession, location: str) -> None:
    """Mark a temporary directory created by this run for deletion when Spark exits."""
    file_system, path = locate(spark, location)
    file_system.deleteOnExit(path)


def write_json(spark: SparkSession, location: str, document: Any) -> None:
    """Write a JSON document, overwriting any existing file."""
    _write_bytes(
        spark, location, json.dumps(document, ensure_ascii=False, indent=1).encode()
    )


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a JSON document."""
    return json.loads(_read_bytes(spark, location))


def write_arrays(spark: SparkSession, location: str, **arrays: Any) -> None:
    """Write named NumPy arrays in compressed ``.npz`` format, overwriting any existing file."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    _write_bytes(spark, location, buffer.getvalue())


def read_arrays(spark: SparkSession, location: str) -> dict[str, np.ndarray]:
    """Read the named NumPy arrays saved by :func:`write_arrays`."""
    return dict(np.load(io.BytesIO(_read_bytes(spark, location))))


def _write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    file_system, path = locate(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(bytearray(content))


def _read_bytes(spark: SparkSession, location: str) -> bytes:
    file_system, path = locate(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes())
