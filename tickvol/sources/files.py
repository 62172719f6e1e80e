"""Utilities for small files (settings, metrics, models, commit records) on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import math
import uuid
from typing import Any

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path components; ``folder`` may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def require_present(spark: SparkSession, pattern: str) -> None:
    if not glob_exists(spark, pattern):
        raise FileNotFoundError(f"{pattern} does not exist")


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(
            f"{path} already exists; outputs are never overwritten, so choose a new path"
        )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, skipping hidden entries as Spark does."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


class NewPath:
    """An output path that must not exist yet, so that ``remove`` deletes only data written by the caller."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.path = join(folder, name)
        require_absent(spark, self.path)
        self._file_system, self._location = _resolve(spark, self.path)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)


class TemporaryFolder(NewPath):
    """A unique temporary directory, deleted by ``remove`` or on application exit. ``parent`` is left intact."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, f"{prefix}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        super().remove()
        self._file_system.cancelDeleteOnExit(self._location)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode("utf-8")


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Create a JSON file. Infinity and NaN are serialized as strings, matching Spark's JSON writer."""
    write_bytes(
        spark,
        path,
        (json.dumps(_to_json_safe(document), indent=2) + "\n").encode("utf-8"),
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by renaming a temporary file. Existing files are never overwritten."""
    require_absent(spark, path)
    fs, hadoop_path = _resolve(spark, path)
    _, temp_path = _resolve(
        spark, join(hadoop_path.getParent().toString(), f"_draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(
            f"could not create {path}; another writer may have done so first"
        )


def _to_json_safe(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _to_json_safe(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_to_json_safe(item) for item in value]
    if isinstance(value, float) and not math.isfinite(value):
        return json.dumps(value)
    return value


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
