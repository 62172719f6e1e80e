"""Manage intermediate tables on shared storage, where all executors can read them and they survive executor loss."""

from __future__ import annotations

import functools
import io
import sys
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from importlib import resources

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from tickvol.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], files.TemporaryFolder] = {}
_scoped_folder: ContextVar[files.TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)
_shipped_to: set[str] = set()
_shipping_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickvol-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path that lasts for the enclosing ``scratch_scope``, or the application if none."""
    folder = _scoped_folder.get()
    if folder is None:
        parent = shared_folder(spark)
        cache_key = (spark.sparkContext.applicationId, parent)
        if cache_key not in _application_folders:
            _application_folders[cache_key] = files.TemporaryFolder(
                spark, parent, "tickvol"
            )
        folder = _application_folders[cache_key]
    return files.join(folder.path, f"{prefix}-{uuid.uuid4().hex[:12]}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this block on exit. DataFrames that read them become invalid."""
    folder = files.TemporaryFolder(spark, shared_folder(spark), "tickvol")
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job in its own ``scratch_scope``. The returned DataFrame must be read from the job's saved output."""

    @functools.wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    Unlike a cache, the table survives executor loss. Unlike a row-based checkpoint, it supports column
    pruning and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few rows, such as coefficients or scores, without using a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    for name in (field.name for field in struct if field.dataType == DoubleType()):
        for record in records:
            record[name] = None if record[name] is None else float(record[name])
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def register_pickle_by_value(*module_names: str) -> None:
    """Serialize these modules' code with the tasks that use it, so executors do not need the library installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to executors once per application, so tasks can import it without installing it."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId not in _shipped_to:
            folder = files.TemporaryFolder(spark, shared_folder(spark), "tickvol")
            archive_path = files.join(
                folder.path, f"tickvol-{uuid.uuid4().hex[:12]}.zip"
            )
            files.write_bytes(spark, archive_path, _zipped_sources())
            sc.addPyFile(archive_path)
            _shipped_to.add(sc.applicationId)


def _zipped_sources() -> bytes:
    buffer = io.BytesIO()
    pending = [(__package__, resources.files(__package__))]
    with zipfile.ZipFile(buffer, "w") as archive:
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()
