"""Read input tables with their declared schemas, failing fast with a clear error on a schema mismatch."""

from __future__ import annotations

import functools
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    LongType,
    NumericType,
    StructField,
    StructType,
)

from tickvol.sources import files, schemas
from tickvol.sources.stored_table import StoredTable
from tickvol.workspace import create_small_df

_STOCK_FOLDER = re.compile(r"/stock_id=-?[0-9]+\Z")
_CSV_ENDINGS = (".csv", ".csv.gz", ".csv.bz2", ".csv.zst")

# A surrogate id holds the file index in its high bits and the row index in this many low bits.
_ROW_BITS = 36
# Capped because the file index lookup table is broadcast.
MAX_NUMBERED_FILES = 2_000_000

FieldPredicate = Callable[[StructField], bool]


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    id_column: str | None = None,
    also: FieldPredicate | None = None,
) -> DataFrame:
    """Read a Parquet file, a Parquet folder (optionally partitioned) or a stored table and cast it to ``schema``.

    If the files lack ``id_column``, a surrogate id is generated, ordered by file path and then row index. ``also``
    selects extra columns, which keep their stored types.
    """
    files.require_present(spark, path)
    table = StoredTable(spark, path)
    if not table.exists:
        return _read_parquet(spark, [path], schema, id_column, also)
    df = table.read()
    schemas.check_schema(df.schema, schema, path)
    return cast_to(df, _with_extra_fields(schema, df.schema, also))


def read_book(spark: SparkSession, path: str, with_extras: bool = False) -> DataFrame:
    """Read order-book snapshots from a single table or from one ``stock_id=N`` partition per stock.

    ``with_extras`` also keeps numeric columns that are not in the standard schema.
    """
    return read_table(
        spark, path, schemas.BOOK, "tick_id", _is_plain_number if with_extras else None
    )


def read_stock_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read order books from the given ``stock_id=N`` partition folders. A folder listed twice is read twice."""
    invalid_folders = [folder for folder in folders if not _STOCK_FOLDER.search(folder)]
    if invalid_folders or not folders:
        raise ValueError(
            f"expected folders that end in stock_id=N, got {invalid_folders or 'none'}"
        )
    scans, occurrences = defaultdict(list), Counter()
    for folder in folders:
        scans[folder.rpartition("/")[0], occurrences[folder]].append(folder)
        occurrences[folder] += 1
    book_dfs = (
        _read_parquet(spark, paths, schemas.BOOK, "tick_id", basePath=parent)
        for (parent, _), paths in scans.items()
    )
    return functools.reduce(DataFrame.unionByName, book_dfs)


def read_trades(spark: SparkSession, path: str) -> DataFrame:
    """Read executed trades from a single table or from one partition per stock."""
    return read_table(spark, path, schemas.TRADES, "trade_id")


def read_trade_keys(spark: SparkSession, path: str) -> DataFrame:
    """Read the bucket key of every trade. The two-feature training sets need no other trade columns."""
    return read_table(spark, path, schemas.TRADE_KEYS)


def read_targets(spark: SparkSession, path: str) -> DataFrame:
    """Read labels from Parquet, a stored table, a ``.csv`` file or a folder of CSV files."""
    if path.endswith(_CSV_ENDINGS) or files.glob_exists(
        spark, files.join(path, f"*{{{','.join(_CSV_ENDINGS)}}}")
    ):
        return read_targets_csv(spark, path)
    return read_table(spark, path, schemas.TARGETS)


def read_targets_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read labels from CSV with a header. Columns are matched by name, and non-numeric values become null.

    Files with different headers are read separately.
    """
    files.require_present(spark, path)
    lines = spark.read.text(path)
    paths_by_header = defaultdict(list)
    if len(file_paths := _file_names(lines)) > 1:
        headers = (
            lines.where(F.col("value").contains("stock_id"))
            .groupBy("_metadata.file_path")
            .agg(F.first("value"))
        )
        header_by_path = dict(headers.collect())
        for file_path in file_paths:
            paths_by_header[header_by_path.get(file_path)].append(unquote(file_path))
    path_groups = paths_by_header.values() if len(paths_by_header) > 1 else [[path]]
    options = {
        "enforceSchema": False,
        "ignoreLeadingWhiteSpace": True,
        "ignoreTrailingWhiteSpace": True,
    }
    raw_dfs = [spark.read.csv(paths, header=True, **options) for paths in path_groups]
    dfs_to_union = [df for df in raw_dfs if df.columns] or raw_dfs
    return functools.reduce(
        DataFrame.unionByName, (_cast_targets(df, path) for df in dfs_to_union)
    )


def scan_schema(actual: StructType, expected: StructType) -> StructType:
    """Build the read schema to use before ``cast_to``. The Parquet reader widens numbers but does not narrow them."""

    def to_scan_field(field: StructField) -> StructField:
        if isinstance(
            stored_type := actual[field.name].dataType, (LongType, DecimalType)
        ):
            return StructField(field.name, stored_type)
        return StructField(
            field.name,
            LongType() if isinstance(field.dataType, IntegralType) else field.dataType,
        )

    return StructType([to_scan_field(field) for field in expected])


def cast_to(df: DataFrame, schema: StructType) -> DataFrame:
    return df.selectExpr(
        *(
            f"cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def _cast_targets(raw_df: DataFrame, path: str) -> DataFrame:
    schemas.check_columns(raw_df.columns, schemas.TARGETS.names, path)
    # Tools without nullable integers write the id 7 as 7.0 when the column contains nulls.
    keys = [
        F.regexp_replace(key, r"\.0*$", "").try_cast("bigint").alias(key)
        for key in schemas.BUCKET
    ]
    return raw_df.select(*keys, F.col("target").try_cast("double").alias("target"))


def _is_plain_number(field: StructField) -> bool:
    return field.name.isidentifier() and isinstance(field.dataType, NumericType)


def _with_extra_fields(
    expected: StructType, actual: StructType, also: FieldPredicate | None
) -> StructType:
    extra_fields = (
        field
        for field in actual
        if also and field.name not in expected.names and also(field)
    )
    return StructType([*expected, *extra_fields])


def _read_parquet(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    id_column: str | None,
    also: FieldPredicate | None = None,
    **options: str,
) -> DataFrame:
    try:
        actual_schema = spark.read.options(**options).parquet(*paths).schema
    except AnalysisException as error:
        # A partitioned write of an empty table succeeds but leaves no data file to infer the schema from.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA" or not files.exists(
            spark, f"{paths[0]}/_SUCCESS"
        ):
            raise
        actual_schema = schema
    schema = _with_extra_fields(schema, actual_schema, also)
    needs_row_ids = id_column is not None and id_column not in actual_schema.names
    required_schema = StructType(
        [field for field in schema if not (needs_row_ids and field.name == id_column)]
    )
    schemas.check_schema(actual_schema, required_schema, paths[0])

    df = (
        spark.read.options(**options)
        .schema(scan_schema(actual_schema, required_schema))
        .parquet(*paths)
    )
    return cast_to(_with_row_ids(df, id_column) if needs_row_ids else df, schema)


def _with_row_ids(df: DataFrame, id_column: str) -> DataFrame:
    file_paths = _file_names(df)
    if len(file_paths) > MAX_NUMBERED_FILES:
        raise ValueError(
            f"a table of more than {MAX_NUMBERED_FILES} files needs a column {id_column} of its own"
        )
    file_index_df = create_small_df(
        df.sparkSession, enumerate(file_paths), "_file_no bigint, _file string"
    )
    df_with_metadata = df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row_no"
    )
    file_index_sql = (
        "coalesce(_file_no, raise_error(concat('this file was not listed: ', _file)))"
    )
    row_id = F.expr(f"shiftleft({file_index_sql}, {_ROW_BITS}) + _row_no")
    return df_with_metadata.join(
        F.broadcast(file_index_df), "_file", "left"
    ).withColumn(id_column, row_id)


def _file_names(df: DataFrame) -> list[str]:
    """Return the sorted input file paths, normalized to match ``_metadata.file_path``."""
    return sorted(path.replace(":///", ":/", 1) for path in df.inputFiles())
