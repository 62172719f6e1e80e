"""Aggregate raw targets into one label per bucket, parse incoming CSV lines, and merge corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.functions.numeric import is_finite, is_positive, stable_mean
from tickvol.sources.schemas import BUCKET, TARGETS

_BOM_PATTERN = "\\A\ufeff"
_PADDING_CHARS = " \t\r"
_QUOTED_PATTERN = r'(?s)\A"(.*)"\z'
_KEY_PATTERN = r"\A[0-9]{1,18}\z"
# Possessive quantifiers prevent backtracking, keeping the match linear on very long lines.
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def bucket_labels(targets: DataFrame) -> DataFrame:
    """Return one ``target`` per bucket: the mean of its finite targets, including duplicates."""
    finite_targets = targets.dropna(subset=BUCKET).where(is_finite("target"))
    return finite_targets.groupBy(*BUCKET).agg(stable_mean("target").alias("target"))


def filter_valid_targets(targets: DataFrame) -> DataFrame:
    """Keep the rows usable for training. Percentage errors require a finite, positive target."""
    return targets.dropna(subset=BUCKET).where(is_positive("target"))


def parse_target_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` to every CSV line, plus ``stock_id``, ``time_id`` and ``target`` where the status is ``ok``.

    The other statuses, in the order they are tested, are ``blank``, ``bad_shape``, ``header``, ``bad_key``
    and ``bad_target``. A byte-order mark, padding and one pair of quotes around a field are tolerated.
    """
    text = F.regexp_replace("line_text", _BOM_PATTERN, "")
    fields = {
        f"_{name}": F.regexp_replace(
            F.btrim(F.get("_fields", position), F.lit(_PADDING_CHARS)),
            _QUOTED_PATTERN,
            "$1",
        )
        for position, name in enumerate(TARGETS.names)
    }
    parsed_target = F.when(
        F.col("_target").rlike(_DECIMAL_PATTERN), F.expr("try_cast(_target AS double)")
    )
    status = (
        F.when(
            F.expr("line_text IS NULL OR (size(_fields) = 1 AND _stock_id = '')"),
            "blank",
        )
        .when(F.expr("size(_fields) != 3"), "bad_shape")
        .when(F.array(*fields) == F.lit(TARGETS.names), "header")
        .when(
            ~(
                F.col("_stock_id").rlike(_KEY_PATTERN)
                & F.col("_time_id").rlike(_KEY_PATTERN)
            ),
            "bad_key",
        )
        .when(is_finite(parsed_target), "ok")
        .otherwise("bad_target")
    )
    cast_exprs = [
        f"if(status = 'ok', try_cast(_{field.name} AS {field.dataType.simpleString()}), NULL) AS {field.name}"
        for field in TARGETS
    ]
    # Limit the split to four fields, since a fourth already makes the line invalid.
    split_lines = lines.withColumn("_fields", F.split(text, ",", 4)).withColumns(fields)
    return split_lines.withColumn("status", status).selectExpr(
        *lines.columns, "status", *cast_exprs
    )


def init_labels(targets: DataFrame) -> DataFrame:
    """Build the initial label table, before any corrections. ``old_target`` preserves each original value."""
    return bucket_labels(targets).selectExpr(
        *BUCKET, "target", "target AS old_target", "bigint(NULL) AS line_id"
    )


def get_label_upserts(labels: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Return the rows to upsert into a label table so that each bucket reflects its latest valid line.

    The table stores the ``line_id`` that set each value, so upserts are idempotent and batches can arrive in any order.
    """
    # Only valid lines have a target. Filtering on it after the aggregation keeps the parser from running twice.
    latest = (
        parsed_lines.groupBy(*BUCKET)
        .agg(
            F.expr("max_by(target, line_id) AS target"),
            F.expr("max(line_id) AS line_id"),
        )
        .dropna(subset="target")
    )
    existing = labels.selectExpr(*BUCKET, "old_target", "line_id AS stored_line_id")
    upserts = latest.join(existing, BUCKET, "left").where(
        "stored_line_id IS NULL OR line_id > stored_line_id"
    )
    return upserts.select(*labels.columns)


def with_change_type(labels: DataFrame) -> DataFrame:
    """Add a ``change_kind`` column marking each label as ``kept``, ``updated`` or ``inserted``."""
    change_kind = "CASE WHEN line_id IS NULL THEN 'kept' WHEN old_target IS NULL THEN 'inserted' ELSE 'updated' END"
    return labels.withColumn("change_kind", F.expr(change_kind))
