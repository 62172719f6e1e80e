"""Streaming jobs that maintain running totals: labelled buckets, forecast errors and the linear fit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickvol.functions.numeric import is_finite
from tickvol.models import linear
from tickvol.models.store import save_model
from tickvol.operators.features import BOOK_FEATURES, book_features
from tickvol.operators.labels import bucket_labels, filter_valid_targets
from tickvol.operators.skew import salted_join
from tickvol.operators.training import traded_buckets, with_label_and_weight
from tickvol.sources import files, schemas
from tickvol.sources.readers import read_book, read_targets, read_trade_keys
from tickvol.sources.schemas import BUCKET
from tickvol.sources.stored_table import StoredTable
from tickvol.streaming.runner import (
    Pace,
    read_stream,
    start_stream,
    get_or_create_static_table,
)
from tickvol.workspace import create_small_df


def stream_labelled_buckets(
    spark: SparkSession,
    trade_inbox: str,
    target_inbox: str,
    output: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Upsert labelled, weighted buckets into the ``buckets`` table as trades and labels arrive.

    A label can arrive any time before or after its trades, so a stream-stream join would have to keep every
    row in state indefinitely. Aggregating the union of both streams keeps only three values per bucket.
    """
    trades = read_stream(spark, trade_inbox, schemas.TRADE_KEYS, pace).dropna(
        subset=BUCKET
    )
    targets = filter_valid_targets(
        read_stream(spark, target_inbox, schemas.TARGETS, pace)
    )
    labelled_df = (
        trades.unionByName(targets, allowMissingColumns=True)
        .groupBy(*BUCKET)
        .agg(
            F.expr("count_if(target IS NULL) AS n_trades"),
            F.expr("count(target) AS n_targets"),
            F.expr("avg(target) AS target"),
        )
        .withColumn("weight", F.expr("n_trades * n_targets"))
        .where("weight > 0")
    )
    table = StoredTable(
        spark, files.join(output, "buckets"), BUCKET, pace.keep_versions
    )
    # Each batch contains cumulative totals for its buckets, so the upsert is idempotent.
    return start_stream(labelled_df, output, table.upsert, pace)


def stream_forecast_errors(
    spark: SparkSession, inbox: str, targets: str, output: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Update the bias, MAE and RMSPE per run and stock in the ``errors`` table as forecasts arrive."""
    key_columns = ["run_id", "stock_id"]
    table = StoredTable(
        spark, files.join(output, "errors"), key_columns, pace.keep_versions
    )
    labels = get_or_create_static_table(
        spark,
        files.join(output, "labels"),
        lambda: bucket_labels(read_targets(spark, targets)).where("target > 0"),
    )

    def process_batch(forecasts: DataFrame, batch_id: int) -> None:
        if batch_id <= table.position:
            return
        batch_totals = (
            salted_join(forecasts, labels, BUCKET, "left")
            .withColumn(
                "error", F.when(is_finite("prediction"), F.expr("prediction - target"))
            )
            .groupBy(*key_columns)
            .agg(
                F.expr("count(*) AS n_rows"),
                F.expr("count(error) AS n_scored"),
                F.expr("sum(error) AS error_sum"),
                F.expr("sum(abs(error)) AS absolute_sum"),
                F.expr("sum(pow(error / target, 2)) AS relative_squares"),
            )
        )
        metrics_df = _add_stored_totals(batch_totals, table, key_columns).selectExpr(
            "*",
            "try_divide(error_sum, n_scored) AS bias",
            "try_divide(absolute_sum, n_scored) AS mae",
            "sqrt(try_divide(relative_squares, n_scored)) AS rmspe",
        )
        table.upsert(metrics_df, batch_id)

    return start_stream(
        read_stream(spark, inbox, schemas.FORECASTS, pace), output, process_batch, pace
    )


def stream_linear_fit(
    spark: SparkSession,
    inbox: str,
    book: str,
    trades: str,
    output: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Refit the linear model as labels arrive. Save the latest fit to ``fit`` and each batch's model to ``models``."""
    table = StoredTable(
        spark, files.join(output, "fit"), keep_versions=pace.keep_versions
    )
    traded_buckets_df = get_or_create_static_table(
        spark,
        files.join(output, "traded_buckets"),
        lambda: traded_buckets(
            book_features(read_book(spark, book)), read_trade_keys(spark, trades)
        ),
    )

    def process_batch(targets: DataFrame, batch_id: int) -> None:
        if batch_id <= table.position:
            return
        batch_totals = with_label_and_weight(traded_buckets_df, targets).agg(
            F.expr("coalesce(sum(n_targets), 0) AS n_labels"),
            F.expr("coalesce(sum(weight), 0) AS total_weight"),
            *linear.moments(BOOK_FEATURES),
        )
        totals = _add_stored_totals(batch_totals, table, [])
        solution_df = linear.solve_normal_equations(
            totals.withColumn("sums", F.struct(*linear.moment_names(BOOK_FEATURES))),
            BOOK_FEATURES,
        )
        fit_df = solution_df.select("*", "sums.*").drop("sums")
        fit_row = fit_df.first()
        model = linear.LinearModel.from_row(fit_row, BOOK_FEATURES)
        model_path = files.join(output, "models", f"{batch_id:010d}.json")
        if model and not files.exists(spark, model_path):
            save_model(spark, model, model_path)
        table.replace(create_small_df(spark, [fit_row], fit_df.schema), batch_id)

    return start_stream(
        read_stream(spark, inbox, schemas.TARGETS, pace), output, process_batch, pace
    )


def _add_stored_totals(
    batch_totals: DataFrame, table: StoredTable, key_columns: Sequence[str]
) -> DataFrame:
    """Add the stored totals to ``batch_totals``, returning only the keys present in the batch."""
    if not table.exists:
        return batch_totals
    stored_totals = (
        table.read().select(*batch_totals.columns).withColumn("_is_new", F.lit(False))
    )
    union_df = batch_totals.withColumn("_is_new", F.lit(True)).unionByName(
        stored_totals
    )
    sums = [
        F.sum(name).alias(name)
        for name in batch_totals.columns
        if name not in key_columns
    ]
    return (
        union_df.groupBy(*key_columns)
        .agg(*sums, F.expr("max(_is_new) AS _is_new"))
        .where("_is_new")
        .drop("_is_new")
    )
