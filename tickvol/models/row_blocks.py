"""Cache training rows as blocks of arrays and run boosting passes over them.

Each row is stored once, with its split membership masks. The blocks are an RDD, as in MLlib, because hundreds of short
passes over cached arrays gain nothing from query planning. Each block is a partition, read one ``RowBatch`` at a time.

Histograms stay on the executors. They are merged per fit with a shuffle, and only the best splits selected
from them are collected to the driver.
"""

from __future__ import annotations

import functools
import gc
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession

from tickvol.models import growth, sampling
from tickvol.models.binning import Bins, feature_column
from tickvol.models.error_sums import errors_from_sums
from tickvol.models.row_batches import (
    RowBatch,
    FitProgress,
    PassRequest,
    BoostingRounds,
    EncodedRows,
    PartialSums,
)
from tickvol.operators.membership import TEST_MASK, TRAIN_MASK, Splits
from tickvol.sources import files
from tickvol.workspace import shared_folder, ship_library

# Checkpoint the blocks to the shared folder at this interval to limit recomputation after an executor is lost.
UPDATES_PER_CHECKPOINT = 8

# Maximum number of upstream tasks per merge task, and the number of histograms that justifies launching a task.
_FAN_IN, _HISTOGRAMS_PER_TASK = 32, 150

_PIECES_SCHEMA = "fit_no int, round_no int, target array<double>, prediction array<double>, weight array<double>"


class PassResult(NamedTuple):
    """The result of a ``PassRequest``. Fields that were not requested are empty."""

    squared_error: int
    test_errors: dict[str, float | None]
    least_large: float | None
    choices: growth.BestSplits | None


class RowBlocks:
    """Context manager for a table's cached blocks. Releases all caches, checkpoints and broadcasts on exit."""

    def __init__(
        self,
        splits: Splits,
        bins: Mapping[str, Bins],
        keys: Sequence[str],
        n_blocks: int,
        batch_size: int,
    ):
        self._spark: SparkSession = splits.rows.sparkSession
        ship_library(self._spark)
        self._cached = [
            _build_blocks(splits, bins, keys, n_blocks, batch_size).persist(
                StorageLevel.MEMORY_AND_DISK
            )
        ]
        self._bins = self._spark.sparkContext.broadcast(
            (
                bins,
                {
                    name: feature_bins.bin_of_code()
                    for name, feature_bins in bins.items()
                },
            )
        )
        self._checkpoints: list[files.TemporaryFolder] = []
        self._n_blocks, self._n_updates = n_blocks, 0

    def __enter__(self) -> RowBlocks:
        return self

    def __exit__(self, *_) -> None:
        self._keep_last(n_cached=0, n_checkpoints=0)
        self._bins.destroy()

    def sums(self, requests: Mapping[int, PassRequest]) -> dict[int, PassResult]:
        """Run one aggregation pass over all rows and return the result for each fit."""
        broadcast_bins = self._bins

        def aggregate_partition(
            batches: Iterator[RowBatch],
        ) -> Iterable[tuple[int, PartialSums]]:
            _freeze_worker_gc()
            _, code_to_bin = broadcast_bins.value
            return _sum_by_fit(
                sums for batch in batches for sums in batch.sums(requests, code_to_bin)
            )

        # Strip the trees, since only the tasks that scan rows need them.
        stripped_requests = {
            fit_no: request._replace(recent=[], untested=[], hidden=[])
            for fit_no, request in requests.items()
        }

        def build_results(
            totals: Iterator[tuple[int, PartialSums]],
        ) -> Iterator[list[tuple[int, PassResult]]]:
            bins, _ = broadcast_bins.value
            yield [
                (fit_no, _build_pass_result(stripped_requests[fit_no], sums, bins))
                for fit_no, sums in totals
            ]

        results_rdd = _merge_partial_sums(
            self._cached[-1].mapPartitions(aggregate_partition), requests
        ).mapPartitions(build_results)
        results = {
            fit_no: result
            for partition_results in results_rdd.collect()
            for fit_no, result in partition_results
        }
        results_rdd.cleanShuffleDependencies()
        return results

    def predictions(self, unscored_rounds: Mapping[int, BoostingRounds]) -> DataFrame:
        """Return ``fit_no, round_no, target, prediction, weight`` for every test row after each given round.

        The chunks are exploded in Spark SQL, so Python workers never buffer the predictions of many rounds.
        """
        chunks_rdd = self._cached[-1].flatMap(
            lambda batch: batch.staged_predictions(unscored_rounds)
        )
        chunks_df = self._spark.createDataFrame(
            chunks_rdd, _PIECES_SCHEMA, verifySchema=False
        )
        return chunks_df.selectExpr(
            "fit_no", "round_no", "inline(arrays_zip(target, prediction, weight))"
        )

    def update(self, active_fits: Mapping[int, FitProgress]) -> None:
        """Lazily add trees to the cached predictions. The previous blocks stay cached as input for the next pass."""
        blocks = self._cached[-1].map(lambda batch: batch.updated(active_fits))
        self._n_updates += 1
        if self._n_updates % UPDATES_PER_CHECKPOINT == 0:
            self._checkpoints.append(
                files.TemporaryFolder(
                    self._spark, shared_folder(self._spark), "tickvol"
                )
            )
            path = files.join(self._checkpoints[-1].path, "blocks")
            blocks.saveAsPickleFile(path, batchSize=1)
            blocks = self._spark.sparkContext.pickleFile(
                path, minPartitions=1
            ).coalesce(self._n_blocks)
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
        self._keep_last(n_cached=2, n_checkpoints=1)

    def _keep_last(self, n_cached: int, n_checkpoints: int) -> None:
        while len(self._cached) > n_cached:
            self._cached.pop(0).unpersist()
        while len(self._checkpoints) > n_checkpoints:
            self._checkpoints.pop(0).remove()


@functools.cache
def _freeze_worker_gc() -> None:
    """Exclude imported modules from the garbage collection after each task, which takes longer than a short pass."""
    gc.collect()
    gc.freeze()


def _sum_by_fit(
    parts: Iterable[tuple[int, PartialSums]],
) -> Iterable[tuple[int, PartialSums]]:
    totals: dict[int, PartialSums] = {}
    for fit_no, sums in parts:
        totals[fit_no] = totals[fit_no].plus(sums) if fit_no in totals else sums
    return totals.items()


def _merge_partial_sums(parts: RDD, requests: Mapping[int, PassRequest]) -> RDD:
    """Merge each fit's partial sums by tree aggregation, assigning fits to reducers round-robin."""
    n_groups = parts.getNumPartitions()
    tasks_per_group = 1
    n_nodes = sum(
        len(request.level.nodes) if request.level else 1
        for request in requests.values()
    )
    n_reducers = min(
        len(requests),
        n_groups,
        math.ceil(n_nodes * min(n_groups, _FAN_IN) / _HISTOGRAMS_PER_TASK),
    )
    reducer_by_fit = {fit_no: i % n_reducers for i, fit_no in enumerate(requests)}

    def add_partition_key(
        group_size: int, partition_idx: int, records: Iterator[tuple[int, PartialSums]]
    ) -> Iterator[tuple[int, tuple]]:
        return (
            (
                partition_idx // group_size * n_reducers + reducer_by_fit[fit_no],
                (fit_no, sums),
            )
            for fit_no, sums in records
        )

    while n_groups > 1:
        keyed_rdd = parts.mapPartitionsWithIndex(
            functools.partial(add_partition_key, _FAN_IN * tasks_per_group)
        )
        n_groups = math.ceil(n_groups / _FAN_IN)
        tasks_per_group = n_reducers
        parts = (
            keyed_rdd.partitionBy(n_groups * n_reducers, int)
            .values()
            .mapPartitions(_sum_by_fit)
        )
    return parts


def _build_pass_result(
    request: PassRequest, sums: PartialSums, bins: Mapping[str, Bins]
) -> PassResult:
    residual_threshold, best_splits = None, None
    if request.wants_sizes:
        residual_threshold = sampling.least_large(sums.histograms, request.reach)
    elif level := request.level:
        bin_values = {
            name: bins[name].of_split[request.split_no] for name in level.features
        }
        grower = growth.TreeGrower(
            bin_values, request.draw.params, level.starting_error, request.units
        )
        best_splits = grower.choose(level.nodes, sums.histograms)
    return PassResult(
        int(sums.squared_error),
        errors_from_sums(request.measures, sums.test_errors),
        residual_threshold,
        best_splits,
    )


def _rebatch(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``n_rows`` rows. The last table may be shorter."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= n_rows:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, n_rows)
            buffer = table.slice(n_rows).to_batches()
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _build_blocks(
    splits: Splits,
    bins: Mapping[str, Bins],
    keys: Sequence[str],
    n_blocks: int,
    batch_size: int,
) -> RDD:
    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch(batches, batch_size):
            target, weight, key, train_mask, test_mask, *features = table.columns
            codes = [
                feature_bins.codes(column)
                for feature_bins, column in zip(bins.values(), features)
            ]
            column_groups = {
                "numbers": [target, weight],
                "marks": [key, train_mask, test_mask],
                "codes": codes,
            }
            yield pa.record_batch(
                {
                    name: [np.stack(columns).tobytes()]
                    for name, columns in column_groups.items()
                }
            )

    def deserialize_batch(row: Row) -> RowBatch:
        codes = dict(
            zip(
                feature_names,
                np.frombuffer(row.codes, np.uint16).reshape(len(feature_names), -1),
            )
        )
        key, *masks = np.frombuffer(row.marks, int).reshape(3, -1)
        return RowBatch(
            EncodedRows(codes, *np.frombuffer(row.numbers).reshape(2, -1), key), *masks
        )

    df, feature_names = splits.members(), list(bins)
    numeric_cols = (df[name].cast("double") for name in ("target", "weight"))
    feature_cols = (
        feature_column(name, feature_bins.is_categorical).alias(f"feature_{name}")
        for name, feature_bins in bins.items()
    )
    projected_df = df.select(
        *numeric_cols,
        sampling.sampling_key(keys).alias("key"),
        TRAIN_MASK,
        TEST_MASK,
        *feature_cols,
    )
    return (
        projected_df.repartition(n_blocks)
        .mapInArrow(serialize_batches, "numbers binary, marks binary, codes binary")
        .rdd.map(deserialize_batch)
    )
