"""Exact substring deduplication: remove passages that also occur in a document with a smaller id.

A *window* is a substring of ``min_bytes`` bytes within one text. A byte is removed if it lies in a window that
also occurs in an earlier document. The result is exact: hashes only determine where windows are compared.

1. A window's *anchor* (minimizer) is the minimum hash of its fixed-length substrings, so equal windows have equal
   anchors. A window with a unique anchor cannot be a duplicate. The rest are keyed by *owner*, the first text chunk
   containing that anchor, and adjacent windows with the same owner are shuffled together as one passage.
2. Passages are sorted by owner and split into equal-sized shards. Each shard groups equal windows using suffix
   and LCP arrays, and keeps only those from the earliest document.
3. An owner at a shard boundary may continue in other shards, and a heavily duplicated one spans many. Each shard
   emits that owner's remaining windows as a sorted run. The runs are merged by binary search, again keeping the
   windows from the earliest document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.llm import arrays
from tickvol.llm.arrays import (
    HASH_BASE,
    flatten_strings,
    iter_chunk_slices,
    find_sorted,
    sizes_to_offsets,
    value_lengths,
    is_run_start,
)
from tickvol.llm.shared_keys import KeyStats, map_with_key_stats
from tickvol.llm.suffix_arrays import group_equal_windows
from tickvol.llm.tasks import (
    Columns,
    chunked_udf,
    map_group_batches,
    map_batches,
    materialize,
    estimate_num_tasks,
    estimate_text_bytes,
    with_salt_count,
)
from tickvol.llm.words import hash_strings

MIN_BYTES = 50
SHARD_BYTES = 1 << 19

_WINDOWS_PER_PIECE = 2048
_WINDOWS_PER_RUN = 1 << 14
_CACHED_BYTES = 1 << 15

_SPANS_SCHEMA = "doc_id bigint, text_hash bigint, start bigint, stop bigint"


class _AnchorRuns(NamedTuple):
    """Runs of adjacent windows sharing an anchor; ``start`` and ``stop`` are window start offsets in the row's text."""

    row: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def find_repeats(
    documents: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``spans`` (maximal removed byte ranges) and ``kept`` (remaining bytes) per row.

    Windows are matched against the original input, never the deduplicated text, and repeats within a document are
    kept. Null text is treated as empty. Rows with the same id are not deduplicated against each other. Rows with a
    null id are left intact and do not affect other rows. Long texts are searched in full, in overlapping chunks.
    Columns other than ``doc_id`` and ``text`` are ignored. Empty input returns no rows.
    """
    return _with_deduplicated_text(documents, min_bytes, shard_bytes).select(
        "row.doc_id", "cut.*"
    )


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    min_words_left: int = 0,
) -> DataFrame:
    """Return ``documents`` with the spans identified by ``find_repeats`` removed from ``text``.

    A character is removed entirely if any of its bytes is. Null text stays null, and a fully duplicated text becomes
    empty. A row is dropped only if its text was modified and fewer than ``min_words_left`` words remain.
    """
    deduped_df = _with_deduplicated_text(
        documents, min_bytes, shard_bytes, whole_characters=True
    )
    deduped_text = F.col("cut.kept").cast("string")
    if min_words_left:
        has_enough_words = deduped_text.rlike(
            rf"\A(?:\s*+\S++){{{int(min_words_left)}}}"
        )
        # The generator blocks predicate pushdown, which would otherwise evaluate the span-removal UDF twice.
        deduped_df = deduped_df.withColumn("cut", F.explode(F.array("cut"))).where(
            (F.size("cut.spans") == 0) | has_enough_words
        )
    text = F.when(F.col("row.text").isNotNull(), deduped_text)
    return deduped_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_deduplicated_text(
    documents: DataFrame, width: int, shard_bytes: int, whole_characters: bool = False
) -> DataFrame:
    if width < 12:
        raise ValueError("min_bytes must be at least 12")
    join_keys = F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash")
    keyed_df = documents.select(*join_keys, F.struct("*").alias("row"))
    text = F.coalesce(F.col("row.text").cast("binary"), F.lit(b""))
    spans_df = _find_repeated_spans(
        keyed_df.select("doc_id", "text_hash", text.alias("text")), width, shard_bytes
    )
    n_tasks = estimate_num_tasks(documents.sparkSession, estimate_text_bytes(documents))
    keyed_df, spans_df = (
        df.repartition(n_tasks, "doc_id", "text_hash") for df in (keyed_df, spans_df)
    )
    doc_spans_df = spans_df.groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")
    )
    result_schema = (
        "n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"
    )
    remove_spans_udf = chunked_udf(
        partial(_remove_spans, whole_characters=whole_characters), result_schema
    )
    return keyed_df.join(doc_spans_df, ["doc_id", "text_hash"], "left").select(
        "row", remove_spans_udf(text, "spans").alias("cut")
    )


def _find_repeated_spans(texts: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    """Return the byte ranges to remove. Ranges may overlap."""
    chunks_df = (
        texts.where(f"doc_id IS NOT NULL AND length(text) >= {width}")
        .withColumn(
            "start",
            F.expr(
                f"explode(sequence(0L, length(text) - {width}, {_WINDOWS_PER_PIECE}))"
            ),
        )
        .withColumn(
            "text",
            F.expr(f"substring(text, start + 1, {_WINDOWS_PER_PIECE + width - 1})"),
        )
    )
    passages_df = map_with_key_stats(
        chunks_df,
        ["doc_id", "start"],
        partial(_find_anchor_runs, width=width),
        partial(_extract_shared_passages, width=width),
        "owner bigint, doc_id bigint, text_hash bigint, start bigint, text binary",
        first_rows=True,
    )
    passages_df = materialize(passages_df, "passages")
    n_tasks = estimate_num_tasks(texts.sparkSession, estimate_text_bytes(passages_df))
    sorted_df = passages_df.repartitionByRange(
        n_tasks, "owner", "doc_id", "start"
    ).sortWithinPartitions("owner")
    search = partial(_search_shards, width=width, shard_bytes=shard_bytes)
    shard_results_df = materialize(
        map_batches(sorted_df, search, f"{_SPANS_SCHEMA}, owner bigint, run binary"),
        "shard-results",
    )

    runs_df = with_salt_count(
        shard_results_df.select("owner", "run").dropna(),
        "owner",
        F.length("run"),
        16 * shard_bytes,
    )
    salted_df = map_batches(
        runs_df,
        partial(_partition_runs, width=width),
        "owner bigint, part bigint, run binary",
    )
    partitioned_df = salted_df.repartition(n_tasks, "owner", "part")
    cross_shard_df = map_group_batches(
        partitioned_df,
        ["owner", "part"],
        partial(_merge_runs, width=width),
        _SPANS_SCHEMA,
    )
    return shard_results_df.drop("owner", "run").dropna().unionByName(cross_shard_df)


def _find_anchor_runs(block: pa.RecordBatch, width: int) -> _AnchorRuns:
    chunk_runs = []
    for rows in iter_chunk_slices(value_lengths(block["text"]), _CACHED_BYTES):
        data, offsets = flatten_strings(block["text"][rows])
        anchors = _compute_anchors(data, width)
        is_start = is_run_start(anchors)
        is_start[offsets[:-1]] = True
        start = np.flatnonzero(is_start)
        row = np.searchsorted(offsets, start, side="right") - 1
        stop = np.minimum(
            np.append(start[1:], len(anchors)), offsets[row + 1] - width + 1
        )
        row, start, stop = (column[start < stop] for column in (row, start, stop))
        chunk_runs.append(
            (
                rows.start + row,
                anchors[start],
                start - offsets[row],
                stop - offsets[row],
            )
        )
    return _AnchorRuns(*map(np.concatenate, zip(*chunk_runs)))


def _compute_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Compute each window's anchor. Hashed substrings span up to two thirds of a window to limit chance matches."""
    hashes = arrays.sliding_uint64(data)[:-8] * HASH_BASE
    length = 8
    while 3 * length <= width:
        hashes ^= hashes >> np.uint64(32)
        hashes = hashes[:-length] * HASH_BASE + hashes[length:]
        length *= 2
    n_covered, n_substrings = 1, width - length + 1
    while step := min(n_covered, n_substrings - n_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes


def _extract_shared_passages(
    block: pa.RecordBatch, runs: _AnchorRuns, sharing: KeyStats, width: int
) -> Columns:
    is_start = is_run_start(runs.row) | is_run_start(sharing.first)
    first, last = (
        np.flatnonzero(is_boundary & (sharing.holders > 1))
        for is_boundary in (is_start, np.roll(is_start, -1))
    )
    row = runs.row[first]
    start = runs.start[first]
    stop = runs.stop[last] + width - 1
    texts = block["text"].to_pylist()
    passages = [
        texts[i][a:b] for i, a, b in zip(row.tolist(), start.tolist(), stop.tolist())
    ]
    chunk_start = block["start"].to_numpy()[row]
    return (
        sharing.first[first],
        block["doc_id"].take(row),
        block["text_hash"].take(row),
        chunk_start + start,
        passages,
    )


def _window_dtype(width: int) -> np.dtype:
    return np.dtype(
        [
            ("window", f"S{width}"),
            ("doc_id", "<i8"),
            ("text_hash", "<i8"),
            ("start", "<i8"),
        ]
    )


def _search_shards(
    passages: pa.RecordBatch, width: int, shard_bytes: int
) -> Iterator[Columns]:
    """Yield each shard's duplicate spans and the sorted runs of its first and last owner, in separate columns."""
    for rows in iter_chunk_slices(value_lengths(passages["text"]), shard_bytes):
        owner, doc_id, text_hash, start = (
            column.to_numpy() for column in passages[rows].columns[:4]
        )
        data, offsets = flatten_strings(passages["text"][rows])
        byte_to_row = np.repeat(np.arange(len(owner), dtype=np.int32), np.diff(offsets))
        shift = start - offsets[:-1]

        window_starts, group_ids = group_equal_windows(data, offsets, width)
        window_doc_ids = doc_id[byte_to_row[window_starts]]
        is_earliest = (
            window_doc_ids
            == np.minimum.reduceat(
                window_doc_ids, np.flatnonzero(is_run_start(group_ids))
            )[group_ids]
        )
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[window_starts[~is_earliest]] = True
        begin, end = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        row = byte_to_row[begin]
        nulls = pa.nulls(len(begin))
        yield doc_id[row], text_hash[row], shift[row] + begin, shift[
            row
        ] + end + width - 1, nulls, nulls

        retained_starts = window_starts[is_earliest]
        windows = np.ndarray(len(data) - width + 1, f"S{width}", data, strides=(1,))
        for boundary_owner in np.unique(owner[[0, -1]]):
            owner_starts = retained_starts[
                (owner == boundary_owner)[byte_to_row[retained_starts]]
            ]
            for positions in np.split(
                owner_starts,
                range(_WINDOWS_PER_RUN, len(owner_starts), _WINDOWS_PER_RUN),
            ):
                row = byte_to_row[positions]
                fields = (
                    windows[positions],
                    doc_id[row],
                    text_hash[row],
                    shift[row] + positions,
                )
                yield *[[None]] * 4, [boundary_owner], [
                    np.rec.fromarrays(fields, dtype=_window_dtype(width)).tobytes()
                ]


def _partition_runs(runs: pa.RecordBatch, width: int) -> Iterator[Columns]:
    """Hash-partition each run's windows across its owner's salt buckets, preserving sort order."""
    for owner, run_bytes, n_parts in zip(
        *(runs[name].to_pylist() for name in ("owner", "run", "n_parts"))
    ):
        run = np.frombuffer(run_bytes, _window_dtype(width))
        salt = hash_strings(pa.array(run["window"])).view(np.int64) % n_parts
        order = np.argsort(salt, kind="stable")
        group_starts = np.flatnonzero(is_run_start(salt[order]))
        yield [owner] * len(group_starts), salt[order][group_starts], [
            subrun.tobytes() for subrun in np.split(run[order], group_starts[1:])
        ]


def _merge_runs(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Columns]:
    """Incrementally merge similar-sized runs and yield duplicate spans. Only retained windows stay in memory."""
    stack: list[np.ndarray] = []
    duplicates: list[np.ndarray] = []

    def merge_last_two() -> None:
        pair = stack.pop(), stack.pop()
        dup_masks = _duplicate_mask(*pair), _duplicate_mask(*reversed(pair))
        duplicates.extend(run[mask] for run, mask in zip(pair, dup_masks))
        source, target = (run[~mask] for run, mask in zip(pair, dup_masks))
        stack.append(
            np.insert(
                target, np.searchsorted(target["window"], source["window"]), source
            )
        )

    def flush_duplicate_spans() -> Columns:
        windows = np.concatenate([np.empty(0, _window_dtype(width)), *duplicates])
        duplicates.clear()
        return (
            windows["doc_id"],
            windows["text_hash"],
            windows["start"],
            windows["start"] + width,
        )

    for batch in batches:
        for run_bytes in batch["run"].to_pylist():
            stack.append(np.frombuffer(run_bytes, _window_dtype(width)))
            while len(stack) > 1 and len(stack[-2]) <= 2 * len(stack[-1]):
                merge_last_two()
        yield flush_duplicate_spans()
    while len(stack) > 1:
        merge_last_two()
    yield flush_duplicate_spans()


def _duplicate_mask(run: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return a mask of the windows in ``run`` that occur in the sorted run ``other`` with a smaller ``doc_id``."""
    mask, match_idx = find_sorted(other["window"], run["window"])
    mask[mask] = other["doc_id"][match_idx[mask]] < run["doc_id"][mask]
    return mask


def _remove_spans(
    texts: pa.Array, spans: pa.ListArray, whole_characters: bool
) -> pa.StructArray:
    data, offsets = flatten_strings(texts)
    row = np.repeat(np.arange(len(texts)), value_lengths(spans))
    start, stop = (
        np.sort(offsets[row] + bound.to_numpy()) for bound in spans.flatten().flatten()
    )
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        is_continuation_byte[offsets] = False
        for _ in range(3):
            start = start - is_continuation_byte[start]
            stop = stop + is_continuation_byte[stop]
    # Merge overlapping spans. With starts and stops sorted separately, a start past the previous stop marks a gap.
    is_start = is_run_start(row) | (start > np.roll(stop, 1))
    row, start, stop = row[is_start], start[is_start], stop[np.roll(is_start, -1)]

    segment_lengths = np.diff(
        np.column_stack([start, stop]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_offsets = np.searchsorted(row, np.arange(len(offsets)))
    return arrays.make_struct_array(
        n_bytes=np.diff(offsets),
        spans=arrays.make_list_array(
            arrays.make_struct_array(
                start=start - offsets[row], stop=stop - offsets[row]
            ),
            span_offsets,
        ),
        kept=arrays.make_binary_array(
            retained_bytes, offsets - sizes_to_offsets(stop - start)[span_offsets]
        ),
    )
