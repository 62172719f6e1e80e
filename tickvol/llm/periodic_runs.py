"""Detect and collapse periodic runs of repeated words in text.

A *run* is a maximal span of words that repeats with some minimal period. In a run of period q and length L, L - q
consecutive words equal the word q positions later. Sampling on a grid whose step is the minimum of L - q therefore
hits every run of that period. The step grows with the period, so all grids total O(n log n) points (a harmonic
sum). Longest common extension queries at those points (see ``difference_cover``) give the exact run boundaries.

Words are compared exactly, never by hash. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvol.llm.arrays import (
    make_binary_array,
    flatten_strings,
    iter_chunk_slices,
    make_list_array,
    sizes_to_offsets,
    positions_in_runs,
    value_lengths,
    is_run_start,
    make_struct_array,
)
from tickvol.llm.difference_cover import ExtensionIndex
from tickvol.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    chunked_udf,
    map_batches,
    sanitize_text,
)
from tickvol.llm.words import Words

_POINTS_PER_CHUNK = 1 << 18
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_RUNS_SCHEMA = """doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,
    collapsed string"""

# DuckDB equivalent of ``find_runs`` on ``documents`` with the default rules. It compares every pair of equal words.
RUNS_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
places AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
echoes AS (
    SELECT doc_id, a.place, b.place - a.place AS period,
           a.place - row_number() OVER (PARTITION BY doc_id, b.place - a.place ORDER BY a.place) AS stretch
    FROM places a JOIN places b USING (doc_id, word) WHERE b.place - a.place BETWEEN 1 AND a.n // 3
),
stretches AS (
    SELECT doc_id, period, min(place) AS start, count(*) + period AS length FROM echoes GROUP BY doc_id, period, stretch
),
runs AS (
    SELECT doc_id, start, length, min(period) AS period FROM stretches
    WHERE length >= greatest(24, 3 * period) GROUP BY ALL
),
listed AS (
    SELECT doc_id, list({start: start, length: length, period: period} ORDER BY start, period) AS found
    FROM runs GROUP BY doc_id
),
kept AS (
    SELECT doc_id, string_agg(word, ' ' ORDER BY place) AS collapsed
    FROM places ANTI JOIN (SELECT doc_id, unnest(range(start + period, start + length)) AS place FROM runs)
    USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(found, []) AS runs, coalesce(collapsed, '') AS collapsed
FROM texts LEFT JOIN listed USING (doc_id) LEFT JOIN kept USING (doc_id)
"""


@dataclass(frozen=True)
class RunRules:
    """Detection thresholds: a run must span at least ``min_words`` words and ``min_repeats`` periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError(
                f"a run is at least two periods long, got {self.min_repeats}"
            )

    def grid_step(self, period: np.ndarray) -> np.ndarray:
        """Return the minimum number of consecutive words in a run that equal the word one period later."""
        return np.maximum(self.min_words, self.min_repeats * period) - period


def find_runs(documents: DataFrame, rules: RunRules = RunRules()) -> DataFrame:
    """Return ``doc_id, n_words, runs, collapsed`` for every input row, including null and duplicate ids.

    ``runs`` lists each run's zero-based ``start``, ``length`` and ``period`` in words, sorted by start, then period.
    Runs may overlap or nest. ``collapsed`` drops the words after the first period of each run and joins the rest
    with single spaces. Null or blank text has no words and no runs. Texts are searched in full, with no limit on
    text or period length. Other columns are ignored, and empty input produces no rows.
    """

    def search_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in iter_chunk_slices(value_lengths(batch["text"]), CHUNK_BYTES):
            yield batch["doc_id"][chunk], *_search_texts(batch["text"][chunk], rules)

    return map_batches(
        documents.select(
            F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
        ),
        search_batch,
        _RUNS_SCHEMA,
    )


def collapse_runs(
    documents: DataFrame, rules: RunRules = RunRules(), keep_layout: bool = False
) -> DataFrame:
    """Replace each ``text`` that contains a run with its ``collapsed`` form, preserving all rows and columns.

    ``keep_layout`` preserves line breaks and indentation: only dropped words and their leading whitespace are removed.
    """

    def collapse_texts(texts: pa.Array) -> pa.Array:
        n_words, runs, collapsed = _search_texts(texts, rules)
        return pc.if_else(
            value_lengths(runs) > 0,
            _remove_repeats(texts, n_words, runs) if keep_layout else collapsed,
            None,
        )

    return documents.withColumn(
        "text",
        F.coalesce(
            chunked_udf(collapse_texts, "string")(sanitize_text("text")), "text"
        ),
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest exact length-to-period ratio, or null if there are no runs."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run.length * best.period > best.length * run.period, run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


def _search_texts(texts: pa.Array, rules: RunRules) -> Columns:
    words = Words.split(texts)
    offsets = words.offsets()
    row_indices = np.arange(len(texts) + 1)
    # Terminate each text with a unique sentinel so that extensions cannot cross text boundaries.
    symbols = np.insert(words.code, offsets[1:], len(words.distinct) + row_indices[:-1])
    text_offsets = offsets + row_indices
    start, stop, period = _find_symbol_runs(symbols, text_offsets, rules)

    start_counts, stop_counts = (
        np.bincount(bounds, minlength=len(symbols)) for bounds in (start + period, stop)
    )
    keep_indices = np.flatnonzero(
        (np.cumsum(start_counts - stop_counts) == 0) & (symbols < len(words.distinct))
    )
    collapsed = pc.binary_join(
        make_list_array(
            words.distinct.take(symbols[keep_indices]),
            np.searchsorted(keep_indices, text_offsets),
        ),
        " ",
    )

    run_offsets = np.searchsorted(start, text_offsets)
    runs = make_struct_array(
        start=start - np.repeat(text_offsets[:-1], np.diff(run_offsets)),
        length=stop - start,
        period=period,
    )
    return np.diff(offsets), make_list_array(runs, run_offsets), collapsed


def _remove_repeats(
    texts: pa.Array, n_words: np.ndarray, runs: pa.ListArray
) -> pa.Array:
    """Remove the bytes between the end of each run's first period and the end of the run."""
    data, offsets = flatten_strings(texts)
    is_boundary = np.append(_IS_SPACE[data], True)
    is_boundary[offsets] = True
    word_ends = np.flatnonzero(~_IS_SPACE[data] & is_boundary[1:]) + 1

    start, length, period = (field.to_numpy() for field in runs.flatten().flatten())
    first_word = start + np.repeat(sizes_to_offsets(n_words)[:-1], value_lengths(runs))
    start_counts, stop_counts = (
        np.bincount(word_ends[first_word + n - 1], minlength=len(data) + 1)
        for n in (period, length)
    )
    keep_mask = np.cumsum(start_counts - stop_counts)[:-1] == 0
    return make_binary_array(
        data[keep_mask], sizes_to_offsets(keep_mask)[offsets]
    ).view(pa.string())


def _find_symbol_runs(
    symbols: np.ndarray, text_offsets: np.ndarray, rules: RunRules
) -> np.ndarray:
    """Return the starts, stops and periods of all runs, sorted by start, then period."""
    index = ExtensionIndex(symbols)
    run_chunks = [np.zeros((3, 0), np.int64)]
    for point, period in _grid_points(text_offsets, rules):
        matches = np.flatnonzero(symbols[point] == symbols[point + period])
        run_chunks.append(
            _find_runs_at_points(index, point[matches], period[matches], rules)
        )
    runs = np.concatenate(run_chunks, axis=1)
    # Deduplicate: a run also matches at multiples of its period, and may be found in several chunks of points.
    runs = runs[:, np.lexsort(runs[::-1])]
    start, _, period = runs = runs[:, is_run_start(runs[0]) | is_run_start(runs[1])]
    return runs[:, np.lexsort((period, start))]


def _grid_points(
    text_offsets: np.ndarray, rules: RunRules
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of grid points and their periods. Each point ends its step, leaving a full step to look back on."""
    n_words = np.diff(text_offsets) - 1
    n_periods = np.where(n_words >= rules.min_words, n_words // rules.min_repeats, 0)
    row = np.repeat(np.arange(len(n_words)), n_periods)
    period = positions_in_runs(n_periods) + 1
    step = rules.grid_step(period)
    n_points = (n_words[row] - period) // step
    first_point = text_offsets[row] + step - 1
    for chunk in iter_chunk_slices(n_points, _POINTS_PER_CHUNK):
        origin, point_step, point_period = (
            np.repeat(values[chunk], n_points[chunk])
            for values in (first_point, step, period)
        )
        yield origin + positions_in_runs(n_points[chunk]) * point_step, point_period


def _find_runs_at_points(
    index: ExtensionIndex, point: np.ndarray, period: np.ndarray, rules: RunRules
) -> np.ndarray:
    """Return the starts, stops and periods of the periodic spans around these points that meet the minimum length."""
    end = point + index.extension(point, point + period)
    is_first_in_span = is_run_start(end) | is_run_start(period)
    point = point[is_first_in_span]
    period = period[is_first_in_span]
    end = end[is_first_in_span]

    # A qualifying span starts at or before ``high``. Binary search for its exact start.
    high = np.minimum(point, end - rules.grid_step(period))
    is_long = high + index.extension(high, high + period) == end
    low = np.zeros(is_long.sum(), np.int64)
    high = high[is_long]
    period = period[is_long]
    end = end[is_long]
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        in_span = mid + index.extension(mid, mid + period[active]) == end[active]
        high[active[in_span]], low[active[~in_span]] = mid[in_span], mid[~in_span] + 1
    return np.stack([high, end + period, period])
