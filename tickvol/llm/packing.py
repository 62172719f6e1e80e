"""Pack tokenized documents into training sequences using best-two-fit bin packing.

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then replaced by the
best-fitting pair of unpacked pieces, if that leaves less unused space (Friesen and Langston, "Analysis of a compound
bin packing algorithm", 1991).

These choices depend only on the remaining lengths, so the plan is computed once for the whole corpus from a length
histogram, and Spark assigns the pieces to the resulting slots. No capacity is wasted at partition boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.llm.arrays import make_binary_array, sizes_to_offsets, positions_in_runs
from tickvol.llm.tasks import Columns, map_batches, sanitize_text, materialize
from tickvol.llm.tokenizing import CachingTokenizer
from tickvol.operators.ordered import with_offsets
from tickvol.workspace import create_small_df

SEQUENCE_LENGTH = 2048

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOTS_SCHEMA = "length bigint, first_rank bigint, n_slots bigint, times bigint, first_sequence bigint, first_offset bigint"


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``; the ids are little-endian unsigned 32-bit integers. Null or empty
    text produces only the EOS id. Every input row is a document, including null ids and duplicates. Other columns
    are ignored. With ``specials_as_text``, special token strings in the input are encoded as ordinary text.
    """
    tokenizer = CachingTokenizer.broadcast(
        documents.sparkSession, tokenizer_path, specials_as_text
    )

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows, ids, offsets in tokenizer.value.documents(batch["text"], eos_id):
            n_pieces = -(-np.diff(offsets) // capacity)
            row = np.repeat(np.arange(len(n_pieces)), n_pieces)
            piece = positions_in_runs(n_pieces)
            piece_offsets = np.append(offsets[row] + piece * capacity, len(ids))
            yield batch["doc_id"][rows].take(row), piece, piece * capacity, np.diff(
                piece_offsets
            ), make_binary_array(ids, piece_offsets)

    return map_batches(
        documents.select(
            F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
        ),
        tokenize_batch,
        _PIECES_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, replacing any such existing columns.

    ``length`` must be between 1 and ``capacity``. Pieces of equal length are ordered by a hash of ``doc_id`` and
    ``piece``, so the result is independent of row order. Empty input produces no sequences.
    """
    keyed = pieces.drop("sequence_id", "offset").select(
        F.col("length").cast("bigint"),
        F.xxhash64("doc_id", "piece").alias("draw"),
        F.struct("*").alias("row"),
    )
    keyed = materialize(keyed, "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for length, count in keyed.groupBy(valid_length).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {capacity}")

    slots = create_small_df(pieces.sparkSession, _plan_slots(counts), _SLOTS_SCHEMA)
    ranked, _ = with_offsets(keyed, ["length", "draw"], F.lit(1))
    slot_candidates = ranked.join(F.broadcast(slots), "length").withColumn(
        "slot", F.expr("offset - first_rank")
    )
    return slot_candidates.where("slot >= 0 AND slot < n_slots").selectExpr(
        "row.*",
        "first_sequence + slot div times AS sequence_id",
        "first_offset + slot % times * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id, doc_ids, offsets, ids`` rows. Padding is left to the trainer."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def best_two_fit(counts: np.ndarray) -> Iterator[tuple[Counter[int], int]]:
    """Pack ``counts[n]`` pieces of each length n into sequences of ``len(counts) - 1`` tokens.

    Yields each packing pattern (piece counts by length) and the number of consecutive sequences that use it. A pattern
    repeats until one of its lengths has fewer pieces remaining than the pattern needs, which is less than half its
    previous count. This bounds the number of patterns by ``capacity * (log2(capacity) + 2)``, regardless of input size.
    """
    remaining = counts.copy()
    capacity = len(counts) - 1
    while remaining.any():
        pattern = Counter(_fill_sequence(remaining.copy(), capacity))
        n_sequences = int(
            min(remaining[length] // n_pieces for length, n_pieces in pattern.items())
        )
        for length, n_pieces in pattern.items():
            remaining[length] -= n_sequences * n_pieces
        yield pattern, n_sequences


def _fill_sequence(remaining: np.ndarray, capacity: int) -> list[int]:
    selected, gap = [], capacity
    while len(candidates := np.flatnonzero(remaining[: gap + 1])):
        longest = int(candidates[-1])
        n_pieces = int(min(remaining[longest], gap // longest))
        selected += [longest] * n_pieces
        remaining[longest] -= n_pieces
        gap -= longest * n_pieces
    if (
        gap
        and len(selected) > 1
        and sum(pair := _find_best_fit_pair(remaining, gap + selected[-1]))
        > selected[-1]
    ):
        return selected[:-1] + pair
    return selected


def _find_best_fit_pair(remaining: np.ndarray, gap: int) -> list[int]:
    """Return the lengths of the two unpacked pieces with the largest sum that fits in ``gap``, or an empty list.

    Ties go to the most balanced pair, which leaves the shortest pieces for later sequences.
    """
    lengths = np.flatnonzero(remaining[:gap])
    shorter = lengths[lengths <= gap // 2]
    longer = lengths[np.searchsorted(lengths, gap - shorter, side="right") - 1]
    sums = np.where((longer > shorter) | (remaining[shorter] > 1), shorter + longer, 0)
    if not sums.any():
        return []
    best_idx = np.flatnonzero(sums == sums.max())[-1]
    return [int(longer[best_idx]), int(shorter[best_idx])]


def _plan_slots(counts: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and length, mapping a range of pieces (ranked by length) to sequences and offsets."""
    next_rank = sizes_to_offsets(counts).tolist()
    next_sequence = 0
    for pattern, n_sequences in best_two_fit(counts):
        offset = 0
        for length, n_pieces in pattern.items():
            yield length, next_rank[
                length
            ], n_sequences * n_pieces, n_pieces, next_sequence, offset
            next_rank[length] += n_sequences * n_pieces
            offset += length * n_pieces
        next_sequence += n_sequences
