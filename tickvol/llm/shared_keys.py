"""Find which of each text's hash keys also occur in other texts across the corpus.

A text has about as many keys as words, so shuffling one row per key would move many times the size of the text.
Instead, texts are hash-partitioned into blocks, each block pre-aggregates its keys to one record per distinct key,
and the records are packed into messages at a few bytes per key. Totals are sent back only for shared keys.

There are as many key buckets as blocks. In an all-to-all shuffle, the number of messages would grow quadratically
with corpus size and each would hold only a few keys. Large corpora therefore use multi-hop routing, resolving one
digit of the destination per hop, so that no node writes more than ``MAX_FAN_OUT`` messages.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.llm.arrays import find_sorted, mix64, is_run_start
from tickvol.llm.tasks import Columns, map_cogroups, map_groups, estimate_num_tasks

BLOCK_BYTES_SETTING = "spark.tickvol.textBlockBytes"
DEFAULT_BLOCK_BYTES = 4 << 20
MAX_FAN_OUT = 512

# A message (the ``parcel`` column) holds partial or total stats as records of three integers: a key, its ``first``
# and its ``holders``. Records sent to an intermediate node also include their final destination.
_PARCELS, _N_FIELDS = "node int, parcel binary", 3


class BlockKeys(Protocol):
    """Row index and 64-bit hash of each key in a block."""

    row: np.ndarray
    hashes: np.ndarray


class KeyStats(NamedTuple):
    """Corpus-wide statistics per key, identical for every occurrence of that key.

    Attributes:
        holders: upper bound on the number of rows containing the key, since keys are truncated for the shuffle
            and a few collide. A value of 1 means that no other row has the key.
        first: for a shared key, an id of the first row containing it. Identifies only that row's block unless
            ``first_rows`` is set.
    """

    holders: np.ndarray
    first: np.ndarray


K = TypeVar("K", bound=BlockKeys)


def map_with_key_stats(
    df: DataFrame,
    id_cols: list[str],
    find_keys: Callable[[pa.RecordBatch], K],
    compute: Callable[[pa.RecordBatch, K, KeyStats], Columns],
    schema: str,
    first_rows: bool = False,
) -> DataFrame:
    """Hash-partition ``df`` on ``id_cols`` into blocks sized by ``text`` bytes, and apply ``compute`` to each block."""
    block_bytes = int(
        df.sparkSession.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES))
    )
    n_blocks = math.ceil(
        (df.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1) / block_bytes
    )
    n_tasks = min(estimate_num_tasks(df.sparkSession, n_blocks * block_bytes), n_blocks)
    strides = _routing_strides(n_blocks)
    # Sort each block first so that row indices are deterministic across task retries.
    sort_keys = [(name, "ascending") for name in [*id_cols, "text"]]

    def truncate_keys(keys: BlockKeys) -> np.ndarray:
        """Reduce each key to a bucket id below ``n_blocks`` followed by 32 hash bits."""
        return (mix64(keys.hashes) % np.uint64(n_blocks << 32)).view(np.int64)

    def emit_partial_stats(block: pa.RecordBatch) -> Columns:
        keys = find_keys(block.sort_by(sort_keys))
        return _emit_block_keys(
            truncate_keys(keys),
            keys.row,
            block["node"][0].as_py(),
            first_rows,
            strides[0],
        )

    def compute_with_stats(
        texts: pa.RecordBatch, messages: pa.RecordBatch
    ) -> Iterator[Columns]:
        block = texts.sort_by(sort_keys)
        keys, (shared_keys, first, counts) = find_keys(block), _unpack_messages(
            messages["parcel"], _N_FIELDS
        )
        is_shared, match_idx = find_sorted(shared_keys, truncate_keys(keys))
        match_idx[~is_shared] = len(shared_keys)
        yield compute(
            block,
            keys,
            KeyStats(np.append(counts, 1)[match_idx], np.append(first, -1)[match_idx]),
        )

    def route_messages(messages_df: DataFrame) -> DataFrame:
        for stride in strides[1:]:
            hop_df = messages_df.repartitionById(n_tasks, "node")
            messages_df = map_groups(
                hop_df, ["node"], partial(_forward_messages, stride=stride), _PARCELS
            )
        return messages_df.repartitionById(n_tasks, "node")

    block_id = F.pmod(F.xxhash64(*id_cols), F.lit(n_blocks)).cast("int")
    blocks_df = df.withColumn("node", block_id).repartitionById(n_tasks, "node")
    partial_stats_df = route_messages(
        map_groups(blocks_df, ["node"], emit_partial_stats, _PARCELS)
    )
    total_stats_df = route_messages(
        map_groups(
            partial_stats_df,
            ["node"],
            partial(_aggregate_bucket, stride=strides[0]),
            _PARCELS,
        )
    )
    return map_cogroups(blocks_df, total_stats_df, "node", compute_with_stats, schema)


def _routing_strides(n_blocks: int) -> list[int]:
    """Return the place value of the destination digit resolved at each hop."""
    n_hops = max(1, math.ceil(math.log(n_blocks, MAX_FAN_OUT)))
    base = math.ceil(n_blocks ** (1 / n_hops))
    return [base**digit for digit in reversed(range(n_hops))]


def _emit_block_keys(
    keys: np.ndarray, rows: np.ndarray, block_id: int, first_rows: bool, stride: int
) -> Columns:
    """Emit one record per distinct key in a block, addressed to the bucket given by the key's high bits."""
    order = np.argsort(keys)
    keys, rows = keys[order], rows[order]
    group_starts = np.flatnonzero(is_run_start(keys))
    min_row = np.minimum.reduceat(rows, group_starts)
    max_row = np.maximum.reduceat(rows, group_starts)
    counts = np.where(min_row == max_row, 1, np.diff(group_starts, append=len(keys)))
    return _pack_messages(
        block_id,
        stride,
        keys[group_starts] >> 32,
        [keys[group_starts], block_id << 32 | min_row * first_rows, counts],
    )


def _aggregate_bucket(bucket: pa.RecordBatch, stride: int) -> Columns:
    """Aggregate one bucket's partial stats and send the totals for shared keys back to their source blocks."""
    key, first, counts = _unpack_messages(bucket["parcel"], _N_FIELDS)
    group_starts = np.flatnonzero(is_run_start(key))
    group_ids = np.cumsum(is_run_start(key)) - 1
    total = np.add.reduceat(counts, group_starts)
    earliest = np.minimum.reduceat(first, group_starts)

    shared_idx = np.flatnonzero(total[group_ids] > 1)
    shared_stats = [
        key[shared_idx],
        earliest[group_ids[shared_idx]],
        total[group_ids[shared_idx]],
    ]
    return _pack_messages(
        bucket["node"][0].as_py(), stride, first[shared_idx] >> 32, shared_stats
    )


def _forward_messages(arrived: pa.RecordBatch, stride: int) -> Columns:
    *fields, destinations = _unpack_messages(arrived["parcel"], _N_FIELDS + 1)
    return _pack_messages(arrived["node"][0].as_py(), stride, destinations, fields)


def _pack_messages(
    sender: int, stride: int, destinations: np.ndarray, fields: Sequence[np.ndarray]
) -> Columns:
    """Build one compressed message per next-hop node (the destination's high digits plus the sender's low digits).

    ``fields`` must be sorted by key. Keys are delta-encoded and records are byte-shuffled before compression.
    """
    order = np.argsort(destinations // stride, kind="stable")
    next_hops = destinations[order] // stride * stride + sender % stride
    key, *values = (field[order] for field in [*fields, *[destinations] * (stride > 1)])
    group_starts = np.flatnonzero(is_run_start(next_hops))
    deltas = np.diff(key, prepend=0)
    deltas[group_starts] = key[group_starts]
    byte_planes = np.column_stack([deltas, *values]).view(np.uint8).T
    compress = zstandard.ZstdCompressor(1).compress
    return next_hops[group_starts], [
        compress(byte_planes[:, start:stop].tobytes())
        for start, stop in pairwise([*group_starts, len(key)])
    ]


def _unpack_messages(messages: pa.Array, n_fields: int) -> list[np.ndarray]:
    """Decode the messages into one array per field, sorted by key."""
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = [np.empty((0, n_fields), np.int64)]
    for message in messages:
        byte_planes = np.frombuffer(decompress(message.as_py()), np.uint8).reshape(
            8 * n_fields, -1
        )
        chunks.append(byte_planes.T.copy().view(np.int64))
        chunks[-1][:, 0] = chunks[-1][:, 0].cumsum()
    records = np.concatenate(chunks)
    order = np.argsort(records[:, 0])
    return [field[order] for field in records.T]
