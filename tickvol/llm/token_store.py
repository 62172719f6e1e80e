"""Store a corpus as a single stream of token ids, encoded in patched frame-of-reference (PFOR) blocks.

Directory layout:

    shards/         one file per doc_id range. Each holds segments in the ``tickvol.llm.pfor`` format, along with
                    each segment's offset in the shard and the ids and lengths of its documents.
    manifest.json   the settings and the token count of each shard. Written last.

Segments are stored as Parquet rows, so Spark's commit protocol publishes each shard exactly once, on any file
system and regardless of task retries. A trainer needs only PyArrow and ``pfor.decode`` to read a shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tickvol.llm import pfor
from tickvol.llm.arrays import make_binary_array, iter_chunk_slices, sizes_to_offsets
from tickvol.llm.tasks import (
    SMALL_ROW_GROUPS,
    Columns,
    make_batch_builder,
    map_batches,
    sanitize_text,
    estimate_num_tasks,
    estimate_text_bytes,
)
from tickvol.llm.tokenizing import CachingTokenizer
from tickvol.operators.slicing import array_literal
from tickvol.sources import files
from tickvol.workspace import ship_library

SEGMENT_TOKENS = 1 << 16

_SEGMENTS_SCHEMA = "shard int, start bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, blocks binary"


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    percentile: float = 90.0,
    specials_as_text: bool = False,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids in ascending ``doc_id`` order to a new directory.

    A null or empty text produces only ``end_id``. Every input row is a document: null ids sort first, and duplicate
    ids are ordered by text. Other columns are ignored. Empty input produces an empty store. Texts are never
    truncated or split across segments. With ``specials_as_text``, special token strings in the input are encoded
    as ordinary text.
    """
    spark = documents.sparkSession
    files.require_absent(spark, path)
    ship_library(spark)
    tokenizer = CachingTokenizer.broadcast(spark, tokenizer_path, specials_as_text)
    build_batch = make_batch_builder(_SEGMENTS_SCHEMA)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in filter(len, batches):
            for row_slice, token_ids, offsets in tokenizer.value.documents(
                batch["text"], end_id
            ):
                doc_ids = batch["doc_id"][row_slice].to_pylist()
                lengths = np.diff(offsets)
                for chunk in iter_chunk_slices(lengths, SEGMENT_TOKENS):
                    segment_tokens = token_ids[
                        offsets[chunk.start] : offsets[chunk.stop]
                    ]
                    segment = (
                        shard,
                        start,
                        len(segment_tokens),
                        doc_ids[chunk],
                        lengths[chunk],
                        pfor.encode(segment_tokens, percentile),
                    )
                    yield build_batch([[value] for value in segment])
                    start += len(segment_tokens)

    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    n_shards = estimate_num_tasks(spark, estimate_text_bytes(documents))
    sorted_texts = texts.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    writer = sorted_texts.mapInArrow(encode_shard, _SEGMENTS_SCHEMA).write.options(
        **SMALL_ROW_GROUPS
    )
    writer.parquet(files.join(path, "shards"), compression="none")

    token_counts = dict(
        _read_segments(spark, path).groupBy("shard").agg(F.sum("n_tokens")).collect()
    )
    shard_tokens = [
        token_counts.get(shard, 0) for shard in range(max(token_counts, default=-1) + 1)
    ]
    settings = {
        "format": pfor.MAGIC.decode(),
        "tokenizer": tokenizer_path,
        "end_id": end_id,
        "percentile": percentile,
    }
    files.write_json(
        spark,
        files.join(path, "manifest.json"),
        {**settings, "shard_tokens": shard_tokens},
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a token store as one ``doc_id, start, n_tokens, ids`` row per document.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit integers.
    """

    def decode_segments(batch: pa.RecordBatch) -> Iterator[Columns]:
        for start, doc_ids, lengths, blocks in zip(*batch.columns):
            offsets = sizes_to_offsets(lengths.values.to_numpy())
            token_ids = make_binary_array(pfor.decode(blocks.as_py()), offsets)
            yield doc_ids.values, start.as_py() + offsets[
                :-1
            ], lengths.values, token_ids

    segments = _read_segments_with_global_offsets(spark, path).select(
        "start", "doc_ids", "lengths", "blocks"
    )
    return map_batches(
        segments,
        decode_segments,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as ``start, ids`` rows, decoding only the blocks that overlap the range."""

    def decode_segments(batch: pa.RecordBatch) -> Iterator[Columns]:
        for segment_start, blocks in zip(batch["start"].to_pylist(), batch["blocks"]):
            yield [max(start, segment_start)], [
                pfor.decode(
                    blocks.as_py(), max(start - segment_start, 0), stop - segment_start
                ).tobytes()
            ]

    overlapping_segments = _read_segments_with_global_offsets(spark, path).where(
        (F.col("start") < stop) & (F.expr("start + n_tokens") > start)
    )
    return map_batches(
        overlapping_segments.select("start", "blocks"),
        decode_segments,
        "start bigint, ids binary",
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(files.join(path, "shards"))


def _read_segments_with_global_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read the segments, converting ``start`` from a shard-relative offset to a global one."""
    shard_offsets = sizes_to_offsets(
        files.read_json(spark, files.join(path, "manifest.json"))["shard_tokens"]
    ).tolist()
    global_start = F.get(array_literal(shard_offsets, LongType()), "shard") + F.col(
        "start"
    )
    return _read_segments(spark, path).withColumn("start", global_start)
