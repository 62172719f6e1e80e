"""SentencePiece encoding and decoding of whole documents.

Text is split into *words* between characters that are never adjacent in a piece, so no piece spans a word boundary.
Texts are batched into dictionary-encoded *blocks*, which store each word once and reference it by index. Blocks are
materialized in place and never shuffled. Only their dictionaries are sent to the vocabulary shards, as compressed
payloads (``parcels``). Each distinct word is segmented by ``piece_lattice``, and the ids are joined back to the blocks.

A block sends each word only once, which avoids hot keys. A large corpus is partitioned into *regions*, each with its
own vocabulary, so that a shard holds a fixed fraction of a bounded amount of text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvol.functions.numeric import ColumnOrName
from tickvol.llm.arrays import (
    flatten_strings,
    iter_chunk_slices,
    make_list_array,
    sizes_to_offsets,
    value_lengths,
)
from tickvol.llm.parcels import pack_lists, pack_strings, unpack_lists, unpack_strings
from tickvol.llm.piece_lattice import SPACE_MARK, PieceModel, segment_words
from tickvol.llm.tasks import (
    Columns,
    chunked_udf,
    map_batches,
    map_groups,
    sanitize_text,
    materialize,
    materialize_bucketed,
)
from tickvol.llm.words import Words, hash_strings

BLOCK_BYTES = 16 << 20
REGION_BYTES = 8 << 30

# Spark's limit on buckets per table. Beyond that, a bucket holds several blocks.
_MAX_BUCKETS = 100_000
_SHARDS_PER_REGION = 128
_WORDS_PER_CHUNK = 1 << 18
# ``codes`` holds each text's words as indices into the block's dictionary. ``routes`` holds each entry's shard.
_BLOCKS_SCHEMA = (
    "doc_ids array<bigint>, codes binary, routes binary, parcels array<binary>"
)


def encode_pieces(
    documents: DataFrame,
    model: PieceModel,
    round_trip: bool = False,
    block_bytes: int = BLOCK_BYTES,
    region_bytes: int = REGION_BYTES,
) -> DataFrame:
    """Return ``doc_id, ids`` for every input row, including null and duplicate ids. Other columns are ignored.

    The ids match the ``sentencepiece`` library for texts and words of any length. Null or empty text has no ids,
    and empty input produces no rows. ``round_trip`` adds a ``decoded`` column, equal to ``decode_pieces`` of the ids,
    without an extra pass. The block and region sizes bound task memory and do not affect the result.
    """
    text = F.replace(sanitize_text("text"), F.lit(SPACE_MARK), F.lit(" "))
    prefix = F.when(F.lit(model.leading_space) & (F.col("text") != ""), " ").otherwise(
        ""
    )
    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.concat(prefix, text).alias("text")
    )
    n_bytes = (
        documents.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 8)).first()[0] or 1
    )

    make_blocks = partial(
        _make_blocks, joinable=_joinable_bytes(model), block_bytes=block_bytes
    )
    blocks = map_batches(texts, make_blocks, _BLOCKS_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )
    n_buckets = min(math.ceil(n_bytes / block_bytes), _MAX_BUCKETS)
    blocks = materialize_bucketed(blocks, "word-blocks", "block", n_buckets)

    # Match the bucketing of the blocks so that the aggregation and the join share a single shuffle.
    id_payloads = _tokenize_payloads(
        blocks, model, math.ceil(n_bytes / region_bytes)
    ).repartition(n_buckets, "block")
    sorted_payloads = F.sort_array(F.collect_list(F.struct("shard", "parcel")))[
        "parcel"
    ].alias("answers")
    tokenized_blocks = blocks.drop("parcels").join(
        id_payloads.groupBy("block").agg(sorted_payloads).hint("merge"), "block"
    )

    reassemble = partial(
        _reassemble_documents, decode=_make_decoder(model) if round_trip else None
    )
    return map_batches(
        tokenized_blocks,
        reassemble,
        "doc_id bigint, ids array<int>" + (", decoded string" if round_trip else ""),
    )


def decode_pieces(ids: ColumnOrName, model: PieceModel) -> Column:
    """Decode an array of piece ids to text.

    A null or empty array decodes to an empty string. Null, control and unknown ids are skipped, and byte ids that form
    invalid UTF-8 become U+FFFD. As in the library, ``SPACE_MARK`` in the original text decodes to a space.
    """
    return chunked_udf(_make_decoder(model), "string")(ids)


def _make_decoder(model: PieceModel) -> Callable[[pa.ListArray], pa.Array]:
    bytes_by_id = {
        piece_id: piece.encode() for piece, (piece_id, _) in model.pieces.items()
    }
    bytes_by_id |= {model.first_byte_id + byte: bytes([byte]) for byte in range(256)}
    lookup = pa.array(
        [
            bytes_by_id.get(piece_id, b"")
            for piece_id in range(-1, max(bytes_by_id) + 2)
        ],
        pa.binary(),
    )
    prefix = " " if model.leading_space else ""

    def decode_ids(id_lists: pa.ListArray) -> pa.Array:
        piece_ids = (
            id_lists.flatten().fill_null(-1).to_numpy().clip(-1, len(lookup) - 2)
        )
        data, offsets = flatten_strings(lookup.take(piece_ids + 1))
        texts = np.split(data, offsets[sizes_to_offsets(value_lengths(id_lists))])[1:-1]
        return pa.array(
            [
                text.tobytes().decode(errors="replace").removeprefix(prefix)
                for text in texts
            ],
            pa.string(),
        )

    return decode_ids


def _joinable_bytes(model: PieceModel) -> np.ndarray:
    """Return a mask, indexed by 16-bit byte pair, of the pairs that can be adjacent within a character or piece."""
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    data = np.frombuffer(
        b"\xff".join(piece.encode() for piece in model.pieces), np.uint8
    )
    joinable[data[:-1], data[1:]] = True
    return joinable.ravel()


def _split_words(texts: pa.Array, joinable: np.ndarray) -> Words:
    data, offsets = flatten_strings(texts)
    is_word_start = np.ones(len(data), bool)
    is_word_start[1:] = ~joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
    return Words.cut(data, offsets, is_word_start)


def _make_blocks(
    batch: pa.RecordBatch, joinable: np.ndarray, block_bytes: int
) -> Iterator[Columns]:
    """Yield one row per block. Words are sorted by descending frequency, so most codes are small and compress well."""
    for chunk in iter_chunk_slices(value_lengths(batch["text"]), block_bytes):
        words = _split_words(batch["text"][chunk], joinable)
        frequency_order = np.argsort(-np.bincount(words.code), kind="stable")
        codes = make_list_array(
            np.argsort(frequency_order).astype(np.int32)[words.code], words.offsets()
        )
        dictionary = words.distinct.take(frequency_order)

        shard_ids = (hash_strings(dictionary) % _SHARDS_PER_REGION).astype(np.uint8)
        sharded_words = dictionary.take(np.argsort(shard_ids, kind="stable"))
        bounds = pairwise(sizes_to_offsets(np.bincount(shard_ids, minlength=1)))
        parcels = [pack_strings(sharded_words[start:stop]) for start, stop in bounds]
        yield [batch["doc_id"][chunk].to_pylist()], [pack_lists(codes)], [
            shard_ids.tobytes()
        ], [parcels]


def _tokenize_payloads(
    blocks: DataFrame, model: PieceModel, n_regions: int
) -> DataFrame:
    """Return ``block, shard, parcel`` for every payload in ``blocks``, with each word replaced by its piece ids."""
    region = F.pmod(F.xxhash64("block"), F.lit(n_regions)).alias("region")
    parcels = blocks.select(
        "block", region, F.posexplode("parcels").alias("shard", "parcel")
    )
    keys = ["region", "shard"]
    words = materialize(
        map_groups(
            parcels, keys, _distinct_words, "region bigint, shard int, word string"
        ),
        "words",
    )
    vocabulary = materialize(segment_words(words, model), "vocabulary")
    cogrouped = parcels.groupBy(*keys).cogroup(vocabulary.groupBy(*keys))
    return cogrouped.applyInArrow(
        _lookup_payload_ids, "block bigint, shard int, parcel binary"
    )


def _distinct_words(shard: pa.RecordBatch) -> Columns:
    words = pa.chunked_array(map(unpack_strings, shard["parcel"].to_pylist())).unique()
    return (
        pa.repeat(shard["region"][0], len(words)),
        pa.repeat(shard["shard"][0], len(words)),
        words,
    )


def _lookup_payload_ids(parcels: pa.Table, vocabulary: pa.Table) -> pa.Table:
    word_arrays = [unpack_strings(payload) for payload in parcels["parcel"].to_pylist()]
    vocab_indices = pc.index_in(
        pa.concat_arrays(word_arrays), vocabulary["word"].combine_chunks()
    )
    ids = vocabulary["ids"].combine_chunks()
    bounds = pairwise(sizes_to_offsets([len(words) for words in word_arrays]))
    id_payloads = pa.array(
        [pack_lists(ids.take(vocab_indices[start:stop])) for start, stop in bounds]
    )
    return parcels.select(["block", "shard"]).append_column("parcel", id_payloads)


def _reassemble_documents(
    batch: pa.RecordBatch, decode: Callable[[pa.ListArray], pa.Array] | None
) -> Iterator[Columns]:
    for doc_ids, codes, shard_ids, id_payloads in zip(
        *batch.select(["doc_ids", "codes", "routes", "answers"]).columns
    ):
        shard_order = np.argsort(
            np.frombuffer(shard_ids.as_py(), np.uint8), kind="stable"
        )
        ids_by_code = pa.concat_arrays(
            [unpack_lists(payload) for payload in id_payloads.as_py()]
        ).take(np.argsort(shard_order))
        doc_codes = unpack_lists(codes.as_py())
        for chunk in iter_chunk_slices(value_lengths(doc_codes), _WORDS_PER_CHUNK):
            ids_per_word = ids_by_code.take(doc_codes[chunk].flatten())
            ids = make_list_array(
                ids_per_word.flatten(),
                sizes_to_offsets(value_lengths(ids_per_word))[
                    sizes_to_offsets(value_lengths(doc_codes[chunk]))
                ],
            )
            yield doc_ids.values[chunk], ids, *([decode(ids)] if decode else [])
