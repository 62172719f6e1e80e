"""Tokenize text using a ``tokenizers`` file, caching the token ids of each distinct word per worker."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickvol.llm.arrays import (
    flatten_strings,
    iter_chunk_slices,
    sizes_to_offsets,
    value_lengths,
)
from tickvol.llm.words import Words
from tickvol.sources import files

MAX_CACHE_BYTES = 48 << 20

_CHUNK_BYTES = 4 << 20
_BYTES_PER_CALL = 1 << 14
# Byte lookup table for the punctuation that is split off the end of a word.
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?#$%&*"))
# Covers every kind of split point, to detect tokenizers that depend on context across one.
_PROBE_TEXT = "It's one.\n\nTwo,  three!\n 4 5.5 e.g.com; café? a&b:c #d 中 文 x*y  z %s$ \n\n\nof the end. "


class CachingTokenizer:
    """A tokenizer with a per-word cache that matches ``tokenizers`` output on whole texts, adding no special tokens.

    Texts are split at pre-tokenizer boundaries: between a word and the whitespace or punctuation after it. If
    splitting changes the output for a probe text, whole texts are encoded instead. As in the library, special token
    strings map to their special token ids unless ``specials_as_text`` is set.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False):
        self._definition = tokenizer_json
        self._specials_as_text = specials_as_text
        self._known = pa.table(
            {
                "word": pa.array([], pa.string()),
                "ids": pa.array([], pa.list_(pa.uint32())),
            }
        )

    @classmethod
    def broadcast(
        cls, spark: SparkSession, path: str, specials_as_text: bool = False
    ) -> Broadcast[CachingTokenizer]:
        """Load a tokenizer file and broadcast it. Each worker reuses its copy, including the cache, across tasks."""
        return spark.sparkContext.broadcast(
            cls(files.read_text(spark, path), specials_as_text)
        )

    def documents(
        self, texts: pa.Array, end_id: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, token ids and offsets per chunk of non-null texts, appending ``end_id`` to each text."""
        for chunk in iter_chunk_slices(value_lengths(texts), _CHUNK_BYTES):
            encoded = (
                self._by_words(texts[chunk])
                if self._can_cut
                else self._by_library(texts[chunk])
            )
            offsets = sizes_to_offsets(value_lengths(encoded))
            yield chunk, np.insert(
                encoded.flatten().to_numpy(), offsets[1:], end_id
            ), offsets + np.arange(len(offsets))

    def with_places(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids of ``text`` and each token's start and end offsets in code points."""
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        return (
            np.array(encoded.ids, np.int32),
            *np.array(encoded.offsets, np.int64).reshape(-1, 2).T,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, but the library would start a thread per machine core, each with its own heap.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._specials_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _can_cut(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probes = pa.array(
            [
                _PROBE_TEXT,
                *(f"a{token}. b {token} c\n{token}\n" for token in added_tokens),
            ]
        )
        return self._by_words(probes).equals(self._by_library(probes))

    def _by_library(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        encode = self._tokenizer.encode_batch_fast
        batches = (
            encode(strings[chunk], add_special_tokens=False)
            for chunk in iter_chunk_slices(value_lengths(texts), _BYTES_PER_CALL)
        )
        return pa.concat_arrays(
            [
                pa.array([encoding.ids for encoding in batch], pa.list_(pa.uint32()))
                for batch in batches
            ]
        )

    def _by_words(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_strings(texts)
        words = Words.cut(data, offsets, _word_start_mask(data))
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words.distinct))
        cache_misses = words.distinct.filter(
            pc.invert(pc.is_in(words.distinct, cache_hits["word"].combine_chunks()))
        )
        new_entries = pa.table(
            {"word": cache_misses, "ids": self._by_library(cache_misses)}
        )

        self._known = pa.concat_tables([self._known, new_entries])
        while self._known.nbytes > MAX_CACHE_BYTES:
            # Evict the newer half, since frequent words tend to be cached early.
            self._known = self._known[: len(self._known) // 2]
        lookup = pa.concat_tables([cache_hits, new_entries])
        indices = pc.index_in(words.distinct, lookup["word"].combine_chunks())
        return words.spelled_with(lookup["ids"].combine_chunks().take(indices))


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Flag split points: a space or line feed after a visible character, or punctuation after an ASCII letter."""
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # In UTF-8, non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    after_visible = (
        (prev1 > 0x20) & (prev1 < 0x7F)
        | (prev2 > 0xC2) & (prev2 < 0xE0)
        | (prev3 > 0xE3) & (prev3 < 0xF0)
    )
    after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    return (after_visible | (prev3 == 0xE0)) & (
        (data == ord(" ")) | (data == ord("\n"))
    ) | after_letter & _IS_PUNCTUATION.take(data)
