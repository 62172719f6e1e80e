"""Split batches of texts into words, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickvol.llm.arrays import (
    make_binary_array,
    make_list_array,
    sizes_to_offsets,
    value_lengths,
)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of ``n_rows`` texts, in their original order.

    Attributes:
        row: the index of the text that each word belongs to.
        code: each word's index into ``distinct``.
        distinct: the dictionary of unique words, so that string operations run only once per unique word.
    """

    n_rows: int
    row: np.ndarray
    code: np.ndarray
    distinct: pa.Array

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace (space and U+0009 to U+000D), dropping empty strings."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        row_idx = np.repeat(np.arange(len(texts)), value_lengths(word_lists))
        codes = encoded.indices.to_numpy()
        is_nonempty = (value_lengths(encoded.dictionary) > 0)[codes]
        return cls(
            len(texts), row_idx[is_nonempty], codes[is_nonempty], encoded.dictionary
        )

    @classmethod
    def cut(
        cls, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> Words:
        """Split the output of ``flatten_strings`` before each byte flagged in ``is_word_start``, keeping all bytes."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        encoded = (
            make_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        row_idx = np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.searchsorted(word_offsets, offsets))
        )
        return cls(
            len(offsets) - 1, row_idx, encoded.indices.to_numpy(), encoded.dictionary
        )

    def offsets(self) -> np.ndarray:
        """Return the offset of each text's first word, followed by the total word count."""
        return np.searchsorted(self.row, np.arange(self.n_rows + 1))

    def spelled_with(self, ids_by_code: pa.ListArray) -> pa.ListArray:
        """Look up the ids of each word and concatenate them into one list per text."""
        ids_per_word = ids_by_code.take(self.code)
        return make_list_array(
            ids_per_word.flatten(),
            sizes_to_offsets(value_lengths(ids_per_word))[self.offsets()],
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across tasks."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))
