"""Groups of similar token sets, dictionary-encoded as the union of their tokens and each member's indices into it."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickvol.llm.arrays import (
    flatten_strings,
    find_sorted,
    sizes_to_offsets,
    value_lengths,
)
from tickvol.llm.components import star_edges

_COLUMNS_PER_PRODUCT = 8192


class TokenSets(NamedTuple):
    """Token sets for a batch of documents. Tokens unique to one document are omitted but still count in ``sizes``."""

    doc_ids: np.ndarray
    sizes: np.ndarray
    row: np.ndarray
    tokens: np.ndarray


class TokenGroup(NamedTuple):
    """A group of token sets in which ``members.tokens`` holds indices into the sorted ``union``."""

    union: np.ndarray
    members: TokenSets

    @classmethod
    def of(cls, token_sets: TokenSets) -> TokenGroup:
        union, indices = np.unique(token_sets.tokens, return_inverse=True)
        return cls(union, token_sets._replace(tokens=indices))

    def links(
        self, queries: TokenSets, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return enough edges to connect each query to every member that meets the Jaccard ``threshold``.

        A query's overlap with the union is an upper bound on its overlap with any member. Queries that cannot
        reach the threshold under that bound are pruned before the comparison with individual members.
        """
        mask, indices = find_sorted(self.union, queries.tokens)
        max_overlap = np.bincount(queries.row[mask], minlength=len(queries.sizes))
        min_union_size = queries.sizes + np.maximum(
            self.members.sizes.min() - max_overlap, 0
        )
        mask &= _meets_jaccard_threshold(max_overlap, min_union_size, threshold)[
            queries.row
        ]
        if not mask.any():
            return queries.doc_ids[:0], queries.doc_ids[:0]
        overlap = self._overlaps(
            queries._replace(row=queries.row[mask], tokens=indices[mask])
        )
        query_idx, member_idx = np.nonzero(
            _meets_jaccard_threshold(
                overlap,
                queries.sizes[:, None] + self.members.sizes - overlap,
                threshold,
            )
        )
        return star_edges(queries.doc_ids[query_idx], self.members.doc_ids[member_idx])

    def _overlaps(self, queries: TokenSets) -> np.ndarray:
        overlap = np.zeros((len(queries.sizes), len(self.members.sizes)), np.int64)
        for start in range(0, len(self.union), _COLUMNS_PER_PRODUCT):
            stop = min(start + _COLUMNS_PER_PRODUCT, len(self.union))
            overlap += (
                _build_incidence_matrix(queries, start, stop)
                @ _build_incidence_matrix(self.members, start, stop).T
            ).astype(np.int64)
        return overlap


def read_token_sets(column: pa.ListArray) -> Iterator[TokenSets]:
    """Yield one ``TokenSets`` per list of ``doc_id, size, tokens`` structs. Tokens are packed 64-bit integers."""
    doc_ids, sizes, packed = column.flatten().flatten()
    doc_ids, sizes, (data, offsets) = (
        doc_ids.to_numpy(),
        sizes.to_numpy(),
        flatten_strings(packed),
    )
    tokens = data.view(np.int64)
    offsets = offsets // 8
    list_offsets = sizes_to_offsets(value_lengths(column))
    for start, stop in zip(list_offsets[:-1], list_offsets[1:]):
        row_idx = np.repeat(np.arange(stop - start), np.diff(offsets[start : stop + 1]))
        yield TokenSets(
            doc_ids[start:stop],
            sizes[start:stop],
            row_idx,
            tokens[offsets[start] : offsets[stop]],
        )


def _meets_jaccard_threshold(
    overlap: np.ndarray, union_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return overlap * threshold.denominator >= union_size * threshold.numerator


def _build_incidence_matrix(token_sets: TokenSets, start: int, stop: int) -> np.ndarray:
    in_range = (token_sets.tokens >= start) & (token_sets.tokens < stop)
    matrix = np.zeros((len(token_sets.sizes), stop - start), np.float32)
    matrix[token_sets.row[in_range], token_sets.tokens[in_range] - start] = 1
    return matrix
