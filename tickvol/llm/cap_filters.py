"""Locality-sensitive spherical-cap filters built from a random product code.

A filter is a direction, and a unit vector passes it if their inner product meets a threshold. The directions are
all concatenations of one codeword from each of a few random codebooks. This gives a very large number of filters,
but those a vector passes can be enumerated without scanning the rest (Becker, Ducas, Gama and Laarhoven, "New
directions in nearest neighbor searching with applications to lattice sieving", 2016).

Real embeddings are anisotropic: they share a common direction and would all pass the few filters near it. Vectors
are therefore centred before scoring, which spreads them in all directions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from tickvol.llm.arrays import first_indices_and_counts, positions_in_runs

# Candidate shapes as (number of codebooks, codewords per codebook), in order of increasing selectivity.
_CODEBOOK_SHAPES = (
    (2, 8),
    (2, 32),
    (2, 128),
    (2, 512),
    (2, 2048),
    (2, 8192),
    (2, 32768),
    (3, 2048),
    (3, 8192),
)
# Limit the total number of codebook elements because the code is broadcast.
MAX_CODE_ELEMENTS = 1 << 23
TRIAL_PAIRS = 2048
_FIRST_LOOK, _COSTED_VECTORS = 8, 256
# Number of codewords per codebook to search for a pair's best shared filter.
_TOP_CODEWORDS = 16
_VECTORS_PER_BATCH = 64
# Costs of checking a false-positive candidate and of scoring a codeword, relative to enumerating one filter.
_CANDIDATE_COST, _WORD_COST = 5, 0.005
_MAX_FILTERS_PER_VECTOR = 2000
# Vectors are treated as uniformly distributed if the norm of their centre is below this value.
_MIN_OFFSET = 0.25


@dataclass(frozen=True)
class ProductCode:
    """A product code in which ``books[b][w]`` is codeword w of codebook b and ``level`` is the filter threshold.

    The codebooks lie in orthogonal subspaces, so summing one codeword from each gives a unit vector.
    """

    books: np.ndarray
    level: float
    centre: np.ndarray | float = 0.0

    def scores(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Centre and renormalize the unit vectors, and return their inner products with each codebook's codewords."""
        directions = normalize_rows(vectors - self.centre)
        return [directions @ codebook.T for codebook in self.books]

    def best(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the nearest filter for each unit vector."""
        codewords = [score.argmax(axis=1) for score in self.scores(vectors)]
        return np.ravel_multi_index(codewords, (self.books.shape[1],) * len(codewords))

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and filter ids for the filters each vector passes, always including its nearest."""
        offsets = range(0, len(vectors), _VECTORS_PER_BATCH)
        batches = [
            self._decode(vectors[start : start + _VECTORS_PER_BATCH])
            for start in offsets
        ]
        rows = [start + batch_rows for start, (batch_rows, _) in zip(offsets, batches)]
        return np.concatenate(rows), np.concatenate([filters for _, filters in batches])

    def _decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Extend partial filters one codebook at a time, pruning codewords whose gap to the best exceeds the slack."""
        scores = self.scores(vectors)
        max_scores = [score.max(axis=1) for score in scores]
        slack = total_slack = np.maximum(sum(max_scores) - self.level, 0)
        rows, filters = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        for score, max_score in zip(scores, max_scores):
            vector_idx, codeword_idx = np.divmod(
                np.flatnonzero(score >= (max_score - total_slack)[:, None]),
                score.shape[1],
            )
            gaps = max_score[vector_idx] - score[vector_idx, codeword_idx]
            # Score gaps are below 4, so giving each vector a key range of width 4 lets one search cover all vectors.
            order = np.argsort(sort_keys := 4 * vector_idx + gaps)
            starts = np.searchsorted(sort_keys[order], 4 * rows)
            n_matches = (
                np.searchsorted(
                    sort_keys[order], 4 * rows + slack.clip(0), side="right"
                )
                - starts
            )
            rows, filters, slack, starts = (
                np.repeat(column, n_matches)
                for column in (rows, filters, slack, starts)
            )
            selected = order[starts + positions_in_runs(n_matches)]
            filters, slack = (
                filters * score.shape[1] + codeword_idx[selected],
                slack - gaps[selected],
            )
        return rows, filters


def design_code(
    dimension: int,
    n_vectors: int,
    min_cosine: float,
    recall: float,
    seed: int,
    sample: np.ndarray | None = None,
) -> ProductCode:
    """Return the lowest-cost code for ``n_vectors`` with collision probability ``recall`` at exactly ``min_cosine``.

    A larger code enumerates more filters per vector but yields fewer false positives. Both are estimated from the
    unit vectors in ``sample``, falling back to random ones. Without centring, a randomly rotated code gives all pairs
    at a given angle the same collision probability. With centring, the probability is measured on pairs formed by
    rotating each sampled vector towards another. This approximates the worst-case separation after centring.
    """
    rng = np.random.default_rng([seed, dimension])
    anchors, targets = normalize_rows(
        rng.standard_normal((2 * TRIAL_PAIRS, dimension))
    ).reshape(2, TRIAL_PAIRS, -1)
    cost_sample, centre = anchors, 0.0
    if sample is not None and len(sample) >= _COSTED_VECTORS:
        # The median is robust to clusters of near-duplicates. The centre must stay inside the unit sphere.
        cost_sample = sample
        median = np.median(sample, axis=0)
        if (offset := np.linalg.norm(median)) >= _MIN_OFFSET:
            anchors, sampled_targets = (
                rng.choice(sample, TRIAL_PAIRS) for _ in range(2)
            )
            centre = median / max(1, 1.01 * offset)
            targets = sampled_targets + 1e-6 * targets
    neighbours = _rotate_towards(anchors, targets, min_cosine)

    best_code, best_cost = None, math.inf
    shapes = [
        shape
        for shape in _CODEBOOK_SHAPES
        if 2 * shape[0] <= dimension <= MAX_CODE_ELEMENTS // math.prod(shape)
    ]
    for n_codebooks, n_codewords in shapes or [(1, 32)]:
        code = ProductCode(
            _random_codebooks(rng, dimension, n_codebooks, n_codewords), 1.0, centre
        )
        code = replace(
            code,
            level=float(
                np.quantile(
                    _collision_thresholds(code, anchors, neighbours), 1 - recall
                )
            ),
        )
        if (
            _estimate_filters_per_vector(code, cost_sample[:_FIRST_LOOK])
            > _MAX_FILTERS_PER_VECTOR
        ):
            break
        decode_cost = (
            _estimate_filters_per_vector(code, cost_sample[:_COSTED_VECTORS])
            + _WORD_COST * n_codebooks * n_codewords
        )
        cost = decode_cost + _CANDIDATE_COST * n_vectors * _estimate_shared_filters(
            code, cost_sample[:_COSTED_VECTORS]
        )
        if cost < best_cost:
            best_code, best_cost = code, cost
        if 1.5 * decode_cost > best_cost:
            break
    return best_code


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, avoiding overflow and underflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _random_codebooks(
    rng: np.random.Generator, dimension: int, n_codebooks: int, n_codewords: int
) -> np.ndarray:
    subspaces = np.array_split(
        np.linalg.qr(rng.standard_normal((dimension, dimension)))[0], n_codebooks
    )
    codebooks = [
        normalize_rows(rng.standard_normal((n_codewords, len(basis)))) @ basis
        for basis in subspaces
    ]
    return np.array(codebooks) / math.sqrt(n_codebooks)


def _rotate_towards(
    vectors: np.ndarray, targets: np.ndarray, cosine: float
) -> np.ndarray:
    """Rotate each unit vector towards its target until its cosine similarity to the original equals ``cosine``."""
    if vectors.shape[1] == 1:
        return vectors
    orthogonal = normalize_rows(
        targets - vectors * (targets * vectors).sum(axis=1, keepdims=True)
    )
    return normalize_rows(cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal)


def _collision_thresholds(
    code: ProductCode, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Estimate the highest threshold at which each pair shares a filter. This may be a slight underestimate."""
    thresholds = []
    top_k = min(_TOP_CODEWORDS, code.books.shape[1])
    for start in range(0, len(left), _VECTORS_PER_BATCH):
        pairs = [side[start : start + _VECTORS_PER_BATCH] for side in (left, right)]
        totals = np.zeros((2, len(pairs[0]), 1))
        for left_scores, right_scores in zip(*map(code.scores, pairs)):
            top_indices = np.argpartition(left_scores + right_scores, -top_k)[
                :, -top_k:
            ]
            scores = np.array(
                [
                    np.take_along_axis(side, top_indices, axis=1)
                    for side in (left_scores, right_scores)
                ]
            )
            totals = (totals[..., None] + scores[:, :, None]).reshape(
                2, len(left_scores), -1
            )
        thresholds.append(totals.min(axis=0).max(axis=1))
    return np.concatenate(thresholds)


def _estimate_filters_per_vector(code: ProductCode, vectors: np.ndarray) -> float:
    """Return the mean number of filters passed per unit vector."""
    return len(code.decode(vectors)[0]) / len(vectors)


def _estimate_shared_filters(code: ProductCode, vectors: np.ndarray) -> float:
    """Estimate the number of filters shared by two unit vectors.

    The median discounts dense clusters, which are reduced to a few cells before the join.
    """
    rows, filters = code.decode(vectors)
    uniform_estimate = (len(rows) / len(vectors)) ** 2 / code.books.shape[1] ** len(
        code.books
    )
    return max(
        np.median(np.bincount(rows, first_indices_and_counts(filters)[1] - 1))
        / (len(vectors) - 1),
        uniform_estimate,
    )
