"""Language identification using a string kernel.

The kernel counts the character n-grams, up to a maximum length, that two texts have in common, normalized so that
a text's kernel with itself is 1. A one-vs-rest ridge regression is fitted for each language. It is solved in the
span of a few landmark texts (the Nyström method), from sufficient statistics that Spark aggregates over the
training sample. Scoring takes one matrix product per batch of texts and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvol.functions.numeric import ColumnOrName
from tickvol.llm.arrays import make_struct_array
from tickvol.llm.tasks import (
    Columns,
    chunked_udf,
    map_batches,
    map_groups,
    sanitize_text,
)
from tickvol.llm.training_sample import build_training_sample

UNDETERMINED = "und"

_TEXTS_PER_PRODUCT = 32
# Fibonacci hashing multiplier (2^32 divided by the golden ratio), which spreads small values across the high bits.
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class KernelParams:
    """Training parameters.

    Attributes:
        longest_ngram: maximum n-gram length, in characters.
        hash_bits: n-grams are hashed into ``2 ** hash_bits`` features.
        n_landmarks: number of training texts that span the solution, split evenly across languages.
        ridge: L2 regularization strength.
        max_rows: maximum number of labelled documents to train on.
        shard_bytes: target amount of text aggregated by each task.
    """

    longest_ngram: int = 4
    hash_bits: int = 15
    n_landmarks: int = 256
    ridge: float = 0.01
    max_rows: int = 20_000
    shard_bytes: int = 8 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Trained language classifier.

    ``weights`` is the landmark basis times the coefficients, with a row per n-gram feature and a column per language.
    """

    params: KernelParams
    languages: list[str]
    weights: np.ndarray

    def predict(self, text: ColumnOrName) -> Column:
        """A struct of ``lang_pred`` and ``score``, that language's regression value held between 0 and 1."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return chunked_udf(
            lambda texts: broadcast_model.value.classify(texts),
            "lang_pred string, score double",
        )(sanitize_text(text))

    def classify(self, texts: pa.Array) -> pa.StructArray:
        scores = _kernel_product(texts, self.weights, self.params)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return make_struct_array(
            lang_pred=pc.if_else(
                has_letter,
                pa.array(self.languages).take(scores.argmax(axis=1)),
                UNDETERMINED,
            ),
            score=pc.if_else(has_letter, scores.max(axis=1).clip(0, 1), 0.0),
        )


def train_language_id(
    documents: DataFrame, params: KernelParams = KernelParams()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``; ``doc_id`` is only used for sampling.

    Rows with a null in any of the three columns are skipped, and examples are deduplicated. With no training
    examples, the model predicts ``und`` for every text.
    """
    labels = documents.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = build_training_sample(
        documents, labels, params.max_rows, params.shard_bytes
    )
    languages = sorted(row.label for row in sample.select("label").distinct().collect())
    if not languages:
        return LanguageModel(
            params, [UNDETERMINED], np.zeros((1 << params.hash_bits, 1), np.float32)
        )

    landmarks = _select_landmarks(
        sample, max(params.n_landmarks, len(languages)), params
    )
    sum_shard = partial(
        _shard_sums, landmarks=landmarks, languages=languages, params=params
    )
    partial_sums = (
        map_groups(sample, ["shard"], sum_shard, "shard bigint, sums binary")
        .orderBy("shard")
        .toLocalIterator()
    )
    sums = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(
        len(landmarks), -1
    )

    basis = _build_basis(landmarks, params)
    normal_matrix = sums[:, : len(landmarks)] + params.ridge * (basis.T @ basis)
    coefficients = np.linalg.lstsq(
        normal_matrix, sums[:, len(landmarks) :], rcond=1e-12
    )[0]
    return LanguageModel(
        params, languages, _quantize_weights(basis @ coefficients.astype(np.float32))
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for every input row, including null ids and duplicates.

    Null texts and texts with no letters get ``und`` with score 0. Ties go to the language whose name sorts first.
    Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    return documents.select("doc_id", model.predict("text").alias("found")).select(
        "doc_id", "found.*"
    )


def _iter_presence_matrices(
    texts: pa.Array, params: KernelParams
) -> Iterator[np.ndarray]:
    """Yield a boolean matrix of hashed, case-insensitive n-gram features for each chunk of texts."""
    shift = np.uint32(32 - params.hash_bits)
    for start in range(0, len(texts), _TEXTS_PER_PRODUCT):
        chunk = texts[start : start + _TEXTS_PER_PRODUCT].to_pylist()
        presence = np.zeros((len(chunk), 1 << params.hash_bits), bool)
        for features, text in zip(presence, chunk):
            code_points = np.frombuffer(
                f" {text.lower()} ".encode("utf-32-le"), np.uint32
            )
            hashes = np.ones(len(code_points) + 1, np.uint32)
            for n in range(params.longest_ngram):
                hashes = (hashes[:-1] ^ code_points[n:]) * _HASH_FACTOR
                features[(hashes >> shift).astype(np.intp)] = True
        yield presence


def _kernel_product(
    texts: pa.Array, matrix: np.ndarray, params: KernelParams
) -> np.ndarray:
    """Multiply the texts' L2-normalized presence vectors by ``matrix``."""
    return np.concatenate(
        [
            presence.astype(np.float32)
            @ matrix
            / np.sqrt([[np.count_nonzero(row)] for row in presence])
            for presence in _iter_presence_matrices(texts, params)
        ]
    )


def _select_landmarks(
    sample: DataFrame, n_landmarks: int, params: KernelParams
) -> list[bytes]:
    """Select landmarks round-robin across languages and return their bit-packed presence vectors."""
    rank_in_label = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    landmark_keys = (
        sample.select("label", "draw")
        .withColumn("turn", rank_in_label)
        .orderBy("turn", "label")
        .limit(n_landmarks)
    )

    def pack_presence_bits(batch: pa.RecordBatch) -> Iterator[Columns]:
        for presence in _iter_presence_matrices(batch["text"], params):
            yield [[row.tobytes() for row in np.packbits(presence, axis=1)]]

    landmark_docs = sample.join(F.broadcast(landmark_keys), ["label", "draw"])
    return sorted(
        {
            bytes(row.bits)
            for row in map_batches(
                landmark_docs, pack_presence_bits, "bits binary"
            ).collect()
        }
    )


def _build_basis(landmarks: list[bytes], params: KernelParams) -> np.ndarray:
    """Return the landmarks' L2-normalized presence vectors, one per column."""
    bits = np.unpackbits(np.frombuffer(b"".join(landmarks), np.uint8)).reshape(
        -1, 1 << params.hash_bits
    )
    return (bits / np.sqrt(bits.sum(axis=1, keepdims=True), dtype=np.float32)).T


def _shard_sums(
    shard: pa.RecordBatch,
    landmarks: list[bytes],
    languages: list[str],
    params: KernelParams,
) -> Columns:
    """Compute [K'K, K'Y], where K is the shard's kernel matrix against the landmarks and Y its one-hot labels."""
    shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
    kernel = _kernel_product(shard["text"], _build_basis(landmarks, params), params)
    targets = np.eye(len(languages))[
        pc.index_in(shard["label"], pa.array(languages)).to_numpy()
    ]
    return shard["shard"][:1], [(kernel.T @ np.hstack([kernel, targets])).tobytes()]


def _quantize_weights(weights: np.ndarray) -> np.ndarray:
    """Quantize weights so that float32 sums are exact, making scores independent of batching."""
    step = 2.0 ** (np.ceil(np.log2(np.abs(weights).sum(axis=0).max() + 1)) - 23)
    return (np.rint(weights / step) * step).astype(np.float32)
