"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

The update rule follows McMahan et al., "Ad click prediction: a view from the trenches" (2013). Each feature has
its own learning rate, and its weight is exactly zero until its accumulated gradient exceeds the L1 penalty. The
model is sparse, so features can use 64-bit hashes to avoid collisions and it is still small enough to broadcast.

Toxicity usually comes from a few words among thousands of neutral ones, so features are scaled by their association
with the toxic class instead of being binary, similar to Wang and Manning, "Baselines and bigrams" (2012). Shards of
the training sample are trained in parallel from a shared state, and their states are averaged. Associations are
computed over the whole sample, and only regularization limits the number of weights.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.functions.numeric import ColumnOrName
from tickvol.llm.arrays import (
    HASH_BASE,
    make_binary_array,
    flatten_strings,
    find_sorted,
    is_first_in_row,
    make_list_array,
    mix64,
    is_run_start,
)
from tickvol.llm.parcels import pack_lists, unpack_lists
from tickvol.llm.tasks import (
    Columns,
    chunked_udf,
    map_batches,
    map_groups,
    sanitize_text,
    materialize,
)
from tickvol.llm.training_sample import build_training_sample
from tickvol.llm.words import Words, hash_strings
from tickvol.workspace import scratch_scope

# Characters trimmed from both ends of a word.
_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…–—"
# Prior log-odds. Negative, so that texts default to non-toxic.
_PRIOR_MARGIN = -3.0
# Smoothing pseudo-count: each feature is treated as occurring in this many extra texts of average toxicity.
_PRIOR_TEXTS = 4
# Values of single-word and multi-word features that occur only in toxic texts.
_WORD_VALUE, _PHRASE_VALUE = 4.0, 1.2
# Flags in the low bits of a feature hash: one marks multi-word features, the other is reserved for the text's label.
_IS_PHRASE, _IS_TOXIC = np.uint64(2), np.uint64(1)
# State deltas are quantized to multiples of this, so their sum does not depend on aggregation order.
_STATE_UNIT = 2.0**-32


@dataclass(frozen=True)
class FtrlParams:
    """Hyperparameters for feature extraction and training.

    Attributes:
        stem_chars: lengths of the word prefixes added as features, so that inflected forms share weights.
        longest_ngram: maximum number of adjacent words in an n-gram.
        longest_skip: maximum number of words skipped between the two words of a skip-gram.
        alpha, beta: a feature's learning rate is ``alpha / (beta + sqrt(sum of its squared gradients))``.
        l1, l2: regularization strengths.
        mixes, epochs: shard states are averaged ``mixes`` times, each time after ``epochs`` passes.
        max_rows, max_bytes: limits on the training sample's document count and approximate text size.
        shard_bytes: bytes of text per training task.
    """

    stem_chars: tuple[int, ...] = (4, 6)
    longest_ngram: int = 2
    longest_skip: int = 2
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.01
    mixes: int = 4
    epochs: int = 3
    max_rows: int = 20_000
    max_bytes: int = 256 << 20
    shard_bytes: int = 4 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. ``features`` holds the sorted hashes of the features with non-zero weights."""

    params: FtrlParams
    intercept: float
    features: np.ndarray
    weights: np.ndarray

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the whole text is toxic. Null or empty text is scored by the intercept alone."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return chunked_udf(
            lambda texts: pa.array(broadcast_model.value.probabilities(texts)), "double"
        )(sanitize_text(text))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        row_idx, feature_idx = _match_features(texts, self.features, self.params)
        return 0.5 + 0.5 * np.tanh(
            (
                self.intercept
                + np.bincount(row_idx, self.weights[feature_idx], len(texts))
            )
            / 2
        )


def train_toxicity(
    documents: DataFrame, labels: DataFrame, params: FtrlParams = FtrlParams()
) -> ToxicityModel:
    """Train a model on the ``doc_id, text`` documents that ``labels`` marks as ``toxic`` (1) or not (0).

    Null labels, ids and texts are skipped, and examples are deduplicated. With no examples, the model gives
    every text the same low score.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
    )
    with scratch_scope(documents.sparkSession):
        return _train(
            build_training_sample(
                documents,
                binary_labels,
                params.max_rows,
                params.shard_bytes,
                params.max_bytes,
            ),
            params,
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id, score, predicted`` per row, including null and duplicate ids. Other columns are ignored."""
    scored = documents.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return documents.where(model.score("text") < threshold)


def _train(sample: DataFrame, params: FtrlParams) -> ToxicityModel:
    shards = [shard for (shard,) in sample.select("shard").distinct().collect()]
    n_tasks = max(shards, default=0) + 1
    n_shards = max(len(shards), 1)
    features, values = _select_toxic_features(sample, params, n_tasks, n_shards)
    encode_fn = partial(_encode_examples, features=features, params=params)
    examples = materialize(
        _map_shards(
            sample, n_tasks, encode_fn, "labels array<int>, coordinates binary"
        ),
        "examples",
    )

    # Coordinate 0 is the intercept. The state's rows are the FTRL accumulators z and n.
    values = np.append(1.0, values)
    state = np.zeros((2, len(values)))
    for _ in range(params.mixes):
        train_fn = partial(_train_shards, state=state, values=values, params=params)
        deltas = map_batches(
            examples, train_fn, "coordinate bigint, z bigint, n bigint"
        ).groupBy("coordinate")
        updated_idx, *delta_sums = (
            materialize(
                deltas.agg(F.sum("z").alias("z"), F.sum("n").alias("n")), "changes"
            )
            .toArrow()
            .columns
        )
        state[:, updated_idx.to_numpy()] += (
            np.stack(delta_sums) * _STATE_UNIT / n_shards
        )
    intercept, weights = np.split(_compute_weights(*state, params) * values, [1])
    return ToxicityModel(
        params,
        _PRIOR_MARGIN + intercept.item(),
        features[weights != 0],
        weights[weights != 0],
    )


def _extract_features(
    texts: pa.Array, params: FtrlParams
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hashes for each feature type: words, stems, n-grams and skip-grams."""
    words = Words.split(texts)
    normalized_words = pc.utf8_trim(pc.utf8_lower(words.distinct), _PUNCTUATION)
    row_idx = words.row
    word_hashes = hash_strings(normalized_words)[words.code]
    hash_mask = ~(_IS_PHRASE | _IS_TOXIC)

    def extend_hashes(prefix_hashes: np.ndarray, distance: int) -> np.ndarray:
        return (
            prefix_hashes[: len(word_hashes[distance:])] * HASH_BASE
            + word_hashes[distance:]
        )

    def to_phrase_features(
        hashes: np.ndarray, distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        in_same_text = row_idx[distance:] == row_idx[: len(hashes)]
        return (
            row_idx[distance:][in_same_text],
            hashes[in_same_text] & hash_mask | _IS_PHRASE,
        )

    yield row_idx, word_hashes & hash_mask
    for length in params.stem_chars:
        stem_hashes = hash_strings(pc.utf8_slice_codeunits(normalized_words, 0, length))
        yield row_idx, (mix64(stem_hashes + np.uint64(length)) & hash_mask)[words.code]
    ngram_hashes = word_hashes
    skipgram_prefixes = mix64(word_hashes)
    for distance in range(1, params.longest_ngram):
        ngram_hashes = extend_hashes(ngram_hashes, distance)
        yield to_phrase_features(ngram_hashes, distance)
    for distance in range(2, params.longest_skip + 2):
        yield to_phrase_features(
            extend_hashes(skipgram_prefixes + np.uint64(distance), distance), distance
        )


def _match_features(
    texts: pa.Array, features: np.ndarray, params: FtrlParams
) -> tuple[np.ndarray, np.ndarray]:
    """Match texts against the sorted ``features`` and return sorted, distinct (row index, feature index) pairs."""
    # Almost no extracted features match, so prefilter on the top hash bits to skip most of the searches.
    shift = np.uint64(42)
    prefilter = np.zeros(1 << 22, bool)
    prefilter[features >> shift] = True
    matches = []
    for row_idx, hashes in _extract_features(texts, params):
        candidates = np.flatnonzero(prefilter[(hashes >> shift).view(np.int64)])
        found, feature_idx = find_sorted(features, hashes[candidates])
        matches.append(row_idx[candidates[found]] << 32 | feature_idx[found])
    pairs = np.sort(np.concatenate(matches))
    return np.divmod(pairs[is_run_start(pairs)], 1 << 32)


def _encode_examples(
    shard: pa.RecordBatch, features: np.ndarray, params: FtrlParams
) -> Columns:
    """Encode a shard as a single row holding its texts' labels and feature coordinates, in training order."""
    shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
    row_idx, feature_idx = _match_features(shard["text"], features, params)
    return [shard["label"].to_pylist()], [
        pack_lists(
            make_list_array(
                feature_idx + 1, np.searchsorted(row_idx, np.arange(len(shard) + 1))
            )
        )
    ]


def _map_shards(
    df: DataFrame, n_tasks: int, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    partitioned_df = df.withColumn("shard", F.col("shard").cast("int")).repartitionById(
        n_tasks, "shard"
    )
    return map_groups(partitioned_df, ["shard"], func, schema)


def _select_toxic_features(
    sample: DataFrame, params: FtrlParams, n_tasks: int, n_shards: int
) -> list[np.ndarray]:
    """Return the sorted features that occur in multiple texts and are associated with toxicity, and their values.

    All other features have the value 0. Features whose total gradient could never exceed the L1 penalty are also
    pruned, since their weights would stay at zero. The feature count is bounded by the sample's size in bytes.
    """
    emit_fn = partial(_emit_features, params=params, n_ranges=n_tasks)
    hash_ranges = _map_shards(sample, n_tasks, emit_fn, "shard int, marked binary")
    counts = materialize(
        _map_shards(
            hash_ranges,
            n_tasks,
            _count_features,
            "feature bigint, n_toxic int, n_texts int",
        ),
        "counts",
    )
    base_rate = counts.agg(F.sum("n_toxic") / (F.sum("n_texts") + 1)).first()[0] or 0.0

    association = (
        (F.col("n_toxic") - base_rate * F.col("n_texts"))
        / (F.col("n_texts") + _PRIOR_TEXTS)
        / (1 - base_rate)
    )
    value = (
        F.when(
            F.col("feature").bitwiseAND(int(_IS_PHRASE)) > 0, _PHRASE_VALUE
        ).otherwise(_WORD_VALUE)
        * association**2
    )
    # Each gradient is bounded by the feature value. Gradients from earlier mixing rounds are averaged over the shards.
    n_gradients = (
        F.expr("greatest(n_toxic, n_texts - n_toxic)")
        * params.epochs
        * (1 + (params.mixes - 1) / n_shards)
    )
    selected = (
        counts.where((association > 0) & (value * n_gradients > params.l1))
        .select("feature", value)
        .toArrow()
    )
    features = selected[0].to_numpy().view(np.uint64)
    return [
        column[np.argsort(features)] for column in (features, selected[1].to_numpy())
    ]


def _emit_features(shard: pa.RecordBatch, params: FtrlParams, n_ranges: int) -> Columns:
    """Emit each text's distinct feature hashes, tagged with the text's label and packed by hash range."""
    labels = shard["label"].to_numpy().astype(np.uint64)
    feature_batches = _extract_features(shard["text"], params)
    tagged_hashes = np.sort(
        np.concatenate(
            [
                (hashes | labels[row_idx])[is_first_in_row(row_idx, hashes)]
                for row_idx, hashes in feature_batches
            ]
        )
    )
    range_ids = (tagged_hashes >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
    return np.arange(n_ranges), make_binary_array(
        tagged_hashes,
        np.searchsorted(range_ids, np.arange(n_ranges + 1, dtype=np.uint64)),
    )


def _count_features(sent: pa.RecordBatch) -> Columns:
    tagged_hashes = np.sort(flatten_strings(sent["marked"])[0].view(np.uint64))
    features = tagged_hashes & ~_IS_TOXIC
    run_starts = np.flatnonzero(is_run_start(features))
    n_toxic = np.add.reduceat(tagged_hashes & _IS_TOXIC, run_starts)
    n_texts = np.diff(run_starts, append=len(tagged_hashes))
    return [
        column[n_texts > 1]
        for column in (features[run_starts].view(np.int64), n_toxic, n_texts)
    ]


def _compute_weights(z: np.ndarray, n: np.ndarray, params: FtrlParams) -> np.ndarray:
    return (np.clip(z, -params.l1, params.l1) - z) / (
        (params.beta + np.sqrt(n)) / params.alpha + params.l2
    )


def _train_shards(
    shards: pa.RecordBatch, state: np.ndarray, values: np.ndarray, params: FtrlParams
) -> Iterator[Columns]:
    for labels, coordinates in zip(*shards.to_pydict().values()):
        examples = [
            np.append(0, indices.values.to_numpy())
            for indices in unpack_lists(coordinates)
        ]
        yield _run_ftrl(list(zip(examples, labels)), state, values, params)


def _run_ftrl(
    examples: list[tuple], state: np.ndarray, values: np.ndarray, params: FtrlParams
) -> Columns:
    """Run online FTRL over one shard, starting from ``state``. Return the updated coordinates and quantized deltas."""
    z, n = new_state = state.copy()
    for active_idx, label in examples * params.epochs:
        old_n, inputs = n[active_idx], values[active_idx]
        weights = _compute_weights(z[active_idx], old_n, params)
        gradient = (
            0.5
            + 0.5 * math.tanh((_PRIOR_MARGIN + (weights * inputs).sum()) / 2)
            - label
        ) * inputs
        n[active_idx] = new_n = old_n + gradient**2
        z[active_idx] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / params.alpha * weights
        )
    deltas = np.rint((new_state - state) / _STATE_UNIT).astype(np.int64)
    updated_idx = np.flatnonzero(deltas.any(axis=0))
    return updated_idx, *deltas[:, updated_idx]
