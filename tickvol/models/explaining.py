"""Tree model explainability: per-round row sampling, node statistics and feature contributions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvol.functions.metrics import weighted_mean
from tickvol.functions.numeric import stable_sum
from tickvol.models.binning import feature_column
from tickvol.models.params import BoostingParams
from tickvol.models.sampling import RoundSample, sampling_key
from tickvol.models.scoring import ensemble_predictions, feature_struct
from tickvol.models.trees import (
    Columns,
    Node,
    Tree,
    TreeModel,
    to_feature_columns,
    rescale,
    walk,
)
from tickvol.operators.features import BOOK_FEATURES
from tickvol.operators.membership import TRAIN_MASK, Splits
from tickvol.operators.slicing import with_count_below
from tickvol.sources.schemas import BUCKET
from tickvol.workspace import ship_library, create_small_df

_NODES_SCHEMA = """fold int, tree_no int, node_no int, feature string, threshold double, leaf_value double,
    default_left boolean, categories array<string>"""


def with_base_score_tree(model: TreeModel, base_score: float) -> TreeModel:
    """Return an equivalent model with the base score moved from tree 1 into a single-leaf tree 0."""
    tree = rescale(model.trees[1], 1, -base_score)
    return TreeModel(
        model.features,
        {0: {1: Node(leaf_value=base_score)}, **model.trees, 1: tree},
        model.categorical,
    )


def with_round_assignments(
    df: DataFrame,
    is_training: Column,
    model: TreeModel,
    base_score: float,
    params: BoostingParams,
    seed: int,
) -> DataFrame:
    """Add two array columns with an entry per round: ``drawn`` (whether the bucket was sampled) and ``leaves``.

    ``model`` must include every round fitted from ``base_score``. Sampling is hash-based, so it is recomputed here.
    """
    if params.boosting != "gbdt":
        raise ValueError(
            f"the rounds of {params.boosting} cannot be told from its finished model"
        )
    staged_model = with_base_score_tree(model, base_score)

    @F.pandas_udf("drawn array<boolean>, leaves array<int>")
    def replay(
        features: pd.DataFrame, key: pd.Series, target: pd.Series, train_mask: pd.Series
    ) -> pd.DataFrame:
        columns = to_feature_columns(features)
        sample_masks = []
        for round_no, prev_pred in zip(
            model.trees, staged_model.staged_predictions(columns)
        ):
            multiplier = RoundSample(params, seed, round_no).emphasis(
                key.to_numpy(), target.to_numpy() - prev_pred
            )
            sample_masks.append(train_mask.to_numpy() & (multiplier > 0))
        return pd.DataFrame(
            {
                "drawn": list(np.column_stack(sample_masks)),
                "leaves": list(model.leaves(columns)),
            }
        )

    rounds_df = df.withColumn(
        "_rounds",
        replay(feature_struct([model]), sampling_key(BUCKET), "target", is_training),
    )
    return rounds_df.select(*df.columns, "_rounds.*")


def node_statistics(splits: Splits, models: Sequence[TreeModel]) -> DataFrame:
    """Return every node of each split's model, with statistics for the training rows that reach it.

    ``node_weight`` is their total weight and ``residual_sum`` is their weighted residual sum before that tree.
    Each task pre-aggregates its partition and emits only one row per node.
    """
    spark = splits.rows.sparkSession
    first_model = models[0]
    ship_library(spark)
    features = (
        feature_column(name, name in first_model.categorical)
        for name in first_model.features
    )
    train_df = splits.rows.select(*features, "target", "weight", TRAIN_MASK)
    nodes = [
        (fold, *node, categories and sorted(categories, key=repr))
        for fold, model in enumerate(models)
        for *node, categories in model.nodes()
    ]

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(nodes), 2))
        for batch in batches:
            train_pdfs = (
                batch[(batch[TRAIN_MASK] & 1 << fold) > 0]
                for fold in range(len(models))
            )
            sums += [
                stats
                for pdf, model in zip(train_pdfs, models)
                for stats in _node_sums(pdf, model)
            ]
        yield pd.DataFrame([(*node[:3], *stats) for node, stats in zip(nodes, sums)])

    partials_df = train_df.mapInPandas(
        aggregate_partition,
        "fold int, tree_no int, node_no int, weight double, residual double",
    )
    totals_df = partials_df.groupBy("fold", "tree_no", "node_no").agg(
        F.sum("weight").cast("bigint").alias("node_weight"),
        stable_sum("residual").alias("residual_sum"),
    )
    return create_small_df(spark, nodes, _NODES_SCHEMA).join(
        totals_df, ["fold", "tree_no", "node_no"]
    )


def prediction_contributions(
    df: DataFrame, background: DataFrame, models: Sequence[TreeModel]
) -> DataFrame:
    """Add the models' mean ``prediction``, decomposed into ``base_value`` and the book features' Shapley values.

    Shapley values need the mean prediction over the stored, weighted ``background`` with one feature fixed at its
    value in ``df``. Trees only compare the other feature to thresholds, so the fraction of background weight below
    each threshold gives the exact mean without joining the two tables.
    """
    ship_library(df.sparkSession)
    [base_value] = (
        ensemble_predictions(background, models)
        .agg(weighted_mean("target", "weight"))
        .first()
    )
    trees = [tree for model in models for tree in model.trees.values()]
    fractions = {
        name: _left_weight_fractions(background, name, trees) for name in BOOK_FEATURES
    }

    @F.pandas_udf("prediction double, given_vol double, given_vol2 double")
    def compute_mean_outputs(vol: pd.Series, vol2: pd.Series) -> pd.DataFrame:
        columns = {"vol": vol.to_numpy(), "vol2": vol2.to_numpy()}
        marginals_by_output = {
            "prediction": {},
            "given_vol": {"vol2": fractions["vol2"]},
            "given_vol2": {"vol": fractions["vol"]},
        }
        sums = {
            name: sum(
                (_mean_output(tree, columns, marginals) for tree in trees),
                np.zeros(len(vol)),
            )
            for name, marginals in marginals_by_output.items()
        }
        return pd.DataFrame(sums) / len(models)

    scored_df = df.withColumns(
        {"mean": compute_mean_outputs(*BOOK_FEATURES), "base_value": F.lit(base_value)}
    )
    return scored_df.selectExpr(
        *df.columns,
        "mean.prediction",
        "base_value",
        "(mean.given_vol - base_value + mean.prediction - mean.given_vol2) / 2 AS vol_part",
        "(mean.given_vol2 - base_value + mean.prediction - mean.given_vol) / 2 AS vol2_part",
    )


def _node_sums(pdf: pd.DataFrame, model: TreeModel) -> Iterator[np.ndarray]:
    columns = to_feature_columns(pdf[list(model.features)])
    weight = pdf["weight"].to_numpy(float)
    residual = pdf["target"].to_numpy()
    for tree in model.trees.values():
        rows_by_node = {1: np.arange(len(pdf))}
        terms = np.stack([weight, weight * residual])
        for node_no in sorted(tree):
            rows = rows_by_node.pop(node_no)
            node = tree[node_no]
            yield terms[:, rows].sum(axis=1)
            if node.feature:
                goes_right = node.sends_right(columns[node.feature][rows])
                rows_by_node |= {
                    2 * node_no: rows[~goes_right],
                    2 * node_no + 1: rows[goes_right],
                }
        residual = residual - walk(tree, columns)


def _is_valid_split(node: Node) -> bool:
    return (
        node.feature in BOOK_FEATURES
        and node.threshold is not None
        and np.isfinite(node.threshold)
    )


def _left_weight_fractions(
    background: DataFrame, feature: str, trees: Sequence[Tree]
) -> dict[float, float]:
    """Map each split threshold on ``feature`` to the fraction of background weight that goes left."""
    splits = (node for tree in trees for node in tree.values() if _is_valid_split(node))
    thresholds = sorted({node.threshold for node in splits if node.feature == feature})
    binned = (
        with_count_below(background, "bin", F.col(feature), thresholds)
        .groupBy("bin")
        .sum("weight")
        .toArrow()
    )
    cumulative_weight = np.bincount(
        binned[0].to_numpy(), binned[1].to_numpy(), len(thresholds) + 1
    ).cumsum()
    return dict(zip(thresholds, (cumulative_weight / cumulative_weight[-1]).tolist()))


def _mean_output(
    tree: Tree,
    columns: Columns,
    marginals: Mapping[str, dict],
    node_no: int = 1,
    low: float = 0.0,
    high: float = 1.0,
) -> np.ndarray | float:
    """Return a subtree's contribution to the mean output when background quantiles ``low`` to ``high`` reach it."""
    node = tree.get(node_no, Node())
    if not _is_valid_split(node):
        return walk(tree, columns, node_no) * (high - low)
    left, right = 2 * node_no, 2 * node_no + 1
    if node.feature in marginals:
        cut = min(max(marginals[node.feature][node.threshold], low), high)
        return sum(
            _mean_output(tree, columns, marginals, *branch)
            for branch in ((left, low, cut), (right, cut, high))
        )
    child_outputs = (
        _mean_output(tree, columns, marginals, child, low, high)
        for child in (right, left)
    )
    return np.where(columns[node.feature] > node.threshold, *child_outputs)
