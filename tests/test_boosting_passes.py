"""Test the compute and data transfer costs of boosting passes, and that optimizations do not change the fits."""

import math
import pickle
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from tickvol.functions import metrics
from tickvol.jobs import boosted
from tickvol.jobs.runs import TrainingInputs
from tickvol.models.binning import Bins
from tickvol.models.coded_trees import EncodedTree
from tickvol.models.error_sums import compute_error_sums, errors_from_sums
from tickvol.models.hooks import METRICS
from tickvol.models.params import BoostingParams
from tickvol.models.row_blocks import RowBlocks
from tickvol.models.row_boosting import RowBooster
from tickvol.models.trees import EncodedColumn, Node, walk
from tickvol.operators.membership import Splits
from tickvol.operators.training import WIDE_FEATURES
from tickvol.plans.dataset import Dataset
from tickvol.workspace import create_small_df


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Write a synthetic bucket table with ten features, two of them informative, and return its path."""
    path = str(tmp_path_factory.mktemp("passes") / "buckets")
    keys = [
        "id % 7 AS stock_id",
        "id div 7 AS time_id",
        "1 + id % 5 AS weight",
        "id div 7 % 3 AS fold",
    ]
    features = [
        f"hash(id, {salt}) / pow(2, 31) AS {name}"
        for salt, name in enumerate(WIDE_FEATURES)
    ]
    target = "5 + vol + sin(3 * vol2) + hash(id) / pow(2, 32) AS target"
    spark.range(0, 2000, 1, 2).selectExpr(*keys, *features, target).write.parquet(path)
    return path


@pytest.fixture(scope="module")
def folds(spark, table):
    return Splits.of_folds(spark.read.parquet(table), 3)


@pytest.fixture(scope="module")
def booster(folds):
    return RowBooster(folds, WIDE_FEATURES, 7, "mae", block_bytes=100_000)


def test_builtin_metrics_do_not_require_predictions_df(folds, booster, monkeypatch):
    trials = [BoostingParams(max_depth=2, n_estimators=6, patience=2)]
    [expected] = RowBooster(folds, WIDE_FEATURES, 7, metrics.mae).fit(trials)
    monkeypatch.delattr(RowBlocks, "predictions")
    monkeypatch.setattr("tickvol.models.row_boosting.BATCH_ROWS", 300)
    assert booster.fit(trials) == [expected]


@pytest.mark.parametrize(
    "rows",
    [
        [(0.003, 0.004, 2), (-7.5, 1e6, 1), (0, 0, 5)],
        [(0, 0.1, 1), (2, 3, 4)],
        [(0, 0, 1), (0, 0, 2)],
    ],
)
def test_numpy_metrics_match_spark_aggregates(spark, rows):
    metric_names = list(METRICS)
    scored_df = create_small_df(
        spark, rows, "label double, prediction double, weight double"
    )
    expected = (
        scored_df.agg(*metrics.measures(metric_names, *scored_df.columns))
        .first()
        .asDict()
    )
    partial_sums = (
        compute_error_sums(metric_names, *batch.T)
        for batch in np.split(np.array(rows, float), [0, 1])
    )
    assert errors_from_sums(metric_names, sum(partial_sums)) == expected


def test_encoded_tree_matches_original_tree():
    rng = np.random.default_rng(0)
    numbers = [math.nan, *range(300), math.inf]
    categories = [None, *"abcd"]
    bins = {
        "x": Bins(np.array(numbers), []),
        "kind": Bins(np.array(categories, object), []),
    }
    tree = {node_no: Node(leaf_value=rng.normal()) for node_no in range(512, 1024)}
    for node_no in range(1, 512):
        numeric_split = Node("x", rng.choice(numbers[1:]))
        categorical_split = Node(
            "kind", categories=frozenset(categories[node_no % 4 :])
        )
        tree[node_no] = (numeric_split if node_no % 5 else categorical_split)._replace(
            default_left=node_no % 3 > 0
        )
    codes = {
        name: rng.integers(len(feature_bins.values), size=5000, dtype=np.uint16)
        for name, feature_bins in bins.items()
    }
    encoded = EncodedTree.of(tree, bins)
    expected = walk(tree, {n: EncodedColumn(codes[n], bins[n].values) for n in bins})
    assert (
        encoded.walk(codes).tolist() == expected.tolist()
        and encoded.decoded(tree) == tree
    )


@pytest.fixture
def passes(monkeypatch):
    """Record the number of completed trees traversed in each pass."""
    tree_counts, original_sums = [], RowBlocks.sums

    def spy_sums(blocks, requests):
        tree_counts.append(sum(len(request.recent) for request in requests.values()))
        return original_sums(blocks, requests)

    monkeypatch.setattr(RowBlocks, "sums", spy_sums)
    return tree_counts


def test_single_feature_tree_takes_one_pass(booster, passes):
    [fits] = booster.fit(
        [BoostingParams(max_depth=4, n_estimators=3, colsample_bytree=0.1)], keep="all"
    )
    assert all(max(tree) >= 16 for fit in fits for tree in fit.model.trees.values())
    assert len(passes) == 3 + 1


def test_dart_tree_traversals_per_pass_are_bounded(booster, passes, monkeypatch):
    monkeypatch.setattr("tickvol.models.row_boosting.DART_SKIP", 0.0)
    monkeypatch.setattr("tickvol.models.row_boosting.DART_DROP", 1.0)
    trials = [BoostingParams(boosting="dart", n_estimators=10)]
    expected = booster.fit(trials)
    passes.clear()
    monkeypatch.setattr("tickvol.models.row_boosting._WALKS_PER_UPDATE", 50)
    assert booster.fit(trials) == expected and max(passes) <= 50


# Half the size of one node's histogram (2 statistics x 10 features x 256 bins x 8 bytes).
SMALL_BYTE_LIMIT = 20_480


@pytest.fixture
def collected(monkeypatch):
    """Record the serialized size, in bytes, of each RDD result collected to the driver."""
    sizes, original_collect = [], RDD.collect

    def spy_collect(rdd):
        sizes.append(len(pickle.dumps(result := original_collect(rdd))))
        return result

    monkeypatch.setattr(RDD, "collect", spy_collect)
    return sizes


def test_fold_fits_collect_splits_instead_of_histograms(booster, collected):
    [fits] = booster.fit(
        [BoostingParams(max_depth=3, n_estimators=2, min_data_in_leaf=20)]
    )
    assert [len(fit.model.trees[1]) for fit in fits] == [15] * 3 and max(
        collected
    ) < SMALL_BYTE_LIMIT


def test_partitioned_multistage_histogram_merge_preserves_fits(booster, monkeypatch):
    trials = [BoostingParams(max_depth=2, n_estimators=1)]
    expected = booster.fit(trials)
    monkeypatch.setattr(booster, "block_bytes", 35_000)
    monkeypatch.setattr("tickvol.models.row_blocks._FAN_IN", 2)
    monkeypatch.setattr("tickvol.models.row_blocks._HISTOGRAMS_PER_TASK", 1)
    assert booster.fit(trials) == expected


def test_wide_model_training_does_not_collect_histograms(
    spark, table, tmp_path, collected
):
    params = replace(boosted.WIDE_FIT_PARAMS, n_estimators=2)
    result_df = boosted.train_wide_boosted(
        spark, TrainingInputs(weighted_table=table), str(tmp_path), params
    )
    assert (
        result_df.count() == 2000
        and result_df.first().r2 > 0.5
        and max(collected) < SMALL_BYTE_LIMIT
    )


def test_wide_model_train_and_score_does_not_collect_histograms(
    spark, messy, collected
):
    train_fn = partial(
        boosted.train_wide_boosted,
        params=replace(boosted.WIDE_FIT_PARAMS, n_estimators=2),
    )
    scores = Dataset(spark, messy).train_and_score(train_fn).toPandas()
    assert (
        scores.target.nunique() > 1
        and np.isfinite(scores.target).all()
        and max(collected) < SMALL_BYTE_LIMIT / 4
    )


def test_custom_metric_receives_all_predictions_without_second_python_worker(
    folds, monkeypatch
):
    prediction_dfs = []
    original_predictions = RowBlocks.predictions

    def spy_predictions(blocks, unscored):
        prediction_dfs.append(original_predictions(blocks, unscored))
        return prediction_dfs[-1]

    def sum_scored_weights(label, prediction, weight):
        return F.sum(weight * F.isnotnull(prediction - label).cast("int"))

    monkeypatch.setattr(RowBlocks, "predictions", spy_predictions)
    df = folds.rows.withColumn("copy", F.expr("explode(sequence(1, 15))"))
    is_test = F.col("fold") == 0
    [[fit]] = RowBooster(
        Splits.holdout(df, is_test), ["vol"], 7, sum_scored_weights
    ).fit([BoostingParams(n_estimators=3)])
    assert (
        fit.n_test > 10_000
        and fit.scores == [df.where(is_test).agg(F.sum("weight")).first()[0]] * 3
    )
    assert prediction_dfs and not any(
        "MapInArrow" in str(pred_df._jdf.queryExecution().executedPlan())
        for pred_df in prediction_dfs
    )


def test_bagged_model_training_does_not_collect_histograms(
    spark, table, tmp_path, collected
):
    params = replace(boosted.BAGGED_FIT_PARAMS, n_estimators=2)
    result_df = boosted.train_bagged(
        spark, TrainingInputs(weighted_table=table), str(tmp_path), params=params
    )
    assert (
        result_df.where("size(drawn) = 2 AND size(leaves) = 2").count() == 2000
        and max(collected) < SMALL_BYTE_LIMIT
    )
