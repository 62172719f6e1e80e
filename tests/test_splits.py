import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_reference_sql
from tickvol.operators import leakage, splits
from tickvol.plans import training_sets
from tickvol.workspace import create_small_df

KEY = ["stock_id", "time_id"]


def buckets(spark, count, n_partitions=4):
    return spark.range(0, count, 1, n_partitions).selectExpr(
        "id % 10 AS stock_id", "id div 10 AS time_id"
    )


def is_balanced_split(assignments, column, fraction):
    counts = [assignments.groupby(key)[column].agg(["sum", "count"]) for key in KEY]
    return all(
        (
            abs(group["sum"] - fraction * group["count"]) <= 3 * np.sqrt(group["count"])
        ).all()
        for group in counts
    )


@pytest.mark.parametrize("count", [0, 1, 2, 10, 4321])
def test_holdout_split_has_exact_size(spark, count):
    assignments = splits.holdout_split(buckets(spark, count)).toPandas()
    assert (len(assignments), assignments.is_test.sum()) == (count, -(-3 * count // 10))
    assert is_balanced_split(assignments, "is_test", 0.3)


@pytest.mark.parametrize("count", [1, 3, 5, 2003])
def test_fold_sizes_differ_by_at_most_one_row(spark, count):
    folds = splits.kfold_split(buckets(spark, count)).toPandas()
    assert np.bincount(folds.fold, minlength=5).tolist() == [
        count // 5 + (fold < count % 5) for fold in range(5)
    ]


def test_split_depends_on_seed_but_not_partitioning(spark):
    def collect_test_rows(n_partitions, seed):
        return set(
            splits.holdout_split(buckets(spark, 500, n_partitions), seed=seed)
            .where("is_test")
            .collect()
        )

    assert (
        collect_test_rows(1, 42) == collect_test_rows(7, 42) != collect_test_rows(7, 43)
    )


def test_shuffle_splits_are_exact_and_independent(spark):
    masks = (
        splits.shuffle_split(buckets(spark, 3001))
        .toPandas()
        .pivot(index=KEY, columns="split_no", values="is_test")
    )
    overlaps = masks.T.astype(int) @ masks.astype(int)
    assert (np.diag(overlaps) == 601).all()
    assert (
        abs(overlaps.to_numpy()[np.triu_indices(5, 1)] - 601 / 5) <= 3 * math.sqrt(601)
    ).all()


def test_validation_buckets_come_from_training_set(spark):
    nested_df = splits.nested_holdout_split(buckets(spark, 100))
    assert_same_rows(
        nested_df.drop("is_validation"), splits.holdout_split(buckets(spark, 100))
    )
    sizes = nested_df.groupBy("is_test", "is_validation").count()
    assert_same_rows(sizes, [(True, False, 30), (False, True, 14), (False, False, 56)])


def test_grouped_kfold_assigns_each_group_to_one_fold(spark):
    folds = splits.grouped_kfold_split(buckets(spark, 225), "time_id").toPandas()
    assert len(folds) == 225 and (folds.groupby("time_id").fold.nunique() == 1).all()
    assert folds.groupby("fold").time_id.nunique().tolist() == [5, 5, 5, 4, 4]


def test_tail_split_boundary_can_fall_inside_bucket(spark):
    rows = [(2, 1, 0.5, 1), (1, 9, 0.2, 5), (1, 9, 0.1, 4)]
    df = create_small_df(
        spark, rows, "stock_id bigint, time_id bigint, target double, weight bigint"
    )
    expected = [(0.1, 4, False), (0.2, 3, False), (0.2, 2, True), (0.5, 1, True)]
    assert_same_rows(
        splits.weighted_tail_split(df).select("target", "weight", "is_validation"),
        expected,
    )
    counts_df = splits.tail_split(df).groupBy("target", "is_validation").count()
    assert_same_rows(counts_df.select("target", "count", "is_validation"), expected)


def test_invalid_split_parameters_are_rejected(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.holdout_split(buckets(spark, 10), test_share=1.0)
    with pytest.raises(ValueError, match="two folds"):
        splits.kfold_split(buckets(spark, 10), n_folds=1)


def test_row_level_split_leaks_buckets(spark, messy):
    sizes = run_reference_sql(messy, "training_set").groupby(KEY).size()
    counts = (
        training_sets.row_holdout_split(spark, messy)
        .toPandas()
        .set_index(KEY)
        .sort_index()
    )
    assert (
        counts.n_rows.to_dict()
        == sizes.to_dict()
        == (counts.n_train + counts.n_test).to_dict()
    )
    assert counts.n_test.sum() == -(-3 * sizes.sum() // 10)
    assert (
        abs(counts.n_test - 0.3 * counts.n_rows) <= 3 * np.sqrt(counts.n_rows)
    ).all()
    assert (
        counts.leaked.any()
        and (counts.leaked == (counts.n_train * counts.n_test > 0)).all()
    )


def test_trillion_row_bucket_is_split_without_materializing_rows(spark):
    def collect_split_counts(n_partitions):
        sizes = buckets(spark, 200, n_partitions).withColumn(
            "n_rows", F.expr(f"if(stock_id + time_id = 0, {10**12}, 3)")
        )
        return sorted(leakage.row_holdout_leakage(sizes).collect())

    rows = collect_split_counts(1)
    assert rows == collect_split_counts(5)
    assert sum(row.n_test for row in rows) == -(-3 * (10**12 + 199 * 3) // 10)


def test_sampled_counts_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    sizes = np.array([1, 0, 4, 5])
    draws = np.array(
        [
            leakage.sample_multivariate_hypergeometric(sizes, 3, rng)
            for _ in range(10_000)
        ]
    )
    expected = [
        math.comb(4, k) * math.comb(6, 3 - k) / math.comb(10, 3) for k in range(4)
    ]
    assert (draws.sum(axis=1) == 3).all() and draws.mean(axis=0) == pytest.approx(
        0.3 * sizes, abs=0.03
    )
    assert np.bincount(draws[:, 2]) / len(draws) == pytest.approx(expected, abs=0.02)


@pytest.mark.parametrize(
    ("query", "n_splits"),
    [
        (training_sets.holdout_split, 1),
        (training_sets.kfold_split, 1),
        (training_sets.shuffle_split, 5),
    ],
)
def test_split_queries_cover_the_weighted_training_set(spark, messy, query, n_splits):
    expected = (
        run_reference_sql(messy, "weighted_training_set")[[*KEY, "weight"]]
        .to_numpy()
        .tolist()
    )
    assert_same_rows(query(spark, messy).select(*KEY, "weight"), expected * n_splits)
