"""Distribution statistics for returns and features: quantiles, rank correlation with the target, and drift."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvol.operators.ordered import (
    max_of,
    sum_of,
    with_mean_rank,
    with_mean_ranks,
    with_running,
)
from tickvol.operators.slicing import DUPLICATE_COUNT, Slicing
from tickvol.sources.schemas import BUCKET
from tickvol.workspace import materialize, create_small_df

RETURN_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The quantile sketch's relative rank error is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 10_000


def return_quantiles(
    returns: DataFrame, percentiles: Sequence[int] = RETURN_PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of ``log_return1`` per stock, from sketches built independently by each task."""
    sketch = F.percentile_approx(
        "log_return1",
        [percentile / 100 for percentile in percentiles],
        _SKETCH_ACCURACY,
    )
    return (
        returns.dropna(subset="log_return1")
        .groupBy("stock_id")
        .agg(F.count("*").alias("n_returns"), sketch.alias("values"))
        .select(
            "stock_id",
            "n_returns",
            F.posexplode("values").alias("position", "log_return"),
        )
        .withColumn("percentile_no", F.get(F.lit(list(percentiles)), "position"))
        .select("stock_id", "percentile_no", "n_returns", "log_return")
    )


def quantile_edges(
    df: DataFrame,
    features: Sequence[str],
    n_bins: int,
    mask: str = "1L",
    n_groups: int = 1,
) -> list[dict[str, list[float]]]:
    """Compute exact bin edges per group and feature: the values at sorted positions ceil(j*n/n_bins), 0 < j < n_bins.

    Bit g of the ``mask`` expression assigns a row to group g. Groups may overlap and share a single sort. Missing
    values are ignored.
    """
    masked_df = df.withColumn("_mask", F.expr(mask)).where("_mask != 0")
    values = _unpivot_features(masked_df, ["_mask"], features).dropna()
    counts = {
        group: sum_of(F.expr(f"{DUPLICATE_COUNT} * getbit(_mask, {group})"))
        for group in range(n_groups)
    }
    before, total = (
        {f"{name}_{group}": count for group, count in counts.items()}
        for name in ("below", "n")
    )
    edge_conditions = (
        f"""if(getbit(_mask, {group}) = 0, false, below_{group} * {n_bins} div n_{group}
            < least({n_bins - 1}, (below_{group} + {DUPLICATE_COUNT}) * {n_bins} div n_{group}))"""
        for group in counts
    )
    ranked = with_running(values, ["feature"], ["value", "_mask"], before, total)
    flagged = ranked.selectExpr(
        "feature", "value", f"array({', '.join(edge_conditions)}) AS is_edge"
    )
    edges = [{name: set() for name in features} for _ in counts]
    for feature, value, is_edge in flagged.where(
        "array_contains(is_edge, true)"
    ).collect():
        for group_edges in itertools.compress(edges, is_edge):
            group_edges[feature].add(value)
    return [
        {name: sorted(feature_edges) for name, feature_edges in group_edges.items()}
        for group_edges in edges
    ]


def feature_screening(training: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's Pearson and Spearman correlation with ``target``, ignoring buckets where it is missing.

    ``training`` must be a materialized table with one row per bucket. Ranks are exact.
    """
    keys = ["target", *BUCKET]
    rank_cols = {name: f"target_rank_{index}" for index, name in enumerate(features)}
    # The target's sort order is the same for all features, so rank it before unpivoting.
    # Those rows are wide, so size their slices by value count rather than row count.
    slicing = Slicing.measure(_unpivot_features(training, keys, features), keys)
    buckets = training.select(*keys, *(f"`{name}`" for name in features))
    rank_filters = {
        rank: F.expr(f"nanvl(double(`{name}`), NULL) IS NOT NULL")
        for name, rank in rank_cols.items()
    }
    ranked = materialize(
        with_mean_ranks(buckets, [], "target", BUCKET, rank_filters, slicing),
        "target-ranks",
    )

    values = _unpivot_features(ranked, [*keys, *rank_filters], features).dropna(
        subset="value"
    )
    target_rank = F.coalesce(
        *(
            F.when(F.col("feature") == name, F.col(rank))
            for name, rank in rank_cols.items()
        )
    )
    target_ranked = values.select(
        *keys, "feature", "value", target_rank.alias("target_rank")
    )
    correlations = (
        with_mean_rank(target_ranked, ["feature"], "value", BUCKET, "value_rank")
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_buckets"),
            _pearson("value", "target").alias("pearson"),
            _pearson("value_rank", "target_rank").alias("spearman"),
        )
    )

    n_rows = slicing.n_rows // len(features)
    names_df = create_small_df(
        training.sparkSession,
        [(name,) for name in features] if n_rows else [],
        "feature string",
    )
    screened = names_df.join(correlations, "feature", "left").fillna(0, "n_buckets")
    return screened.selectExpr(
        "feature",
        "n_buckets",
        f"{n_rows}L - n_buckets AS n_missing",
        "pearson",
        "spearman",
    )


def feature_drift(
    train: DataFrame, test: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare two materialized tables per stock and feature: counts, means and exact Kolmogorov-Smirnov distance."""
    combined = train.withColumn("is_test", F.lit(0)).unionByName(
        test.withColumn("is_test", F.lit(1))
    )
    n_train = sum_of(F.expr(f"{DUPLICATE_COUNT} * (1 - is_test)"))
    n_test = sum_of(F.expr(f"{DUPLICATE_COUNT} * is_test"))
    cumulative_counts = with_running(
        _unpivot_features(combined, ["stock_id", "is_test"], features).dropna(),
        ["stock_id", "feature"],
        ["value", "is_test"],
        before={
            "train_below": n_train,
            "test_below": n_test,
            "value_below": max_of("value"),
        },
        total={"n_train": n_train, "n_test": n_test},
    )
    # Compare the empirical CDFs just below each distinct value, so ties are never partially counted.
    cdf_diff = "abs(try_divide(train_below, n_train) - try_divide(test_below, n_test)) * if(value_below = value, 0, 1)"
    return cumulative_counts.groupBy("stock_id", "feature", "n_train", "n_test").agg(
        F.expr(
            f"try_divide(sum(value * {DUPLICATE_COUNT} * (1 - is_test)), n_train) AS mean_train"
        ),
        F.expr(
            f"try_divide(sum(value * {DUPLICATE_COUNT} * is_test), n_test) AS mean_test"
        ),
        F.expr(f"max({cdf_diff}) AS ks_distance"),
    )


def _unpivot_features(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    doubles = df.selectExpr(
        *id_cols, *(f"nanvl(double(`{name}`), NULL) AS `{name}`" for name in features)
    )
    return doubles.unpivot(list(id_cols), list(features), "feature", "value")


def _pearson(x: str, y: str) -> Column:
    has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return F.expr(
        f"if({has_variance}, try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"
    )
