import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_flat_book, run_reference_sql
from tickvol.operators.features import book_features, volatility_breakdown
from tickvol.operators.ticks import tick_log_returns
from tickvol.plans import intake, market
from tickvol.sources.readers import read_book
from tickvol.sources.schemas import PRICE_COLUMNS
from tickvol.workspace import materialize

LN2 = math.log(2)

TICKS = [
    (1, 1, 5, 0, 1.0),
    (2, 1, 5, 3, 2.0),
    (3, 1, 11, 0, 8.0),
    (4, 1, 11, 4, 4.0),
    (5, 1, 16, 0, 2.0),
    (6, 2, 5, 0, 1.0),
    (7, 2, 5, 1, None),
    (8, 2, 5, 2, 4.0),
    (9, 2, 5, 3, 8.0),
]


@pytest.fixture(scope="module")
def book(spark, messy):
    return read_book(spark, f"{messy}/book_train.parquet")


def test_returns_span_buckets_by_default(spark):
    features = book_features(make_flat_book(spark, TICKS)).select(
        "row_id", "vol", "vol2"
    )
    assert_same_rows(
        features,
        [
            ("1-5", LN2, 0),
            ("1-11", math.sqrt(5) * LN2, 0),
            ("1-16", LN2, 0),
            ("2-5", LN2, 0),
        ],
    )


def test_bucket_scope_excludes_cross_bucket_returns(spark):
    features = book_features(make_flat_book(spark, TICKS), scope="bucket").select(
        "row_id", "vol"
    )
    assert_same_rows(
        features, [("1-5", LN2), ("1-11", LN2), ("1-16", 0.0), ("2-5", LN2)]
    )


def test_unknown_scope_raises(spark):
    with pytest.raises(ValueError, match="scope"):
        book_features(make_flat_book(spark, TICKS), scope="day")


def test_null_price_makes_current_and_next_returns_null(spark):
    returns = (
        tick_log_returns(make_flat_book(spark, TICKS))
        .where("stock_id = 2")
        .select("tick_id", "log_return1")
    )
    assert_same_rows(returns, [(6, None), (7, None), (8, None), (9, LN2)])


def test_extra_columns_are_averaged_per_bucket(spark):
    book = make_flat_book(spark, TICKS).withColumn(
        "signal", F.expr("if(tick_id = 1, NULL, tick_id)")
    )
    features = book_features(book, extra_means=["signal"]).select(
        "row_id", "mean_signal"
    )
    assert_same_rows(
        features, [("1-5", 1.0), ("1-11", 3.5), ("1-16", 5.0), ("2-5", 7.5)]
    )


def test_features_are_identical_regardless_of_row_order_and_duplicates(book):
    shuffled_df = materialize(
        book.unionAll(book).repartition(5).sortWithinPartitions(F.rand(1)), "disturbed"
    )
    assert sorted(book_features(shuffled_df).collect()) == sorted(
        book_features(book).collect()
    )


def test_volatility_is_invariant_to_price_scale(book):
    rescaled_df = book.withColumns({name: F.col(name) * 128 for name in PRICE_COLUMNS})
    assert_same_rows(book_features(rescaled_df), book_features(book))


def test_volatility_components_are_consistent_with_total(book):
    breakdown = volatility_breakdown(book).toPandas()
    assert np.allclose(
        breakdown.local_vol**2 + breakdown.boundary_return**2,
        breakdown.vol**2,
        rtol=1e-12,
        atol=0,
    )
    assert (
        np.diff(
            breakdown[
                ["vol", "vol_from_150", "vol_from_300", "vol_from_450"]
            ].to_numpy()
        )
        <= 0
    ).all()


@pytest.mark.parametrize("data", ["medium", "messy"])
def test_return_quantiles_are_within_rank_error_bound(spark, request, data):
    folder = request.getfixturevalue(data)
    returns = (
        run_reference_sql(folder, "tick_log_returns")
        .dropna(subset="log_return1")
        .groupby("stock_id")["log_return1"]
    )
    estimates = market.return_quantiles(spark, folder).collect()
    assert len(estimates) == 7 * returns.ngroups
    for stock_id, percentile, n_returns, value in estimates:
        stock_returns = returns.get_group(stock_id)
        min_rank = (stock_returns < value - 1e-14).sum() + 1
        max_rank = (stock_returns <= value + 1e-14).sum()
        rank_tolerance = 0.001 * n_returns + 1
        assert n_returns == len(stock_returns) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= n_returns * percentile / 100
            <= max_rank + rank_tolerance
        )


@pytest.mark.parametrize("data", ["medium", "messy"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, data):
    folder = request.getfixturevalue(data)
    book_pdf = read_book(spark, f"{folder}/book_train.parquet").toPandas()
    estimates = intake.distinct_value_profile(spark, folder).collect()
    assert [row.column_name for row in estimates] == list(book_pdf.columns)
    for name, n_values, n_distinct in estimates:
        assert n_values == book_pdf[name].count()
        assert n_distinct == pytest.approx(book_pdf[name].nunique(), rel=0.02)
