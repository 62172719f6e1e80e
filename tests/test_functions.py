import math
import random

import pytest
from pyspark.sql import functions as F

from tickvol.functions import metrics
from tickvol.functions.numeric import stable_mean, stable_sum
from tickvol.functions.prices import stock_id_from_path, wap
from tickvol.workspace import create_small_df

INT_MAX = 2**31 - 1


def compute_waps(spark, quotes):
    df = create_small_df(
        spark, quotes, "bid double, ask double, bid_size int, ask_size int"
    )
    return [
        row[0] for row in df.select(wap("bid", "ask", "bid_size", "ask_size")).collect()
    ]


def compute_metrics(spark, rows):
    df = create_small_df(
        spark, [(*row, 1)[:3] for row in rows], "y double, p double, w bigint"
    )
    return (
        df.agg(*metrics.measures(list(metrics.MEASURES), "y", "p", "w"))
        .first()
        .asDict()
    )


def test_wap_weights_each_price_by_opposite_size(spark):
    assert compute_waps(
        spark, [(99, 101, 30, 10), (99, 101, INT_MAX, INT_MAX), (101, 99, 1, 3)]
    ) == [100.5, 100, 100.5]


def test_wap_is_null_unless_finite_and_positive(spark):
    quotes = [(1, 1, 0, 0), (1, 2, 1, -1), (None, 1, 1, 1), (1, 1, None, 1)]
    quotes += [(math.nan, 1, 1, 1), (math.inf, 1, 1, 1), (0, 0, 1, 1)]
    assert compute_waps(spark, quotes) == [None] * len(quotes)


def test_wap_lies_between_bid_and_ask(spark):
    rng = random.Random(0)
    quotes = [
        (rng.uniform(1, 2), rng.uniform(2, 3), rng.randint(1, 999), rng.randint(1, 999))
        for _ in range(200)
    ]
    assert all(
        bid < price < ask
        for (bid, ask, _, _), price in zip(quotes, compute_waps(spark, quotes))
    )


def test_stock_id_is_parsed_from_trailing_partition_value(spark):
    expected_ids = {
        "b/stock_id=7": 7,
        "a=1/b=007": 7,
        **dict.fromkeys(["s=7/", "s=7\n", "s=-7", "7", "s=" + "1" * 19]),
    }
    df = create_small_df(spark, [(path,) for path in expected_ids], "path string")
    assert dict(df.select("path", stock_id_from_path("path")).collect()) == expected_ids


def test_stable_sum_is_order_independent(spark):
    rng = random.Random(0)
    values = [rng.gauss(0, 1) * 10 ** rng.randint(-9, 5) for _ in range(5000)]
    df = create_small_df(spark, [(value,) for value in values], "x double")
    sums = {df.repartition(n).agg(stable_sum("x")).first()[0] for n in (1, 3, 7)}
    assert len(sums) == 1
    assert sums.pop() == pytest.approx(math.fsum(values), rel=1e-15)


def test_stable_sum_matches_standard_sum_on_edge_cases(spark):
    groups = {
        "inf": [math.inf, 1],
        "nan": [math.nan, 1],
        "huge": [1e300] * 2,
        "tiny": [1e-200] * 2,
        "null": [None],
    }
    df = create_small_df(
        spark,
        [(name, x) for name, values in groups.items() for x in values],
        "name string, x double",
    )
    sums = dict(df.groupBy("name").agg(stable_sum("x")).collect())
    assert math.isnan(sums.pop("nan"))
    assert sums == {"inf": math.inf, "huge": 2e300, "tiny": 2e-200, "null": None}


def test_stable_mean_is_exact_for_constant_values(spark):
    assert spark.range(3).agg(stable_mean(F.lit(0.1))).first()[0] == 0.1


def test_metrics_match_hand_computed_values(spark):
    expected = {
        "mae": 1,
        "mse": 5 / 3,
        "rmse": math.sqrt(5 / 3),
        "r2": -1 / 14,
        "mape": 50,
        "rmspe": math.sqrt(5 / 12),
    }
    assert compute_metrics(
        spark, [(1, 2), (2, 2), (4, 2), (None, 9), (9, None)]
    ) == pytest.approx(expected)


def test_sample_weights_are_equivalent_to_repeated_rows(spark):
    weighted = [(1.0, 1.5, 3), (2.0, 1.0, 1), (5.0, 4.0, 4)]
    repeated = [(y, p) for y, p, weight in weighted for _ in range(weight)]
    assert compute_metrics(spark, weighted) == pytest.approx(
        compute_metrics(spark, repeated)
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([(0, 0), (1, 2)], 1.0), ([(0, 1), (1, 2)], math.inf), ([(0, 0)], None)],
)
def test_rmspe_with_zero_labels(spark, rows, expected):
    assert compute_metrics(spark, rows)["rmspe"] == expected


def test_r2_is_null_for_constant_labels(spark):
    assert compute_metrics(spark, [(0.1, 0.2, 3), (0.1, 0.3, 7)])["r2"] is None
