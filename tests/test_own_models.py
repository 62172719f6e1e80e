"""A caller's columns, metric and splitter, missing values and categories, against boosting by its definition."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.plain_boosting import boost_stumps, pinball
from tests.support import (
    as_training_folder,
    assert_same_rows,
    connect_duckdb,
    rmspe,
    measure_row_io,
    run_reference_sql,
)
from tickvol.cli import main
from tickvol.functions.metrics import pinball_loss
from tickvol.jobs import predict
from tickvol.jobs.predict import ModelSource
from tickvol.jobs.runs import TrainingInputs
from tickvol.models import scoring, store
from tickvol.models.params import BoostingParams
from tickvol.models.row_boosting import RowBooster, fit_on_rows
from tickvol.operators.membership import Splits
from tickvol.operators.splits import expanding_windows, shuffle_split, shuffled
from tickvol.plans import boosted as queries
from tickvol.plans.dataset import Dataset
from tickvol.workspace import materialize, create_small_df

KEY = ["stock_id", "time_id"]
MEAN_SPREAD_SQL = """
    SELECT stock_id, time_id, favg(if(isfinite(ask_price2 + bid_price2) AND least(ask_price2, bid_price2) > 0,
                                      ask_price2 - bid_price2, 0)) AS mean_spread2
    FROM {} WHERE time_id IS NOT NULL AND seconds_in_bucket IS NOT NULL GROUP BY ALL"""


def worst_error(label, prediction, weight):
    """A metric that is no weighted mean."""
    return F.max(F.abs(label - prediction))


def odd_stocks_apart(rows):
    """A splitter whose two splits test different stocks, and train on neither's."""
    return Splits.where(
        rows,
        [
            (F.expr("stock_id % 2 = 0"), F.expr(f"stock_id % 4 = {rest}"))
            for rest in (1, 3)
        ],
    )


def make_synthetic_table(spark, n_rows=600):
    """Made-up buckets, with a category whose effect has no order."""
    x, noise = (f"(hash(id, {salt}) / pow(2, 31))" for salt in range(2))
    return spark.range(n_rows).selectExpr(
        "id % 7 AS stock_id",
        "id div 7 AS time_id",
        "concat('sector ', id % 7) AS sector",
        f"if(id % 9 = 0, NULL, {x}) AS x",
        f"9 + {x} + {noise} + sin(id % 7 * 2) + if(id % 9 = 0, 2, 0) AS target",
        "1 + id % 3 AS weight",
    )


@pytest.mark.parametrize("data", ["small", "messy"])
def test_the_custom_job_equals_separate_plain_fits(spark, request, tmp_path, data):
    folder = request.getfixturevalue(data)
    features = ["vol", "vol2", "mean_spread2"]
    rows = run_reference_sql(folder, "weighted_training_set").merge(
        connect_duckdb(folder).sql(MEAN_SPREAD_SQL.format("book_train")).df()
    )
    unseen = run_reference_sql(as_training_folder(folder, tmp_path), "book_features")
    unseen = unseen.merge(
        connect_duckdb(folder).sql(MEAN_SPREAD_SQL.format("book_test")).df()
    ).assign(side="unseen")
    block = 7 * (rows.time_id.rank(method="dense") - 1) // rows.time_id.nunique()
    expected = []
    for split_no in range(5):
        test = rows[block == split_no + 2].assign(side="test")
        best_round, losses, predictions = boost_stumps(
            rows[block <= split_no], test, unseen, features, pinball
        )
        scored = pd.concat([test, unseen])[["side", *KEY, "mean_spread2"]].itertuples(
            index=False
        )
        expected += [
            (split_no, *row, best_round, min(losses), value)
            for row, value in zip(scored, predictions)
        ]
    assert_same_rows(queries.custom_model_job(spark, folder), expected, tolerance=1e-7)


@pytest.mark.parametrize("data", ["small", "messy"])
def test_the_categorical_job_equals_a_plain_fit(spark, request, tmp_path, data):
    def with_trade_vol(folder, name):
        traded = run_reference_sql(folder, "trade_features").query("n_trades > 1")[
            [*KEY, "trade_vol"]
        ]
        return run_reference_sql(folder, name).merge(traded, "left", KEY)

    folder = request.getfixturevalue(data)
    features = ["vol", "trade_vol", "stock_id"]
    rows = with_trade_vol(folder, "weighted_training_set")
    unseen = with_trade_vol(as_training_folder(folder, tmp_path), "book_features")
    trains = rows.time_id.rank(method="dense") <= 4 * rows.time_id.nunique() // 5
    best_round, losses, predictions = boost_stumps(
        rows[trains], rows[~trains], unseen, features, rmspe, ["stock_id"]
    )
    scored = unseen.assign(
        best_round=best_round, best=min(losses), target=predictions[-len(unseen) :]
    )
    expected = scored[
        ["row_id", "vol", "trade_vol", "best_round", "best", "target"]
    ].replace(np.nan, None)
    assert_same_rows(
        queries.categorical_score_job(spark, folder),
        expected.to_numpy().tolist(),
        tolerance=1e-7,
    )
    assert data == "messy" or set(unseen.stock_id) - set(rows.stock_id)


def test_categories_equal_a_search_over_all_subsets_and_unknown_ones_are_scored(
    spark, tmp_path
):
    table = make_synthetic_table(spark)
    features = ["x", "sector"]
    is_test = F.col("time_id") >= 60
    fit = fit_on_rows(
        table,
        is_test,
        features,
        BoostingParams(),
        0,
        metric=pinball_loss,
        categorical=["sector"],
    )
    store.save_model(spark, fit.model, str(tmp_path / "model.json"))
    assert store.load_model(spark, str(tmp_path / "model.json")) == fit.model

    strangers = create_small_df(
        spark,
        [(0.5, "new"), (None, "sector 3"), (9.0, None)],
        "x double, sector string",
    )
    train, test, unseen = (
        side.toPandas()
        for side in (table.where(~is_test), table.where(is_test), strangers)
    )
    best_round, losses, predictions = boost_stumps(
        train, test, unseen, features, pinball, ["sector"]
    )
    assert fit.best_round == best_round > 3 and fit.scores == pytest.approx(
        losses, rel=1e-9
    )
    assert [
        row[0] for row in strangers.select(scoring.predict(fit.model)).collect()
    ] == pytest.approx(predictions[-3:])


def test_ids_beyond_the_precision_of_a_double_and_null_are_categories_of_their_own(
    spark,
):
    rows = [(2**60, 1, 1.0, 2), (2**60 + 1, 1, 5.0, 1), (None, 1, 5.0, 1)]
    table = create_small_df(
        spark, rows, "stock_id bigint, time_id bigint, target double, weight bigint"
    )
    fit = fit_on_rows(
        table, F.lit(False), ["stock_id"], BoostingParams(), 0, categorical=["stock_id"]
    )
    scored = (
        table.select("stock_id")
        .union(spark.range(1))
        .select(scoring.predict(fit.model))
    )
    # The two sets weigh the same, so the unknown stock follows the one that adds less.
    assert [row[0] for row in scored.collect()] == pytest.approx([1, 5, 5, 1]) and len(
        fit.model.trees
    ) == 1


def test_a_null_that_means_a_high_target_is_learnt_by_one_split_and_survives_reloading(
    spark, tmp_path
):
    values = [
        "if(id % 5 = 0, NULL, id) AS trade_vol",
        "if(id % 5 = 0, 9D, 1D) AS target",
        "1 AS weight",
    ]
    table = spark.range(1000).selectExpr("id AS stock_id", "0 AS time_id", *values)
    fit = fit_on_rows(
        table, F.col("stock_id") % 3 == 0, ["trade_vol"], BoostingParams(), seed=0
    )
    store.save_model(spark, fit.model, str(tmp_path / "model.json"))
    model = store.load_model(spark, str(tmp_path / "model.json"))
    assert [len(tree) for tree in model.trees.values()] == [3]
    assert model.predict(
        {"trade_vol": np.array([np.nan, -5, 1e9, np.inf])}
    ) == pytest.approx([9, 1, 1, 1])


def test_a_splitter_with_a_gap_equals_separate_fits_and_moves_each_row_once(spark):
    windows = expanding_windows(
        materialize(make_synthetic_table(spark, 3500), "rows"), n_blocks=5, gap=1
    )
    windows = Splits(materialize(windows.rows, "windows"), windows.n_splits)
    together = []
    params = BoostingParams(max_depth=2, n_estimators=3, bagging_fraction=0.7)
    features = ["x", "stock_id"]
    booster = RowBooster(windows, features, 0, worst_error)
    moved = measure_row_io(spark, lambda: together.extend(*booster.fit([params])))

    for split_no, fit in enumerate(together):
        own = make_synthetic_table(spark, 3500).where(
            f"time_id div 100 <= {split_no} OR time_id div 100 = {split_no + 2}"
        )
        assert fit == fit_on_rows(
            own,
            F.expr(f"time_id div 100 > {split_no}"),
            features,
            params,
            0,
            metric=worst_error,
        )
    assert [(fit.n_train, fit.n_test) for fit in together] == [
        (700, 700),
        (1400, 700),
        (2100, 700),
    ]
    assert moved.shuffled < 1.1 * 3500


def test_masks_hold_the_same_splits_as_repeated_rows(spark):
    table = make_synthetic_table(spark).select(*KEY)
    assert_same_rows(shuffled(table, 63).by_side(), shuffle_split(table, 63))
    with pytest.raises(ValueError, match="63"):
        shuffled(table, 64)


def test_own_columns_metric_and_splitter_go_from_tuning_to_scores_on_the_command_line(
    spark, small, tmp_path
):
    for book in ("book_train", "book_test"):
        connect_duckdb(small).sql(
            f"COPY (SELECT *, nullif(tick_id % 4, 0) AS venue FROM {book}) TO '{tmp_path}/{book}.parquet'"
        )
    data = Dataset(spark, small)
    features = ["vol", "mean_venue", "mean_gap"]
    paths = {
        "book": f"{tmp_path}/book_train.parquet",
        "trades": data.inputs.trades,
        "targets": data.inputs.targets,
    }
    paths |= {
        "unseen-book": f"{tmp_path}/book_test.parquet",
        "output": tmp_path / "run",
    }
    own = {
        "metric": f"{__name__}:worst_error",
        "splitter": f"{__name__}:odd_stocks_apart",
        "learner": "rows",
    }
    own |= {
        "extra-columns": "venue * (ask_size1 / 2 - bid_size1 / 2) AS gap",
        "n-trials": 1,
    }
    main(
        [
            "tune-kfold-score",
            *(f"--{name}={value}" for name, value in (paths | own).items()),
            "--features",
            *features,
        ]
    )

    tested = pd.read_parquet(tmp_path / "run/kfold/predictions")
    assert (
        tested.stock_id % 4 == 1 + 2 * tested.fold
    ).all() and tested.fold.nunique() == 2
    worst = (
        (tested.prediction - tested.target).abs().groupby(tested.fold).max().tolist()
    )
    assert json.loads((tmp_path / "run/kfold/metrics.json").read_text())[
        "all"
    ] == pytest.approx(worst)
    means = """SELECT stock_id || '-' || time_id, avg(tick_id % 4) FROM book_test
        WHERE time_id IS NOT NULL AND seconds_in_bucket IS NOT NULL GROUP BY ALL"""
    scores = spark.read.parquet(f"{tmp_path}/run/scoring/scores")
    assert_same_rows(
        scores.select("row_id", "mean_venue"),
        connect_duckdb(small).sql(means).fetchall(),
    )
    with pytest.raises(ValueError, match="mean_gap cannot be computed"):
        predict.score(
            spark,
            paths["unseen-book"],
            ModelSource(f"{tmp_path}/run/kfold/models"),
            f"{tmp_path}/again",
        )
