"""Linear models with a caller's columns, splitter and metric, and as Spark ML stages, against NumPy's least squares."""

import json
import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.sql import functions as F

from tests.support import assert_same_rows, rmspe, measure_row_io, run_reference_sql
from tickvol.cli import main
from tickvol.jobs import pipelines
from tickvol.jobs.own_models import validate_linear
from tickvol.models.design_matrix import assemble_features
from tickvol.models.linear_validation import fit_splits
from tickvol.models.stages import FeatureAssembler, ForecastEvaluator, LeastSquares
from tickvol.models.store import load_model
from tickvol.operators.membership import Splits
from tickvol.operators.training import WIDE_FEATURES
from tickvol.plans.dataset import Dataset
from tickvol.sources.schemas import SchemaError
from tickvol.workspace import create_small_df


def worst_miss(label, prediction, weight):
    return F.max(F.abs(label - prediction))


def by_parity(rows):
    return Splits.holdout(rows, F.expr("stock_id % 2 = 0"), F.expr("stock_id % 2 = 1"))


def fit_reference_model(train, features, objective="mse"):
    """A function from rows to their predictions."""

    def design(rows):
        values = np.nan_to_num(
            rows[list(features)].astype(float).to_numpy(), posinf=0, neginf=0
        )
        return np.column_stack([values, np.ones(len(rows))])

    root = np.sqrt(
        train.weight / train.target**2 if objective == "rmspe" else train.weight
    ).to_numpy()
    weighted = design(train) * root[:, None]
    scale = np.linalg.norm(weighted, axis=0)
    solution = (
        np.linalg.lstsq(weighted / scale, train.target * root, rcond=None)[0] / scale
    )
    return lambda rows: design(rows) @ solution


@pytest.mark.parametrize("objective", ["mse", "rmspe"])
def test_overlapping_splits_equal_separate_fits_and_only_their_sums_are_shuffled(
    spark, objective
):
    x = "CASE id % 11 WHEN 0 THEN NULL WHEN 1 THEN double('nan') WHEN 2 THEN double('inf') ELSE sin(id) END AS x"
    columns = [
        x,
        "0.1D AS constant",
        "id % 5 AS count",
        "0.3D * (id % 5) - 2 AS echo",
        "id % 4 AS weight",
    ]
    table = spark.range(0, 3000, 1, 3).selectExpr(
        "id", *columns, "9 + sin(id) + cos(id % 5) AS target"
    )
    unlabelled = table.withColumn(
        "target", F.expr("if(id % 2 = 0, NULL, double('nan'))")
    )
    windows = [(0, 999), (0, 1999), (1500, 2499)]
    made = Splits.where(
        table.union(unlabelled),
        [(F.col("id").between(*ends), F.lit(False)) for ends in windows],
    )

    models = []
    features = {name: name for name in ("x", "constant", "count", "echo")}
    assert (
        measure_row_io(
            spark, lambda: models.extend(fit_splits(made, features, objective))
        ).shuffled
        < 50
    )
    rows = table.select(
        "*", *(model.prediction().alias(f"by_{n}") for n, model in enumerate(models))
    ).toPandas()
    for split_no, ends in enumerate(windows):
        expected = fit_reference_model(
            rows[rows.id.between(*ends)], ["x", "count"], objective
        )(rows)
        assert rows[f"by_{split_no}"].to_numpy() == pytest.approx(expected, rel=1e-9)
        assert models[split_no].weights[1::2] == (0, 0)


def test_ten_features_with_a_named_metric_and_splitter_from_the_command_line(
    spark, small, tmp_path
):
    tables = {"book": "book_train", "trades": "trade_train", "targets": "train_targets"}
    tables |= {"unseen-book": "book_test", "unseen-trades": "trade_test"}
    paths = [f"--{option}={small}/{table}.parquet" for option, table in tables.items()]
    own = [
        f"--metric={__name__}:worst_miss",
        f"--splitter={__name__}:by_parity",
        "--objective=rmspe",
    ]
    main(
        [
            "validate-linear",
            *paths,
            f"--output={tmp_path}/run",
            *own,
            "--features",
            *WIDE_FEATURES,
        ]
    )

    rows = run_reference_sql(small, "wide_training_set")
    expected = []
    losses = []
    for split_no in range(2):
        test = rows[rows.stock_id % 2 == split_no]
        predictions = fit_reference_model(
            rows.drop(test.index), WIDE_FEATURES, "rmspe"
        )(test)
        losses.append(max(abs(test.target - predictions)))
        expected += [
            (split_no, losses[-1], *row)
            for row in zip(test.stock_id, test.time_id, predictions)
        ]
    written = spark.read.parquet(f"{tmp_path}/run/predictions")
    tested = written.where("side = 'test'").select(
        "split_no", "loss", "stock_id", "time_id", "prediction"
    )
    assert_same_rows(tested, expected, tolerance=1e-7)
    assert json.loads((tmp_path / "run/metrics.json").read_text())[
        "all"
    ] == pytest.approx(losses)
    unseen = written.where("side = 'unseen'").toPandas()
    assert (
        len(unseen) == 2 * len(run_reference_sql(small, "score_job"))
        and np.isfinite(unseen.prediction).all()
    )
    assert unseen.trade_vol.isna().any()


def test_the_stage_is_fitted_saved_and_loaded_behind_a_one_hot_encoder(spark, tmp_path):
    size = "if(id % 5 = 0, NULL, int(id % 11)) AS size"
    kind = "chr(97 + id % 3) AS kind"
    table = spark.range(90).selectExpr(
        size, kind, "1D + 3 * zeroifnull(size) + if(kind = 'b', 2, 0) AS price"
    )
    stages = [
        StringIndexer(inputCol="kind", outputCol="kind_no"),
        OneHotEncoder(inputCol="kind_no", outputCol="is", dropLast=False),
        FeatureAssembler(inputCols=["size", "is"]),
        LeastSquares(labelCol="price", predictionCol="guess", objective="rmspe"),
    ]
    Pipeline(stages=stages).fit(table).save(str(tmp_path / "fitted"))
    loaded = PipelineModel.load(str(tmp_path / "fitted"))
    scored = loaded.transform(
        create_small_df(
            spark, [(None, "b"), (100, "c"), (2, "a")], "size int, kind string"
        )
    )
    reordered = assemble_features(
        scored.drop("features", "guess"), ["is", "kind_no", "size"]
    )
    for rows in (scored, loaded.stages[-1].transform(reordered)):
        assert [row.guess for row in rows.collect()] == pytest.approx([3, 301, 7])
    [saved] = (tmp_path / "fitted").rglob("model.json")
    assert load_model(spark, str(saved)).features == ("size", "is_a", "is_b", "is_c")

    with pytest.raises(SchemaError, match="kind_no through a OneHotEncoder"):
        LeastSquares(labelCol="size").fit(reordered)
    with pytest.raises(ValueError, match="no training row"):
        LeastSquares(labelCol="size").fit(scored.where("size IS NULL"))


def test_the_evaluator_counts_weights_as_copies_and_keeps_a_metric_by_its_name(
    spark, tmp_path
):
    rows = [
        (1.0, 2.0, 3),
        (4.0, 2.0, 1),
        (math.nan, 1.0, 1),
        (None, 1.0, 1),
        (1.0, 99.0, 0),
        (1.0, 99.0, None),
    ]
    table = create_small_df(spark, rows, "y double, guess double, copies int")
    columns = {"labelCol": "y", "predictionCol": "guess", "weightCol": "copies"}
    assert ForecastEvaluator(**columns).evaluate(table) == pytest.approx(
        math.sqrt((3 * 1 + 0.25) / 4)
    )
    assert ForecastEvaluator(**columns).evaluate(table.limit(0)) == math.inf
    ForecastEvaluator(**columns, metric=worst_miss).save(str(tmp_path / "evaluator"))
    assert ForecastEvaluator.load(str(tmp_path / "evaluator")).evaluate(table) == 2


def test_the_model_with_the_lowest_held_out_error_is_refitted_and_scores_a_raw_book(
    spark, small, tmp_path
):
    data = Dataset(spark, small)
    features = ["vol", "vol2"]
    shared = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_before = set(shared.glob("*/*/_SUCCESS"))
    ranking = {
        row.model: row
        for row in pipelines.select_pipeline(
            spark, data.inputs, f"{tmp_path}/run"
        ).collect()
    }
    assert set(shared.glob("*/*/_SUCCESS")) == scratch_before

    rows = run_reference_sql(small, "weighted_training_set")
    folds = [
        test
        for _, test in rows.groupby(
            3 * (rows.time_id.rank(method="dense") - 1) // rows.time_id.nunique()
        )
    ]
    for objective in ("mse", "rmspe"):
        scores = [
            rmspe(
                test,
                fit_reference_model(rows.drop(test.index), features, objective)(test),
            )
            for test in folds
        ]
        assert ranking[f"linear_{objective}"][1:3] == pytest.approx(
            (np.mean(scores), np.std(scores))
        )
    [best] = (row for row in ranking.values() if row.is_best)
    assert (
        best.model == "linear_rmspe"
        and best.mean_score < ranking["boosted"].mean_score < math.inf
    )

    scored = pipelines.score_with_pipeline(
        spark, data.path("book_test"), f"{tmp_path}/run/pipeline", f"{tmp_path}/out"
    )
    unseen = run_reference_sql(small, "bucket_volatility").query("book == 'test'")
    assert_same_rows(
        scored, zip(unseen.row_id, fit_reference_model(rows, features, "rmspe")(unseen))
    )
