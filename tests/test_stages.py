"""Tests for the Spark ML stages used in a user-defined pipeline."""

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tickvol.functions.metrics import pinball_loss
from tickvol.jobs import pipelines
from tickvol.jobs.boosted import HoldoutConfig
from tickvol.jobs.runs import TrainingInputs
from tickvol.models.design_matrix import assemble_features, feature_slots
from tickvol.models.params import BoostingParams
from tickvol.models.row_boosting import fit_on_rows
from tickvol.models.scoring import predict
from tickvol.models.stages import BoostedTrees, FeatureAssembler
from tickvol.operators.feature_sets import compute_features, with_extra_columns
from tickvol.operators.splits import nested_holdout_split
from tickvol.plans import boosted as queries
from tickvol.plans.dataset import Dataset
from tickvol.sources.schemas import SchemaError
from tickvol.workspace import create_small_df


@pytest.fixture(scope="module")
def table(spark):
    """Synthetic data in which a null ``size`` and one ``kind`` category each increase the price."""
    size_expr = "if(id % 5 = 0, NULL, int(id % 11)) AS size"
    kind_expr = "chr(97 + id % 3) AS kind"
    return spark.range(330).selectExpr(
        "id",
        size_expr,
        kind_expr,
        "1D + if(id % 5 = 0, 4, 0) + if(id % 3 = 1, 2, 0) AS price",
    )


def test_saved_pipeline_predictions_match_boosted_job(spark, small):
    assert_same_rows(
        queries.pipeline_score_job(spark, small),
        queries.boosted_score_job(spark, small),
        tolerance=0,
    )


def test_design_matrix_names_slots_and_keeps_rows_with_nulls(spark):
    rows = [(1, None, 0.0, True), (None, math.nan, 0.0, False), (0, 0.0, 0.0, False)]
    matrix = assemble_features(
        create_small_df(spark, rows, "a int, b double, c double, d boolean"),
        ["d", "a", "b", "c"],
    )
    slots = feature_slots(matrix, "features")
    assert matrix.schema["features"].dataType == VectorUDT() and list(slots) == [
        "d",
        "a",
        "b",
        "c",
    ]
    expected = [(1.0, 1.0, None, 0.0), (0.0, None, None, 0.0), (0.0, 0.0, 0.0, 0.0)]
    assert_same_rows(matrix.select(*(slot.value for slot in slots.values())), expected)


def test_pipeline_with_builtin_stages_fits_saves_and_scores_custom_columns(
    spark, table, tmp_path
):
    stages = [
        StringIndexer(inputCol="kind", outputCol="kind_no", handleInvalid="keep"),
        FeatureAssembler(inputCols=["size", "kind_no"]),
        BoostedTrees(
            labelCol="price",
            predictionCol="guess",
            metric=pinball_loss,
            max_depth=2,
            n_estimators=2,
        ),
    ]
    Pipeline(stages=stages).save(str(tmp_path / "recipe"))
    pipeline = Pipeline.load(str(tmp_path / "recipe"))
    estimator = pipeline.getStages()[-1]
    pipeline.fit(
        table, {estimator.bagging_fraction: 0.5, estimator.keyCols: ["id"]}
    ).save(str(tmp_path / "fitted"))
    model = PipelineModel.load(str(tmp_path / "fitted"))

    test_df = create_small_df(
        spark,
        [(None, "b"), (3, "b"), (None, "a"), (9, "unknown")],
        "size int, kind string",
    )
    assert [row.guess for row in model.transform(test_df).collect()] == pytest.approx(
        [7, 3, 5, 1]
    )
    assert {node.categories for node in model.stages[-1].trees.trees[1].values()} == {
        None,
        frozenset("b"),
    }

    indexed_df = model.stages[0].transform(test_df.withColumn("other", F.lit(0)))
    reordered_df = model.stages[-1].transform(
        assemble_features(indexed_df, ["other", "kind_no", "size"])
    )
    assert [row.guess for row in reordered_df.collect()] == pytest.approx([7, 3, 5, 1])
    with pytest.raises(SchemaError, match="lacks the required column.* size"):
        model.transform(test_df.drop("size"))
    with pytest.raises(SchemaError, match="lacks the required column.* size"):
        model.stages[-1].transform(assemble_features(indexed_df, ["kind_no"]))


def test_train_validation_split_can_tune_boosted_trees(table):
    df = assemble_features(
        table.withColumn("rest", F.col("id") % 3 == 1), ["size", "rest"]
    )
    estimator = BoostedTrees(labelCol="price", learner="grid", n_estimators=1)
    param_grid = ParamGridBuilder().addGrid(estimator.max_depth, [1, 2]).build()
    validator = TrainValidationSplit(
        estimator=estimator, estimatorParamMaps=param_grid, seed=0
    )
    shallow_rmse, deep_rmse = (
        validator.setEvaluator(RegressionEvaluator(labelCol="price"))
        .fit(df)
        .validationMetrics
    )
    assert shallow_rmse > 0.5 and deep_rmse == pytest.approx(0, abs=1e-9)


def test_saving_stage_with_lambda_metric_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="module:function"):
        BoostedTrees(metric=lambda label, prediction, weight: F.max(label)).save(
            str(tmp_path / "stage")
        )


def test_saved_pipeline_includes_extra_column_definitions(spark, small, tmp_path):
    dataset = Dataset(spark, small)
    extra_columns = ["ask_size2 / 2 AS offered"]
    features = ["vol", "mean_offered", "stock_id"]
    params = BoostingParams(max_depth=2, n_estimators=3)
    inputs = TrainingInputs(
        dataset.inputs.book,
        dataset.inputs.trades,
        dataset.inputs.targets,
        extra_columns=extra_columns,
    )
    settings = {
        "learner": "rows",
        "params": params,
        "holdout": HoldoutConfig(refit=False),
    }
    pipelines.train_pipeline(
        spark, inputs, f"{tmp_path}/run", features, ["stock_id"], **settings
    )
    scores_df = pipelines.score_with_pipeline(
        spark, dataset.path("book_test"), f"{tmp_path}/run/pipeline", f"{tmp_path}/out"
    )

    train_df = nested_holdout_split(inputs.stored(spark, features)).where("NOT is_test")
    fit = fit_on_rows(
        train_df, F.col("is_validation"), features, params, 42, categorical=["stock_id"]
    )
    test_df = compute_features(
        with_extra_columns(dataset.read("book_test"), extra_columns), None, features
    )
    assert_same_rows(
        scores_df,
        test_df.select(F.concat_ws("-", "stock_id", "time_id"), predict(fit.model)),
    )
