"""Spark ML stages that expose the library's features, models and metrics for use in a custom ``Pipeline``.

They can be combined with built-in Spark stages, tuned with ``ParamGridBuilder`` and Spark's validators, and saved and
loaded as part of a ``PipelineModel``. Parameters are passed to each stage as keyword arguments.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Collection

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCols,
    HasLabelCol,
    HasOutputCol,
    HasPredictionCol,
    HasSeed,
    HasValidationIndicatorCol,
    HasWeightCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvol.functions.numeric import is_finite, is_positive
from tickvol.models.design_matrix import assemble_features, feature_slots
from tickvol.models.grid_boosting import fit_on_grid
from tickvol.models.hooks import resolve_metric, get_hook_name
from tickvol.models.linear import LinearModel
from tickvol.models.linear_validation import fit_splits
from tickvol.models.params import BoostedFit, BoostingParams
from tickvol.models.row_boosting import fit_on_rows
from tickvol.models.scoring import predict
from tickvol.models.store import load_model, save_model
from tickvol.models.trees import TreeModel
from tickvol.models.validation import check_learner
from tickvol.operators.feature_sets import compute_features, with_extra_columns
from tickvol.operators.features import BOOK_FEATURES
from tickvol.operators.membership import Splits
from tickvol.operators.splits import DEFAULT_SEED
from tickvol.sources import files
from tickvol.sources.schemas import (
    BOOK,
    BUCKET,
    SchemaError,
    check_columns,
    check_schema,
)
from tickvol.workspace import scratch_scope

_CONVERTERS = {
    int: TypeConverters.toInt,
    float: TypeConverters.toFloat,
    str: TypeConverters.toString,
}


def _make_param(name: str, doc: str, converter=TypeConverters.identity) -> Param:
    return Param(Params._dummy(), name, doc, converter)


def _with_boosting_params(stage: type) -> type:
    for field in dataclasses.fields(BoostingParams):
        setattr(
            stage,
            field.name,
            _make_param(
                field.name, "see BoostingParams", _CONVERTERS[type(field.default)]
            ),
        )
    return stage


class _HasMetric(Params, DefaultParamsReadable, DefaultParamsWritable):
    metric = _make_param(
        "metric",
        "the error to go by: a name, or an aggregate of label, prediction and weight",
    )

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the metric by name. Custom metrics must therefore be importable."""
        name = get_hook_name(self.getOrDefault(self.metric))
        resolve_metric(name)
        return DefaultParamsWriter(self.copy({self.metric: name}))


class _HasWeightedLabel(HasLabelCol, HasWeightCol):
    def _labelled(self, dataset: DataFrame, **extra_cols: str) -> DataFrame:
        """Select ``target``, ``weight`` and ``extra_cols`` (aliased by keyword) from rows with a positive weight."""
        weight_mapping = (
            {"weight": self.getWeightCol()} if self.isDefined(self.weightCol) else {}
        )
        column_mapping = {"target": self.getLabelCol(), **weight_mapping, **extra_cols}
        check_columns(
            dataset.columns, list(column_mapping.values()), "the labelled table"
        )
        columns = {"weight": F.lit(1)} | {
            alias: dataset[name] for alias, name in column_mapping.items()
        }
        return dataset.select(
            *(column.alias(alias) for alias, column in columns.items())
        ).where(is_positive("weight"))


class BookFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Aggregates a stored order book into one row per bucket, with the bucket keys and the requested features.

    Use it as the first pipeline stage to save custom column definitions along with the model.
    """

    features = _make_param(
        "features",
        "the features to compute; all but those of trades",
        TypeConverters.toListString,
    )
    extra_columns = _make_param(
        "extra_columns",
        "further columns of the book, as SQL with AS",
        TypeConverters.toListString,
    )

    def __init__(self, **kwargs):
        super().__init__()
        self._setDefault(features=list(BOOK_FEATURES), extra_columns=[])
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        check_schema(dataset.schema, BOOK, "the book")
        book_df = with_extra_columns(dataset, self.getOrDefault(self.extra_columns))
        return compute_features(book_df, None, self.getOrDefault(self.features))


class FeatureAssembler(
    Transformer,
    HasInputCols,
    HasOutputCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Assembles ``inputCols`` into a feature vector, storing their names as metadata and replacing nulls with NaN."""

    def __init__(self, **kwargs):
        super().__init__()
        self._setDefault(outputCol="features")
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return assemble_features(dataset, self.getInputCols(), self.getOutputCol())


@_with_boosting_params
class BoostedTrees(
    Estimator,
    HasFeaturesCol,
    _HasWeightedLabel,
    HasValidationIndicatorCol,
    HasPredictionCol,
    HasSeed,
    _HasMetric,
):
    """Fits boosted trees to a design matrix. Each ``BoostingParams`` field is exposed as a parameter of the same name.

    Early stopping uses the rows flagged by ``validationIndicatorCol``, or the training rows if there are none. Rows
    without a finite label or a positive weight are skipped; the grid learner also skips non-positive labels. The
    input is scanned several times, so it should be materialized first.
    """

    learner = _make_param(
        "learner",
        "rows, or grid for at most two numeric features",
        TypeConverters.toString,
    )
    refit = _make_param(
        "refit",
        "whether to fit the chosen number of trees again on all rows",
        TypeConverters.toBoolean,
    )
    keyCols = _make_param(
        "keyCols",
        "the columns that bagging draws a row by",
        TypeConverters.toListString,
    )

    def __init__(self, **kwargs):
        super().__init__()
        self._setDefault(
            labelCol="target", seed=DEFAULT_SEED, **dataclasses.asdict(BoostingParams())
        )
        self._setDefault(learner="rows", metric="rmspe", refit=False, keyCols=BUCKET)
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        get_param = self.getOrDefault
        features_col = self.getFeaturesCol()
        params = BoostingParams(
            **{
                field.name: get_param(field.name)
                for field in dataclasses.fields(BoostingParams)
            }
        )
        keys = {
            f"_key_{index}": name
            for index, name in enumerate(get_param(self.keyCols))
            if params.samples_rows
        }
        indicator = (
            {"_validates": self.getValidationIndicatorCol()}
            if self.isDefined(self.validationIndicatorCol)
            else {}
        )
        df = self._labelled(
            dataset, **keys, **indicator, **{features_col: features_col}
        )
        slots = feature_slots(df, features_col)
        categorical = [name for name, slot in slots.items() if slot.is_categorical]
        check_learner(
            get_param(self.learner), list(slots), get_param(self.metric), categorical
        )
        df = df.select(
            *df.drop(features_col).columns,
            *(slot.value.alias(name) for name, slot in slots.items()),
        )

        keep = "refit" if get_param(self.refit) else "best"
        common_args = (
            F.expr("_validates IS TRUE" if indicator else "false"),
            list(slots),
            params,
            self.getSeed(),
            keep,
        )
        with scratch_scope(dataset.sparkSession):
            if get_param(self.learner) == "grid":
                fit = fit_on_grid(
                    df.where(is_positive("target")),
                    *common_args,
                    metric=get_param(self.metric),
                )
            else:
                kwargs = {
                    "metric": get_param(self.metric),
                    "categorical": categorical,
                    "keys": list(keys) or ["target"],
                }
                fit = fit_on_rows(df.where(is_finite("target")), *common_args, **kwargs)
        return self._copyValues(BoostedTreesModel(fit.model, fit))


class LeastSquares(
    Estimator,
    HasFeaturesCol,
    _HasWeightedLabel,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Fits a linear model to a design matrix in one pass. The number of aggregates is quadratic in the feature count.

    Unlike Spark's ``LinearRegression``, it can minimize relative error, treats missing values as zero, and resolves
    features by name. Rows without a finite label or a positive weight are skipped. Features that are constant or
    collinear with earlier ones get a coefficient of 0. Encode categorical features with ``OneHotEncoder`` first.
    """

    objective = _make_param(
        "objective",
        "the error that the fit makes least: mse or rmspe",
        TypeConverters.toString,
    )

    def __init__(self, **kwargs):
        super().__init__()
        self._setDefault(labelCol="target", objective="mse")
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> LeastSquaresModel:
        df = self._labelled(dataset, **{self.getFeaturesCol(): self.getFeaturesCol()})
        slots = feature_slots(df, self.getFeaturesCol())
        if categorical := [name for name, slot in slots.items() if slot.is_categorical]:
            raise SchemaError(
                f"a linear model takes numbers; put {', '.join(categorical)} through a OneHotEncoder"
            )
        feature_cols = {name: slot.value for name, slot in slots.items()}
        [model] = fit_splits(
            Splits.holdout(df, F.lit(False)),
            feature_cols,
            self.getOrDefault(self.objective),
        )
        return self._copyValues(LeastSquaresModel(model))


class ForecastEvaluator(Evaluator, _HasWeightedLabel, HasPredictionCol, _HasMetric):
    """Evaluates predictions for Spark's validators using RMSPE, another built-in metric, or a custom metric.

    A row with weight ``w`` is equivalent to ``w`` copies. Rows without a finite label or a positive weight are skipped.
    Lower is better. A null or NaN result is returned as infinity so that it ranks last.
    """

    def __init__(self, **kwargs):
        super().__init__()
        self._setDefault(labelCol="target", metric="rmspe")
        self._set(**kwargs)

    def isLargerBetter(self) -> bool:
        return False

    def _evaluate(self, dataset: DataFrame) -> float:
        df = self._labelled(dataset, prediction=self.getPredictionCol()).where(
            is_finite("target")
        )
        metric = resolve_metric(self.getOrDefault(self.metric))
        [score] = df.agg(metric(df["target"], df["prediction"], df["weight"])).first()
        return math.inf if score is None or math.isnan(score) else float(score)


class _FittedStage(
    Model,
    HasFeaturesCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Base class that saves ``model`` as ``model.json`` in the stage directory, where the scoring job also reads it."""

    def __init__(self, model: LinearModel | TreeModel | None = None, **kwargs):
        super().__init__()
        self.model = model
        self._set(**kwargs)

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)

    def _feature_values(
        self, dataset: DataFrame, categorical: Collection[str] = ()
    ) -> list[Column]:
        """Extract the model's features from the feature vector by name, regardless of position."""
        slots = feature_slots(dataset, self.getFeaturesCol())
        names = self.model.features
        check_columns(list(slots), list(names), f"the vector {self.getFeaturesCol()}")
        if mismatched := [
            name
            for name in names
            if slots[name].is_categorical != (name in categorical)
        ]:
            raise SchemaError(
                f"{', '.join(mismatched)} must be categorical just where it was in training"
            )
        return [slots[name].value.alias(name) for name in names]


class BoostedTreesModel(_FittedStage):
    """Adds predictions from ``trees``. ``summary`` holds the learning curves and, as in Spark ML, is not saved."""

    def __init__(
        self,
        trees: TreeModel | None = None,
        summary: BoostedFit | None = None,
        **kwargs,
    ):
        super().__init__(trees, **kwargs)
        self.summary = summary

    @property
    def trees(self) -> TreeModel:
        return self.model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = F.struct(*self._feature_values(dataset, self.trees.categorical))
        return dataset.withColumn(
            self.getPredictionCol(), predict(self.trees, features)
        )


class LeastSquaresModel(_FittedStage):
    """Adds predictions from a linear ``model`` using native Spark expressions, without a Python UDF."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getPredictionCol(),
            self.model.prediction(self._feature_values(dataset)),
        )


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(
            self.sparkSession, self.instance.model, files.join(path, "model.json")
        )


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> _FittedStage:
        stage = super().load(path)
        stage.model = load_model(self.sparkSession, files.join(path, "model.json"))
        return stage
