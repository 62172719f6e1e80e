"""Walk-forward backtest of the linear model: each time id is forecast by a model fitted only on earlier time ids.

The regression moments are additive, so cumulative sums over the time ids produce all the fits at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.functions.metrics import rmspe
from tickvol.models.linear import (
    coefficient_names,
    fitted_value,
    moment_names,
    moments,
    solve_normal_equations,
)
from tickvol.models.linear_validation import MIN_INDEPENDENCE
from tickvol.operators.ordered import max_of, min_of, sum_of, with_running
from tickvol.operators.skew import salted_join
from tickvol.workspace import materialize

MIN_PAST_BUCKETS = 10


def walk_forward_forecasts(
    training_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add ``n_train``, the count of earlier buckets, and ``prediction`` from the model fitted on them (null if none)."""
    min_max_aggs = [
        F.expr(f"{agg_name}({name}) AS {agg_name}_{name}")
        for name in features
        for agg_name in ("min", "max")
    ]
    stats_struct = F.struct(
        F.count("*").alias("n_train"), *min_max_aggs, *moments(features)
    ).alias("own")
    stats_by_time = training_df.groupBy("time_id").agg(stats_struct)
    running_aggs = {
        name: sum_of(f"own.{name}") for name in ["n_train", *moment_names(features)]
    }
    running_aggs |= {f"min_{name}": min_of(f"own.min_{name}") for name in features}
    running_aggs |= {f"max_{name}": max_of(f"own.max_{name}") for name in features}
    fits = solve_normal_equations(
        with_running(
            materialize(stats_by_time, "times"), [], ["time_id"], running_aggs
        ),
        features,
        MIN_INDEPENDENCE,
    )

    has_fit_sql = " AND ".join(
        [
            f"n_train >= {MIN_PAST_BUCKETS}",
            *(f"min_{name} < max_{name}" for name in features),
        ]
    )
    fits = fits.selectExpr(
        "time_id", "n_train", f"{has_fit_sql} AS has_fit", *coefficient_names(features)
    )
    prediction = F.when(F.col("has_fit"), fitted_value(features)).alias("prediction")
    joined = salted_join(training_df, materialize(fits, "fits"), ["time_id"])
    return joined.select(*training_df.columns, "n_train", prediction)


def walk_forward_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the forecast RMSPE, the naive ``vol`` baseline RMSPE and the cumulative forecast RMSPE per time id."""
    errors_by_time = forecasts.groupBy("time_id", "n_train").agg(
        F.count("*").alias("n_test"),
        rmspe("target", "prediction", "weight").alias("rmspe"),
        rmspe("target", "vol", "weight").alias("naive_rmspe"),
        F.expr("sum(if(prediction IS NULL, 0, weight)) AS weight"),
    )
    errors_by_time = materialize(
        errors_by_time.withColumn(
            "squares", F.expr("zeroifnull(weight * rmspe * rmspe)")
        ),
        "errors",
    )
    running_aggs = {"past_squares": sum_of("squares"), "past_weight": sum_of("weight")}
    return with_running(errors_by_time, [], ["time_id"], running_aggs).selectExpr(
        *errors_by_time.drop("weight", "squares").columns,
        "sqrt(try_divide(past_squares + squares, past_weight + weight)) AS running_rmspe",
    )
