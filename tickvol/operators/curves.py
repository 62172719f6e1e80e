"""Early stopping and best-trial selection from logged learning curves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.functions.numeric import is_finite
from tickvol.operators.ordered import min_of, with_running

CURVE_KEYS = ["search_id", "trial_no", "split_no"]


def early_stopping(round_logs: DataFrame, patience: int = 20) -> DataFrame:
    """Return each curve's best boosting round and its stopping round for the given ``patience``.

    A round is an improvement if its RMSPE is finite and strictly the lowest so far. Patience is measured in round
    numbers, so missing log lines don't extend it. Rounds logged after the stopping round are ignored.
    """
    # The running minimum of (rmspe, round_no) gives both the best score and the latest round that improved.
    round_metrics = F.when(is_finite("rmspe"), F.struct("rmspe", "round_no", "rmse"))
    running_best = with_running(
        round_logs, CURVE_KEYS, ["round_no"], {"best": min_of(round_metrics)}
    )
    stop_expr = f"if(bigint(round_no) - best.round_no >= {max(int(patience), 1)}, struct(round_no, best), NULL)"
    return (
        running_best.withColumn("best", F.least("best", round_metrics))
        .groupBy(*CURVE_KEYS)
        .agg(
            F.expr(f"min({stop_expr}) AS stall"),
            F.expr("min(best) AS best"),
            F.expr("max(round_no) AS last_round"),
        )
        .withColumn("kept", F.expr("coalesce(stall.best, best)"))
        .selectExpr(
            *CURVE_KEYS,
            "kept.round_no AS best_round",
            "kept.rmspe AS best_rmspe",
            "kept.rmse AS rmse",
            "coalesce(stall.round_no, last_round) AS stop_round",
            "stall IS NOT NULL AS stopped_early",
        )
    )


def best_trial(stopped_curves: DataFrame) -> DataFrame:
    """Return each search's trial with the lowest median ``best_rmspe`` across splits; ties go to the earlier trial.

    The exact median buffers only one value per split of a trial, regardless of curve length.
    """
    trials = (
        stopped_curves.dropna(subset="best_rmspe")
        .groupBy("search_id", "trial_no")
        .agg(
            F.median("best_rmspe").alias("median_rmspe"), F.count("*").alias("n_splits")
        )
    )
    best_trials = trials.groupBy("search_id").agg(
        F.expr("min(struct(median_rmspe, trial_no, n_splits)) AS winner"),
        F.expr("count(*) AS n_trials"),
    )
    return best_trials.select(
        "search_id",
        "winner.trial_no",
        "winner.median_rmspe",
        "winner.n_splits",
        "n_trials",
    )
