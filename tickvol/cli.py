"""Command-line interface: ``python -m tickvol <job> [options]``.

Options are generated from each job's function signature, with config dataclasses expanded to one option per field.
This keeps the CLI in sync with the Python API.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import re
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tickvol.jobs import (
    boosted,
    evaluate,
    folds,
    linear,
    own_models,
    pipelines,
    predict,
    prepare,
    promotion,
    refresh,
    search,
)
from tickvol.plans.catalog import describe_queries, run_query
from tickvol.session import get_session
from tickvol.streaming import book, closing, totals

JOBS = {
    "load-book": prepare.load_book,
    "check-book": prepare.check_book,
    "compact": prepare.compact_table,
    "load-labels": prepare.load_labels,
    "upsert-labels": prepare.upsert_labels,
    "features": prepare.build_features,
    "folder-features": prepare.build_folder_features,
    "refresh-features": refresh.refresh_features,
    "compact-store": refresh.compact_store,
    "training-set": prepare.build_training_set,
    "weighted-training-set": prepare.build_weighted_training_set,
    "wide-training-set": prepare.build_wide_training_set,
    "training-store": prepare.build_training_store,
    "relabel": prepare.relabel_training_store,
    "fit-linear": linear.fit_on_all,
    "train-linear": linear.train_linear,
    "train-linear-epochs": linear.train_linear_by_epochs,
    "backtest": linear.walk_forward,
    "select-features": linear.select_features,
    "train-boosted": boosted.train_boosted,
    "train-wide": boosted.train_wide_boosted,
    "train-bagged": boosted.train_bagged,
    "train-categorical": own_models.train_with_categories,
    "validate-score": own_models.validate_and_score,
    "validate-linear": own_models.validate_linear,
    "train-pipeline": pipelines.train_pipeline,
    "select-pipeline": pipelines.select_pipeline,
    "score-pipeline": pipelines.score_with_pipeline,
    "fit-stumps": boosted.fit_stumps,
    "cross-validate": search.cross_validate,
    "tune": search.tune,
    "tune-adaptive": search.tune_adaptively,
    "kfold": folds.train_folds,
    "kfold-nodes": folds.publish_fold_models,
    "retrain-promote": promotion.retrain_and_promote,
    "score": predict.score,
    "explain": predict.explain,
    "tune-kfold-score": predict.tune_train_and_score,
    "forecast-metrics": evaluate.measure_forecasts,
    "cv-summary": evaluate.summarize_folds,
    "rank-models": evaluate.rank_saved_models,
    "stream-features": book.stream_features,
    "stream-predictions": book.stream_predictions,
    "stream-closed-buckets": closing.stream_closed_buckets,
    "stream-labelled-buckets": totals.stream_labelled_buckets,
    "stream-forecast-errors": totals.stream_forecast_errors,
    "stream-linear-fit": totals.stream_linear_fit,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickvol",
        description="Volatility features, models and forecasts from order-book snapshots.",
        epilog="Options can also be read from a file, one per line, by passing @FILE.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=f"queries:\n{describe_queries()}" if job is run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for param_name, param_type, default in _get_job_parameters(job):
            if not dataclasses.is_dataclass(param_type):
                _add_option(subparser, param_name, param_type, default)
                continue
            group = subparser.add_argument_group(param_name)
            defaults = param_type() if default is inspect.Parameter.empty else default
            for field, field_type in typing.get_type_hints(param_type).items():
                _add_option(
                    group,
                    field,
                    field_type,
                    getattr(defaults, field),
                    _get_attribute_help(param_type, field),
                )
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="N",
            help="print the first N rows of the result",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = JOBS[options["job"]]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickvol").setLevel(logging.INFO)
    try:
        job_kwargs = {
            name: _get_option_value(options, name, param_type)
            for name, param_type, _ in _get_job_parameters(job)
        }
        result = job(get_session(f"tickvol {options['job']}"), **job_kwargs)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"tickvol {options['job']}: {error}\n")
    if not isinstance(result, DataFrame):
        result.awaitTermination()
    elif options["show"]:
        result.show(options["show"])


def _get_job_parameters(job: Callable) -> list[tuple[str, type, object]]:
    hints = typing.get_type_hints(job)
    return [
        (name, hints[name], p.default)
        for name, p in inspect.signature(job).parameters.items()
        if name != "spark"
    ]


def _get_option_value(options: dict, name: str, param_type: type) -> object:
    if dataclasses.is_dataclass(param_type):
        return param_type(
            **{
                field.name: options[field.name]
                for field in dataclasses.fields(param_type)
            }
        )
    return options[name]


def _add_option(
    parser, name: str, param_type: type, default: object, help_text: str = ""
) -> None:
    if typing.get_origin(param_type) is types.UnionType:
        param_type = typing.get_args(param_type)[0]
    if typing.get_origin(param_type) is typing.Literal:
        kwargs = {"choices": typing.get_args(param_type)}
    elif typing.get_origin(param_type) in (list, Sequence):
        kwargs = {"nargs": "+", "type": typing.get_args(param_type)[0]}
    elif param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {"type": param_type}
    required = default is inspect.Parameter.empty
    if not required and default not in (None, ()):
        help_text = f"{help_text} (default: {default})"
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        required=required,
        default=default,
        help=help_text.strip(),
        **kwargs,
    )


def _get_attribute_help(config_cls: type, field: str) -> str:
    """Return a field's description from the ``Attributes`` section of the class docstring."""
    match = re.search(
        rf"^ {{4}}{field}: (.*(?:\n {{8}}.*)*)",
        inspect.getdoc(config_cls),
        re.MULTILINE,
    )
    return " ".join(match[1].replace("``", "").split()) if match else ""
