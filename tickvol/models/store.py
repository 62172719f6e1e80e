"""Save and load models from JSON files, and from the tables of previous runs and their tree nodes."""

from __future__ import annotations

import itertools
import json
import math
import sys
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.models.linear import LinearModel
from tickvol.models.params import BoostingParams
from tickvol.models.scoring import Model
from tickvol.models.trees import Node, TreeModel
from tickvol.operators.features import BOOK_FEATURES
from tickvol.sources import files

# A model's run_id and fold.
ModelKey = tuple[int, int]

# Models are serialized with the scoring tasks, so limit the number of nodes loaded at a time.
MAX_LOADED_NODES = 5_000_000

REQUIRED_TUNED_PARAMS = ("max_depth", "num_leaves", "min_data_in_leaf")

# Optional hyperparameters read from a stored run, mapped to their upper bounds.
OPTIONAL_TUNED_PARAMS = {
    "n_estimators": BoostingParams.n_estimators,
    "colsample_bytree": 1.0,
    **dict.fromkeys(
        ("min_child_weight", "reg_alpha", "reg_lambda", "min_split_gain"),
        sys.float_info.max,
    ),
}

_NODE_FIELDS = ["tree_no", "node_no", "feature", "threshold", "leaf_value"]


@dataclass(frozen=True)
class TuningRun:
    """A previous tuning run and the contents of its validated parameter file."""

    run_id: int
    tree_shape: BoostingParams
    stored: dict

    def all_settings(self) -> tuple[BoostingParams, dict[str, str]]:
        """Return ``tree_shape`` with positive optional parameters applied, and each stored parameter's status."""
        overrides = {
            name: min(self.stored[name], upper_bound)
            for name, upper_bound in OPTIONAL_TUNED_PARAMS.items()
            if type(self.stored.get(name)) in (int, float) and self.stored[name] > 0
        }
        if "n_estimators" in overrides:
            overrides["n_estimators"] = max(1, math.floor(overrides["n_estimators"]))
        params = replace(self.tree_shape, **overrides)

        def get_status(name: str) -> str:
            if name not in BoostingParams.__dataclass_fields__:
                return "without effect"
            return (
                "applied"
                if getattr(params, name) == self.stored[name]
                else "overridden"
            )

        return params, {name: get_status(name) for name in self.stored}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model and its feature list to a single JSON file. Numbers round-trip exactly."""
    if isinstance(model, LinearModel):
        payload = {
            "kind": "linear",
            "weights": model.weights,
            "intercept": model.intercept,
        }
    else:
        nodes = [
            (*node, categories and sorted(categories, key=repr))
            for *node, categories in model.nodes()
        ]
        fields = ["tree_no", "node_no", *Node._fields]
        payload = {
            "kind": "trees",
            "categorical": model.categorical,
            "node_fields": fields,
            "nodes": nodes,
        }
    files.write_json(spark, path, {"features": model.features, **payload})


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by ``save_model``."""
    payload = files.read_json(spark, path)
    if payload.get("kind") == "linear":
        return LinearModel(
            tuple(payload["features"]), tuple(payload["weights"]), payload["intercept"]
        )
    if payload.get("kind") == "trees":
        nodes = (
            (tree_no, node_no, *_deserialize_node(Node(*node)))
            for tree_no, node_no, *node in payload["nodes"]
        )
        return TreeModel.from_nodes(
            payload["features"], nodes, payload.get("categorical", ())
        )
    raise ValueError(f"{path} is not a saved model")


def load_models(spark: SparkSession, path: str) -> list[Model]:
    """Load the model in a ``.json`` file, or all models in a folder ordered by file name."""
    if path.endswith(".json"):
        return [load_model(spark, path)]
    names = files.list_names(spark, path)
    if not names:
        raise FileNotFoundError(f"there are no models in {path}")
    return [load_model(spark, files.join(path, name)) for name in names]


def save_models(spark: SparkSession, models: Sequence[Model], folder: str) -> None:
    """Write one file per model, named so that ``load_models`` preserves their order."""
    for fold, model in enumerate(models):
        save_model(spark, model, files.join(folder, f"fold_{fold:03d}.json"))


def publish_models(spark: SparkSession, models: Sequence[Model], registry: str) -> None:
    """Publish a registry release that becomes current only once all models are written. Old releases are retained."""
    folder = f"models/{uuid.uuid4().hex}"
    releases_path = files.join(registry, "releases")
    save_models(spark, models, files.join(registry, folder))
    version = len(files.list_names(spark, releases_path)) + 1
    files.write_json(
        spark, files.join(releases_path, f"{version:010d}.json"), {"folder": folder}
    )


def load_current_models(spark: SparkSession, registry: str) -> list[Model]:
    """Load the most recently published models, or return an empty list if there are no releases."""
    if not (releases := files.list_names(spark, files.join(registry, "releases"))):
        return []
    release = files.read_json(spark, files.join(registry, "releases", releases[-1]))
    return load_models(spark, files.join(registry, release["folder"]))


def latest_run_id(runs: DataFrame, nodes: DataFrame, kind: str) -> int | None:
    """Return the ID of the latest run of this kind that produced a model, skipping crashed runs."""
    finished = runs.where(F.col("kind") == kind).join(
        _filter_by_kind(nodes, kind).select("run_id").distinct(), "run_id"
    )
    latest = (
        finished.orderBy(F.desc("started_at"), F.desc("run_id"))
        .select("run_id")
        .first()
    )
    return None if latest is None else latest.run_id


def latest_models(runs: DataFrame, nodes: DataFrame, kind: str) -> list[TreeModel]:
    """Load the models of the run selected by ``latest_run_id``, in fold order."""
    run_id = latest_run_id(runs, nodes, kind)
    return (
        []
        if run_id is None
        else list(
            _collect_models(
                _filter_by_kind(nodes, kind).where(F.col("run_id") == run_id)
            ).values()
        )
    )


def load_models_in_batches(
    nodes: DataFrame, max_nodes: int = MAX_LOADED_NODES
) -> Iterator[dict[ModelKey, TreeModel]]:
    """Yield all models in a node table, in batches of at most ``max_nodes`` nodes."""
    node_counts = (
        nodes.groupBy("run_id", "fold")
        .count()
        .orderBy("run_id", "fold")
        .toLocalIterator()
    )
    batch, n_nodes = [], 0
    for run_id, fold, model_size in node_counts:
        if batch and n_nodes + model_size > max_nodes:
            yield _collect_models(_filter_key_range(nodes, batch[0], batch[-1]))
            batch, n_nodes = [], 0
        batch.append((run_id, fold))
        n_nodes += model_size
    if batch:
        yield _collect_models(_filter_key_range(nodes, batch[0], batch[-1]))


def parse_tuned_params(text: str, names: Sequence[str] | None = None) -> BoostingParams:
    """Parse and validate a tuning run's JSON. ``names`` selects the parameters to use (default: all known)."""
    document = json.loads(text, parse_constant=_reject_constant)
    if not isinstance(document, dict) or any(
        name not in document for name in REQUIRED_TUNED_PARAMS
    ):
        raise ValueError(
            f"tuned parameters must be a JSON object with {', '.join(REQUIRED_TUNED_PARAMS)}"
        )
    allowed_names = BoostingParams.__dataclass_fields__ if names is None else names
    return BoostingParams(
        **{name: value for name, value in document.items() if name in allowed_names}
    )


def latest_tuning_run(runs: DataFrame) -> TuningRun | None:
    """Return the latest tuning run with a valid parameter file."""
    tuning_runs = runs.where("kind = 'tuning' AND params_json IS NOT NULL").orderBy(
        F.desc("started_at"), F.desc("run_id")
    )
    for run_id, text in tuning_runs.select("run_id", "params_json").toLocalIterator():
        try:
            return TuningRun(
                run_id,
                parse_tuned_params(text, REQUIRED_TUNED_PARAMS),
                json.loads(text),
            )
        except (ValueError, RecursionError):
            continue
    return None


def _filter_by_kind(nodes: DataFrame, kind: str) -> DataFrame:
    """Keep only fold 0 for ``single`` runs, and all folds otherwise."""
    return nodes.where("fold = 0") if kind == "single" else nodes


def _deserialize_node(node: Node) -> Node:
    """Restore a node's field types. The JSON files store infinity and NaN as strings, and sets as lists."""
    threshold, value = (
        None if number is None else float(number)
        for number in (node.threshold, node.leaf_value)
    )
    categories = None if node.categories is None else frozenset(node.categories)
    return node._replace(threshold=threshold, leaf_value=value, categories=categories)


def _reject_constant(name: str):
    raise ValueError(f"{name} is not valid JSON")


def _filter_key_range(nodes: DataFrame, first: ModelKey, last: ModelKey) -> DataFrame:
    lower_bound = (
        f"run_id > {first[0]}L OR (run_id = {first[0]}L AND fold >= {first[1]})"
    )
    return nodes.where(lower_bound).where(
        f"run_id < {last[0]}L OR (run_id = {last[0]}L AND fold <= {last[1]})"
    )


def _collect_models(nodes: DataFrame) -> dict[ModelKey, TreeModel]:
    table = (
        nodes.select("run_id", "fold", *_NODE_FIELDS)
        .limit(MAX_LOADED_NODES + 1)
        .toArrow()
    )
    if table.num_rows > MAX_LOADED_NODES:
        raise ValueError(f"the models have more than {MAX_LOADED_NODES} nodes")
    sorted_table = table.sort_by([("run_id", "ascending"), ("fold", "ascending")])
    by_model = itertools.groupby(
        zip(*sorted_table.to_pydict().values()), key=lambda row: row[:2]
    )
    return {
        key: TreeModel.from_nodes(BOOK_FEATURES, (row[2:] for row in rows))
        for key, rows in by_model
    }
