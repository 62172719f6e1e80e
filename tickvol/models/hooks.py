"""A caller's own metrics and splitters: functions, or ``module:function`` on a command line or in a file."""

from __future__ import annotations

import functools
import pkgutil
from collections.abc import Callable, Collection

from pyspark.sql import Column

from tickvol.functions import metrics

# An aggregate function of (label, prediction, weight). Lower is better, so negate scores such as R2.
Metric = Callable[[Column, Column, Column], Column]

METRICS: dict[str, Metric] = {
    name: metrics.MEASURES[name] for name in ("rmspe", "rmse", "mae", "mse", "mape")
}


def resolve_metric(metric: str | Metric) -> Metric:
    return (
        METRICS[metric]
        if is_built_in(metric, METRICS)
        else resolve_custom_hook("metric", metric, METRICS)
    )


def is_built_in(hook: str | Callable, names: Collection[str]) -> bool:
    return isinstance(hook, str) and hook in names


def resolve_custom_hook(
    kind: str, hook: str | Callable, built_in: Collection[str]
) -> Callable:
    """Return ``hook`` if it is callable; otherwise import it from its ``module:function`` path."""
    if callable(hook):
        return hook
    message = f"there is no {kind} {hook!r}; choose from {', '.join(built_in)}, or name your own as module:function"
    try:
        resolved = pkgutil.resolve_name(hook) if ":" in hook else None
    except (ImportError, AttributeError, ValueError) as error:
        raise ValueError(message) from error
    if not callable(resolved):
        raise ValueError(message)
    return resolved


def get_hook_name(hook: str | Callable) -> str:
    """Return the name to record for a hook. Module-level functions can be re-imported by this name."""
    if isinstance(hook, functools.partial):
        arguments = [
            *map(repr, hook.args),
            *(f"{name}={value!r}" for name, value in hook.keywords.items()),
        ]
        return f"{get_hook_name(hook.func)}({', '.join(arguments)})"
    return (
        f"{hook.__module__}:{hook.__qualname__}"
        if hasattr(hook, "__qualname__")
        else str(hook)
    )
