"""SparkSession factory with this library's defaults. Any other classic (non-Connect) session also works."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every Column operation makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run many similar plans; the default cache size of 100 classes causes repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(
    app_name: str = "tickvol",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the ``spark-submit`` setting applies."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
