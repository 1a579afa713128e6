"""SparkSession setup and helpers for reading and temporarily overriding its configuration."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

Settings = Mapping[str, str]

# Lets identical stages of an iterative plan share one codegen cache entry.
CODEGEN_CACHE_SETTINGS = {"spark.sql.codegen.useIdInClassName": "false"}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Iterations and micro-batches repeat their plans. These two settings let them reuse codegen.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_RUNTIME_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Word and document keys are always skewed, so skew join optimization is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tokenizing costs far more per byte than opening a file, so use small splits for small inputs.
    "spark.sql.files.openCostInBytes": "256k",
    **CODEGEN_CACHE_SETTINGS,
}


def _filter_unset_settings(spark: SparkSession, settings: Settings) -> Settings:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def build_session(
    app_name: str = "lexitally",
    master: str | None = None,
    settings: Settings | None = None,
) -> SparkSession:
    """Return a session with the library's defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in _filter_unset_settings(spark, _RUNTIME_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the library to local Python workers' PYTHONPATH, regardless of the working directory.

    Remote workers need it installed, or shipped with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    python_paths = [
        entry for entry in environment.get("PYTHONPATH", "").split(os.pathsep) if entry
    ]
    root = str(Path(__file__).resolve().parent.parent)
    if root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, root])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, which is negative if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def file_listing_settings(spark: SparkSession) -> Settings:
    """Return settings that limit parallel file listing to one task per core instead of per path."""
    parallelism = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism)
    }


@contextmanager
def scoped_settings(spark: SparkSession, settings: Settings) -> Iterator[None]:
    """Apply ``settings`` within the ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_settings(
    spark: SparkSession, settings: Settings
) -> AbstractContextManager[None]:
    """Like :func:`scoped_settings`, but does not override keys already set on the session."""
    return scoped_settings(spark, _filter_unset_settings(spark, settings))
