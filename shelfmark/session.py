"""Helpers for creating a Spark session and running independent job steps concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recurring runs regenerate the same classes, more than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(config_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and cluster sizing are left to ``spark-submit``.

    Job results do not depend on these session settings.
    """
    config = {**_SPARK_CONFIG, **(config_overrides or {})}
    return SparkSession.builder.appName("shelfmark").config(map=config).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to make use of otherwise idle cores.

    Results are returned in input order. If a step fails, its error is raised after all steps end.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
