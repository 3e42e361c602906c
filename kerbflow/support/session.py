"""SparkSession configuration for the CLI, and helpers for running Spark jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance and cleanup settings only. Results do not depend on these or on the session time zone.
RECOMMENDED_CONFIGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short queries, so planning and code generation are a large share of the runtime.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_session_builder(app_name: str = "kerbflow") -> SparkSession.Builder:
    """Return a builder with the recommended configs. The deployment sets master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_CONFIGS)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def run_concurrently(spark: SparkSession, *funcs: Callable[[], T]) -> list[T]:
    """Run independent callables in separate threads so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(len(funcs) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]
