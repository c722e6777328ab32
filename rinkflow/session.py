"""Spark session helpers: recommended settings, scoped caching and concurrent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# These affect speed and memory only; no result depends on them.
RECOMMENDED_SETTINGS = {
    # Optimise skewed joins even when that adds a shuffle for the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Whole-stage codegen over the 40 play columns generates methods that the JVM compiles slowly.
    "spark.sql.codegen.maxFields": "32",
    # 1 MB of Parquet decompresses to about 15 MB of JSON, enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # A response body can exceed 1 MB, so the default batch size of 4096 rows is too large.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str] = RECOMMENDED_SETTINGS
) -> None:
    """Apply each setting that is not already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def job(
    run: Callable[..., DataFrame], settings: Mapping[str, str] = RECOMMENDED_SETTINGS
) -> Callable[..., DataFrame]:
    """Decorate a `(spark, data_dir, ...)` function to apply default session settings first."""

    @wraps(run)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        apply_default_settings(spark, settings)
        return run(spark, *args, **kwargs)

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate for a DataFrame, derived from its input file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
