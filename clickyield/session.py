"""Spark session setup and concurrent job execution."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs run many small plans repeatedly, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("clickyield").config(
        map=DEFAULT_SPARK_CONF | (extra_conf or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, used as the cluster's target parallelism."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def limit_arrow_batch_bytes(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Within this context, flush Arrow batches to Python once they reach `max_bytes`."""
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES)
    spark.conf.set(_ARROW_BATCH_BYTES, max_bytes)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES, previous_limit)


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
