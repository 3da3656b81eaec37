"""Spark sessions tuned for this library. Every job also runs on an externally created session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs cycle through more generated classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column operation dominates the planning time of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolation on, every stream starts its own Python workers and compiles its own generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    # For batch jobs, JVM throughput matters more than short GC pauses.
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m",
    "spark.sql.ui.explainMode": "simple",
}


def create_cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Create a session whose master, memory and parallelism come from ``spark-submit``."""
    return _session(settings or {})


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local session with one shuffle partition per core."""
    parallelism = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return _session({**LOCAL_SETTINGS, **parallelism, **(settings or {})})


def _session(settings: Mapping[str, str]) -> SparkSession:
    return (
        SparkSession.builder.appName("fakesift")
        .config(map={**SETTINGS, **settings})
        .getOrCreate()
    )
