"""Spark session setup for the CLI and the tests."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# The legacy INT96 encoding has no statistics, which prevents row group pruning on time filters.
PARQUET_TIMESTAMP_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# These settings affect only performance and memory use. Results do not depend on them.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    **PARQUET_TIMESTAMP_CONF,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # This is also the minimum split size, and the default of 4 MB holds half a million gold rows.
    "spark.sql.files.openCostInBytes": "1m",
    # Use disk-backed state because event ID deduplication state can outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Static configs cannot be changed after Spark starts, so only ``settings`` can override them.
_STARTUP_CONF = {
    # Capturing the Python call site of every expression doubles micro-batch planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With the default of 100, streams in one session would evict each other's compiled classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "watchtide",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Build a tuned session. ``settings`` and ``spark-submit`` configs override ``DEFAULT_SPARK_CONF``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_CONF, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()

    default_conf = dict(DEFAULT_SPARK_CONF)
    if spark.sparkContext.master.startswith("local"):
        default_conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in default_conf.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config. Streams started inside the block keep the value."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    with ExitStack() as stack:
        for key, value in settings.items():
            if spark.conf.get(key, None) is None:
                stack.enter_context(setting(spark, key, value))
        yield
