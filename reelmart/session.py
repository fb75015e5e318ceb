"""Spark session setup for the command-line interface."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static settings that Spark reads only at startup.
STARTUP_SETTINGS = {
    # Long-running streams would otherwise leave a checkpoint behind for every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load or micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Use RocksDB because streaming state retains every id seen and would outgrow the heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # An extra shuffle is always cheaper than processing the skewed walk-in account in one task.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Most joins match facts to a smaller lookup table. If its partitions are small, a shuffled
    # hash join avoids the sort.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    **STREAM_SETTINGS,
}


def build_session(builder: SparkSession.Builder | None = None) -> SparkSession:
    """Start a session, applying each recommended setting that the deployment leaves unset."""
    builder = builder or SparkSession.builder.appName("reelmart")
    spark = builder.config(map=STARTUP_SETTINGS).getOrCreate()
    deployment_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not deployment_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply each setting that is not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
