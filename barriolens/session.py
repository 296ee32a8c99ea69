"""Build a Spark session tuned for these jobs. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from barriolens.runtime import get_shuffle_partitions

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # ICU case mappings take seconds to load in every JVM; the built-in mappings handle Spanish equally well.
    "spark.sql.icu.caseMappings.enabled": "false",
    # A job generates more classes than the default codegen cache holds, so streams would recompile on every batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_DISCOVERY_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("barriolens").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # By default, partition discovery launches one task per directory regardless of the available cores.
    spark.conf.set(
        _DISCOVERY_PARALLELISM_SETTING,
        spark.conf.get(
            _DISCOVERY_PARALLELISM_SETTING, str(get_shuffle_partitions(spark))
        ),
    )
    return spark
