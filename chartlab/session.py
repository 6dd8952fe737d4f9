"""SparkSession setup and the default configuration the jobs rely on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition of one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let iterative and streaming jobs reuse the codegen cache across repeated stages.
    "spark.sql.codegen.useIdInClassName": "false",
    # Raw text compresses about 20x, so even small files are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # JSON allows duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("chartlab").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(conf or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_session_defaults(spark)
    return spark


def apply_session_defaults(spark: SparkSession) -> None:
    """Apply the library's default config. Every reader calls this, so any session can be used."""
    set_conf_if_unset(spark, DEFAULT_SPARK_CONF)
    if is_local(spark):
        num_cores = spark.sparkContext.defaultParallelism
        set_conf_if_unset(spark, {"spark.sql.shuffle.partitions": str(num_cores)})


def set_conf_if_unset(spark: SparkSession, conf: Mapping[str, str]) -> None:
    """Set config values without overriding any already set by the cluster or the caller."""
    for key, value in conf.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def cap_size_conf(spark: SparkSession, key: str, max_bytes: int) -> None:
    """Cap a byte-size config at ``max_bytes``, even if set explicitly. Smaller values are kept."""
    java_utils = spark._jvm.org.apache.spark.network.util.JavaUtils
    if java_utils.byteStringAsBytes(spark.conf.get(key)) > max_bytes:
        spark.conf.set(key, str(max_bytes))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")
