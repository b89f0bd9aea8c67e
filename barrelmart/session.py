"""SparkSession factory with defaults tuned for barrelmart jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Optimize skewed joins even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches per fuel and month (a few thousand groups) fit in memory, so avoid the sort fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}
_CLEAN_CHECKPOINTS = "spark.cleaner.referenceTracking.cleanCheckpoints"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The defaults affect only performance, not results.

    Defaults apply to keys not set by ``settings`` or ``spark-submit``. A new session also enables
    automatic cleanup of checkpoints that are no longer referenced.
    """
    builder = SparkSession.builder.appName("barrelmart").config(
        _CLEAN_CHECKPOINTS, "true"
    )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    existing_conf = spark.conf.getAll
    for key, value in DEFAULT_SETTINGS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark
