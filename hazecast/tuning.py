"""Spark session settings for performance tuning. They do not affect results and are applied only by the CLI."""

TUNING_CONF = {
    # The feature plan alone fills most of the default 100-entry codegen cache, and evicted classes must be recompiled.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Unlike the default INT96, this type has Parquet statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing call sites costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
