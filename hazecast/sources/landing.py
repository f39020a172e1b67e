"""Build input tables from provider responses saved as one JSON file each.

Files are in Hive-style partition directories by city and request, percent-encoded where needed. Each file is
named after its ID, and its modification time is used as its arrival time::

    <polls>/city_name=Lyon/1041.weather.json
    <polls>/city_name=Lyon/1041.pollution.json
    <archive>/city_name=Lyon/request_id=7/88.json
    <archive>/city_name=Lyon/request_id=none/89.json      a lookup by the hourly collector
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.schema import ARCHIVE_SCHEMA, LIVE_POLLS_SCHEMA


def _read_files(spark: SparkSession, path: str, partition_ddl: str) -> DataFrame:
    reader = spark.read.schema(f"value string, {partition_ddl}")
    return reader.text(path, wholetext=True, pathGlobFilter="*.json").selectExpr(
        "*",
        "bigint(split_part(_metadata.file_name, '.', 1)) AS id",
        "split_part(_metadata.file_name, '.', 2) AS kind",
        "_metadata.file_modification_time AS arrived_at",
    )


def read_poll_files(spark: SparkSession, path: str) -> DataFrame:
    """Read poll files as the ``live_polls`` table. A response is null if its file is missing or empty."""
    response_cols = [
        F.expr(f"max(IF(kind = '{kind}', value, NULL)) AS {kind}_json")
        for kind in ("weather", "pollution")
    ]
    files_by_poll = _read_files(spark, path, "city_name string").groupBy(
        F.col("id").alias("poll_id"), "city_name"
    )
    return files_by_poll.agg(F.max("arrived_at").alias("polled_at"), *response_cols).to(
        LIVE_POLLS_SCHEMA
    )


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read archive files as the ``pollution_archive`` or ``weather_archive`` table."""
    files_df = _read_files(spark, path, "city_name string, request_id string")
    renamed_df = files_df.withColumnsRenamed(
        {"id": "fetch_id", "arrived_at": "fetched_at", "value": "payload"}
    )
    return renamed_df.withColumn(
        "request_id", F.expr("bigint(nullif(request_id, 'none'))")
    ).to(ARCHIVE_SCHEMA)
