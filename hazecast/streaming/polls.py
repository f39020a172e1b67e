"""The poll stream source and the micro-batch helpers shared by all streaming jobs."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from hazecast.plans.ingest import validate_polls
from hazecast.schema import LIVE_POLLS_SCHEMA
from hazecast.sources.folder import Folder
from hazecast.sources.scratch import temporary_folder
from hazecast.sources.tables import Quarantine

# By default Spark silently skips files more than a week older than the newest one, such as a collector's backlog.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they land in the folder ``path``, regardless of file age, or replay a single file."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if Folder(spark, path).is_file():
        # The file source accepts only directories and globs, so wrap the file name in a glob that matches only that file.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{file_name}}}")
    return reader.parquet(path)


def read_poll_stream(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    return read_file_stream(spark, path, LIVE_POLLS_SCHEMA, max_files_per_batch)


def foreach_valid_poll_batch(
    polls: DataFrame,
    batch_handler: Callable[[DataFrame], object],
    quarantine: Quarantine | None = None,
) -> DataStreamWriter:
    """Return a writer that parses each micro-batch once and passes its valid polls to ``batch_handler``."""
    spark = polls.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(spark, f"batch-{batch_id}") as temp_dir:
            batch_handler(validate_polls(batch_df, quarantine, temp_dir))

    return polls.writeStream.foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Process all files that have landed since the last run with this checkpoint, then stop."""
    writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    ).start().awaitTermination()
