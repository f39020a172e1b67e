"""Materialize intermediate results in the cluster's shared checkpoint directory.

A result that several steps read is written once as Parquet. This truncates its lineage, survives
executor loss, enables column pruning, and gives the planner accurate size statistics, so it is
broadcast in a join only when it is small.

Every scratch folder is newly created with a random name and is deleted by the run that created it.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Self

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.sources.folder import Folder

BROADCAST_BYTES = 32 * 2**20
HASH_ENTRY_BYTES = 48

_UPDATES_PER_CHECKPOINT = 10
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Keep row groups of large rows small: readers hold a whole group in memory, and by default the writer checks its size only every 100 rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}
_AQE_COALESCE_CONFS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        root = tempfile.mkdtemp(prefix="hazecast-")
        fs, path = Folder(spark, root).hadoop()
        fs.deleteOnExit(path)
    # Checkpointing requires the directory to be set on the SparkContext as well.
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create an empty folder that is deleted when the application exits."""
    folder = (
        Folder(spark, _get_checkpoint_root(spark))
        / f"hazecast-{purpose}-{uuid.uuid4().hex}"
    )
    fs, path = folder.hadoop()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Yield a new, empty folder that is deleted when the context exits."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        fs, path = folder.hadoop()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def write_through(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write ``rows`` as Parquet to ``folder``, which must not exist yet, and read them back."""
    rows.write.parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as Parquet. The result is readable until the application exits."""
    return write_through(
        rows, create_scratch_folder(rows.sparkSession, purpose) / "rows"
    )


def _is_aqe_coalesce_enabled(spark: SparkSession) -> bool:
    return all(spark.conf.get(name).lower() == "true" for name in _AQE_COALESCE_CONFS)


def coalesce_small_result(rows: DataFrame) -> DataFrame:
    """Coalesce a small result to one partition per core, unless AQE coalescing is enabled. Preserves row order."""
    spark = rows.sparkSession
    return (
        rows
        if _is_aqe_coalesce_enabled(spark)
        else rows.coalesce(spark.sparkContext.defaultParallelism)
    )


def materialize_small(rows: DataFrame, purpose: str) -> DataFrame:
    """Like ``materialize``, but for a shuffle result that is much smaller than the job's input.

    Without AQE coalescing, each shuffle partition would become a tiny file, so the rows are repartitioned into
    one file per core.
    """
    spark = rows.sparkSession
    aqe_coalesce_enabled = _is_aqe_coalesce_enabled(spark)
    return materialize(
        (
            rows
            if aqe_coalesce_enabled
            else rows.repartition(spark.sparkContext.defaultParallelism)
        ),
        purpose,
    )


def materialize_lookup_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` and estimate their size, so joins broadcast them if small and shuffle otherwise."""
    return broadcast_if_small(materialize_small(rows, purpose))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its estimated size is at most ``BROADCAST_BYTES``."""
    estimated_bytes = table.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))) + HASH_ENTRY_BYTES)
    ).first()[0]
    return F.broadcast(table) if (estimated_bytes or 0) <= BROADCAST_BYTES else table


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` as Parquet. The result is readable until the context exits."""
    with temporary_folder(rows.sparkSession, purpose) as folder:
        yield write_through(rows, folder / "rows")


@contextmanager
def bucketed(
    rows: DataFrame, key: str, buckets: int, purpose: str
) -> Iterator[DataFrame]:
    """Like ``staged``, but buckets large rows by ``key`` so that repeated joins on it do not shuffle them.

    The table is registered in the session catalog until the context exits. Each task writes one file per bucket that
    it has rows for.
    """
    table_name = f"hazecast_scratch_{uuid.uuid4().hex}"
    with temporary_folder(rows.sparkSession, purpose) as folder:
        writer = (
            rows.write.format("parquet")
            .options(**_SMALL_ROW_GROUP_OPTIONS)
            .bucketBy(buckets, key)
        )
        writer.saveAsTable(table_name, path=(folder / "rows").uri())
        try:
            yield rows.sparkSession.table(table_name)
        finally:
            rows.sparkSession.sql(f"DROP TABLE {table_name}")


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete each query's shuffle files when it finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class IterativeRDD:
    """Context manager that caches and checkpoints an RDD that an iterative job repeatedly replaces.

    The ``current`` version is cached. It is also checkpointed periodically, so losing an executor only recomputes the
    updates since the last checkpoint. An action must run on each version before the next update.
    """

    def __init__(self, spark: SparkSession, rows: RDD):
        _get_checkpoint_root(spark)
        self._spark, self._n_updates = spark, 0
        self._cached: list[RDD] = []
        self._checkpointed: list[RDD] = []
        self._keep(rows)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._release(0)

    @property
    def current(self) -> RDD:
        return self._cached[-1]

    def update(self, func: Callable) -> None:
        """Apply ``func`` to every element."""
        self.replace(self.current.map(func))

    def replace(self, rows: RDD) -> None:
        """Replace the current RDD with ``rows``, an RDD derived from it."""
        self._release(1)
        self._n_updates += 1
        self._keep(rows)

    def _keep(self, rows: RDD) -> None:
        self._cached.append(rows.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        if self._n_updates % _UPDATES_PER_CHECKPOINT == 0:
            rows.checkpoint()
            self._checkpointed.append(rows)

    def _release(self, num_to_keep: int) -> None:
        while len(self._cached) > num_to_keep:
            self._cached.pop(0).unpersist()
        while len(self._checkpointed) > num_to_keep:
            if checkpoint_path := self._checkpointed.pop(0).getCheckpointFile():
                fs, path = Folder(self._spark, checkpoint_path).hadoop()
                fs.delete(path, True)
