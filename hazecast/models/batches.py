"""Arrow batch and memory helpers for code that runs on the executors."""

import gc
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PACKED_COLUMN = "packed_values"

# A fresh interpreter has fewer frozen objects than this.
_GC_FREEZE_THRESHOLD = 10_000
_ROWS_PER_TABLE = 50_000
_SCRATCH_BYTES = 16 * 2**20


def to_column_matrix(
    batch: pa.RecordBatch | pa.Table, column_names: Sequence[str]
) -> np.ndarray:
    """Stack the named columns into a matrix with one row per column. Nulls become NaN."""
    return np.stack(
        [batch[name].to_numpy(zero_copy_only=False) for name in column_names]
    )


def pack_columns_sql(expressions: Sequence[str]) -> str:
    """Return a SQL expression that packs numeric expressions into the array column ``PACKED_COLUMN``.

    Spark checks the size of every column in a batch after each row it sends to Python, so a single array column
    transfers much faster.
    """
    return f"CAST(array({', '.join(expressions)}) AS array<double>) AS {PACKED_COLUMN}"


def unpack_column_matrix(batch: pa.RecordBatch | pa.Table, n_values: int) -> np.ndarray:
    """Unpack the column built by ``pack_columns_sql`` into the same layout as ``to_column_matrix``."""
    values = pc.list_flatten(batch[PACKED_COLUMN]).to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, n_values).T.copy()


def batches_to_tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into larger tables to amortize per-call overhead."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer = [*buffer, batch]
        n_rows = n_rows + batch.num_rows
        if n_rows >= _ROWS_PER_TABLE:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def freeze_gc() -> None:
    """Exclude existing objects from garbage collection, unless this has already been done.

    A Python worker runs a full collection after each task, and scanning its libraries takes longer than a short task.
    """
    if gc.get_freeze_count() < _GC_FREEZE_THRESHOLD:
        gc.freeze()


def raise_malloc_threshold() -> None:
    """Raise malloc's mmap threshold so that short-lived arrays reuse memory instead of faulting in new pages.

    The C allocator retains freed blocks up to the largest size it has seen. The block allocated here is never accessed.
    """
    np.empty(_SCRATCH_BYTES, np.uint8)
