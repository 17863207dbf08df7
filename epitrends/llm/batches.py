"""Helpers shared by the operators: shared-folder checkpoints and Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitrends.sources.tables import work_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    The copy outlives lost executors, and Spark's cleaner removes it after
    the last reference is gone.
    """
    work_dir(df.sparkSession)  # sets a checkpoint folder where the session has none
    return df.checkpoint()


def map_rows(df: DataFrame, rows: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """Apply ``rows(*columns)`` to every Arrow batch of ``df``.

    ``rows`` gets each column of the batch as a Python list and yields output
    tuples in the order of ``schema``.
    """
    target = _arrow_schema(df, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            out = list(rows(*(c.to_pylist() for c in part.columns)))
            columns = list(zip(*out)) if out else [[] for _ in target]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, target)], schema=target)

    return df.mapInArrow(run, schema)


def parts(batches: Iterable[pa.RecordBatch], most: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``most`` bytes, so that long texts don't fill a task's memory."""
    for batch in batches:
        count = max(1, min(batch.num_rows, -(-batch.nbytes // most)))
        step = max(1, -(-batch.num_rows // count))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def map_groups(df: DataFrame, keys: list[str], run_table: Callable[[pa.Table], pa.Table],
               schema: str, order: tuple[str, ...] = (), max_rows: int = 200_000,
               max_bytes: int = 16_000_000) -> DataFrame:
    """Bring the rows of each key together and hand many whole groups at a time to ``run_table``.

    One call sees complete groups only: a table closes at the first change of
    key after ``max_rows`` rows or ``max_bytes`` bytes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, keys, max_rows, max_bytes):
            yield from run_table(table).to_batches()

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, schema)


def same_document(left: DataFrame, right: DataFrame, keys: tuple[str, ...]) -> Column:
    """Join condition on document keys under which a missing key equals a missing key."""
    condition = F.lit(True)
    for key in keys:
        condition &= left[key].eqNullSafe(right[key])
    return condition


def _arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], max_rows: int,
                  max_bytes: int) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    rows = size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if rows >= max_rows or size >= max_bytes:
            last = [held[-1].column(k)[-1] for k in keys]
            cut = _first_change(batch, keys, last)
            if cut < batch.num_rows:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held, rows, size = [], 0, 0
                batch = batch.slice(cut)
        held.append(batch)
        rows += batch.num_rows
        size += batch.nbytes
    if held:
        yield pa.Table.from_batches(held)


def _first_change(batch: pa.RecordBatch, keys: list[str], last: list[pa.Scalar]) -> int:
    """Index of the first row whose key differs from ``last``, by bisection of the sorted rows."""
    low, high = 0, batch.num_rows
    while low < high:
        mid = (low + high) // 2
        if all(batch.column(k)[mid].as_py() == v.as_py() for k, v in zip(keys, last)):
            low = mid + 1
        else:
            high = mid
    return low
