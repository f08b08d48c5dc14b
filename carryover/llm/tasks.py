"""The two ways in which operators run Python in tasks, both over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from carryover.llm.tables import repartition_evenly

# Python objects are several times larger than Arrow's, so few rows are converted at a time.
_ROWS_PER_BATCH = 256


def make_row_udf(
    prepare: Callable[[], Callable], returns: str
) -> Callable[..., Column]:
    """A column function that applies to each row what `prepare` returns, once for each task.

    Arrays of numbers arrive as NumPy arrays. The function is marked as nondeterministic only to
    keep Catalyst from copying it into every filter and projection that uses its result.
    """
    data_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(data_type)

    def results(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        function = None
        for batch in batches:
            function = function or prepare()
            columns = batch if isinstance(batch, tuple) else (batch,)
            for start in range(0, len(columns[0]), _ROWS_PER_BATCH):
                values = (
                    _column_values(column.slice(start, _ROWS_PER_BATCH))
                    for column in columns
                )
                yield pa.array(list(map(function, *values)), arrow_type)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return _release_memory_after(results(batches))

    return arrow_udf(apply, data_type).asNondeterministic()


def map_groups(
    rows: DataFrame,
    key: Sequence[str],
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    returns: str,
) -> DataFrame:
    """Stream each task's groups through `function`, one batch for each value of an integer key.

    Unlike `applyInArrow`, this sends many small groups in one transfer, and lets the function
    combine their results. The caller must keep the groups bounded.
    """

    def parts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch[name] for name in key])
            changes = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *changes.tolist(), len(batch)]):
                yield keys[start].tolist(), batch.slice(start, end - start)

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keyed in groupby(parts(batches), lambda part: part[0]):
            pieces = [piece for _, piece in keyed]
            yield pieces[0] if len(pieces) == 1 else pa.concat_batches(pieces)

    ordered = repartition_evenly(rows, *key).sortWithinPartitions(*key)
    return ordered.mapInArrow(
        lambda batches: _release_memory_after(function(groups(batches))), returns
    )


def as_matrix(lists: pa.ListArray) -> np.ndarray:
    """One or more equally long lists of numbers as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _release_memory_after(results: Iterator) -> Iterator:
    """Give freed memory back after a task's last result, as its process stays on for others."""
    yield from results
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _column_values(column: pa.Array) -> Sequence:
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type):
        return column.to_numpy(zero_copy_only=False)
    return column.to_pylist()
