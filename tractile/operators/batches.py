"""Running NumPy steps on Arrow batches, a few megabytes at a time so that their temporaries stay small."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2**21
# For steps that test a shape's edges against each other, whose temporaries are dozens of times their input.
SMALL_SLICE_BYTES = 2**19
# Spark's default batches hold tens of megabytes, several times over and outside the heap.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3_500_000

# For each row of a result, the input row that it comes from; and the result's columns by name.
Expansion = tuple[np.ndarray, dict[str, np.ndarray | pa.Array]]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Have Spark send Python ``BATCH_BYTES`` at a time, unless the session has its own limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """For the end of a task: workers outlive it, and would hold on to their largest working set."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _iter_slices(n_rows: int, n_bytes: int, slice_bytes: int) -> Iterator[slice]:
    step = max(1, n_rows * slice_bytes // max(n_bytes, 1))
    return (slice(start, start + step) for start in range(0, n_rows, step))


def apply_arrow_udf(
    step: Callable[..., pa.Array],
    result_type: str,
    *inputs: Column | str,
    filtered: bool = False,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """A column that ``step`` computes from one Arrow array per input.

    Pass ``filtered`` if rows are then filtered by the result. Spark would otherwise run the step
    twice, once for the filter and once for the column; it never repeats a nondeterministic one.
    """

    def in_slices(*arrays: pa.Array) -> pa.Array:
        parts = _iter_slices(
            len(arrays[0]), sum(array.nbytes for array in arrays), slice_bytes
        )
        return pa.concat_arrays(
            [step(*(array[rows] for array in arrays)) for rows in parts]
        )

    configure_arrow_batch_size(SparkSession.active())
    in_slices.__name__ = step.__name__.lstrip("_")
    function = arrow_udf(in_slices, result_type)
    return (function.asNondeterministic() if filtered else function)(*inputs)


def expand_rows(
    frame: DataFrame,
    step: Callable[[pa.RecordBatch], Iterator[Expansion]],
    keep: Sequence[str],
    added: str = "",
) -> DataFrame:
    """Turn each row into any number of rows, with its ``keep`` columns and those declared in ``added``."""

    def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (
                whole[rows]
                for rows in _iter_slices(len(whole), whole.nbytes, SLICE_BYTES)
            ):
                for source, columns in step(batch):
                    if len(source):
                        yield pa.record_batch(
                            {name: batch[name].take(source) for name in keep} | columns
                        )
        release_memory()

    configure_arrow_batch_size(frame.sparkSession)
    in_slices.__name__ = step.__name__.lstrip("_")
    kept = (f"{name} {frame.schema[name].dataType.simpleString()}" for name in keep)
    return frame.mapInArrow(in_slices, ", ".join(filter(None, [*kept, added])))
