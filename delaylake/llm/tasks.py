"""Helpers for running Python over Arrow batches with low memory usage.

Spark sends batches of up to 64 MiB, and intermediate arrays take about twenty times the size of the
input text. Tasks therefore process slices and release memory when they finish: Spark reuses idle
Python workers in later stages, and any memory they retain is unavailable to the executor.
"""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.llm.arrays import run_start_mask

Batches = Iterable[pa.RecordBatch]

_SLICE_BYTES = 2 * 2**20
_BYTES_PER_ELEMENT = 8


def sliced_udf(
    function: Callable[[pa.Array], pa.Array], data_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` to a string or list column in slices."""

    @F.arrow_udf(data_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            function(batch.slice(*span))
            for batch in batches
            for span in _iter_slices(batch)
        )
        _release_memory()

    return apply_to_slices


def map_batches(
    df: DataFrame, task: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``task`` with ``mapInArrow`` and release unused memory when it finishes."""

    def run_with_cleanup(batches: Batches) -> Batches:
        yield from task(batches)
        _release_memory()

    return df.mapInArrow(run_with_cleanup, schema)


def split_batches(batches: Batches) -> Batches:
    """Split batches into slices based on the byte size of the ``text`` column."""
    return (
        batch.slice(*span) for batch in batches for span in _iter_slices(batch["text"])
    )


def _release_memory() -> None:
    """Return freed memory to the OS, which neither Arrow nor glibc does automatically."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _iter_slices(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Split strings or lists into (start, length) slices of about 2 MiB, or one larger value."""
    if pa.types.is_list(values.type):
        sizes = pc.list_value_length(values)
        target_size = _SLICE_BYTES // _BYTES_PER_ELEMENT
    else:
        sizes = pc.binary_length(values)
        target_size = _SLICE_BYTES
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // target_size
    starts = np.flatnonzero(run_start_mask(slice_ids))
    return zip(starts.tolist(), np.diff(starts, append=len(values)).tolist())
