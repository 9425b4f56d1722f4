"""Utilities for Python workers: size-bounded input chunks and models cached across tasks."""

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from hooplake.llm.arrays import slice_by_budget

# Sized so that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 20
_RECORDS_PER_BATCH = 256


def _release_unused_memory() -> None:
    """Return unused memory to the OS. Workers are reused, and each allocator would otherwise retain its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices covering at most `max_bytes` of text. An oversized text gets its own slice and is never split."""
    _release_unused_memory()
    yield from slice_by_budget(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
    )
    _release_unused_memory()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into chunks by applying `iter_text_slices` to their `text` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of `batches` as tuples, converting them to Python objects in small chunks."""
    for batch in batches:
        for start in range(0, batch.num_rows, _RECORDS_PER_BATCH):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _RECORDS_PER_BATCH).columns
                )
            )


class WorkerCachedObject:
    """An object built once per Python worker from a broadcast factory function and cached across tasks.

    The caller is responsible for bounding the size of the data that `factory` references.
    """

    def __init__(self, spark: SparkSession, factory: Callable[[], Any]):
        self._broadcast = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    @property
    def value(self) -> Any:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["recipe"])()
        return cache["value"]

    def release(self) -> None:
        """Destroy the broadcast variable. Plans that depend on it can no longer run."""
        self._broadcast.destroy()
