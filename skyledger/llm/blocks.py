"""Shuffling many small numbers as few compact rows.

Tasks sort 64-bit keys and send each range of keys, a bucket, as one binary
block, byte plane by byte plane, so that equal leading bytes compress to almost
nothing.  Hashes spread evenly over buckets, and a task sends a key that it has
seen often only once, so a very frequent key does not make its bucket large.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def short_batches(spark: SparkSession, rows: int = 1_000) -> Iterator[None]:
    """Queries that run meanwhile hand at most ``rows`` rows at a time to Python.

    An executor holds several batches for each task, outside its heap and in its
    Python workers, so long texts in batches of the usual size take much memory.
    """
    before = spark.conf.get(BATCH_ROWS)
    if 0 < int(before) <= rows:
        yield
        return
    spark.conf.set(BATCH_ROWS, rows)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def bucket_bits(df: DataFrame, each: int = 4) -> int:
    """The binary logarithm of how many buckets to spread what ``df`` yields over: ``each`` for an input partition."""
    return max(8, int(np.ceil(np.log2(max(1, each * df.rdd.getNumPartitions())))))


def pack(*columns: np.ndarray) -> bytes:
    """Equally long columns as bytes."""
    return b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns)


def unpack(block: bytes, types: Iterable[str]) -> list[np.ndarray]:
    """The columns of a block, given their types."""
    types = [np.dtype(t) for t in types]
    n, at, out = len(block) // sum(t.itemsize for t in types), 0, []
    for t in types:
        planes = np.frombuffer(block, np.uint8, n * t.itemsize, at).reshape(t.itemsize, n)
        out.append(np.ascontiguousarray(planes.T).view(t).reshape(n))
        at += n * t.itemsize
    return out


def unpack_all(blocks: Iterable[bytes], types: Iterable[str]) -> list[np.ndarray]:
    types = list(types)
    parts = [unpack(b, types) for b in blocks]
    return [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.empty(0, t) for t in types]


def to_buckets(bits: int, keys: np.ndarray, *columns: np.ndarray, keep: bool = True) -> tuple[list[int], list[bytes]]:
    """Bucket numbers and their blocks for keys in ascending order, each with its row of the other columns.

    Without ``keep`` the blocks hold the other columns only.
    """
    held = (keys, *columns) if keep else columns
    edges = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    edges = np.append(edges, len(keys))
    used = np.flatnonzero(np.diff(edges))
    return used.tolist(), [pack(*(c[edges[b]:edges[b + 1]] for c in held)) for b in used]


def block_rows(buckets: list[int], blocks: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(buckets, pa.int32()), pa.array(blocks, pa.binary())],
                                      ["bucket", "block"])
