"""Fixed-size summaries of whole tables, put together on the workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


#: Entries of a summary that are put together at once.
PIECE = 1 << 13


def summarise(df: DataFrame, add: Callable[[np.ndarray, pa.RecordBatch], None], size: int, dtype: str,
              join: np.ufunc) -> np.ndarray:
    """Fill one array of ``size`` per task with ``add`` and join the arrays piece by piece on the workers.

    Only arrays of that size travel, whatever the rows; one reaches the caller.
    ``join`` must leave an entry as it is when the other is 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        array = np.zeros(size, dtype)
        for b in batches:
            add(array, b)
        used = [i for i in range(0, size, PIECE) if array[i:i + PIECE].any()]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(
            [array[i:i + PIECE].tobytes() for i in used], pa.binary())], ["start", "part"])

    def put_together(key: tuple, rows: pa.Table) -> pa.Table:
        parts = (np.frombuffer(p.as_buffer(), dtype) for p in rows.column("part"))
        return pa.table({"start": pa.array([key[0].as_py()], pa.int64()),
                         "part": pa.array([reduce(join, parts).tobytes()], pa.binary())})

    whole = np.zeros(size, dtype)
    schema = "start long, part binary"
    for start, part in df.mapInArrow(run, schema).groupBy("start").applyInArrow(put_together, schema).collect():
        whole[start:start + PIECE] = np.frombuffer(part, dtype)
    return whole


MAP_BITS = 24


def key_map(keys: DataFrame) -> np.ndarray:
    """A map of 2**24 bits of the 64-bit hashes in the only column, to sort out most rows that a join won't match."""

    def mark(array: np.ndarray, batch: pa.RecordBatch) -> None:
        spot = batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - MAP_BITS)
        np.bitwise_or.at(array, spot >> np.uint64(3), np.uint8(1) << (spot & np.uint64(7)).astype(np.uint8))

    return summarise(keys, mark, 1 << (MAP_BITS - 3), "u1", np.bitwise_or)


def on_map(array: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be among those marked."""
    spot = keys >> np.uint64(64 - MAP_BITS)
    return array[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8) & 1 > 0
