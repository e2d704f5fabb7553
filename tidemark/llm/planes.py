"""Bit planes that tell which hash cells were touched once and which again.

A task marks its own planes; merging them over tasks keeps every cell that two
tasks touched. A cell can be marked without need (two keys may share it), but
a repeated key always finds its cells marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE = 1 << 15  # bytes
SKETCH = "slice int, once binary, twice binary"


def plane_bits(keys: int, per_key: int, most: int = 1 << 30) -> int:
    """Bits of a plane for about ``keys`` keys: a power of two, at most ``most`` (128 MB)."""
    return min(most, max(8 * SLICE, 1 << int(max(1, keys * per_key) - 1).bit_length()))


def mark(plane: np.ndarray, cells: np.ndarray) -> None:
    """Set the bits ``cells`` of ``plane``."""
    np.bitwise_or.at(plane, cells >> 3, np.left_shift(1, cells & 7).astype(np.uint8))


def marked(plane: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Whether each of the bits ``cells`` is set."""
    return (plane[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1


def touch(once: np.ndarray, twice: np.ndarray, cells: np.ndarray) -> None:
    """Count ``cells`` up by one each, where a count ends at two."""
    cells, times = np.unique(cells, return_counts=True)
    mark(twice, cells[marked(once, cells) | (times > 1)])
    mark(once, cells)


def slices(once: np.ndarray, twice: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The touched parts of a task's planes as rows."""
    used = np.flatnonzero(once.reshape(-1, SLICE).any(axis=1))
    for part in np.array_split(used, max(1, len(used) // 64)):
        rows = [(int(i), once[i * SLICE : (i + 1) * SLICE].tobytes(), twice[i * SLICE : (i + 1) * SLICE].tobytes()) for i in part]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int32()), *(pa.array([r[k] for r in rows], pa.binary()) for k in (1, 2))],
            names=["slice", "once", "twice"],
        )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    planes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for i, *pair in zip(*(c.to_pylist() for c in batch.columns)):
            o, t = (np.frombuffer(p, np.uint8) for p in pair)
            if i in planes:
                once, twice = planes[i]
                twice |= t | (once & o)
                once |= o
            else:
                planes[i] = o.copy(), t.copy()
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(planes), pa.int32()), pa.array([t.tobytes() for _, t in planes.values()], pa.binary())],
        names=["slice", "twice"],
    )


def repeated_cells(sketches: DataFrame, bits: int) -> np.ndarray:
    """The merged plane of cells touched twice. Its size is fixed by ``bits``, whatever the input."""
    plane = np.zeros(bits // 8, np.uint8)
    merged = sketches.repartition(F.col("slice")).mapInArrow(_merge, "slice int, twice binary")
    for row in merged.collect():
        plane[row.slice * SLICE : (row.slice + 1) * SLICE] = np.frombuffer(row.twice, np.uint8)
    return plane
