"""Vectors as whole numbers, so that sums and distances are exact and do not
depend on the order of the rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Up to here, sums of 64 squared differences fit in 64 bits.
LARGEST = 1 << 27


def whole_vectors(column: pa.Array, scale: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in a list column, and ``floor(scale * x)`` of each component
    there. Left out are vectors that are null or empty, hold null or non-finite
    components, or are not of ``length``."""
    fitting = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False) == length
    values = column.filter(pa.array(fitting)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    finite = np.isfinite(values).all(1)
    scaled = np.floor(scale * values[finite])
    if scaled.size and np.abs(scaled).max() >= LARGEST:
        raise ValueError(f"components beyond {LARGEST // scale} cannot be added exactly")
    return np.flatnonzero(fitting)[finite], scaled.astype(np.int64)


def floor_means(sums: np.ndarray, counts: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Componentwise ``floor(sum / count)``; a row of count 0 stays as before."""
    return np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], before)
