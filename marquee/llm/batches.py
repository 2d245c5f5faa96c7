"""Words of many texts at once, as Arrow arrays inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text that is taken apart at once; a longer text is taken alone.
TEXT_BYTES = 16 << 20


def portions(texts: pa.Array, most: int = TEXT_BYTES) -> Iterator[tuple[int, int]]:
    """First and last row, the last not included, of consecutive portions of at most ``most`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield start, end
        start = end
        pa.default_memory_pool().release_unused()  # freed arrays would otherwise stay with the worker


def flat_words(split: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """All words that are not empty, in order, and the row that each comes from."""
    words, rows = pc.list_flatten(split), pc.list_parent_indices(split)
    there = pc.greater(pc.binary_length(words), 0)
    return words.filter(there), rows.filter(there).to_numpy(zero_copy_only=False)
