"""Groups of rows read one after the other from a sorted partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The runs of rows that are equal in the first ``keys`` columns, which hold no nulls.

    Only one group and one batch are held at a time.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, bool)
        for i in range(keys):
            column = batch.column(i).to_numpy(zero_copy_only=False)
            change[1:] |= column[1:] != column[:-1]
            change[0] |= bool(held) and held[-1].column(i)[-1].as_py() != batch.column(i)[0].as_py()
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for k, (first, end) in enumerate(zip(cuts, cuts[1:])):
            if k and held:
                yield pa.Table.from_batches(held)
                held = []
            if end > first:
                held.append(batch.slice(first, end - first))
    if held:
        yield pa.Table.from_batches(held)


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that each of ``n`` nodes reaches over the links ``a`` to ``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for ends in (a, b, root[a], root[b]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
