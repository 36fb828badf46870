"""Small batches for the Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

ROWS = 1000


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that what is made from a batch of texts stays small.

    An empty batch is passed on as it is.
    """
    for batch in batches:
        for i in range(0, max(batch.num_rows, 1), rows):
            yield batch.slice(i, rows)
