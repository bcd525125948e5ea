"""Arrow batches of the length that suits a computation, whatever length the session sends."""

from collections.abc import Iterable, Iterator

import pyarrow as pa


def rebatch(
    batches: Iterable[pa.RecordBatch], row_count: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of `row_count`. The last may be shorter, but none is empty."""
    waiting = None
    for batch in batches:
        arrived = pa.Table.from_batches([batch])
        waiting = pa.concat_tables([waiting, arrived]) if waiting else arrived
        while len(waiting) >= row_count:
            yield from waiting[:row_count].combine_chunks().to_batches()
            waiting = waiting[row_count:]
    if waiting:
        yield from waiting.combine_chunks().to_batches()
