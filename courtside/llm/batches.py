"""Helpers for work on Arrow batches of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = 1_500_000) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows holding about ``limit`` bytes of text, so that working
    memory is bounded by the limit or by the longest single text."""
    start, size = 0, 0
    for i, value in enumerate(batch.column(column)):
        n = 0 if not value.is_valid else value.as_buffer().size
        if i > start and size + n > limit:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if batch.num_rows > start:
        yield batch.slice(start)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list:
    """The texts of a batch; a null counts as empty."""
    values = batch.column(column).to_pylist()
    empty = b"" if pa.types.is_binary(batch.schema.field(column).type) else ""
    return [empty if v is None else v for v in values]
