"""What Python workers keep between tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from typing import Any

import pyarrow as pa

_kept: dict[tuple, Any] = {}


def kept(build: Callable, key: Hashable) -> Any:
    """`build(key)`, kept until a task asks for something else.

    Spark reuses its workers for later jobs. One that serves every stage of a pipeline would otherwise end up
    holding the models of all.
    """
    if (build, key) not in _kept:
        forget()
        _kept[build, key] = build(key)
    return _kept[build, key]


def forget() -> None:
    """Drop what earlier tasks kept, and return the memory to the system as far as it goes."""
    _kept.clear()
    pa.default_memory_pool().release_unused()


def give_back(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """The same function over Arrow batches, for tasks that keep nothing.

    What earlier tasks kept goes before it starts, and Arrow's spare memory when it ends.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return run


def in_steps(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in pieces, so that few texts at a time become Python strings."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts_of(column: pa.Array, at_once: int = 500) -> Iterator[str | None]:
    """Texts of an Arrow column one by one, with only `at_once` of them in Python's memory."""
    for start in range(0, len(column), at_once):
        yield from column.slice(start, at_once).to_pylist()
