"""Splitting texts where a tokenizer's matches cannot cross, so that repeated chunks are encoded once.

A single space between two non-space characters always starts a new match in the split patterns used
here, and so does an ASCII character after an ASCII letter, unless it is a letter too. Everything between
two such places can therefore be encoded alone, and words are the same chunks whatever follows them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are encoded in groups of about this size, which bounds the memory their chunks take.
GROUP_BYTES = 1 << 23


def encode_texts(texts: pa.Array, encode: Callable[[pa.StringArray], pa.ListArray]) -> pa.ListArray:
    """Ids of each text; a null text has none. `encode` turns distinct chunks into their ids."""
    ids = pa.concat_arrays([_encode_group(group, encode) for group in _groups(texts)])
    pa.default_memory_pool().release_unused()  # the chunks took many times the memory of the ids
    return ids


def join_lists(lists: pa.ListArray, picks: pa.Array, ends: np.ndarray) -> pa.ListArray:
    """Picks lists by position and joins those between one end and the next."""
    picked = lists.take(picks)
    return pa.ListArray.from_arrays(pa.array(picked.offsets.to_numpy()[ends], pa.int32()), picked.values)


def in_order(lists: list[pa.ListArray], rows: list[np.ndarray]) -> pa.ListArray:
    """Joins parts of a table of lists whose row numbers are given."""
    return pa.concat_arrays(lists).take(pa.array(np.argsort(np.concatenate(rows))))


def _groups(texts: pa.Array) -> Iterator[pa.Array]:
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(sizes // GROUP_BYTES)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(texts)]):
        yield texts.slice(start, end - start)


def _encode_group(texts: pa.Array, encode: Callable[[pa.StringArray], pa.ListArray]) -> pa.ListArray:
    chunks, ends = split_chunks(texts)
    coded = chunks.dictionary_encode()
    return join_lists(encode(coded.dictionary), coded.indices, ends)


def split_chunks(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """All chunks of the texts, and for each text the number of chunks before it (and the total)."""
    whole = pa.concat_arrays([pc.fill_null(texts.cast(pa.string()), ""), pa.array([""])])
    offsets = np.frombuffer(whole.buffers()[1], np.int32)[whole.offset :][: len(texts) + 1]
    data = np.frombuffer(whole.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        letter = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A)
        cut[1:-1] = letter[:-1] & ~letter[1:] & (data[1:] > 0x20) & (data[1:] < 0x80)
    if len(data) > 2:
        blank = _may_be_blank(data)
        cut[1:-2] |= (data[1:-1] == 0x20) & ~blank[:-2] & ~blank[2:]
    filled = offsets[1:] > offsets[:-1]
    cut[offsets[1:][filled] - 1] = False  # what follows a text is not part of it
    cut[offsets[:-1][filled]] = True
    starts = np.flatnonzero(cut).astype(np.int32)
    bounds = pa.py_buffer(np.append(starts, np.int32(len(data))))
    return pa.StringArray.from_buffers(len(starts), bounds, whole.buffers()[2] or pa.py_buffer(b"")), np.searchsorted(starts, offsets)


def _may_be_blank(data: np.ndarray) -> np.ndarray:
    """Bytes of white space in UTF-8, and of a few other characters that share their first two bytes."""
    blank = (data <= 0x20) | (data == 0x7F)
    two = np.flatnonzero((data[:-1] == 0xC2) & ((data[1:] == 0x85) | (data[1:] == 0xA0)))
    middle = data[1:-1]
    three = np.flatnonzero((data[:-2] >= 0xE1) & (data[:-2] <= 0xE3) & ((middle == 0x80) | (middle == 0x81) | (middle == 0x9A)))
    for first, width in ((two, 2), (three, 3)):
        for i in range(width):
            blank[first + i] = True
    return blank
