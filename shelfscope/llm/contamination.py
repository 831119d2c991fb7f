"""Passages of a benchmark inside documents, found with one Aho-Corasick automaton.

Benchmark items are cut into windows of consecutive words. The automaton over all windows scans each
normalised text once; matches are mapped back to words and characters of the original.
"""

from __future__ import annotations

from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.workers import kept, texts_of

WINDOW_WORDS = 13
#: Normalised bytes: small letters, digits and everything beyond ASCII make words, the rest separates them.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


@dataclass(frozen=True)
class BenchmarkPart:
    """Some benchmark items as (id, text); one automaton holds the windows of one part."""

    items: tuple[tuple[str, str], ...]


def benchmark_parts(
    benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text", part_bytes: int = 16_000_000
) -> list[BenchmarkPart]:
    """The benchmark in parts of at most about `part_bytes`, each small enough to send to every task.

    Test sets are small beside a corpus. One beyond `part_bytes` is scanned for part by part, with the
    same result. Null texts have no words and match nothing; a null id counts as the id `null`.
    """
    rows = benchmark.where(F.col(text_column).isNotNull()).select(
        F.coalesce(F.col(id_column).cast("string"), F.lit("null")), F.col(text_column)
    )
    parts, items, size = [], [], 0
    for row in rows.toLocalIterator():
        items.append((row[0], row[1]))
        size += len(row[1])
        if size >= part_bytes:
            parts.append(BenchmarkPart(tuple(items)))
            items, size = [], 0
    return [*parts, BenchmarkPart(tuple(items))]


def automaton(part: BenchmarkPart) -> ahocorasick.Automaton | None:
    """Automaton over the windows, each with its number of words and the ids of the items that hold it."""
    windows: dict[str, tuple[int, set[str]]] = {}
    for item, text in part.items:
        words = text.encode().translate(NORMAL).split()
        size = min(WINDOW_WORDS, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            window = b" " + b" ".join(words[i : i + size]) + b" "
            windows.setdefault(window.decode("latin-1"), (size, set()))[1].add(item)
    if not windows:
        return None
    built = ahocorasick.Automaton()
    for window, found in windows.items():
        built.add_word(window, found)
    built.make_automaton()
    return built


def hits_in(text: str, built: ahocorasick.Automaton | None) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words, merged ranges of hit words (first, end) and the ids of the items found."""
    words = text.encode().translate(NORMAL).split()
    if built is None or not words:
        return len(words), [], set()
    plain = b" " + b" ".join(words) + b" "
    found = list(built.iter(plain.decode("latin-1")))
    if not found:
        return len(words), [], set()
    spaces = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
    items: set[str] = set()
    ranges: list[tuple[int, int]] = []
    ends = np.searchsorted(spaces, [end for end, _ in found])
    for first, end, ids in sorted((int(e) - size, int(e), k) for k, (e, (_, (size, _))) in enumerate(zip(ends, found))):
        items |= found[ids][1][1]
        if ranges and first <= ranges[-1][1]:
            ranges[-1] = (ranges[-1][0], max(end, ranges[-1][1]))
        else:
            ranges.append((first, end))
    return len(words), ranges, items


def original_spans(text: str, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character offsets (start, end) in the original text of ranges of words."""
    raw = text.encode()
    inside = np.concatenate([[0], np.frombuffer(raw.translate(NORMAL), np.uint8) != 32, [0]]).astype(np.int8)
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
    return [(int(characters[starts[a]]), int(characters[ends[b - 1]])) for a, b in ranges]


def overlap(text: Column, parts: list[BenchmarkPart]) -> Column:
    """Struct of `n_words`, `n_hit` (words inside any window found), `items` (sorted ids) and `spans`.

    Spans are the hit passages as character offsets in the original text. Null and empty texts have no
    words, hits, items or spans. Items that repeat an id count once.
    """

    @F.arrow_udf("n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>")
    def found(texts: pa.Array) -> pa.Array:
        words, hits, items = [0] * len(texts), [[] for _ in texts], [set() for _ in texts]
        for part in parts:
            built = kept(automaton, part)
            for i, text in enumerate(texts_of(texts)):
                words[i], ranges, ids = hits_in(text or "", built)
                hits[i] += ranges
                items[i] |= ids
        merged = [_merged(ranges) if len(parts) > 1 else ranges for ranges in hits]
        spans = [
            [{"start": a, "end": b} for a, b in original_spans(text, ranges)] if ranges else []
            for text, ranges in zip(texts_of(texts), merged)
        ]
        span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays(
            [
                pa.array(words, pa.int64()),
                pa.array([sum(b - a for a, b in ranges) for ranges in merged], pa.int64()),
                pa.array([sorted(ids) for ids in items], pa.list_(pa.string())),
                pa.array(spans, span_type),
            ],
            ["n_words", "n_hit", "items", "spans"],
        )

    return found(text)


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def is_contaminated(found: Column) -> Column:
    """Whether at least one word in twenty lies in a benchmark passage."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])
