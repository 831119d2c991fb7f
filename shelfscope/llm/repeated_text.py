"""Removing passages that occurred before, byte by byte, across a whole corpus.

Every string of MATCH bytes picks one seed inside itself, by content alone: the 24 bytes with the least
hash. Equal strings have equal seeds at equal places, so only strings around a shared seed can match. The
strings that picked one occurrence of a seed lie side by side and form a stretch of text. Work then goes
from the corpus to the few stretches that need a comparison:

1. Stretches are named by digests and dealt out by seed. Equal ones repeat the first of them.
2. Where a seed has different stretches, the first of each is sent, as text, to a family of suffix arrays
   (see suffix_levels), which finds the strings they share.
3. Each document drops the bytes that the two steps found.

A task handles parts of bounded size; copies are combined before they are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscope.llm.storage import shared_folder, stored
from shelfscope.llm.suffix_levels import SuffixLevels
from shelfscope.llm.workers import give_back

MATCH, SEED = 100, 24
#: Texts are handled in slices below this size; longer ones are cut with an overlap of MATCH - 1 bytes.
SLICE_BITS = 20
SLICE = (1 << SLICE_BITS) - MATCH
#: Suffixes that form one batch of the family.
BATCH = 100_000
U = np.uint64
PRIME = 0x9E3779B97F4A7C15
POWERS = np.concatenate([[U(1)], np.full(1 << SLICE_BITS, U(PRIME))]).cumprod(dtype=U)
INVERSES = np.concatenate([[U(1)], np.full(1 << SLICE_BITS, U(pow(PRIME, -1, 1 << 64)))]).cumprod(dtype=U)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


def _slices(texts: list[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Pieces (text, offset, bytes) that together fill one slice at most."""
    held, size = [], 0
    for i, text in enumerate(texts):
        for offset in range(0, max(len(text) - MATCH + 1, 0), SLICE - MATCH + 1):
            piece = text[offset : offset + SLICE]
            if size + len(piece) > SLICE:
                yield held
                held, size = [], 0
            held.append((i, offset, piece))
            size += len(piece)
    if held:
        yield held


def stretches(texts: list[bytes]) -> np.ndarray:
    """The stretches of all texts: text, start, strings (their number), seed and digest."""
    kind = [("text", "i8"), ("start", "i8"), ("strings", "i8"), ("seed", "u8"), ("digest", "u8")]
    found = [_stretches(pieces) for pieces in _slices(texts)]
    out = np.zeros(sum(len(f[0]) for f in found), kind)
    for name, *columns in zip(out.dtype.names, *found):
        if columns:  # none if every text is too short
            out[name] = np.concatenate(columns)
    return out


def _stretches(pieces: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
    joined = np.frombuffer(b"".join(piece for _, _, piece in pieces), np.uint8)
    bounds = np.cumsum([0, *(len(piece) for _, _, piece in pieces)])
    n = len(joined)
    running = np.zeros(n + 1, U)
    np.cumsum((joined.astype(U) + U(1)) * POWERS[:n], out=running[1:])
    seeds = _mixed((running[SEED:] - running[:-SEED]) * INVERSES[: n - SEED + 1])
    # The low bits hold the place, so the least key is the least seed at its leftmost place.
    low = U((1 << SLICE_BITS) - 1)
    least, width = (seeds & ~low) | np.arange(len(seeds), dtype=U), 1
    while width < MATCH - SEED + 1:
        step = min(width, MATCH - SEED + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    within = np.zeros(len(least), bool)
    for a, b in zip(bounds[:-1], bounds[1:]):
        within[a : b - MATCH + 1] = True
    starts = np.flatnonzero(within)
    places = (least[starts] & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    start, strings = starts[first], np.diff(np.append(first, len(places)))
    digest = (running[start + strings + MATCH - 1] - running[start]) * INVERSES[start]
    digest = _mixed(_mixed(digest) + (strings * 128 + places[first] - start).astype(U))
    piece = np.searchsorted(bounds, start, side="right") - 1
    text = np.array([i for i, _, _ in pieces])[piece]
    offset = np.array([o for _, o, _ in pieces])[piece] - bounds[piece]
    return text, start + offset, strings, seeds[places[first]], digest


def merged_ranges(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges by document and start, with those that touch joined."""
    if not len(docs):
        return docs, starts, ends
    order = np.lexsort((ends, starts, docs))
    docs, starts, ends = docs[order], starts[order], ends[order]
    rank = np.cumsum(np.concatenate([[0], docs[1:] != docs[:-1]]))
    span = int(ends.max()) + 1
    reach = np.maximum.accumulate(ends + rank * span) - rank * span
    fresh = np.concatenate([[True], (docs[1:] != docs[:-1]) | (starts[1:] > reach[:-1])])
    last = np.append(np.flatnonzero(fresh)[1:] - 1, len(docs) - 1)
    return docs[fresh], starts[fresh], reach[last]


def _part_of(docs: np.ndarray, parts: int) -> np.ndarray:
    return np.mod(docs ^ (docs >> 16), parts)


#: Packed arrays for one part of the documents; `shard` is set where text is to be sent to the suffix arrays.
RANGES = "part int, shard int, docs binary, starts binary, ends binary"


def _packed(keys: np.ndarray, columns: list[np.ndarray]) -> Iterator[tuple[int, list[bytes]]]:
    order = np.argsort(keys, kind="stable")
    keys, columns = keys[order], [c[order] for c in columns]
    cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    for a, b in zip(cuts, np.append(cuts[1:], len(keys))):
        yield int(keys[a]), [c[a:b].tobytes() for c in columns]


def _range_rows(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray, parts: int, shard: int | None = None) -> list[dict]:
    packed = _packed(_part_of(docs, parts), [docs, starts.astype("<i4"), ends.astype("<i4")])
    return [{"part": part, "shard": shard, "docs": d, "starts": s, "ends": e} for part, (d, s, e) in packed]


_RANGE_SCHEMA = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32()), ("docs", pa.binary()), ("starts", pa.binary()), ("ends", pa.binary())]
)
_DEALT_SCHEMA = pa.schema([*_RANGE_SCHEMA, ("seeds", pa.binary()), ("digests", pa.binary())])


def _repeats_first(docs: np.ndarray, starts: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Which rows of a sorted list repeat the first of their run; a row given twice doesn't repeat itself."""
    head = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
    return same & ((docs != docs[head]) | (starts != starts[head]))


def remove_repeats(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    carried: Sequence[str] = (),
    part_bytes: int = 16_000_000,
) -> DataFrame:
    """Remove each byte covered by a string of MATCH bytes that also starts earlier in the corpus.

    Earlier means in a document of smaller id, or before it in the same one. Strings are judged on the
    texts as given and never cross documents. Columns: doc_id, n_bytes, spans (start and end of the runs
    removed) and kept (the remaining bytes, which may cut a character), then the `carried` columns under
    their own names. Null texts count as empty. Rows with a null id stay whole and serve no other text.
    Rows that share an id are one document, given again, and must have the same text.
    """
    more = [F.col(name).alias(f"carried_{i}") for i, name in enumerate(carried)]
    whole = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"), *more)
    rows, width = whole.select("doc_id", "text"), len(whole.columns)
    folder = shared_folder(docs.sparkSession, "repeated-text")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 2 * (total // (2 * part_bytes)) + 7  # odd, and a few for small inputs

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches by seed; those that repeat one of the same batch are ranges to remove already."""
        for batch in batches:
            batch = batch.filter(batch.column(0).is_valid()).sort_by("doc_id")
            found = stretches([text.encode() for text in batch.column(1).to_pylist()])
            ids = batch.column(0).to_numpy()[found["text"]]
            order = np.argsort(found["digest"], kind="stable")
            found, ids = found[order], ids[order]
            same = np.concatenate([[False], found["digest"][1:] == found["digest"][:-1]])[: len(ids)]
            ends = found["start"] + found["strings"] + MATCH - 1
            again = _repeats_first(ids, found["start"], same)
            out = _range_rows(*merged_ranges(ids[again], found["start"][again], ends[again]), parts)
            found, ids, ends = found[~same], ids[~same], ends[~same]
            shards = (found["seed"] >> U(32)) % U(parts)
            columns = [ids, found["start"].astype("<i4"), ends.astype("<i4"), found["seed"].astype("<u4"), found["digest"]]
            for shard, (d, s, e, seeds, digests) in _packed(shards.astype(np.int64), columns):
                out.append({"part": shard, "shard": shard, "docs": d, "starts": s, "ends": e, "seeds": seeds, "digests": digests})
            yield pa.RecordBatch.from_pylist(out, schema=_DEALT_SCHEMA)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Repeats of equal stretches, and the stretches whose seed has others as well."""
        dealt: dict[int, list[dict]] = {}
        for batch in batches:
            known = batch.filter(batch.column(5).is_null())
            yield known.select(_RANGE_SCHEMA.names)
            for row in batch.filter(batch.column(5).is_valid()).to_pylist():
                dealt.setdefault(row["shard"], []).append(row)
        for shard, rows in dealt.items():
            kinds = {"docs": "<i8", "starts": "<i4", "ends": "<i4", "seeds": "<u4", "digests": "<u8"}
            ids, starts, ends, seeds, digests = (
                np.frombuffer(b"".join(row[name] for row in rows), kind) for name, kind in kinds.items()
            )
            order = np.lexsort((starts, ids, digests, seeds))
            ids, starts, ends, seeds, digests = (c[order] for c in (ids, starts, ends, seeds, digests))
            same_seed = np.concatenate([[False], seeds[1:] == seeds[:-1]])
            same = same_seed & np.concatenate([[False], digests[1:] == digests[:-1]])
            again = _repeats_first(ids, starts, same)
            out = _range_rows(*merged_ranges(ids[again], starts[again], ends[again]), parts)
            seed = np.cumsum(~same_seed) - 1
            several = np.bincount(seed, weights=~same)[seed] > 1
            asked = several & ~same
            out += _range_rows(ids[asked], starts[asked], ends[asked], parts, shard)
            yield pa.RecordBatch.from_pylist(out, schema=_RANGE_SCHEMA)

    dealt = rows.mapInArrow(give_back(deal), f"{RANGES}, seeds binary, digests binary")
    compared = stored(dealt.repartition(parts, "part").mapInArrow(give_back(compare), RANGES), folder, "compared")

    number = F.pmod(F.col("doc_id").bitwiseXOR(F.shiftright("doc_id", 16)), F.lit(parts)).cast("int")
    number = F.coalesce(number, F.lit(0)).alias("part")

    def send(documents: pa.Table, wanted: pa.Table) -> pa.Table:
        """The text of the stretches asked for."""
        out: list[dict] = []
        if len(wanted):
            texts = dict(zip(documents["doc_id"].to_pylist(), documents["text"]))
            for row in wanted.to_pylist():
                ids, starts, ends = _unpacked(row)
                last, text = None, b""
                for doc, start, end in zip(ids.tolist(), starts.tolist(), ends.tolist()):
                    if doc != last:
                        last, text = doc, texts[doc].as_buffer().to_pybytes()
                    out.append({"shard": row["shard"], "doc_id": doc, "start": start, "stretch": text[start:end]})
        schema = pa.schema([("shard", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int32()), ("stretch", pa.binary())])
        return pa.Table.from_pylist(out, schema=schema)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Strings of the stretches, in document order, that the suffix arrays have met before."""
        family = SuffixLevels(MATCH)
        for batch in batches:
            lengths = np.diff(np.append(0, np.cumsum([len(s.as_buffer()) for s in batch.column(3)])))
            strings = lengths - MATCH + 1
            upto = np.cumsum(strings)
            a = 0
            while a < len(lengths):
                b = max(a + 1, int(np.searchsorted(upto, (upto[a - 1] if a else 0) + BATCH)))
                text = b"".join(batch.column(3)[a:b].to_pylist())
                row = np.repeat(np.arange(a, b), strings[a:b])
                within = np.arange(len(row)) - np.repeat(upto[a:b] - strings[a:b] - (upto[a - 1] if a else 0), strings[a:b])
                begins = np.repeat(np.cumsum(lengths[a:b]) - lengths[a:b], strings[a:b]) + within
                ids, starts = batch.column(1).to_numpy()[row], batch.column(2).to_numpy()[row] + within
                again = family.add(text, begins)
                out = _range_rows(*merged_ranges(ids[again], starts[again], starts[again] + MATCH), parts)
                yield pa.RecordBatch.from_pylist(out, schema=_RANGE_SCHEMA)
                a = b

    asked = compared.where("shard IS NOT NULL").groupBy("part")
    sent = rows.select("*", number).groupBy("part").cogroup(asked).applyInArrow(send, "shard int, doc_id bigint, start int, stretch binary")
    sent = sent.repartition(parts, "shard").sortWithinPartitions("doc_id", "start")
    matched = stored(sent.mapInArrow(give_back(match), RANGES), folder, "matched")

    def remove(documents: pa.Table, ranges: pa.Table) -> pa.Table:
        arrays = [_unpacked(row) for row in ranges.to_pylist()]
        empty = (np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32))
        ids, starts, ends = merged_ranges(*(np.concatenate(c) for c in zip(empty, *arrays)))
        out_spans, kept, sizes = [], [], []
        for doc, text in zip(documents["doc_id"].to_pylist(), documents["text"]):
            text = text.as_buffer().to_pybytes()
            a, b = (np.searchsorted(ids, doc, side=side) for side in ("left", "right")) if doc is not None else (0, 0)
            spans = list(zip(starts[a:b].tolist(), ends[a:b].tolist()))
            edges = [0, *(x for span in spans for x in span), len(text)]
            kept.append(b"".join(text[x:y] for x, y in zip(edges[::2], edges[1::2])))
            out_spans.append([{"start": x, "end": y} for x, y in spans])
            sizes.append(len(text))
        span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        columns = [documents["doc_id"], pa.array(sizes, pa.int64()), pa.array(out_spans, span_type), pa.array(kept, pa.binary())]
        columns += documents.columns[2:width]
        return pa.table(columns, names=["doc_id", "n_bytes", "spans", "kept", *documents.column_names[2:width]])

    found = compared.where("shard IS NULL").union(matched).groupBy("part")
    schema = StructType.fromDDL("doc_id bigint, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")
    schema = StructType([*schema, *whole.schema[2:]])
    left = whole.select("*", number).groupBy("part").cogroup(found).applyInArrow(remove, schema)
    return left.toDF("doc_id", "n_bytes", "spans", "kept", *carried)


def as_text(kept: Column) -> Column:
    """Remaining bytes as a string, without the parts of characters that a cut left over."""

    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        return pa.array([None if row is None else row.decode("utf-8", "ignore") for row in rows.to_pylist()], pa.string())

    return decoded(kept)


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.frombuffer(row["docs"], "<i8"), np.frombuffer(row["starts"], "<i4"), np.frombuffer(row["ends"], "<i4")
