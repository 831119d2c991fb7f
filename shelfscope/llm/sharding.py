"""Even shards of a table by histogram sort.

Rows are ordered by a key made of a hash of their text, so that every shard holds a random mix of documents
and equal texts lie side by side. The keys at which shards begin are found by counting: bytes below evenly
spaced candidates, then only around the wanted places, with candidates ever closer together, until each
boundary is near enough. Rows then move once, to the place they keep.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.storage import stored

#: Keys have 62 bits: 40 of the text's hash, and 22 that spread rows of equal text.
KEY_BITS, COPY_BITS = 62, 22
#: Counts that one pass brings to the driver, whatever the size of the table.
HISTOGRAM_CELLS = 1 << 14
#: Every row counts this much beside its text.
ROW_BYTES = 8


@dataclass(frozen=True)
class Boundary:
    """A key, and the number of rows with smaller ones."""

    key: int
    rows_below: int


def even_boundaries(rows: DataFrame, parts: int, tolerance: float) -> list[Boundary]:
    """The `parts` - 1 boundaries that cut rows (sort_key, size) into parts of equal size.

    Each lies within `tolerance` parts of its ideal place, or as near as whole rows allow. No rows, no boundaries.
    """
    shift, wanted, found = KEY_BITS, None, {}
    below = {0: (0, 0)}  # cells that hold a boundary still unknown: bytes and rows under them
    while below:
        digits = min(shift, max(1, (HISTOGRAM_CELLS // len(below)).bit_length() - 1))
        inside = rows if wanted is None else rows.where(F.shiftright("sort_key", shift).isin(list(below)))
        shift -= digits
        counted = inside.groupBy(F.shiftright("sort_key", shift).alias("cell")).agg(
            F.sum("size").alias("bytes"), F.count("*").alias("n"), (F.min("sort_key") == F.max("sort_key")).alias("one_key")
        )
        cells, edges = sorted(counted.collect()), []
        for cell in cells:
            if not edges or edges[-1][0] != cell.cell >> digits:
                parent = cell.cell >> digits
                bytes_below, rows_below = below[parent]
            edges.append((parent, bytes_below, rows_below))
            bytes_below, rows_below = bytes_below + cell.bytes, rows_below + cell.n
        if wanted is None:
            total = sum(cell.bytes for cell in cells)
            wanted = {i: total * i / parts for i in range(1, parts)} if total else {}
        starts, below = [bytes_below for _, bytes_below, _ in edges], {}
        for i, place in list(wanted.items()):
            at = bisect_right(starts, place) - 1
            cell, (_, bytes_below, rows_below) = cells[at], edges[at]
            before, after = place - bytes_below, bytes_below + cell.bytes - place
            if cell.one_key or shift == 0 or min(before, after) <= tolerance * total / parts:
                upper = after < before
                found[i] = Boundary((cell.cell + upper) << shift, rows_below + upper * cell.n)
                del wanted[i]
            else:
                below[cell.cell] = (bytes_below, rows_below)
    return [found[i] for i in sorted(found)]


def _numbers(values: list[int]) -> Column:
    """A constant array, folded once when the query is planned."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def part_of(key: Column, keys: list[int]) -> Column:
    """How many of the sorted `keys` are at or below `key`; a table of first places leaves few to compare."""
    if not keys:
        return F.lit(0).cast("bigint")
    digits = 12
    first = _numbers([bisect_left(keys, cell << (KEY_BITS - digits)) for cell in range((1 << digits) + 1)])
    cell = F.shiftright(key, KEY_BITS - digits).cast("int")
    start, end = F.get(first, cell), F.get(first, cell + 1)
    near = F.slice(_numbers(keys), (start + 1).cast("int"), (end - start).cast("int"))
    return start + F.size(F.filter(near, lambda k: k <= key))


def into_shards(
    docs: DataFrame,
    shards: int,
    folder: str,
    carried: list[str],
    text_column: str = "text",
    tolerance: float = 0.001,
    task_bytes: int = 256_000_000,
) -> DataFrame:
    """The `carried` columns of every row, its `size`, its `shard` and its `slot` there, from 0 without gaps.

    Sizes are UTF-8 bytes of the text (null: none) plus ROW_BYTES. Shards differ by about `tolerance` of their
    size, or by a row where rows are large; with fewer rows than shards some stay empty. Copies of a text,
    repeated rows included, follow each other, in one shard unless a boundary falls among them. Carried
    columns called size, shard or slot are replaced.

    Texts are read once. Carried columns are written to `folder`, then shuffled once, in tasks of about
    `task_bytes` of text, so that neither a large shard nor a common text makes a large task.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    own = ("size", "shard", "slot")
    kept = [F.col(c).alias(f"carried_{i}") for i, c in enumerate(carried) if c not in own]
    names = [c for c in carried if c not in own]
    rows = docs.select(
        *kept, (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"), F.xxhash64(text).alias("of_text"),
        F.monotonically_increasing_id().alias("number"),
    )
    text_part = F.shiftleft(F.shiftrightunsigned("of_text", 64 - KEY_BITS + COPY_BITS), COPY_BITS)
    key = text_part.bitwiseOR(F.shiftrightunsigned(F.xxhash64("number"), 64 - COPY_BITS))
    rows = stored(rows.withColumn("sort_key", key).drop("of_text"), folder, "rows")

    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    per_shard = max(1, -(-total // (shards * task_bytes)))
    cuts = even_boundaries(rows, shards * per_shard, tolerance)
    # Rows below each part, less those below its shard, give the part's first slot.
    rows_below = [0, *(cut.rows_below for cut in cuts)]
    first_slot = [n - rows_below[i - i % per_shard] for i, n in enumerate(rows_below)]

    placed = rows.withColumn("part", part_of(F.col("sort_key"), [cut.key for cut in cuts]))
    order = F.row_number().over(Window.partitionBy("part").orderBy("sort_key", "number"))
    return placed.select(
        *[F.col(f"carried_{i}").alias(c) for i, c in enumerate(carried) if c in names],
        "size",
        F.floor(F.col("part") / per_shard).cast("int").alias("shard"),
        (F.get(_numbers(first_slot), F.col("part").cast("int")) + order - 1).cast("bigint").alias("slot"),
    )
