"""Training samples of bounded size from labelled rows, whatever the size of the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_by_label(rows: DataFrame, label: Column, identity: Sequence[str], max_rows: int) -> tuple[DataFrame, dict[str, int]]:
    """About `max_rows` rows, and the number of rows that each label has in all.

    Labels take part by their share of the table. Rare ones give more, up to a quarter of an even share, so
    that they stay in. Rows are drawn by a hash of their `identity` columns, so the same table gives the same
    sample. With more than `max_rows` labels, the most common ones take part.
    """
    named = rows.select(label.cast("string").alias("label")).groupBy("label").count()
    counts = {name: count for name, count in named.orderBy(F.desc("count"), "label").limit(max_rows).collect()}
    total = sum(counts.values())
    if total <= max_rows:
        return rows, counts
    least = max_rows / len(counts) / 4
    shares = [min(1.0, max(max_rows / total, least / count)) for count in counts.values()]
    # Each share as a bound on the whole signed 64-bit hash: none is too small for it.
    bounds = F.lit([int(share * 2**64) - 2**63 - 1 for share in shares]).cast("array<bigint>")
    bound = F.map_from_arrays(F.lit(list(counts)), bounds)[label.cast("string")]
    return rows.where(F.xxhash64(*identity) <= bound), counts
