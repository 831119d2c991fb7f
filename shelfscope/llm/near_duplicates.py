"""Near-duplicate documents by circulant MinHash, with links confirmed on whole shingle sets.

Two permutations make all signature coordinates: one scatters the shingles over a ring, the other,
turned one step further for each coordinate, ranks them. Documents that agree on a band of coordinates
are candidates. Copies with equal sets are one candidate, and a bucket first compares its members with
its smallest id only, then with one member of its largest group, so a large family of copies costs a few
comparisons each. What that leaves apart is compared across the groups found so far, unless shingles that
no other document has rule the pair out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.components import components
from shelfscope.llm.numbering import NUMBER, ids_repeat, numbered
from shelfscope.llm.storage import shared_folder, stored
from shelfscope.llm.workers import give_back, in_steps

SHINGLE_WORDS = 5
#: A pair at the similarity of 0.75 shares a band of 4 with probability 0.32, and none of 32 once in 200,000.
BANDS, BAND_ROWS = 32, 4
U = np.uint64
PRIME, INVERSE = U(0x9E3779B97F4A7C15), U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.concatenate([[U(1)], np.full(count, base)]).cumprod(dtype=U)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted 64-bit hashes of the distinct shingles of each text.

    A-Z count as small letters and ASCII white space separates words. A text of fewer words is one
    shingle; one without words has none.
    """
    raw = [(t or "").encode().lower() for t in texts]
    joined = np.frombuffer(b" ".join([b"", *raw, b""]), np.uint8)
    space = (joined == 32) | (joined >= 9) & (joined <= 13)
    edges = np.diff(space.astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1) + 1, np.flatnonzero(edges == 1) + 1
    # Hash of a word: its share of a running polynomial, brought back to the word's start.
    running = np.concatenate([[U(0)], ((joined.astype(U) + U(1)) * _powers(PRIME, len(joined) - 1)).cumsum(dtype=U)])
    words = _mixed((running[ends] - running[starts]) * _powers(INVERSE, len(joined))[starts])
    offsets = np.cumsum([1, *(len(r) + 1 for r in raw)])
    first = np.searchsorted(starts, offsets)
    whole = max(len(words) - SHINGLE_WORDS + 1, 0)
    rows = np.zeros(whole, U)
    for i in range(SHINGLE_WORDS):
        rows = rows * PRIME + words[i : i + whole]
    rows = _mixed(rows)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(rows[a : b - SHINGLE_WORDS + 1]))
        else:
            few = hashlib.blake2b(words[a:b].tobytes(), digest_size=8).digest()
            sets.append(np.frombuffer(few if b > a else b"", U))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash: the least rank of the shingles for each turn of the second permutation."""
    ring = (_mixed(shingles) >> U(32)).astype(np.uint32)
    turns = np.arange(BANDS * BAND_ROWS, dtype=np.uint32)[:, None]
    least = np.full(BANDS * BAND_ROWS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(ring), 4096):
        x = ring[None, i : i + 4096] + turns
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE35)
        least = np.minimum(least, x.min(axis=1))
    return least


def band_keys(shingles: np.ndarray) -> np.ndarray:
    rows = signature(shingles).reshape(BANDS, BAND_ROWS).astype(U)
    key = np.arange(BANDS, dtype=U)
    for i in range(BAND_ROWS):
        key = _mixed(key * PRIME + rows[:, i])
    return key.view(np.int64)


def _slices(texts: list[str | None], characters: int = 500_000) -> Iterator[tuple[int, int]]:
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= characters:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_steps(batches):
        texts = batch.column(1).to_pylist()
        sizes, names, keys = [], [], []
        for a, b in _slices(texts):
            for shingles in shingle_sets(texts[a:b]):
                sizes.append(len(shingles))
                names.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                keys.append(band_keys(shingles) if len(shingles) else None)
        bands = pa.array(keys, pa.list_(pa.int64()))
        columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), bands]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "bands"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b, text of a, text of b) whose sets overlap enough: 100 * shared >= 75 * all."""
    last, known = None, np.zeros(0, U)
    for batch in in_steps(batches):
        kept = []
        a, b, text_a, text_b = (column.to_pylist() for column in batch.columns)
        for i in range(len(a)):
            if a[i] != last:
                last, (known,) = a[i], shingle_sets([text_a[i]])
            (other,) = shingle_sets([text_b[i]])
            shared = len(np.intersect1d(known, other, assume_unique=True))
            kept.append(100 * shared >= 75 * (len(known) + len(other) - shared))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_steps(batches):
        texts = batch.column(1).to_pylist()
        for a, b in _slices(texts):
            sets = shingle_sets(texts[a:b])
            ids = np.repeat(batch.column(0).to_numpy()[a:b], [len(s) for s in sets])
            yield pa.RecordBatch.from_pydict({"id": ids, "shingle": np.concatenate(sets).view(np.int64)})


def _mixed_buckets(buckets: DataFrame, groups: DataFrame, folder: str, name: str) -> DataFrame:
    """Members of the buckets that still hold several groups, with their group and the bucket's largest."""
    placed = buckets.join(groups, buckets["id"] == groups["node"], "left")
    placed = placed.select("band", "id", "n_shingles", F.coalesce("component", "id").alias("component"))
    largest = placed.groupBy("band", "component").count().groupBy("band")
    largest = largest.agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("groups"))
    return stored(placed.join(largest.where("groups > 1"), "band").drop("groups"), folder, name)


def _by_row(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The result for ids that repeat: rows are linked by numbers of their own, then named by their ids again."""
    rows = numbered(docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text")))
    found = near_duplicates(rows, NUMBER).select(F.col("doc_id").alias("number"), "n_shingles", F.col("component_id").alias("first"))
    ids = rows.where(F.col(NUMBER).isNotNull())
    found = found.join(ids.select(F.col(NUMBER).alias("number"), "doc_id"), "number", "left")
    found = found.join(ids.select(F.col(NUMBER).alias("first"), F.col("doc_id").alias("component_id")), "first", "left")
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest linked id) and kept.

    Documents are linked if their sets of five-word shingles have a Jaccard similarity of at least 0.75,
    directly or through others. Null, empty and blank texts have no shingles and are linked with
    nothing, nor are rows with a null id, which are kept. Rows that repeat an id with the same text share a
    component; other texts of that id are documents of their own.
    """
    if ids_repeat(docs, id_column):
        return _by_row(docs, id_column, text_column)
    folder = shared_folder(docs.sparkSession, "near-duplicates")
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    schema = "doc_id bigint, n_shingles long, set_id binary, bands array<long>"
    described = stored(rows.mapInArrow(give_back(_describe), schema), folder, "signatures")
    # Equal sets stand as one from here on, under their smallest id.
    sets = described.where("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_id", "n_shingles")
    sets = sets.agg(F.min("doc_id").alias("id"), F.any_value("bands").alias("bands"))
    members = stored(sets.select("id", "n_shingles", F.explode("bands").alias("band")), folder, "bands")
    heads = members.groupBy("band").agg(F.min("id").alias("head"), F.count("*").alias("size")).where("size > 1")
    buckets = stored(members.join(heads.drop("size"), "band"), folder, "buckets")
    texts = stored(rows.join(buckets.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"), folder, "texts")
    texts = texts.dropDuplicates(["doc_id"])

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
        b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
        full = pairs.join(b, "b").join(a, "a").select("a", "b", "text_a", "text_b")
        return stored(full.mapInArrow(give_back(_similar), "a bigint, b bigint"), folder, name)

    first = buckets.groupBy(F.col("id").alias("b")).agg(F.min("head").alias("a")).where("a < b").select("a", "b")
    links = confirmed(first, "first-links")
    placed = _mixed_buckets(buckets, components(links, f"{folder}/first"), folder, "mixed-buckets")
    # Each bucket offers one member of its largest group, another one in each bucket.
    offers = placed.where("component = largest").groupBy("band").agg(F.min_by("id", F.xxhash64("id", "band")).alias("offer"))
    second = placed.where("component != largest").join(offers, "band")
    second = second.select(F.least("id", "offer").alias("a"), F.greatest("id", "offer").alias("b")).distinct()
    links = links.union(confirmed(second, "second-links"))
    placed = _mixed_buckets(buckets, components(links, f"{folder}/second"), folder, "open-buckets")
    # Only shingles that others have can be shared: 100 * shared >= 75 * all needs enough of them.
    open_texts = texts.join(placed.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    lone = open_texts.mapInArrow(give_back(_shingle_rows), "id bigint, shingle long").groupBy("shingle")
    lone = lone.agg(F.count("*").alias("documents"), F.min("id").alias("id")).where("documents = 1").groupBy("id").count()
    common = (F.col("n_shingles") - F.coalesce("count", F.lit(0))).alias("common")
    smallest = placed.groupBy("band").agg(F.min("n_shingles").alias("smallest"))
    able = (
        placed.join(lone, "id", "left")
        .select("band", "id", "n_shingles", "component", "largest", common)
        .join(smallest, "band")
        .where("175 * common >= 75 * (n_shingles + smallest)")
    )
    able = stored(able, folder, "open-members")
    apart = able.where("component != largest").select(
        "band", F.col("id").alias("x"), F.col("n_shingles").alias("n"), F.col("component").alias("of"), F.col("common").alias("c")
    )
    close = (F.col("component") != F.col("of")) & (175 * F.least("c", "common") >= 75 * (F.col("n") + F.col("n_shingles")))
    across = apart.join(able, "band").where(close).select(F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b")).distinct()
    more = confirmed(across, "more-links")
    groups = components(links.union(more), f"{folder}/all")
    by_set = sets.select("set_id", "id").join(groups, F.col("id") == F.col("node"), "left")
    by_set = by_set.select("set_id", F.coalesce("component", "id").alias("component"))
    found = described.drop("bands").join(by_set, "set_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
