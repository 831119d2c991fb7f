"""Even shards. All texts are made up."""

import random
import zlib

from pyspark.sql import functions as F

from shelfscope.llm import queries, sharding

DOCS = "doc_id bigint, text string, shard string"


def placed(spark, tmp_path, rows, shards, **settings):
    frame = spark.createDataFrame([(i, text, "own") for i, text in rows], DOCS)
    folder = f"file://{tmp_path}/{random.randrange(10**12)}"
    return sharding.into_shards(frame, shards, folder, ["doc_id", "text", "shard"], **settings).collect()


def check(rows, found, shards):
    """Every row is there once, slots have no gaps, and sizes differ by the largest row at most."""
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == sorted(rows, key=str)
    assert all(r.size == len((r.text or "").encode()) + 8 for r in found)
    sizes = [sum(r.size for r in found if r.shard == shard) for shard in range(shards)]
    for shard in range(shards):
        slots = [r.slot for r in found if r.shard == shard]
        assert sorted(slots) == list(range(len(slots)))
    assert sum(sizes) == sum(r.size for r in found)
    mean = sum(sizes) / shards
    assert max(abs(size - mean) for size in sizes) <= max((r.size for r in found), default=0) + 0.002 * mean


def test_sizes_are_even_with_copies_and_long_texts(spark, tmp_path):
    draw = random.Random(1)
    rows = [(i, "é" * draw.randint(0, 300)) for i in range(1500)]
    rows += [(i, "one text in a third of all rows" * 5) for i in range(1500, 2300)]
    rows += [(5, rows[5][1]), (5, "another"), (None, None), (None, None), (3000, ""), (3001, "x" * 200_000)]
    for settings in ({}, {"task_bytes": 9000}):
        found = placed(spark, tmp_path, rows, 7, **settings)
        if settings:
            check(rows, found, 7)
        else:
            check(rows[:-1], placed(spark, tmp_path, rows[:-1], 7), 7)
            assert len(found) == len(rows)
    assert found[0].__fields__ == ["doc_id", "text", "size", "shard", "slot"]


def test_copies_lie_together(spark, tmp_path):
    rows = [(i, f"text {i % 40}") for i in range(400)]
    found = sorted(placed(spark, tmp_path, rows, 2), key=lambda r: (r.shard, r.slot))
    changes = sum(a.text != b.text for a, b in zip(found, found[1:]))
    assert changes == 39


def test_few_or_no_rows(spark, tmp_path):
    assert placed(spark, tmp_path, [], 5) == []
    check([(1, "a"), (2, None)], placed(spark, tmp_path, [(1, "a"), (2, None)], 5), 5)


def test_parts_by_key_match_bisection(spark):
    draw = random.Random(2)
    cuts = sorted(draw.randrange(1 << 62) for _ in range(300)) + [(1 << 62)]
    keys = [draw.randrange(1 << 62) for _ in range(500)] + cuts[:50] + [0, (1 << 62) - 1]
    frame = spark.createDataFrame([(k,) for k in keys], "k bigint")
    for some in (cuts, cuts[:1], []):
        found = frame.select("k", sharding.part_of(frame["k"], some).alias("part")).collect()
        assert all(r.part == sum(c <= r.k for c in some) for r in found)


def test_checksums_tell_what_lies_in_the_shards(spark, tmp_path, monkeypatch):
    rows = [(1, "one"), (2, None), (3, "thrée")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    whole = sharding.into_shards

    def damaged(*args):
        return whole(*args).withColumn("text", F.concat("text", F.lit("!")))

    found = {r.doc_id: r.text_crc32 for r in queries.document_shards(spark, str(tmp_path), 2).collect()}
    assert found == {i: zlib.crc32((text or "").encode()) for i, text in rows}
    monkeypatch.setattr(sharding, "into_shards", damaged)
    found = {r.doc_id: r.text_crc32 for r in queries.document_shards(spark, str(tmp_path), 2).collect()}
    assert found == {i: zlib.crc32((text + "!" if text else "").encode()) for i, text in rows}
