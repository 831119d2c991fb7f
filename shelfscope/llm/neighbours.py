"""Nearest vectors by inner product, with a vantage-point tree per shard.

One more coordinate makes all vectors equally long, so that the largest inner product becomes the
smallest distance and the triangle inequality holds. A tree node keeps the range of distances from its
vantage point to each half; a half is left out if that range shows it to be farther than the nearest
found so far. `factor` scales that proof: at 1 the search is exact, above 1 it visits less and may miss.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 256


@dataclass
class Node:
    """A leaf has rows; any other node has a vantage point, two halves and their ranges of distances."""

    rows: np.ndarray | None = None
    vantage: np.ndarray | None = None
    halves: list[Node] = field(default_factory=list)
    ranges: list[tuple[float, float]] = field(default_factory=list)


@dataclass
class Tree:
    """Vectors in ascending order of their ids, and the tree over their rows."""

    ids: np.ndarray
    vectors: np.ndarray
    longest: float
    root: Node


def _distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(axis=1)[:, None] + (to**2).sum(axis=1)[None] - 2 * points @ to.T
    return np.sqrt(np.maximum(squares, 0))


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with a last coordinate that brings each to the length `longest`."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return np.concatenate([vectors, rest[:, None]], axis=1)


def _units(vectors: np.ndarray) -> np.ndarray:
    """The power of two nearest to each vector's length."""
    return np.exp2(np.round(np.log2((vectors**2).sum(axis=1)) / 2))


def build_tree(ids: np.ndarray, vectors: np.ndarray, longest: float) -> Tree:
    """Halve by distance from a vantage point until LEAF vectors are left; equal vectors may part."""
    points, draw = _lifted(vectors, longest), np.random.default_rng(0)

    def grow(rows: np.ndarray) -> Node:
        if len(rows) <= LEAF:
            return Node(rows=rows)
        vantage = points[rows[draw.integers(len(rows))]]
        far = _distances(points[rows], vantage[None])[:, 0]
        order = np.argsort(far, kind="stable")
        parts = np.array_split(order, 2)
        return Node(None, vantage, [grow(rows[p]) for p in parts], [(far[p].min(), far[p].max()) for p in parts])

    return Tree(ids, vectors, longest, grow(np.arange(len(ids))))


def search(tree: Tree, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> np.ndarray:
    """Tree rows of the k nearest of each query, best first (-1: fewer found); ties go to the smaller id."""
    scale = tree.longest / np.sqrt((queries**2).sum(axis=1))
    points = np.concatenate([queries * scale[:, None], np.zeros((len(queries), 1))], axis=1)
    nearest_rows = np.full((len(queries), k), len(tree.ids))
    best = np.full((len(queries), k), -np.inf)
    slack = 1e-7 * tree.longest
    query_units, vector_units = _units(queries), _units(tree.vectors)

    def reach(rows: np.ndarray) -> np.ndarray:
        """Distance of the k-th nearest so far."""
        return np.sqrt(np.maximum(2 * tree.longest**2 - 2 * scale[rows] * best[rows, -1], 0))

    def visit(node: Node, rows: np.ndarray) -> None:
        if not len(rows):
            return
        if node.rows is not None:
            # Rounded by the lengths of both vectors, so that equal vectors tie whatever the order of summation was.
            unit = query_units[rows][:, None] * vector_units[node.rows][None]
            scores = np.round(queries[rows] @ tree.vectors[node.rows].T / unit, 13) * unit
            scores[query_ids[rows][:, None] == tree.ids[node.rows][None]] = -np.inf
            near = (scores >= best[rows, -1:]).any(axis=1)
            rows, scores = rows[near], scores[near]
            both = np.concatenate([best[rows], scores], axis=1)
            both_rows = np.concatenate([nearest_rows[rows], np.broadcast_to(node.rows, scores.shape)], axis=1)
            first = np.lexsort((both_rows, -both), axis=1)[:, :k]
            best[rows] = np.take_along_axis(both, first, axis=1)
            nearest_rows[rows] = np.take_along_axis(both_rows, first, axis=1)
            return
        far = _distances(points[rows], node.vantage[None])[:, 0]
        proof = np.stack([np.maximum(low - far, far - high) for low, high in node.ranges])
        first = proof.argmin(axis=0)
        for half in (0, 1):
            visit(node.halves[half], rows[first == half])
        for half in (0, 1):
            visit(node.halves[half], rows[(first != half) & (proof[half] * factor <= reach(rows) + slack)])

    visit(tree.root, np.arange(len(queries)))
    nearest_rows[np.isneginf(best)] = -1
    return nearest_rows


def nearest(
    vectors: DataFrame,
    is_query: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    k: int = 20,
    factor: float = 1.0,
    shard_vectors: int = 8192,
    block_queries: int = 2048,
) -> DataFrame:
    """The k nearest vectors of every query row, over all rows but those with the query's id.

    Columns: query_id, rank (from 1), vec_id, score. Vectors that are null, empty or all zero, or that
    hold a null or non-finite component, take no part, nor do rows without an id. Vectors are compared
    with those of their own length. Shards and query blocks have a bounded size; each pair is a task's
    work, so their number grows with the data and no task does.
    """
    values = F.transform(F.col(vector_column), lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    usable = (
        vectors.select(F.col(id_column).cast("bigint").alias("id"), values.alias("vector"), is_query.alias("asks"))
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)
        .withColumns({"squares": squares, "size": F.size("vector")})
        .where("squares > 0")
    )
    total, asking, longest = usable.agg(F.count("*"), F.count_if("asks"), F.sqrt(F.max("squares"))).first()
    shards, blocks = max(1, -(-total // shard_vectors)), max(1, -(-asking // block_queries))
    longest = longest or 1.0

    def pack(kind: str):
        def packed(group: pa.Table) -> pa.Table:
            ids = group["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            rows = np.array(group["vector"].combine_chunks().values).reshape(len(ids), -1)[order]
            content = build_tree(ids[order], rows, longest) if kind == "tree" else (ids[order], rows)
            return pa.table({"size": group["size"][:1], "part": group["part"][:1], kind: pa.array([pickle.dumps(content)], pa.binary())})

        return packed

    def parts(rows: DataFrame, count: int, kind: str) -> DataFrame:
        keyed = rows.select("id", "vector", "size", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("part"))
        return keyed.groupBy("size", "part").applyInArrow(pack(kind), f"size int, part int, {kind} binary")

    trees = parts(usable, shards, "tree").withColumnRenamed("part", "shard")
    trees = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = parts(usable.where("asks"), blocks, "queries").withColumnRenamed("part", "block")
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    work = trees.join(asked, ["size", "shard", "block"]).select("tree", "queries")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, queries in zip(batch.column(0), batch.column(1)):
                tree, (ids, rows) = pickle.loads(tree.as_py()), pickle.loads(queries.as_py())
                found = search(tree, ids, rows, k, factor)
                query, column = np.nonzero(found >= 0)
                found = found[query, column]
                yield pa.RecordBatch.from_pydict(
                    {
                        "query_id": ids[query],
                        "vec_id": tree.ids[found],
                        "score": (rows[query] * tree.vectors[found]).sum(axis=1),
                    }
                )

    found = work.mapInArrow(find, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
