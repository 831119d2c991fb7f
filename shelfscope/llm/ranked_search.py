"""Ranked lexical search with the Best Position Algorithm.

Documents are cut into terms once and kept as lists of the terms that queries ask for. Each task then builds
impact lists for a shard of documents: for every term the documents that hold it, highest impact first. A
query reads its lists from the top. Every document met is scored at once by direct access to all lists, which
also marks its places there. The best position of a list is the end of its unbroken run of marked places. No
document unseen so far can score more than the impacts that follow the best positions, and reading stops once
their sum lies strictly below the kth score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.storage import stored

#: Bytes of terms: ASCII letters and digits, and everything outside ASCII.
TERM_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
#: Texts are cut up in slices of about this size.
SLICE_BYTES = 1 << 23
#: Documents and terms that share impact lists, and places read from each list at a time.
SHARD_DOCS, SHARD_TERMS, READ = 1 << 16, 1 << 21, 64
#: Queries are asked in blocks of about this many bytes, which bounds what travels with the tasks.
QUERY_BYTES = 1 << 22


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts, A-Z in lower case, and the number of terms before each text (and in all)."""
    whole = pa.concat_arrays([pc.fill_null(texts.cast(pa.string()), ""), pa.array([""])])
    offsets = np.frombuffer(whole.buffers()[1], np.int32)[whole.offset :][: len(texts) + 1]
    data = np.frombuffer(whole.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = TERM_BYTES[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    opens = offsets[:-1][offsets[:-1] < len(data)]
    first[opens] = inside[opens]
    kept = data[inside]
    kept = np.where((kept >= 65) & (kept <= 90), kept + 32, kept).astype(np.uint8)
    starts = np.append(np.flatnonzero(first[inside]), len(kept)).astype(np.int32)
    before = np.concatenate([[0], np.cumsum(first)])[offsets]
    return pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(kept)), before


def _slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(sizes // SLICE_BYTES)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(texts)]):
        yield start, texts.slice(start, end - start)


def term_counts(docs: DataFrame, terms: pa.Array, id_column: str, text_column: str) -> DataFrame:
    """Per document with terms: its id, number of terms, and those of `terms` in it with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in _slices(batch.column(1)):
                found, before = split_terms(texts)
                numbers = pc.index_in(found, terms)
                of = np.repeat(np.arange(len(texts)), np.diff(before))
                known = numbers.is_valid().to_numpy(zero_copy_only=False)
                pairs = of[known] * len(terms) + numbers.drop_null().to_numpy().astype(np.int64)
                pairs, counts = np.unique(pairs, return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(terms)).astype(np.int32)
                table = pa.RecordBatch.from_pydict(
                    {
                        "id": batch.column(0).slice(start, len(texts)),
                        "n": pa.array(np.diff(before), pa.int64()),
                        "terms": pa.ListArray.from_arrays(ends, pa.array(pairs % len(terms), pa.int32())),
                        "counts": pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32())),
                    }
                )
                yield table.filter(pc.greater(table["n"], 0))

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(count, "id bigint, n bigint, terms array<int>, counts array<int>")


@dataclass(frozen=True)
class Corpus:
    """What scores need to know about all documents."""

    documents: int
    terms: int
    weights: np.ndarray

    def impacts(self, lengths: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What each term adds to its document's score, in whole numbers."""
        size = 10 + (90 * lengths * self.documents) // self.terms
        return self.weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 8 * size))


class ImpactLists:
    """Impact lists of a shard of documents, and direct access from a document to its places in them."""

    def __init__(self, corpus: Corpus, ids: np.ndarray, lengths: np.ndarray, ends: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        """`ids` are in ascending order; `ends` tell where each document's `terms` and `counts` begin and end."""
        self.ids, self.ends, self.terms = ids, ends, terms
        docs = np.repeat(np.arange(len(ids)), np.diff(ends))
        impacts = corpus.impacts(lengths[docs], terms, counts)
        order = np.lexsort((docs, -impacts, terms))
        self.docs, self.impacts = docs[order], impacts[order]
        self.places = np.empty(len(order), np.int64)
        self.places[order] = np.arange(len(order))
        self.starts = np.searchsorted(terms[order], np.arange(len(corpus.weights) + 1))

    def top(self, query: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the k best documents by score, then id, and their scores; those under `least` may be missing."""
        position, end = self.starts[query], self.starts[query + 1]
        asked = np.zeros(len(self.starts), bool)
        asked[query] = True
        marked = np.zeros(len(self.docs) + 1, bool)
        scored = np.zeros(len(self.ids), bool)
        best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while True:
            open_lists = position < end
            bound = self.impacts[position[open_lists]].sum()
            if bound <= 0 or bound < (max(least, scores[-1]) if len(best) == k else least):
                return best, scores
            read = [np.arange(at, min(at + READ, last)) for at, last in zip(position[open_lists], end[open_lists])]
            met = np.unique(self.docs[np.concatenate(read)])
            met = met[~scored[met]]
            scored[met] = True
            # Direct access: all places of the documents met, in the lists that the query asks for.
            sizes = self.ends[met + 1] - self.ends[met]
            of = np.repeat(np.arange(len(met)), sizes)
            entries = np.arange(sizes.sum()) + np.repeat(self.ends[met] - np.cumsum(sizes) + sizes, sizes)
            wanted = asked[self.terms[entries]]
            places = self.places[entries[wanted]]
            marked[places] = True
            totals = np.zeros(len(met), np.int64)
            np.add.at(totals, of[wanted], self.impacts[places])
            best, scores = best_of(np.append(best, met), np.append(scores, totals), k)
            for i in np.flatnonzero(open_lists):
                while position[i] < end[i] and marked[position[i]]:
                    ahead = marked[position[i] : min(position[i] + 4 * READ, end[i])]
                    position[i] += len(ahead) if ahead.all() else ahead.argmin()


def best_of(docs: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores above 0, equal ones by document."""
    order = np.lexsort((docs, -scores))[:k]
    order = order[scores[order] > 0]
    return docs[order], scores[order]


def _shards(batches: Iterator[pa.RecordBatch], shard_docs: int) -> Iterator[pa.Table]:
    """Rows of a partition in tables of bounded size, by ascending id (null last)."""
    waiting, docs, terms = [], 0, 0
    for batch in batches:
        step = min(1000, shard_docs)
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            waiting.append(part)
            docs, terms = docs + part.num_rows, terms + len(part["terms"].flatten())
            if docs >= shard_docs or terms >= SHARD_TERMS:
                yield pa.Table.from_batches(waiting).sort_by("id")
                waiting, docs, terms = [], 0, 0
    if waiting:
        yield pa.Table.from_batches(waiting).sort_by("id")


def _ask(counted: DataFrame, corpus: Corpus, queries: list[tuple[int, np.ndarray]], k: int, shard_docs: int) -> DataFrame:
    """The k best documents of every task for each query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The kth score so far lets later shards stop sooner.
        found = {number: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for number, _ in queries}
        ids = pa.array([], pa.int64())
        for shard in _shards(batches, shard_docs):
            shard = shard.combine_chunks()
            columns = {name: shard[name].combine_chunks() for name in shard.column_names}
            ends = np.append(0, np.cumsum(pc.list_value_length(columns["terms"]).to_numpy()))
            terms, counts = (columns[name].flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
            lists = ImpactLists(corpus, np.arange(shard.num_rows), columns["n"].to_numpy(), ends, terms, counts)
            # Documents kept so far come first in `known`, then this shard's.
            known = pa.concat_arrays([ids, columns["id"]])
            ranks = pc.rank(known, sort_keys="ascending", null_placement="at_end", tiebreaker="first").to_numpy().astype(np.int64) - 1
            by_rank = np.argsort(ranks)
            for number, query in queries:
                docs, scores = found[number]
                new, new_scores = lists.top(query, k, scores[-1] if len(scores) == k else 0)
                docs, scores = best_of(ranks[np.append(docs, new + len(ids))], np.append(scores, new_scores), k)
                found[number] = by_rank[docs], scores
            kept = np.unique(np.concatenate([docs for docs, _ in found.values()]))
            ids = known.take(pa.array(kept))
            found = {number: (np.searchsorted(kept, docs), scores) for number, (docs, scores) in found.items()}
        for number, (docs, scores) in found.items():
            yield pa.RecordBatch.from_pydict(
                {"query": pa.array([number] * len(docs), pa.int64()), "doc_id": ids.take(pa.array(docs)), "score": pa.array(scores)}
            )

    return counted.select("id", "n", "terms", "counts").mapInArrow(search, "query bigint, doc_id bigint, score bigint")


def ranked(
    docs: DataFrame,
    queries: DataFrame,
    folder: str,
    k: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    shard_docs: int = SHARD_DOCS,
) -> DataFrame:
    """The k documents that score highest for each row of `queries`: its id, `rank` from 1, `doc_id` and `score`.

    Terms are runs of ASCII letters, digits and characters outside ASCII; only A-Z are lower-cased. A score adds
    up, over the query's different terms, the term's weight (higher for rare terms) times a share that grows
    with its count in the document and shrinks with the document's length. Equal scores go by document id, a
    null id last. Only scores above 0 count. Rows that repeat an id, in either table, stand for themselves.
    Null texts hold no terms and neither find nor are found.

    Queries are asked in blocks of about QUERY_BYTES, each against all documents. At most `shard_docs` documents
    share impact lists.
    """
    asked = queries.select(F.col(query_id).alias("item_id"), F.col(query_text).cast("string").alias("text"))
    asked = stored(asked.withColumn("query", F.monotonically_increasing_id()), folder, "queries")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // QUERY_BYTES)
    found = None
    for i in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == i).select("query", "text").toArrow()
        terms, before = split_terms(block["text"].combine_chunks())
        coded = terms.dictionary_encode()
        numbers = coded.indices.to_numpy()
        wanted = [(q, np.unique(numbers[a:b])) for q, a, b in zip(block["query"].to_pylist(), before, before[1:])]
        counted = stored(term_counts(docs, coded.dictionary, id_column, text_column), folder, f"terms-{i}")
        documents, total = counted.agg(F.count("*"), F.sum("n")).first()
        holders = np.zeros(len(coded.dictionary), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = n
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()]
        corpus = Corpus(documents, total or 1, np.array(weights, np.int64))
        best = _ask(counted, corpus, [(q, query) for q, query in wanted if len(query)], k, shard_docs)
        found = best if found is None else found.union(best)
    if found is None:
        return asked.selectExpr("item_id", "1 AS rank", "0L AS doc_id", "0L AS score").limit(0)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(asked.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")
