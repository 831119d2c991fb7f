"""Ranked search against plain scoring of every document. All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from shelfscope.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plainly_ranked(docs, queries, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in queries:
        scored = []
        for doc_id, c in counts:
            m, score = 100 - 90 + 90 * c.total() * n_docs // n_terms, 0
            for t in set(terms(text)) & c.keys():
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                score += w * (1000000000 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        rows += [(item, rank + 1, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:k])]
    return rows


def search(spark, tmp_path, docs, queries, k=10, **settings):
    docs = spark.createDataFrame([(*d, "own") for d in docs], "doc_id bigint, text string, score string").repartition(3)
    queries = spark.createDataFrame([(*q, "own") for q in queries], "item_id bigint, text string, query string")
    found = ranked_search.ranked(docs, queries, f"file://{tmp_path}/{random.randrange(10**12)}", k, **settings)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, found.collect()), key=str)


@pytest.mark.parametrize("small", [False, True])
def test_matches_plain_scoring(spark, tmp_path, monkeypatch, small):
    draw = random.Random(5)
    words = [f"{draw.choice(['Wort', 'É', 'x', '漢', 'Z9'])}{int(draw.expovariate(0.03))}" for _ in range(3000)]
    texts = [draw.choice([" ", "-", "_"]).join(draw.choices(words, k=draw.randint(1, 80))) for _ in range(900)]
    docs = list(enumerate(texts)) + [(2000 + i, texts[7]) for i in range(60)]  # many equal scores
    docs += [(3, "again x1"), (None, texts[7]), (4000, None), (4001, ""), (4002, " .,;"), (4003, " ".join(words * 20))]
    queries = [(i, " ".join(draw.choices(words, k=20))) for i in range(12)] + [(50, texts[7]), (51, None), (52, "@ []"), (53, "unheard")]
    queries += [(50, "x1 x1 X2")]
    settings = {"shard_docs": 50} if small else {}
    if small:
        monkeypatch.setattr(ranked_search, "QUERY_BYTES", 1000)
    assert search(spark, tmp_path, docs, queries, **settings) == sorted(plainly_ranked(docs, queries, 10), key=str)


def test_stops_before_the_end_of_long_lists():
    import numpy as np

    n = 20_000
    corpus = ranked_search.Corpus(n, 2 * n, np.array([700, 9000]))
    lengths = np.where(np.arange(n) < 5, 2, 1000)
    terms = np.tile([0, 1], n)
    lists = ranked_search.ImpactLists(corpus, np.arange(n), lengths, np.arange(0, 2 * n + 1, 2), terms, np.ones(2 * n, np.int64))
    reads = []
    lists.ends = type("Counted", (np.ndarray,), {"__getitem__": lambda s, i: reads.append(np.size(i)) or np.ndarray.__getitem__(s, i)})(
        lists.ends.shape, lists.ends.dtype, lists.ends.tobytes()
    )
    best, _ = lists.top(np.array([0, 1]), 3, 0)
    assert best.tolist() == [0, 1, 2]
    assert max(reads) < 200


def test_nothing_to_find(spark, tmp_path):
    assert search(spark, tmp_path, [], [(1, "a")]) == []
    assert search(spark, tmp_path, [(1, "a")], []) == []
    assert search(spark, tmp_path, [(1, "a"), (2, None)], [(1, None), (2, "b")]) == []
