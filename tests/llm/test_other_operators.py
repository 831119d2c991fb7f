"""Archives, vectors and conversations. All rows are made up."""

import hashlib
import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from shelfscope.llm import chat, neighbours, warc


def test_archives_round_trip_with_revisits(spark, tmp_path):
    long = "<p>é</p>" * 200
    pages = [(1, "http://a", long), (5, None, long), (3, "http://c", long), (4, "http://d", "short"), (2, "http://e", "short"), (6, "f", None)]
    frame = spark.createDataFrame([(*p, "own") for p in [*pages, (None, "g", long)]], "page_id long, url string, html string, digest string")
    folder = f"file://{tmp_path}/archives"
    index = warc.write_archives(frame, folder)
    found = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    assert len(found) == 7
    for page, _, html in pages:
        raw, r = (html or "").encode(), found[page]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        again = html == long and page != 5
        assert (r.record_type, r.refers_to) == (("revisit", 5) if again else ("response", None))
        assert r.payload is None if again else bytes(r.payload) == raw
    assert warc.read_records(index.where("page_id = 4"), folder).count() == 1
    assert warc.write_archives(frame.limit(0), f"{folder}-none").count() == 0


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(900, 8)).round(2)
    vectors[100:400] = vectors[100]  # a large group of equal vectors
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, []), (2040, [0.0] * 8), (2060, [float("nan")] * 8), (2080, [None] * 8), (None, [1.0] * 8)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, F.col("vec_id") % 20 == 0, k=5, shard_vectors=300, block_queries=20).collect()
    by_query = {}
    for r in sorted(found):
        by_query.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(by_query) == list(range(0, 900, 20))
    for query, ids in by_query.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        assert ids == np.lexsort((np.arange(900), -scores))[:5].tolist()
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_nearest_of_very_short_and_mixed_vectors():
    draw = np.random.default_rng(4)
    for scale in (np.full(600, 1e-9), 10.0 ** draw.integers(-9, 3, 600)):
        vectors = draw.normal(size=(600, 8)) * scale[:, None]
        ids, longest = np.arange(600), np.sqrt((vectors**2).sum(axis=1).max())
        found = neighbours.search(neighbours.build_tree(ids, vectors, longest), ids[:40], vectors[:40], 5, 1.0)
        scores = vectors[:40] @ vectors.T
        scores[ids[:40], ids[:40]] = -np.inf
        assert (found == np.argsort(-scores, axis=1)[:, :5]).all()


def cheapest(roles):
    """Lowest cost over every assignment of states."""
    best = chat.NEVER
    for states in product((1, 2, 3), repeat=len(roles)):
        cost, before = 0, chat.START
        for role, state in zip(roles, states):
            cost, before = cost + chat.STEPS[role][before, state], state
        best = min(best, cost + chat.ENDING[before])
    return best


def test_role_repair_is_cheapest():
    draw = random.Random(2)
    for _ in range(60):
        roles = [draw.choice([None, 1, 2, 3]) for _ in range(draw.randint(1, 6))]
        states, cost, before = chat.cheapest_states(roles, chat.START), 0, chat.START
        for role, state in zip(roles, states):
            cost, before = cost + chat.STEPS[role][before, state], state
        assert cost + chat.ENDING[before] == cheapest(roles)


def test_conversations_are_rendered_whole(spark):
    turns = [(1, 0, "system", "be brief"), (1, 1, "human", "hi"), (1, 2, "user", "there"), (1, 3, "assistant", "yes"), (2, 0, "assistant", None)]
    turns += [(3, i, ("user", "assistant")[i % 2], f"t{i}") for i in range(400)] + [(None, None, None, None)]
    frame = spark.createDataFrame([(*t, "own") for t in turns], "conv_id long, turn int, role string, text string, place string")
    found = chat.repair_conversations(frame).collect()
    whole = {}
    for r in sorted(found, key=lambda r: r.place):
        whole[r.conv_id] = whole.get(r.conv_id, "") + r.rendered
    assert len(found) == len(turns)
    assert whole[1] == "<|system|>\nbe brief<|end|>\n<|user|>\nhi\nthere<|end|>\n<|assistant|>\nyes<|end|>\n"
    assert whole[3] == "".join(f"<|{('user', 'assistant')[i % 2]}|>\nt{i}<|end|>\n" for i in range(400))
    assert whole[2].endswith("<|assistant|>\n<|end|>\n")
    assert chat.repair_conversations(frame.limit(0)).count() == 0
