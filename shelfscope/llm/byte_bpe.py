"""Byte-level BPE: text to token ids and back, from a file of ranked byte strings.

Each match of the split pattern is merged on its own. A segment tree over its byte positions keeps the
smallest pair rank, the leftmost one on ties, so a merge costs a few logarithmic updates and a match
of any length (a whole line of dashes, say) stays fast.
"""

from __future__ import annotations

import base64
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.llm.chunks import encode_texts, in_order, join_lists
from shelfscope.llm.workers import kept

#: Contractions, words, numbers and symbol runs with the space before them, and white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NO_PAIR = 1 << 62


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one match: merge the pair of lowest rank, leftmost first, until no pair has a rank."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    size = 1 << max(n - 2, 0).bit_length()
    tree = [NO_PAIR] * (2 * size)
    # A leaf holds rank * size + position, so the minimum is the lowest rank at its leftmost place.
    for i in range(n - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    after, before = list(range(1, n + 2)), list(range(-1, n))
    while tree[1] < NO_PAIR:
        start = tree[1] % size
        gone = after[start]
        end = after[start] = after[gone]
        before[end] = start
        # Three leaves change: the part that is gone, the merged one, and the one before it.
        changed = [(gone, NO_PAIR)] if gone < n - 1 else []
        rank = ranks.get(piece[start : after[end]]) if end < n else None
        changed.append((start, NO_PAIR if rank is None else rank * size + start))
        left = before[start]
        if left >= 0:
            rank = ranks.get(piece[left:end])
            changed.append((left, NO_PAIR if rank is None else rank * size + left))
        for leaf, value in changed:
            node = size + leaf
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                node >>= 1
                if other < value:
                    value = other
                if tree[node] == value:
                    break
                tree[node] = value
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start : after[start]]])
        start = after[start]
    return ids


class PairRanks:
    """Rank of the token that two neighbouring tokens form, looked up for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        #: An id that no token has and that forms no pair.
        self.nothing = max(ranks.values()) + 1
        pairs = {
            self._key(ranks[token[:cut]], ranks[token[cut:]]): rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        keys, merged = np.fromiter(pairs, np.int64), np.fromiter(pairs.values(), np.int64)
        # Hash tables: a pair whose slot is taken goes to the next table.
        self.tables = []
        while len(keys):
            bits = max(len(keys).bit_length() + 2, 4)
            slots = self._slots(keys, bits)
            held, ranks_held = np.full(1 << bits, -1), np.zeros(1 << bits, np.int64)
            held[slots], ranks_held[slots] = keys, merged
            self.tables.append((bits, held, ranks_held))
            left = held[slots] != keys
            keys, merged = keys[left], merged[left]
        self.byte_ids = np.array([ranks.get(bytes([b]), self.nothing) for b in range(256)], np.int64)

    def _key(self, left, right):
        return left * (self.nothing + 1) + right

    @staticmethod
    def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
        # Multiplicative hashing by the golden ratio; each size of table takes other bits of the product.
        return (keys * 0x1E3779B97F4A7C15 >> (62 - bits)) & ((1 << bits) - 1)

    def leaves(self, left: np.ndarray, right: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
        """Leaf of each pair: rank * size + place, or NO_PAIR."""
        wanted = self._key(left, right)
        leaves = np.full(wanted.shape, NO_PAIR)
        for bits, held, merged in self.tables:
            slots = self._slots(wanted, bits)
            found = np.nonzero(held[slots] == wanted)
            leaves[found] = merged[slots[found]] * size + np.broadcast_to(places, wanted.shape)[found]
        return leaves


def merge_side_by_side(pieces: pa.BinaryArray, size: int, pairs: PairRanks) -> pa.ListArray:
    """Ids of matches of fewer than `size` bytes (a power of two), as `merge_pairs` gives them.

    Every match has a segment tree of its own, and each step merges one pair in all that still have one.
    Bytes take the places from 1 on; nothing stands at place 0 and after the last byte.
    """
    count, wide = len(pieces), size + 1
    lengths = pc.binary_length(pieces).to_numpy()
    places = np.arange(wide)
    ids = np.full((count, wide), pairs.nothing)
    inside = (places > 0) & (places <= lengths[:, None])
    ids[inside] = pairs.byte_ids[np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)]
    tree = np.full((count, 2 * size), NO_PAIR)
    tree[:, size:] = pairs.leaves(ids[:, :-1], ids[:, 1:], places[:-1], size)
    level = size
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2
    after, before = np.tile(places + 1, count), np.tile(np.maximum(places - 1, 0), count)

    live = np.flatnonzero(tree[:, 1] < NO_PAIR)
    ids, tree = ids.ravel(), tree.ravel()
    row, root = live * wide, live * (2 * size)
    while len(row):
        best = tree[root + 1]
        start = best & (size - 1)
        merged = best // size
        here = row + start
        gone, left = after[here], before[here]
        end = after[row + gone]
        ids[here], ids[row + gone] = merged, -1
        after[here], before[row + end] = end, start
        # Three leaves change: the part before the merged one, the merged one, and the part that is gone.
        places = np.concatenate([left, start])
        leaves = pairs.leaves(np.concatenate([ids[row + left], merged]), np.concatenate([merged, ids[row + end]]), places, size)
        roots = np.concatenate([root, root, root])
        node = size + np.concatenate([places, gone])
        tree[roots + node] = np.concatenate([leaves, np.full(len(gone), NO_PAIR)])
        for _ in range(size.bit_length() - 1):
            below = roots + (node & -2)
            node >>= 1
            tree[roots + node] = np.minimum(tree[below], tree[below + 1])
        more = tree[root + 1] < NO_PAIR
        row, root = row[more], root[more]

    ids = ids.reshape(count, wide)
    stay = inside & (ids >= 0)
    return id_lists(ids[stay], stay.sum(axis=1))


def id_lists(ids: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))


class BytePairCodec:
    """Encoder and decoder of one rank file (lines of base64 bytes and rank)."""

    #: Matches of fewer bytes are merged side by side, so many at once.
    LONG, AT_ONCE = 64, 4096

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.pairs = PairRanks(self.ranks)
        tokens = {rank: token for token, rank in self.ranks.items()}
        self.tokens = pa.array([tokens.get(rank) for rank in range(self.pairs.nothing)], pa.binary())
        self.pattern = regex.compile(SPLIT_PATTERN)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return encode_texts(texts, self._encode_chunks)

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        # A word with the space before it, the usual case, is one match.
        word = pc.match_substring_regex(chunks, r"\A ?\pL+\z").to_numpy(zero_copy_only=False)
        found = [self.pattern.findall(chunk) for chunk in chunks.filter(pa.array(~word)).to_pylist()]
        matches = pa.concat_arrays([chunks.filter(pa.array(word)), pa.array(chain.from_iterable(found), pa.string())])
        ends = np.cumsum([0] + [1] * int(word.sum()) + [len(f) for f in found])
        coded = matches.dictionary_encode()
        ids = join_lists(self._encode_matches(coded.dictionary.cast(pa.binary())), coded.indices, ends)
        return in_order([ids], [np.flatnonzero(word), np.flatnonzero(~word)])

    def _encode_matches(self, pieces: pa.BinaryArray) -> pa.ListArray:
        whole = pc.fill_null(pc.index_in(pieces, self.tokens), -1).to_numpy()
        lengths = np.where(whole < 0, pc.binary_length(pieces).to_numpy(), 0)
        rows = [np.flatnonzero(whole >= 0), np.flatnonzero(lengths >= self.LONG)]
        long = [merge_pairs(piece, self.ranks) for piece in pieces.take(pa.array(rows[1])).to_pylist()]
        lists = [id_lists(whole[rows[0]], np.ones(len(rows[0]), int)), pa.array(long, pa.list_(pa.int32()))]
        size = 4
        while size <= self.LONG:
            of_size = np.flatnonzero((lengths >= size // 2) & (lengths < size))
            for start in range(0, len(of_size), self.AT_ONCE):
                rows.append(of_size[start : start + self.AT_ONCE])
                lists.append(merge_side_by_side(pieces.take(pa.array(rows[-1])), size, self.pairs))
            size *= 2
        return in_order(lists, rows)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each row of ids; a null row gives none."""
        joined = self.tokens.take(ids.flatten())
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
        offsets = np.frombuffer(joined.buffers()[1], np.int32)[joined.offset :][ends] if len(joined) else np.zeros(len(ends), np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets.tobytes()), joined.buffers()[2]])


def codec(rank_file: bytes) -> BytePairCodec:
    """One codec per Python worker, kept from task to task."""
    return kept(BytePairCodec, rank_file)


def encode(text: Column, rank_file: bytes) -> Column:
    """Token ids (array of int) of each whole text; null counts as an empty text, which has no ids.

    `rank_file` is the content of the vocabulary file; its size is fixed, so it travels with the tasks.
    """

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        return codec(rank_file).encode(texts)

    return token_ids(text)


def decode(ids: Column, rank_file: bytes) -> Column:
    """Bytes (binary) that the ids stand for; null ids give empty bytes."""

    @F.arrow_udf("binary")
    def token_bytes(rows: pa.Array) -> pa.Array:
        return codec(rank_file).decode(rows)

    return token_bytes(ids)


def encode_verified(text: Column, rank_file: bytes) -> Column:
    """Struct of `ids` as from `encode` and `intact`: whether they decode to the text again.

    Both happen in the same Python worker, which then needs the vocabulary once.
    """

    @F.arrow_udf("ids array<int>, intact boolean")
    def checked(texts: pa.Array) -> pa.Array:
        vocabulary = codec(rank_file)
        ids = vocabulary.encode(texts)
        intact = pc.equal(vocabulary.decode(ids), pc.fill_null(texts.cast(pa.binary()), b""))
        return pa.StructArray.from_arrays([ids, intact], ["ids", "intact"])

    return checked(text)
