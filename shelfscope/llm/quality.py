"""Document quality learned from preference pairs (Bradley-Terry).

Every pair of a good and a poor document says that the good one should score higher. The weights of the
text's features are fitted by logistic loss on the features' differences, and the score quantile that
matches the share of poor documents becomes the threshold. Most features describe the shape of a text. Two
tell what its words, and its pairs of neighbouring words, say: how much more often each is found in good
documents than in poor ones.

All labelled documents take part in each of these steps. Their features are stored once, and the tasks of a
pass over them return sums only.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType

from shelfscope.llm.samples import sample_by_label
from shelfscope.llm.storage import shared_folder, stored
from shelfscope.llm.workers import texts_of

WORD = re.compile(r"\S+")
FEATURES = (
    "length", "capitals", "digits", "symbols", "sentence marks", "line breaks", "word length",
    "distinct words", "repeated neighbours", "commonest word", "distinct lines", "words ending in symbols",
)
BYTES = np.arange(256)
CAPITALS = (BYTES >= 65) & (BYTES <= 90)
SMALL = (BYTES >= 97) & (BYTES <= 122) | (BYTES >= 128)
DIGITS = (BYTES >= 48) & (BYTES <= 57)
MARKS = np.isin(BYTES, list(b".,;:?'\"()-"))
SYMBOLS = (BYTES > 32) & (BYTES < 127) & ~(CAPITALS | SMALL | DIGITS | MARKS)
SYMBOL_END = re.compile(r"[^\w\s.,;:?'\"()\-](?:\s|$)")


def features(text: str | None) -> np.ndarray:
    """The features of a whole text; null and blank texts have zeros only."""
    words = text.split() if text else []
    if not words:
        return np.zeros(len(FEATURES))
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    total, n = counts.sum(), len(words)
    frequency: dict[str, int] = {}
    for word in words:
        frequency[word] = frequency.get(word, 0) + 1
    lines = text.split("\n")
    return np.array(
        [
            np.log1p(total),
            np.sqrt(counts[CAPITALS].sum() / total),
            np.sqrt(counts[DIGITS].sum() / total),
            np.sqrt(counts[SYMBOLS].sum() / total),
            np.sqrt(counts[MARKS].sum() / total),
            np.sqrt(counts[10] / total),
            np.log1p(total / n),
            len(frequency) / np.sqrt(n),
            np.sqrt(sum(map(str.__eq__, words, words[1:])) / n),
            np.sqrt(max(frequency.values()) / n),
            len(set(lines)) / len(lines),
            np.sqrt(len(SYMBOL_END.findall(text)) / n),
        ]
    )


@F.arrow_udf(ArrayType(DoubleType()))
def features_of(texts: pa.Array) -> pa.Array:
    return pa.array([features(text) for text in texts_of(texts)], pa.list_(pa.float64()))


#: Words and pairs of words share this many places by their hash.
PLACES = 1 << 15
#: What words say about a document is learned from the other parts, so that it counts for what it is worth.
FOLDS = 4
#: Good and poor documents are paired within random groups of about this many.
GROUP_ROWS = 20_000
#: Scores are counted in so many cells to find their quantile.
SCORE_CELLS = 1 << 16


def places(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Places of the different words of a text, and of its different pairs of neighbours."""
    words = [zlib.crc32(word) for word in text.lower().encode().split()] if text else []
    single = np.array(words, np.int64)
    return np.unique(single % PLACES), np.unique((single[:-1] * 31 + single[1:]) % PLACES)


@F.arrow_udf(ArrayType(BinaryType()))
def places_of(texts: pa.Array) -> pa.Array:
    """Both kinds of places, each packed in 16 bits."""
    packed = [[kind.astype(np.uint16).tobytes() for kind in places(text)] for text in texts_of(texts)]
    return pa.array(packed, pa.list_(pa.binary()))


def _unpacked(document: Sequence[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(kind, np.uint16) for kind in document]


def places_found(rows: DataFrame) -> np.ndarray:
    """Documents with a word or pair at each place, by fold, kind and label."""
    shape = (FOLDS, 2, 2, PLACES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(shape, np.int64)
        for batch in batches:
            for fold, label, document in zip(*[column.to_pylist() for column in batch.columns]):
                for kind, where in enumerate(_unpacked(document)):
                    found[fold, kind, label, where] += 1
        cells = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(found.ravel()[cells])], ["cell", "n"])

    counted = rows.select("fold", "y", "words").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    cells, found = counted.toPandas(), np.zeros(shape, np.int64)
    found.ravel()[cells["cell"].to_numpy(np.int64)] = cells["n"].to_numpy(np.int64)
    return found


def word_evidence(found: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """For words and for pairs: log odds that a document with the one at each place is good.

    `found` counts documents by kind, label and place, `documents` all of each label.
    """
    shares = (found + 1) / (documents[:, None] + 2)
    return np.log(shares[:, 1]) - np.log(shares[:, 0])


def words_say(document: Sequence[np.ndarray], evidence: np.ndarray) -> list[float]:
    """Mean evidence of a document's words and pairs; 0 without any."""
    return [float(evidence[kind][document[kind]].mean()) if len(document[kind]) else 0.0 for kind in range(2)]


@dataclass
class QualityModel:
    """Score of a document: weights times standardised features, less the threshold."""

    evidence: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        standard = np.clip((rows - self.mean) / self.spread, -6, 6)
        return 1 / (1 + np.exp(-np.clip(_expanded(standard) @ self.weights - self.threshold, -50, 50)))


def _expanded(standard: np.ndarray) -> np.ndarray:
    """Features and their squares, so that a middle value can be best."""
    return np.concatenate([standard, standard**2 / 6], axis=1)


def train(
    labelled: DataFrame,
    texts: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_documents: int | None = None,
    pairs_each: int = 12,
    steps: int = 30,
) -> QualityModel:
    """Fit on every labelled row (1: good, 0: poor; others are left out).

    With only one of the two labels there are no pairs: all documents then get the same score, on the side of
    that label. Labels may come in a table of their own, with the documents in `texts`; what is known of a
    text is then joined to its label, not the text itself.

    `max_documents` limits training to a sample of about that size, for a quick trial. A rare label then gives
    a larger share of its rows, and the threshold counts each row for those it stands for.
    """
    known = labelled.where(F.col(label_column).isin(0, 1))
    label = F.col(label_column).cast("int")
    identity = [id_column] if texts is not None else [id_column, text_column]
    sample, labelled_rows = known, None
    if max_documents is not None:
        sample, labelled_rows = sample_by_label(known, label, identity, max_documents)
        if texts is not None:
            texts = texts.join(F.broadcast(sample.select(id_column)), id_column, "left_semi")
    described = [features_of(F.col(text_column)).alias("x"), places_of(F.col(text_column)).alias("words")]
    key = F.xxhash64(*identity, F.lit("part")).alias("key")
    if texts is None:
        rows = sample.select(key, label.alias("y"), *described)
    else:
        rows = texts.select(id_column, *described).join(sample.select(id_column, label.alias("y")), id_column).select(key, "y", "x", "words")
    folder = shared_folder(labelled.sparkSession, "quality")
    rows = stored(rows.withColumn("fold", F.pmod("key", F.lit(FOLDS)).cast("int")), folder, "features")

    documents = np.zeros((FOLDS, 2), np.int64)
    for fold, y, n in rows.groupBy("fold", "y").count().collect():
        documents[fold, y] = n
    poor, good = (int(n) for n in documents.sum(axis=0))
    if labelled_rows is None:
        labelled_rows = {name: n for name, n in (("0", poor), ("1", good)) if n}
    if (poor > 0) + (good > 0) < len(labelled_rows):
        raise ValueError(f"a label of {labelled_rows} has no row in the sample: ids and texts do not differ enough")
    if not poor or not good:
        n = len(FEATURES) + 2
        return QualityModel(np.zeros((2, PLACES)), np.zeros(n), np.ones(n), np.zeros(2 * n), 1.0 if poor else -1.0)

    found = places_found(rows)
    all_found, all_documents = found.sum(axis=0), documents.sum(axis=0)
    others = [word_evidence(all_found - found[fold], all_documents - documents[fold]) for fold in range(FOLDS)]
    groups = stored(_grouped(rows, others, max(1, (poor + good) // GROUP_ROWS)), folder, "groups")
    mean = _summed(groups, lambda _, *x: np.concatenate(x).sum(axis=0)) / (poor + good)
    spread = np.sqrt(_summed(groups, lambda _, *x: ((np.concatenate(x) - mean) ** 2).sum(axis=0)) / (poor + good)) + 1e-6

    def standard(x: np.ndarray) -> np.ndarray:
        return _expanded(np.clip((x - mean) / spread, -6, 6))

    weights = _preferences(groups, standard, good <= poor, pairs_each, steps)
    each = np.array([labelled_rows["0"] / poor, labelled_rows["1"] / good])
    share = labelled_rows["0"] / (labelled_rows["0"] + labelled_rows["1"])
    threshold = _quantile(*_weighted_scores(groups, standard, weights, each), share)
    return QualityModel(word_evidence(all_found, all_documents), mean, spread, weights, threshold)


def _grouped(rows: DataFrame, others: list[np.ndarray], groups: int) -> DataFrame:
    """Random groups of documents: a matrix of the features of the poor ones, and one of the good ones.

    The last two features are what words and pairs say, by the evidence of the `others` of each fold.
    """

    def with_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, y, fold, x, words = batch.columns
            said = [words_say(_unpacked(w), others[f]) for f, w in zip(fold.to_pylist(), words.to_pylist())]
            packed = [np.array(a + b).tobytes() for a, b in zip(x.to_pylist(), said)]
            yield pa.RecordBatch.from_arrays([key, y, pa.array(packed, pa.binary())], ["key", "y", "x"])

    def pack(members: pa.Table) -> pa.Table:
        members = members.sort_by([("key", "ascending"), ("x", "ascending")])
        y, x = members["y"].to_numpy(), members["x"].to_pylist()
        sides = [[b"".join(row for row, label in zip(x, y) if label == side)] for side in (0, 1)]
        return pa.table({"number": members["number"][:1], "poor": pa.array(sides[0], pa.binary()), "good": pa.array(sides[1], pa.binary())})

    known = rows.select("key", "y", "fold", "x", "words").mapInArrow(with_words, "key bigint, y int, x binary")
    # The fold is made of the lowest digits of the key, the group of others.
    number = F.pmod(F.shiftright("key", 8), F.lit(groups)).alias("number")
    return known.select(number, "key", "y", "x").groupBy("number").applyInArrow(pack, "number bigint, poor binary, good binary")


def _summed(groups: DataFrame, measure: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all groups of what `measure` returns for the number, poor and good documents of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for number, *sides in zip(*[column.to_pylist() for column in batch.columns]):
                own = measure(number, *[np.frombuffer(side).reshape(-1, len(FEATURES) + 2) for side in sides])
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([np.asarray(total, float).tobytes()], pa.binary())], ["total"])

    return sum(np.frombuffer(row.total) for row in groups.select("number", "poor", "good").mapInArrow(run, "total binary").collect())


def _weighted_scores(groups: DataFrame, standard: Callable, weights: np.ndarray, each: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores of all documents and how much they count; `each` is the weight of a poor and of a good one.

    Scores of a cell are given by their mean. It comes twice, for the first documents there and for the last,
    so that a quantile between two cells lies between their scores.
    """
    limit = 6 * np.abs(weights).sum() + 1e-9  # standardised features and their squares end at 6

    def count(_: int, *sides: np.ndarray) -> np.ndarray:
        cells = []
        for side in sides:
            scores = standard(side) @ weights
            cell = np.clip((scores / limit + 1) / 2 * SCORE_CELLS, 0, SCORE_CELLS - 1).astype(int)
            cells += [np.bincount(cell, minlength=SCORE_CELLS), np.bincount(cell, scores, SCORE_CELLS)]
        return np.concatenate(cells)

    counted = _summed(groups, count).reshape(2, 2, SCORE_CELLS)
    values, counts = [], []
    for (n, total), weight in zip(counted, each):
        n, total = n[n > 0], total[n > 0]
        values += [total / n, total / n]
        counts += [(n - 1) * weight, np.full(len(n), weight)]
    return np.concatenate(values), np.concatenate(counts)


def _quantile(values: np.ndarray, weights: np.ndarray, share: float) -> float:
    """Quantile of weighted values, interpolated; with equal weights the same as numpy's."""
    order = np.argsort(values, kind="stable")
    before = np.cumsum(weights[order]) - weights[order]
    return float(np.interp(share, before / before[-1], values[order]))


def _preferences(groups: DataFrame, standard: Callable, few_are_good: bool, pairs_each: int, steps: int) -> np.ndarray:
    """Newton steps on the logistic loss of the differences within pairs.

    Each document of the rarer label is in `pairs_each` of them, with others of its group.
    """
    sign, size = 1.0 if few_are_good else -1.0, 2 * (len(FEATURES) + 2)
    weights = np.zeros(size)

    def step(number: int, poor: np.ndarray, good: np.ndarray) -> np.ndarray:
        few, many = (good, poor) if few_are_good else (poor, good)
        if not len(few) or not len(many):
            return np.zeros(1 + size + size * size)
        few, many = standard(few), standard(many)
        partners = np.random.default_rng(number).integers(0, len(many), len(few) * pairs_each)
        pairs = sign * (np.repeat(few, pairs_each, axis=0) - many[partners])
        wrong = 1 / (1 + np.exp(np.clip(pairs @ weights, -30, 30)))
        curve = (pairs * (wrong * (1 - wrong))[:, None]).T @ pairs
        return np.concatenate([[len(pairs)], pairs.T @ wrong, curve.ravel()])

    for _ in range(steps):
        total = _summed(groups, step)
        penalty = 1e-3 * total[0]
        slope = total[1 : size + 1] - penalty * weights
        change = np.linalg.solve(total[size + 1 :].reshape(size, size) + penalty * np.eye(size), slope)
        weights = weights + change
        if np.abs(change).max() < 1e-6:
            break
    return weights


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score from 0 to 1 of each whole text, higher for better ones; 0.5 is the learned threshold.

    Null and blank texts have features of their own (all zero) and get a score as well.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = [np.append(features(text), words_say(places(text), model.evidence)) for text in texts_of(texts)]
        return pa.array(model.scores(np.stack(rows)) if rows else [], pa.float64())

    return score(text)
