"""Language identification from word frequencies, with character n-grams for words not seen before.

A known word counts by its log frequency in each language. A word that training did not keep is covered
from left to right by the longest known n-grams, down to single letters, and counts by their mean.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from shelfscope.llm.samples import sample_by_label
from shelfscope.llm.workers import kept, texts_of

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
LONGEST_GRAM = 5
#: Longer words are learned in overlapping pieces.
LONGEST_WORD = 40
#: Words held by a worker before it forgets those that training did not keep.
REMEMBERED = 300_000


@dataclass(eq=False)
class LanguageModel:
    """Log frequency per language (centred on 0) of each kept word and n-gram; n-grams mark word ends by `_`."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    weights: np.ndarray


def words(text: str | None) -> list[str]:
    """Runs of letters. Other signs that Python's \\w lets through, such as fractions, are no words by themselves."""
    return [word for word in WORD.findall(text.lower()) if word.isalpha() or any(map(str.isalpha, word))] if text else []


@F.arrow_udf(ArrayType(StringType()))
def words_of(texts: pa.Array) -> pa.Array:
    """Words to learn from. Long runs, as in languages without spaces, come in pieces that give all their n-grams."""
    pieces = [
        [word[i : i + LONGEST_WORD] for word in words(text) for i in range(0, max(1, len(word) - LONGEST_GRAM + 1), LONGEST_WORD - LONGEST_GRAM + 1)]
        for text in texts_of(texts)
    ]
    return pa.array(pieces, pa.list_(pa.string()))


def train(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    max_documents: int = 4000,
    max_words: int = 60_000,
    max_grams: int = 60_000,
) -> LanguageModel:
    """Learn from a sample of about `max_documents` rows that have a text and a language.

    The three limits bound what training reads and what the model holds, whatever the size of the table;
    prediction covers every row. Rare languages give a larger share of their rows, so that they stay in.
    Without any labelled row the model knows no language.
    """
    known = labelled.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    sample, labelled_rows = sample_by_label(known, F.col(language_column), [id_column, text_column], max_documents)
    counted = (
        sample.select(F.col(language_column).cast("string").alias("lang"), F.explode(words_of(F.col(text_column))).alias("word"))
        .groupBy("lang", "word")
        .count()
        .persist()
    )
    marked = F.concat(F.lit("_"), "word", F.lit("_"))
    grams = [
        F.transform(F.sequence(F.lit(1), F.length("word") + 3 - n), lambda i, n=n: F.substring(marked, i, F.lit(n)))
        for n in range(1, LONGEST_GRAM + 1)
    ]
    fitting = F.filter(F.flatten(F.array(*grams)), lambda g: g != "_")
    gram_counts = counted.select("lang", F.explode(fitting).alias("gram"), "count").groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    top_words = counted.where("count > 1").orderBy(F.desc("count"), "word", "lang").limit(max_words).collect()
    top_grams = gram_counts.where("count > 2").orderBy(F.desc("count"), "gram", "lang").limit(max_grams).collect()
    languages = sorted({row[0] for row in top_words} | {row[0] for row in top_grams})
    counted.unpersist()
    if labelled_rows and not languages and sample.isEmpty():
        raise ValueError(f"none of {sum(labelled_rows.values())} labelled rows was drawn: their ids and texts do not differ enough")
    word_rows, word_weights = _log_frequencies(top_words, languages)
    gram_rows, gram_weights = _log_frequencies(top_grams, languages)
    grams_from = 1 + len(word_rows)  # row 0 weighs nothing
    return LanguageModel(
        languages,
        {word: i + 1 for word, i in word_rows.items()},
        {gram: i + grams_from for gram, i in gram_rows.items()},
        np.concatenate([np.zeros((1, len(languages))), word_weights, gram_weights]),
    )


def _log_frequencies(counts: list, languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    place = {language: i for i, language in enumerate(languages)}
    rows = {key: i for i, key in enumerate(dict.fromkeys(key for _, key, _ in counts))}
    table = np.full((len(rows), len(languages)), 0.5)
    for language, key, count in counts:
        table[rows[key], place[language]] += count
    if not len(table):
        return rows, table
    logs = np.log(table / table.sum(axis=0))
    return rows, logs - logs.mean(axis=1, keepdims=True)


class WordWeights(dict):
    """Row of each word in `weights`; unseen words are worked out from their n-grams and remembered."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.words)
        self.model = model
        self.weights = np.concatenate([model.weights, np.zeros((REMEMBERED, len(model.languages)))])
        self.used = len(model.weights)
        self.waiting: list[int] = []  # n-gram rows of words whose weights are still to be worked out
        self.starts: list[int] = []

    def __missing__(self, word: str) -> int:
        if not any(map(str.isalpha, word)):
            return -1
        marked, grams, i = f"_{word}_", self.model.grams, 0
        start = len(self.waiting)
        while i < len(marked):
            for n in range(LONGEST_GRAM, 0, -1):
                row = grams.get(marked[i : i + n])
                if row is not None:
                    self.waiting.append(row)
                    break
            i += n
        if len(self.waiting) == start:
            self.waiting.append(0)
        self.starts.append(start)
        self[word] = self.used + len(self.starts) - 1
        return self[word]

    def settle(self) -> None:
        """Work out the weights of the words met since the last call."""
        if not self.starts:
            return
        sums = np.add.reduceat(self.weights[self.waiting], self.starts)
        means = sums / np.diff([*self.starts, len(self.waiting)])[:, None]
        end = self.used + len(means)
        while end > len(self.weights):
            self.weights = np.concatenate([self.weights, np.zeros_like(self.weights)])
        self.weights[self.used : end] = means
        self.used, self.waiting, self.starts = end, [], []

    def predict(self, text: str | None) -> tuple[str, float]:
        if self.used > len(self.model.weights) + REMEMBERED - 1:
            self.clear()
            self.__init__(self.model)
        found = WORD.findall(text.lower()) if text else []
        rows = np.fromiter(map(self.__getitem__, found), np.int64, len(found))
        self.settle()
        rows = rows[rows >= 0]
        if not len(rows) or not self.model.languages:
            return UNKNOWN, 0.0
        # Neighbouring words are not independent evidence, so it grows with the root of their number.
        evidence = self.weights[rows].sum(axis=0) / np.sqrt(len(rows))
        likely = np.exp(evidence - evidence.max())
        best = int(likely.argmax())
        return self.model.languages[best], float(likely[best] / likely.sum())


def identify(text: Column, model: Broadcast) -> Column:
    """Struct of `lang` and `score` (0 to 1) for each whole text.

    A null text, one without letters, or a model without languages gives `und` and 0. Equal evidence
    goes to the language first in alphabetical order.
    """

    @F.arrow_udf("lang string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        weights = kept(WordWeights, model.value)
        found = [weights.predict(text) for text in texts_of(texts)]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"]
        )

    return predicted(text)
