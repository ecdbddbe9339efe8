"""Document quality from the quality of its lines, by a linear-chain conditional random field.

Every line of a document is good or bad. How a line looks, and how the lines beside it look,
speaks for one or the other, and neighbouring lines tend to agree. The forward-backward
algorithm gives each line the probability of being good in view of the whole document; the
document's score is their mean, weighted by line length.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from experiment_analytics.llm.text import text_or_empty
from experiment_analytics.llm.tokens import in_portions

LINE_FEATURES = ("symbols per word", "capitals", "digits", "exclamations per word", "repeats of the word before",
                 "different words", "log of words", "mean word length", "ends a sentence")


def _byte_class(characters: bytes) -> np.ndarray:
    table = np.zeros(256, np.float32)
    table[list(characters)] = 1
    return table


SYMBOLS = _byte_class(b"#*$%&|<>=_~^@\\/{}[]+")
CAPITALS = _byte_class(bytes(range(65, 91)))
DIGITS = _byte_class(b"0123456789")
EXCLAMATIONS = _byte_class(b"!?")


def line_features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, length and document (its place in ``texts``) of every line that has a word."""
    lines, owner, words_of = [], [], []
    for i, text in enumerate(texts):
        for line in text.encode().split(b"\n"):
            if words := line.split():
                lines.append(line)
                owner.append(i)
                words_of.append((len(words), sum(map(operator.eq, words, words[1:])), len(set(words))))
    if not lines:
        return np.empty((0, 3 * len(LINE_FEATURES) + 1)), np.empty(0), np.empty(0, np.int64)
    size = np.fromiter(map(len, lines), np.int64, len(lines))
    data, starts = np.frombuffer(b"".join(lines), np.uint8), np.cumsum(size) - size
    words, repeats, different = np.array(words_of, float).T

    def count(kind: np.ndarray) -> np.ndarray:
        return np.add.reduceat(kind[data], starts)

    own = np.column_stack([
        np.minimum(count(SYMBOLS) / words, 3), count(CAPITALS) / size, count(DIGITS) / size,
        np.minimum(count(EXCLAMATIONS) / words, 3), repeats / words, different / words, np.log(words) / 5,
        np.minimum(size / words, 20) / 10, np.isin(data[starts + size - 1], list(b".!?:;")).astype(float)])
    owner = np.array(owner)
    first = np.r_[True, owner[1:] != owner[:-1]]
    last = np.r_[first[1:], True]
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first], after[last] = own[first], own[last]
    return np.column_stack([own, before, after, np.ones(len(own))]), size.astype(float), owner


def line_marginals(odds: np.ndarray, ties: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of neighbouring lines with
    labels (a, b), from the lines' own log odds and the log weight of each pair of labels.

    Documents run side by side: step t handles line t of all that have so many.
    """
    own = np.empty((len(odds), 2))
    own[:, 1] = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    own[:, 0] = 1 - own[:, 1]
    pair, together = np.exp(ties), np.zeros((2, 2))
    if not len(odds):
        return np.empty(0), together
    starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    sizes = np.diff(np.r_[starts, len(owner)])
    by_size = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[by_size], sizes[by_size]
    running = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")  # documents with line t

    ahead, back = own.copy(), np.ones_like(own)
    ahead[starts] /= ahead[starts].sum(axis=1, keepdims=True)
    for t in range(1, sizes[0]):
        at = starts[:running[t]] + t
        now = (ahead[at - 1] @ pair) * own[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(sizes[0] - 1, 0, -1):
        at = starts[:running[t]] + t
        now = (own[at] * back[at]) @ pair.T
        back[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = ahead * back
    follows = np.flatnonzero(owner[1:] == owner[:-1]) + 1
    joint = ahead[follows - 1][:, :, None] * pair * (own[follows] * back[follows])[:, None, :]
    together = (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return both[:, 1] / both.sum(axis=1), together


class LineQualityModel:
    """Weights of the lines' features and of pairs of neighbouring labels."""

    def __init__(self, weights: np.ndarray, ties: np.ndarray, share_good: float):
        self.weights, self.ties, self.share_good = weights, ties, share_good

    @classmethod
    def fit(cls, texts: Sequence[str], good: Sequence[int], steps: int = 150, penalty: float = 1.0) -> LineQualityModel:
        """Maximum likelihood with every line labelled as its document, by gradient steps whose
        size adapts to each weight."""
        x, _, owner = line_features(texts)
        share = (sum(good) + 1) / (len(good) + 2)
        theta = np.zeros(x.shape[1] + 3)
        if not len(x):
            return cls(theta[:-3], np.zeros((2, 2)), share)
        y = np.asarray(good, float)[owner]
        joined = owner[1:] == owner[:-1]
        seen = np.array([np.sum((1 - y[1:]) * joined), 0.0, np.sum(y[1:] * joined)])
        mean, square = np.zeros_like(theta), np.zeros_like(theta)
        for step in range(1, steps + 1):
            p, together = line_marginals(x @ theta[:-3], cls._ties(theta), owner)
            expected = np.array([together[0, 0], together[0, 1] + together[1, 0], together[1, 1]])
            slope = np.concatenate([x.T @ (y - p), seen - expected]) - penalty * theta
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            theta += 0.2 * (1 - step / (steps + 1)) * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
        return cls(theta[:-3], cls._ties(theta), share)

    @staticmethod
    def _ties(theta: np.ndarray) -> np.ndarray:
        bad, mixed, good = theta[-3:]
        return np.array([[bad, mixed], [mixed, good]])

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """Quality from 0 to 1; a text without words gets the share of good documents."""
        x, size, owner = line_features(texts)
        p, _ = line_marginals(x @ self.weights, self.ties, owner)
        length = np.bincount(owner, size, len(texts))
        total = np.bincount(owner, size * p, len(texts))
        return np.clip(np.where(length > 0, total / np.maximum(length, 1), self.share_good), 0, 1)


def fit_on_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", fitted_docs: int = 3000, fitted_characters: int = 20_000) -> LineQualityModel:
    """The model from at most ``fitted_docs`` labelled documents of up to ``fitted_characters``:
    those whose ids have the smallest hashes. Null labels and texts are left out. Of rows that
    repeat an id and its label, the smallest text counts. Without labelled documents the model
    scores every text 0.5."""
    text = F.col(text_col)
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("good"))
    drawn = known.orderBy(F.xxhash64("_id"), "_id").limit(fitted_docs)
    rows = (docs.where(text.isNotNull() & (F.char_length(text) <= fitted_characters)).select(F.col(id_col).alias("id"), text.alias("text"))
            .join(F.broadcast(drawn), F.col("id") == F.col("_id")).groupBy("id", "good").agg(F.min("text").alias("text")).collect())
    rows.sort()
    return LineQualityModel.fit([row.text for row in rows], [row.good for row in rows])


def score_documents(docs: DataFrame, model: LineQualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` of every document, repeated rows included; a null text counts as empty,
    and an empty table gives no rows."""
    def scores(column: pd.Series) -> pd.Series:
        texts = column.tolist()
        return pd.Series(np.concatenate([np.empty(0), *[model.score(texts[some]) for some in in_portions(texts)]]))

    return docs.select(id_col, F.pandas_udf(scores, "double")(text_or_empty(text_col)).alias("score"))
