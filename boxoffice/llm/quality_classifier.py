"""A quality score for documents: gradient-boosted trees over statistics of the text.

The statistics are shares of character classes, word and line lengths, and how
many words and lines are distinct.  Trees are grown level by level from histograms
of binned statistics, with logistic loss.  All trees are full and of one depth, so
a model is three arrays, and a batch of documents walks down a tree in a few numpy
steps.

The model is fitted on at most `SAMPLE_ROWS` labelled documents, chosen by a hash
of their id; every document is scored.  Language, source and id are no
inputs.

Nulls: a null text counts as an empty one, which gets a score like any other.
Labels that are null or have no document are left out; without any label all
scores are 0.5.  Of several texts with one id, the model learns from one.  Equal texts get equal scores.  An empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.common import hand_over_few_texts, small
from boxoffice.session import cut_lineage

SAMPLE_ROWS = 20_000
TREES = 40
DEPTH = 4
BINS = 32
RATE = 0.3
LEAST_SCORE = 0.3

#: Character classes by their bytes; the last one is every byte of a character beyond ASCII.
CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" ",
    b"\n",
    b".,;:",
    b"!?",
    b"#*$%&",
    b"|<>{}[]\\/=_",
    bytes(range(128, 256)),
)
_IN_CLASS = np.array([[byte in chars for chars in CLASSES] for byte in range(256)], np.float64)


def statistics(texts: pd.Series) -> np.ndarray:
    """A row of numbers for each text."""
    rows = np.zeros((len(texts), len(CLASSES) + 5))
    for row, text in zip(rows, texts, strict=True):
        data = (text or "").encode()
        if not data:
            continue
        words, lines = data.split(), data.split(b"\n")
        row[: len(CLASSES)] = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _IN_CLASS / len(data)
        n = max(1, len(words))
        row[len(CLASSES) :] = np.log(len(data)), len(data) / n, len(set(words)) / n, len(set(lines)) / len(lines), n / len(lines)
    return rows


@dataclass
class Trees:
    """Full binary trees: the children of node i are 2i + 1 (up to the bound) and 2i + 2 (above it)."""

    prior: float
    feature: np.ndarray
    bound: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.prior), np.arange(len(x))
        for feature, bound, leaf in zip(self.feature, self.bound, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > bound[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH, bins: int = BINS) -> Trees:
    inner = 2**depth - 1
    if not len(y):
        return Trees(0.0, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    columns = x.shape[1]
    cuts = np.quantile(x, np.arange(1, bins) / bins, axis=0, method="lower")
    binned = np.column_stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(columns)])
    share = (y.sum() + 1) / (len(y) + 2)
    model = Trees(np.log(share / (1 - share)), *(np.zeros((trees, k)) for k in (inner, inner, inner + 1)))
    model.feature = model.feature.astype(np.int64)
    total = np.full(len(y), model.prior)
    for feature, bound, leaf in zip(model.feature, model.bound, model.leaf, strict=True):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            width, first = 2**level, 2**level - 1
            cell = ((node - first)[:, None] * columns + np.arange(columns)) * bins + binned
            g, h = (
                np.bincount(cell.ravel(), np.repeat(v, columns), width * columns * bins).reshape(width, columns, bins).cumsum(2)
                for v in (slope, curve)
            )
            rest_g, rest_h = g[:, :, -1:] - g, h[:, :, -1:] - h
            gain = g**2 / (h + 1) + rest_g**2 / (rest_h + 1)
            best = gain[:, :, :-1].reshape(width, -1).argmax(1)
            feature[first : first + width], cut = np.divmod(best, bins - 1)
            bound[first : first + width] = cuts[cut, feature[first : first + width]]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > bound[node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, curve))
        leaf[:] = RATE * g / (h + 1)
        total += leaf[node - inner]
    return model


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels are kept for measuring the model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fits a model on labelled documents outside the held-out fifth."""
    hand_over_few_texts(docs)
    known = labels.where(~held_out(F.col("doc_id")) & F.col(label).isNotNull())
    known = known.select("doc_id", F.col(label).cast("double").alias("label"))
    sample = cut_lineage(known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows))

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "label": frame["label"], "x": list(statistics(frame["text"]))})

    found = docs.select("doc_id", "text").join(small(sample), "doc_id").select("doc_id", "label", "text")
    found = found.mapInPandas(rows, "doc_id long, label double, x array<double>")
    # One row for each id and label, however many documents share the id.
    found = found.groupBy("doc_id", "label").agg(F.min("x").alias("x")).toPandas().sort_values(["doc_id", "label"])
    return fit(np.array(found["x"].tolist()).reshape(len(found), len(CLASSES) + 5), found["label"].to_numpy())


def quality_score(text: Column, model: Trees) -> Column:
    """Between 0 and 1; higher means that label 1 is likelier."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(statistics(texts)))

    return score(text)


def keep_likely_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that score at least `LEAST_SCORE`."""
    return docs.where(quality_score(F.col("text"), train(docs, labels)) >= LEAST_SCORE)
