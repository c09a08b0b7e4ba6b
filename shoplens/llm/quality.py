"""Text quality from gradient-boosted trees over document statistics.

Each text becomes a short row of statistics (length, letter case, symbols, repetition, lines).
Trees are grown on histograms of these statistics over a bounded labelled sample, and are
stored as flat arrays, so that all trees are walked for many texts at once.

Defined results: a null text counts as empty, and an empty text gets the score its statistics
lead to. Without labelled rows of both kinds every text gets the share of good labels, or 0.5.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField

from shoplens.llm.texts import labelled_sample, map_batches, runs, with_text_columns

#: Labelled texts that the trees are fitted on at most (about).
SAMPLE_ROWS = 20_000
TREES, DEPTH, BINS, RATE = 80, 4, 64, 0.15
#: Regularisation of leaf values, and the least weight of a leaf.
RIDGE, LEAST_WEIGHT = 1.0, 2.0

STATISTICS = [
    "log_chars", "upper", "letters", "digits", "spaces", "symbols", "word_length", "log_words", "distinct_words",
    "plain_words", "symbol_words", "lone_symbols", "top_word", "sentence_words", "distinct_lines", "compressed",
]


def statistics(text: str) -> list[float]:
    """The statistics of one whole text, in the order of ``STATISTICS``."""
    data = text.encode("utf-8", "surrogatepass")
    codes = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    chars = max(1, len(text))
    upper, lower, digits = codes[65:91].sum(), codes[97:123].sum(), codes[48:58].sum()
    spaces, far = codes[32] + codes[9:14].sum(), codes[192:].sum()
    words = text.split()
    n = max(1, len(words))
    counts: dict[str, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    plain = sum(k for w, k in counts.items() if w.isalpha())
    lone = sum(k for w, k in counts.items() if len(w) == 1 and not w.isalnum())
    ended = sum(k for w, k in counts.items() if not w[-1].isalnum())
    stops = sum(k for w, k in counts.items() if w[-1] in ".!?")
    lines = text.split("\n")
    return [
        np.log1p(len(text)),
        upper / chars,
        (upper + lower + far) / chars,
        digits / chars,
        spaces / chars,
        max(0, chars - upper - lower - far - digits - spaces) / chars,
        sum(len(w) * k for w, k in counts.items()) / n,
        np.log1p(len(words)),
        len(counts) / n,
        plain / n,
        (ended - lone) / n,
        lone / n,
        max(counts.values(), default=0) / n,
        n / (1 + stops),
        len(set(lines)) / len(lines),
        len(zlib.compress(data, 1)) / max(1, len(data)),
    ]


@dataclass
class Trees:
    """Complete binary trees side by side: the children of node i are 2i + 1 and 2i + 2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(trees)), dtype=np.int64)
        index = np.arange(len(rows))[:, None]
        for _ in range(DEPTH):
            node = 2 * node + 1 + (rows[index, self.feature[trees, node]] > self.threshold[trees, node])
        return self.base + self.value[trees, node - (2**DEPTH - 1)].sum(axis=1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margins(rows)))


def fit_trees(rows: np.ndarray, y: np.ndarray) -> Trees:
    """Boosting with the logistic loss; every level of a tree is split from one histogram."""
    mean = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if len(y) else 0.5
    base, inner = float(np.log(mean / (1 - mean))), 2**DEPTH - 1
    count = TREES if len(np.unique(y)) == 2 else 0
    trees = Trees(
        base, np.zeros((count, inner), np.int64), np.full((count, inner), np.inf), np.zeros((count, 2**DEPTH))
    )
    if not count:
        return trees
    width = rows.shape[1]
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(width)]
    bins = np.stack([np.searchsorted(edges[f], rows[:, f], side="left") for f in range(width)], axis=1)
    margin = np.full(len(y), base)
    for t in range(count):
        p = 1 / (1 + np.exp(-margin))
        slope, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(DEPTH):
            nodes, first = 2**level, 2**level - 1
            cell = ((node - first)[:, None] * width + np.arange(width)) * BINS + bins
            shape = (nodes, width, BINS)
            sums = np.bincount(cell.ravel(), np.repeat(slope, width), np.prod(shape)).reshape(shape).cumsum(axis=2)
            weights = np.bincount(cell.ravel(), np.repeat(weight, width), np.prod(shape)).reshape(shape).cumsum(axis=2)
            all_sum, all_weight = sums[:, :, -1:], weights[:, :, -1:]
            gain = sums**2 / (weights + RIDGE) + (all_sum - sums) ** 2 / (all_weight - weights + RIDGE)
            gain -= all_sum**2 / (all_weight + RIDGE)
            gain[(weights < LEAST_WEIGHT) | (all_weight - weights < LEAST_WEIGHT)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            for i, at in enumerate(best):
                f, b = divmod(int(at), BINS)
                if gain[i, f, b] > 1e-9 and b < len(edges[f]):
                    trees.feature[t, first + i], trees.threshold[t, first + i] = f, edges[f][b]
            right = rows[np.arange(len(y)), trees.feature[t, node]] > trees.threshold[t, node]
            node = 2 * node + 1 + right
        leaf = node - inner
        sums, weights = np.bincount(leaf, slope, 2**DEPTH), np.bincount(leaf, weight, 2**DEPTH)
        trees.value[t] = RATE * sums / (weights + RIDGE)
        margin += trees.value[t, leaf]
    return trees


def train_quality_model(documents: DataFrame, labels: DataFrame, label: str = "quality") -> Trees:
    """Fit the trees on a labelled sample of at most about ``SAMPLE_ROWS`` texts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in runs(batch, "text"):
                rows = [statistics(t) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows)], names=["y", "statistics"])

    sample = labelled_sample(documents, labels, label, SAMPLE_ROWS).select("y", "text")
    table = map_batches(sample, work, "y int, statistics array<double>").toArrow()
    rows = np.array(table.column("statistics").to_pylist(), dtype=float).reshape(-1, len(STATISTICS))
    return fit_trees(rows, table.column("y").to_numpy().astype(float))


def score_quality(df: DataFrame, trees: Trees, text: str = "text") -> DataFrame:
    """Add ``score``: how likely the text is a good one, from 0 to 1."""
    shared = df.sparkSession.sparkContext.broadcast(trees)

    def make():
        def compute(texts: list) -> dict[str, pa.Array]:
            return {"score": pa.array(shared.value.scores(np.array([statistics(t or "") for t in texts])))}

        return compute

    return with_text_columns(df, text, make, [StructField("score", DoubleType())])
