"""Document quality as a generalised additive model with pairwise interactions.

Each text is measured by a few surface statistics. The model is one lookup table
per statistic and one per chosen pair, learned by boosting very shallow trees in
turn over the statistics, so a score is a sum of table entries found by binning.

Results for odd input: null and empty texts have all statistics 0 and get the
score of that point; texts are measured whole; equal texts get equal scores.
Without training rows, or with one class only, every text scores that class's
smoothed share.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_bytes", "log_words", "word_length", "upper_share", "digit_share", "punctuation_share", "symbol_share",
    "distinct_words", "commonest_word", "short_words", "words_per_line", "repeated_lines", "plain_words",
)
_UPPER = np.arange(65, 91)
_DIGIT = np.arange(48, 58)
_PUNCTUATION = np.frombuffer(b".,;:!?'\"()-", dtype=np.uint8)
_SYMBOL = np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~", dtype=np.uint8)


def measure(text: str | None) -> tuple[float, ...]:
    """The statistics named in FEATURES for one whole text."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return (float(np.log1p(len(data))),) + (0.0,) * (len(FEATURES) - 1)
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    size, n = len(data), len(words)
    tally = Counter(words)
    lines = [x for x in data.split(b"\n") if x.strip()]
    return (
        float(np.log1p(size)), float(np.log1p(n)), (size - n) / n,
        counts[_UPPER].sum() / size, counts[_DIGIT].sum() / size,
        counts[_PUNCTUATION].sum() / size, counts[_SYMBOL].sum() / size,
        len(tally) / n, max(tally.values()) / n, sum(c for w, c in tally.items() if len(w) < 4) / n,
        float(np.log1p(n / len(lines))), 1 - len(set(lines)) / len(lines),
        sum(c for w, c in tally.items() if w.isalpha() or w[-1] > 127) / n,
    )


def measure_all(texts: pd.Series) -> np.ndarray:
    return np.array([measure(t) for t in texts], dtype="float64").reshape(len(texts), len(FEATURES))


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges, one table per feature, and one table per pair over coarser bins."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.intercept)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[j], features[:, j], side="right")]
        if self.pairs:
            bins = [np.searchsorted(e, features[:, j], side="right") for j, e in enumerate(self.coarse)]
            for (i, j), table in self.pairs.items():
                total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def _step(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best two-leaf tree over ordered bins, as a table of leaf values and its gain."""
    g, h = np.cumsum(gradient), np.cumsum(weight)
    left = g[:-1] ** 2 / (h[:-1] + 1.0)
    right = (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1.0)
    if not len(left):
        return np.zeros(len(gradient)), 0.0
    k = int(np.argmax(left + right))
    table = np.full(len(gradient), (g[-1] - g[k]) / (h[-1] - h[k] + 1.0))
    table[: k + 1] = g[k] / (h[k] + 1.0)
    return table, float(left[k] + right[k] - g[-1] ** 2 / (h[-1] + 1.0))


def _grid_step(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best tree that splits the first feature once and each half on the second."""
    best, gain = np.zeros(gradient.shape), 0.0
    for k in range(1, len(gradient)):
        low, a = _step(gradient[:k].sum(0), weight[:k].sum(0))
        high, b = _step(gradient[k:].sum(0), weight[k:].sum(0))
        if a + b > gain:
            best, gain = np.vstack([np.tile(low, (k, 1)), np.tile(high, (len(gradient) - k, 1))]), a + b
    return best, gain


def fit_additive(
    x: np.ndarray, y: np.ndarray, *, bins: int = 32, rounds: int = 120, rate: float = 0.2, max_pairs: int = 6, pair_bins: int = 8
) -> AdditiveModel:
    """Boost the feature tables in turn, then tables for the pairs that explain most of what is left."""
    share = (y.sum() + 1) / (len(y) + 2)
    intercept = float(np.log(share / (1 - share)))
    width = x.shape[1]
    cut = lambda n: [np.unique(np.quantile(x[:, j], np.linspace(0, 1, n + 1)[1:-1])) if len(x) else np.zeros(0) for j in range(width)]
    edges, coarse = cut(bins), cut(pair_bins)
    tables = [np.zeros(len(e) + 1) for e in edges]
    if len(np.unique(y)) < 2:
        return AdditiveModel(intercept, edges, tables, coarse, {})
    fine = [np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(edges)]
    rough = [np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(coarse)]
    total = np.full(len(y), intercept)

    def slopes():
        p = 1 / (1 + np.exp(-np.clip(total, -40, 40)))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, at in enumerate(fine):
            g, h = slopes()
            table, _ = _step(np.bincount(at, g, len(tables[j])), np.bincount(at, h, len(tables[j])))
            tables[j] += rate * table
            total += rate * table[at]

    def grid(i: int, j: int):
        g, h = slopes()
        shape = (len(coarse[i]) + 1, len(coarse[j]) + 1)
        at = rough[i] * shape[1] + rough[j]
        return _grid_step(*(np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in (g, h)))

    ranked = sorted(combinations(range(width), 2), key=lambda p: -grid(*p)[1])[:max_pairs]
    pairs = {(i, j): np.zeros((len(coarse[i]) + 1, len(coarse[j]) + 1)) for i, j in ranked}
    for _ in range(rounds // 4):
        for i, j in ranked:
            table, _ = grid(i, j)
            pairs[i, j] += rate * table
            total += rate * table[rough[i], rough[j]]
    return AdditiveModel(intercept, edges, tables, coarse, pairs)


def fit_quality(
    documents: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "quality", max_rows: int = 20000
) -> AdditiveModel:
    """Learn from at most ``max_rows`` labelled documents, chosen by hash.

    Texts are measured on the executors; only the statistics of this bounded
    sample reach the driver.
    """
    chosen = labels.filter(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).cast("double").alias("_label"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("_key"), "_key").limit(max_rows))
    sample = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(chosen, "_key").select("_text", "_label")

    def statistics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(measure_all(batch["_text"]), columns=FEATURES).assign(_label=batch["_label"].to_numpy())

    points = sample.mapInPandas(statistics, ", ".join(f"{n} double" for n in (*FEATURES, "_label"))).toPandas()
    points = points.sort_values(list(points.columns))  # the fit doesn't depend on the order of arrival
    return fit_additive(points[list(FEATURES)].to_numpy(), points["_label"].to_numpy())


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """The score of each text between 0 and 1; higher means better."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(measure_all(texts)), dtype="float64")

    return score(text)


def score_quality(documents: DataFrame, model: AdditiveModel, *, text: str = "text", score: str = "score") -> DataFrame:
    """``documents`` with one more column holding the quality score."""
    return documents.withColumn(score, quality_score(model, F.col(text)))
